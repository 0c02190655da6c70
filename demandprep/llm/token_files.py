"""Store a tokenized corpus in compact binary files that support random access to any token range.

The output directory holds one ``.s8b`` file per ``doc_id`` range, named to sort in ``doc_id`` order, and a
Parquet table ``manifest`` with each file's global token offset. The manifest is written last. Each file is
a sequence of little-endian 64-bit integers:

1. data: the Simple-8b words of all blocks, where every block but the last has ``block_ids`` token IDs;
2. block offsets: the word offset of each block, followed by the end offset of the last block;
3. document index: the ID, a null flag for the ID, and the token count of each document;
4. trailer: the word, block and document counts, ``block_ids``, ``escape_from`` and a magic number.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.llm import files, simple8b
from demandprep.llm.tables import exclusive_running_sum
from demandprep.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    split_ranges_by_size,
    split_batches,
    to_binary_array,
    encode_utf8,
)
from demandprep.llm.tokenizer import (
    ID_DTYPE,
    encode_documents,
    read_tokenizer_definition,
)
from demandprep.session import saved
from demandprep.sources.storage import Location

MAGIC_NUMBER = int.from_bytes(b"S8B-IDS1", "little")
WORD_DTYPE = np.dtype("<i8")
TRAILER_WORDS = 6
IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class EncodingSettings:
    """The number of token IDs per block (the unit of random access) and the smallest ID that is escaped."""

    block_ids: int = 1024
    escape_from: int = (1 << 15) - 1

    def __post_init__(self) -> None:
        if self.block_ids < 1 or not 0 <= self.escape_from < 1 << 32:
            raise ValueError(
                "a block needs at least one id, and escapes must start at a 32-bit id"
            )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    coding: EncodingSettings = EncodingSettings(),
) -> DataFrame:
    """Write each text's token IDs, followed by ``end_id``, to a new or empty directory in ``doc_id`` order.

    Returns the manifest: ``file``, ``n_documents``, ``n_tokens``, ``n_bytes`` and ``start``.

    Every row is written, including duplicates. Null document IDs sort last, and ties are broken by a hash of
    the text. Null or empty text is written as just ``end_id``, and long texts can span any number of blocks.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(spark, tokenizer_path)
    folder = files.create_output_dir(spark, path)
    # Duplicates are interchangeable, so sorting by source partition only serves to spread them across files.
    tie_breakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sort_keys = [F.asc_nulls_last("doc_id"), *tie_breakers]
    texts_df = documents.select(
        "doc_id", encode_utf8("text").alias("text")
    ).withColumns(tie_breakers)
    file_stats_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(_write_partition, folder, definition, end_id, coding),
        "file string, n_documents long, n_tokens long, n_bytes long",
    )
    manifest_df = saved(file_stats_df).withColumn(
        "start", exclusive_running_sum("n_tokens", Window.orderBy("file"))
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values that a data loader can map into a tensor.
    """
    folder = Location(spark, path).address
    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return map_batches(
        manifest_df.repartitionByRange(max(1, manifest_df.count()), "file"),
        partial(_read_files, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random-access reader for an open token file.

    ``offsets`` holds the starting token offset of each document in ``doc_ids``.
    """

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        total_words = stream.size() // WORD_DTYPE.itemsize
        if (
            total_words < TRAILER_WORDS
            or self._words(total_words - 1, total_words)[0] != MAGIC_NUMBER
        ):
            raise InputError("this is not a complete token file")
        trailer_start = total_words - TRAILER_WORDS
        n_words, n_blocks, n_documents, *settings = self._words(
            trailer_start, total_words - 1
        ).tolist()
        self._coding = EncodingSettings(*settings)
        self._block_offsets = self._words(n_words, n_words + n_blocks + 1)
        doc_ids, is_null, token_counts = (
            self._words(n_words + n_blocks + 1, trailer_start).reshape(n_documents, 3).T
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self.offsets = sizes_to_offsets(token_counts)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, end)``, reading only the blocks that contain them."""
        block_size = self._coding.block_ids
        start_block = start // block_size
        end_block = -(-end // block_size)
        word_offsets = self._block_offsets[start_block : end_block + 1]
        words = self._words(word_offsets[0], word_offsets[-1]).view("<u8")
        id_offsets = np.minimum(
            (start_block + np.arange(len(word_offsets))) * block_size, self.offsets[-1]
        )
        ids = simple8b.decode(
            words, np.diff(word_offsets), np.diff(id_offsets), self._coding.escape_from
        )
        return ids[
            start - start_block * block_size : end - start_block * block_size
        ].astype(ID_DTYPE, copy=False)

    def _words(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(
                (end - start) * WORD_DTYPE.itemsize, start * WORD_DTYPE.itemsize
            ),
            WORD_DTYPE,
        )


def _write_partition(
    folder: str,
    definition: str,
    end_id: int,
    coding: EncodingSettings,
    batches: Batches,
) -> Iterator[Columns]:
    sub_batches = split_batches(batches, "text")
    if (first_batch := next(sub_batches, None)) is None:
        return
    file_name = files.partition_file_name(".s8b")
    words_per_block = []
    index_entries = []
    pending_ids = np.zeros(0, ID_DTYPE)
    with files.published(folder, file_name) as stream:
        for batch in chain([first_batch], sub_batches):
            ids, offsets = encode_documents(definition, batch["text"], end_id)
            doc_ids = batch["doc_id"]
            index_entries.append(
                np.column_stack(
                    [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)]
                )
            )
            ids = np.concatenate([pending_ids, ids])
            full_blocks, pending_ids = np.split(
                ids, [len(ids) - len(ids) % coding.block_ids]
            )
            words_per_block.append(_write_blocks(stream, full_blocks, coding))
        words_per_block.append(_write_blocks(stream, pending_ids, coding))

        block_offsets = sizes_to_offsets(np.concatenate(words_per_block))
        doc_index = np.concatenate(index_entries)
        counts = [block_offsets[-1], len(block_offsets) - 1, len(doc_index)]
        for section in (
            block_offsets,
            doc_index,
            [*counts, coding.block_ids, coding.escape_from, MAGIC_NUMBER],
        ):
            stream.write(np.asarray(section, WORD_DTYPE).tobytes())
        n_bytes = stream.tell()
    yield {
        "file": [file_name],
        "n_documents": [len(doc_index)],
        "n_tokens": [doc_index[:, 2].sum()],
        "n_bytes": [n_bytes],
    }


def _write_blocks(
    stream: pa.NativeFile, ids: np.ndarray, coding: EncodingSettings
) -> np.ndarray:
    words, words_per_block = simple8b.encode(ids, coding.block_ids, coding.escape_from)
    stream.write(words.astype("<u8", copy=False).tobytes())
    return words_per_block


def _read_files(folder: str, batches: Batches) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_input_file(f"{folder}/{entry['file']}") as stream:
            token_file = TokenFile(stream)
            for start_doc, end_doc in split_ranges_by_size(
                np.diff(token_file.offsets), IDS_PER_READ
            ):
                offsets = token_file.offsets[start_doc : end_doc + 1]
                yield {
                    "doc_id": token_file.doc_ids[start_doc:end_doc],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
