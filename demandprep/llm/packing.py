"""Pack tokenized documents into training sequences, splitting only documents longer than one sequence.

Uses best-two-fit bin packing (Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991).
The algorithm is sequential, so pieces are randomly assigned to fixed-size pools that are packed independently.
Each pool follows the corpus length distribution and adds about half a sequence of overhead over global packing.
"""

from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandprep.llm.expressions import integer_divide
from demandprep.llm.sharding import assign_shards
from demandprep.llm.tables import with_global_offset
from demandprep.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    sizes_to_offsets,
    split_batches,
    to_binary_array,
    encode_utf8,
    rebatch_by_group,
)
from demandprep.llm.tokenizer import (
    ID_DTYPE,
    encode_documents,
    read_tokenizer_definition,
)
from demandprep.session import saved

PIECE_SCHEMA = "doc_id long, piece int, start long, length long"
STORED_SEQUENCE_SCHEMA = (
    "shard int, slot long, sequence_id long, n_tokens long, ids binary, checksums array<long>, "
    "pieces array<struct<offset: long, length: long, doc_id: long, piece: int>>"
)


@dataclass(frozen=True)
class PackingPlan:
    """Assignment of pieces to sequences. Token ids stay in a materialized table until sequences are built."""

    tokenized: DataFrame
    placements: DataFrame

    def pieces(self) -> DataFrame:
        """Return ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``."""
        return self.placements.drop("piece_id")

    def sequences(self) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``n_tokens``, ordered ``pieces`` and unpadded ``ids``.

        ``ids`` is a binary column of little-endian uint32 token ids. ``pieces`` gives the attention boundaries.
        """
        return (
            self._with_ids(self.placements)
            .groupBy("sequence_id")
            .agg(*_sequence_aggregations())
        )

    def write_shards(self, path: str, num_shards: int, seed: int = 42) -> None:
        """Shuffle the `sequences` and write them to a new Parquet table partitioned by ``shard``.

        Reading a shard's files in name order yields its sequences in ``slot`` order. Each sequence stores the
        ``checksums`` computed for its pieces at tokenization. Shards and slots are assigned before any token ids
        are shuffled.
        """
        placements = saved(self.placements)
        sequence_ids = placements.filter(F.col("offset") == 0).select("sequence_id")
        shard_assignments = assign_shards(
            sequence_ids, num_shards, seed, id_column="sequence_id"
        )
        sharded_placements = saved(
            placements.join(shard_assignments.hint("merge"), "sequence_id")
        )
        checksums = F.sort_array(F.collect_list(F.struct("offset", "ids_crc32")))[
            "ids_crc32"
        ]
        (
            self._with_ids(sharded_placements)
            .repartitionByRange("shard", "slot")
            .groupBy("shard", "slot", "sequence_id")
            .agg(*_sequence_aggregations(), checksums.alias("checksums"))
            .sortWithinPartitions("shard", "slot")
            .write.partitionBy("shard")
            .parquet(path, compression="zstd")
        )

    def _with_ids(self, placements: DataFrame) -> DataFrame:
        return self.tokenized.select("piece_id", "ids").join(
            placements.hint("shuffle_hash"), "piece_id"
        )


def read_stored_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read the pieces written by `PackingPlan.write_shards` and recompute the checksums of their token ids.

    ``is_intact`` indicates whether the checksum matches the one recorded at tokenization.
    """
    sequences = spark.read.schema(STORED_SEQUENCE_SCHEMA).parquet(path)
    pieces = sequences.select("*", F.posexplode("pieces").alias("index", "piece"))
    byte_offset, byte_length = (
        F.col("piece")[name] * ID_DTYPE.itemsize for name in ("offset", "length")
    )
    with_checksums = pieces.withColumn(
        "ids_crc32", F.crc32(F.substring("ids", byte_offset + 1, byte_length))
    )
    is_intact = (F.col("ids_crc32") == F.get("checksums", "index")).alias("is_intact")
    return with_checksums.select(
        "shard", "slot", "sequence_id", "piece.*", "ids_crc32", is_intact
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pool_pieces: int = 5000,
) -> PackingPlan:
    """Tokenize each text, append ``end_id``, and bin-pack the results into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. The result is
    independent of row order and partitioning. Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates (such as those from mixing) and rows with null ids. A null or empty
    text is encoded as just ``end_id``. Empty input produces no sequences. Other columns are ignored.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("the capacity and the size of a pool must be at least 1")
    definition = read_tokenizer_definition(documents.sparkSession, tokenizer_path)
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    pieces = map_batches(
        texts,
        partial(_cut, definition, end_id, capacity),
        f"{PIECE_SCHEMA}, ids binary",
    )
    metadata_columns = {
        "ids_crc32": F.crc32("ids"),
        "piece_id": F.monotonically_increasing_id(),
    }
    tokenized = saved(pieces.withColumns(metadata_columns))

    key_columns = [F.col(name) for name in ("doc_id", "piece", "length", "ids_crc32")]
    shuffled = with_global_offset(
        tokenized.drop("ids"), [F.xxhash64(*key_columns), *key_columns]
    )
    pools = shuffled.withColumn("pool", integer_divide(F.col("number"), pool_pieces))
    placements = map_batches(
        pools.repartition("pool").sortWithinPartitions("number"),
        partial(_pack_batches, capacity),
        f"{PIECE_SCHEMA}, ids_crc32 long, sequence_id long, offset long, piece_id long",
    )
    return PackingPlan(tokenized, placements)


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack lengths between 1 and ``capacity`` into bins and yield the lengths in each bin.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped for the
    best-fitting pair of unpacked items, if that leaves less free space. Single-item bins are left unchanged.
    """
    unpacked = array("q", sorted(lengths))
    while unpacked:
        bin_items, free_space = [], capacity
        while num_fitting := bisect_right(unpacked, free_space):
            bin_items.append(unpacked.pop(num_fitting - 1))
            free_space -= bin_items[-1]
        if free_space and len(bin_items) > 1:
            pair = _find_best_fit_pair(
                np.frombuffer(unpacked, np.int64), free_space + bin_items[-1]
            )
            if sum(pair) > bin_items[-1]:
                insort(unpacked, bin_items.pop())
                bin_items += [
                    unpacked.pop(bisect_left(unpacked, length)) for length in pair
                ]
        yield bin_items


def _sequence_aggregations() -> list[Column]:
    return [
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
        ).alias("pieces"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    ]


def _find_best_fit_pair(sorted_lengths: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum within ``free_space``, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, which leaves the shortest pieces available for later bins.
    """
    shorter_idx = np.arange(np.searchsorted(sorted_lengths, free_space // 2, "right"))[
        ::-1
    ]
    longer_idx = (
        np.searchsorted(
            sorted_lengths, free_space - sorted_lengths[shorter_idx], "right"
        )
        - 1
    )
    pairs = np.column_stack([sorted_lengths[longer_idx], sorted_lengths[shorter_idx]])[
        longer_idx > shorter_idx
    ]
    return tuple(pairs[pairs.sum(axis=1).argmax()].tolist()) if len(pairs) else ()


def _cut(
    definition: str, end_id: int, capacity: int, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        token_ids, doc_offsets = encode_documents(definition, batch["text"], end_id)
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        piece_offsets = np.append(
            doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids, piece_offsets),
        }


def _pack_batches(capacity: int, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "pool"):
        lengths = batch["length"].to_numpy()
        row_numbers = batch["number"].to_numpy()
        sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
        for pool_rows in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(batch["pool"].to_numpy())) + 1
        ):
            rows_by_length = defaultdict(list)
            for row, length in zip(
                pool_rows.tolist(), lengths[pool_rows].tolist(), strict=True
            ):
                rows_by_length[length].append(row)
            for bin_items in best_two_fit(lengths[pool_rows].tolist(), capacity):
                rows = [rows_by_length[length].pop() for length in bin_items]
                # Use the first piece's row number as the sequence id, which also randomizes the sequence order.
                sequence_ids[rows] = row_numbers[rows[0]]
                offsets[rows] = sizes_to_offsets(bin_items)[:-1]
        yield batch_to_columns(batch) | {"sequence_id": sequence_ids, "offset": offsets}
