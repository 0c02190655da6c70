"""Tokenize a corpus with a per-worker cache that avoids re-encoding repeated words.

Texts are split into *chunks*, typically a word and its leading space, at boundaries that the tokenizer never
merges across. Only chunks missing from the worker's cache are passed to the tokenizer.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from demandprep.errors import InputError
from demandprep.llm.tasks import sizes_to_offsets, split_ranges_by_size, to_binary_array
from demandprep.sources.storage import Location

ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
BYTES_PER_BATCH = 16 << 10
SLOT_BITS = 22
# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(map(chr, range(256))).translate(
    {b: 256 + n for n, b in enumerate(NON_PRINTABLE_BYTES)}
)
GREEDY_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")
# Split pattern for word-level vocabularies: contractions, letters, single digits and other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that give the same result whether applied to the whole text or to each chunk.
CHUNKWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON, which is serialized with each task so executors don't need the file."""
    return (
        Location(spark, path).read_text()
        if urlsplit(path).scheme
        else Path(path).read_text("utf-8")
    )


def supports_chunking(definition: dict) -> bool:
    """Return whether encoding chunk by chunk is known to give the same IDs as encoding the whole text."""
    normalizers = _flatten_stage(definition["normalizer"], "normalizers")
    match _flatten_stage(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            is_chunkable = not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            is_chunkable = pattern == WORD_PATTERN and all(
                step in CHUNKWISE_NORMALIZERS for step in normalizers
            )
        case _:
            is_chunkable = False
    return is_chunkable and all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not any(map(token.get, GREEDY_TOKEN_OPTIONS))
        for token in definition["added_tokens"]
    )


def find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets at which a text, and any prefix of it, can be safely split.

    These are at the start of whitespace, between a single newline and a letter, and between a letter and
    punctuation.
    """

    def bytes_at(positions: np.ndarray) -> np.ndarray:
        return data.take(positions, mode="clip")

    candidates = np.flatnonzero(data < ord("0"))
    chars = data[candidates]
    whitespace = candidates[(chars == ord(" ")) | (chars == ord("\n"))]
    punctuation = candidates[chars > ord(" ")]
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    whitespace = whitespace[
        (bytes_at(whitespace - 1) > ord(" "))
        & (bytes_at(whitespace - 2) != 0xC2)
        & (bytes_at(whitespace - 3) >> 2 != 0xE0 >> 2)
    ]
    line_starts = whitespace[data[whitespace] == ord("\n")] + 1
    return np.concatenate(
        [
            whitespace,
            line_starts[IS_ASCII_LETTER[bytes_at(line_starts)]],
            punctuation[IS_ASCII_LETTER[bytes_at(punctuation - 1)]],
        ]
    )


def to_byte_alphabet(text: str) -> str:
    """Convert text to the byte-level BPE alphabet, which maps every byte to a printable character."""
    return codecs.charmap_decode(text.encode(), "strict", BYTE_ALPHABET)[0]


class CachedChunkMapper:
    """Maps each text to the concatenated values of its chunks, using an LRU cache of per-chunk results.

    Each chunk hashes to a slot that points to one candidate entry, which is verified by comparing bytes.
    Lookup cost is therefore independent of cache size, and a hash collision only causes recomputation.
    """

    def __init__(
        self,
        compute_fn: Callable[[str], list[int]],
        value_type: pa.DataType,
        cut: bool = True,
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._compute = compute_fn
        self._cut = cut
        self._cache_bytes = cache_bytes
        self._entry_in_slot = np.zeros(1 << SLOT_BITS, np.int32)
        self._chunks = pa.array([b""], pa.large_binary())
        self._numbers = pa.array([[]], pa.list_(value_type))
        self._idle_calls = np.zeros(1, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for all UTF-8 ``texts`` and each text's offset into them."""
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cut:
            is_boundary[find_chunk_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_values = self._look_up(
            to_binary_array(data, boundaries), _compute_cache_slots(data, boundaries)
        )
        offsets = chunk_values.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        return chunk_values.values.to_numpy(), offsets.astype(np.int64)

    def _look_up(self, chunks: pa.Array, slots: np.ndarray) -> pa.ListArray:
        entries = self._entry_in_slot.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._chunks.take(entries), chunks))
        uncached = chunks.take(misses).dictionary_encode()
        entries[misses] = self._entry_in_slot[slots[misses]] = (
            len(self._chunks) + uncached.indices.to_numpy()
        )
        self._learn(uncached.dictionary)
        self._idle_calls += 1
        self._idle_calls[entries] = 0
        chunk_values = self._numbers.take(entries)
        self._forget_oldest()
        return chunk_values

    def _learn(self, chunks: pa.Array) -> None:
        value_arrays = [self._numbers]
        value_dtype = self._numbers.type.value_type.to_pandas_dtype()
        for start, end in split_ranges_by_size(
            pc.binary_length(chunks).to_numpy(), BYTES_PER_BATCH
        ):
            texts = [
                chunk.decode("utf-8", "replace")
                for chunk in chunks[start:end].to_numpy(False)
            ]
            results = list(map(self._compute, texts))
            values = np.fromiter(chain.from_iterable(results), value_dtype)
            value_arrays.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(list(map(len, results))), values
                )
            )
        self._numbers = pa.concat_arrays(value_arrays)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._idle_calls = np.pad(self._idle_calls, (0, len(chunks)))

    def _forget_oldest(self) -> None:
        while (
            len(self._chunks) > 1
            and self._chunks.nbytes + self._numbers.nbytes > self._cache_bytes
        ):
            retained = np.sort(
                np.argsort(self._idle_calls, kind="stable")[
                    : len(self._chunks) * 3 // 4
                ]
            )
            old_to_new = np.zeros(len(self._chunks), np.int32)
            old_to_new[retained] = np.arange(len(retained))
            self._entry_in_slot = old_to_new[self._entry_in_slot]
            self._chunks, self._numbers = self._chunks.take(
                retained
            ), self._numbers.take(retained)
            self._idle_calls = self._idle_calls[retained]


def encode_documents(
    definition: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode UTF-8 ``texts``, appending ``end_id`` to each; return the flat token IDs and per-text offsets."""
    ids, offsets = _get_encoder(definition)(texts)
    terminated_ids = np.insert(ids.astype(ID_DTYPE, copy=False), offsets[1:], end_id)
    return terminated_ids, offsets + np.arange(len(offsets))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default to avoid competing with other Spark tasks for cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_chunk_encoder(
    definition: str, special_as_text: bool = False
) -> tuple[Callable[[str], list[int]], bool]:
    """Return a function that encodes a text or chunk to token IDs, and whether it supports chunking."""
    tokenizer = load_tokenizer(definition)
    tokenizer.encode_special_tokens = special_as_text
    is_chunkable = supports_chunking(json.loads(definition))
    tokenize_word = tokenizer.model.tokenize
    keeps_leading_space = isinstance(tokenizer.pre_tokenizer, ByteLevel)
    lowercases = (
        tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str("A") == "a"
    )

    def encode(chunk: str) -> list[int]:
        if not (is_chunkable and PLAIN_WORD_PATTERN.fullmatch(chunk)):
            return tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
        # Fast path: normalization and pre-tokenization dominate the runtime but are trivial for a single word.
        word = chunk if keeps_leading_space else chunk.lstrip()
        return [
            token.id
            for token in tokenize_word(
                to_byte_alphabet(word.lower() if lowercases else word)
            )
        ]

    return encode, is_chunkable


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachedChunkMapper:
    encode, is_chunkable = build_chunk_encoder(definition)
    return CachedChunkMapper(encode, pa.uint32(), cut=is_chunkable)


def _compute_cache_slots(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash the first and last eight bytes of each chunk (the whole chunk if shorter) to a cache slot."""
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    starts, ends = boundaries[:-1], boundaries[1:]
    widths = np.minimum(ends - starts, 8)
    unused_bits = (64 - 8 * widths).view(np.uint64)
    hashes = (windows[starts] << unused_bits) * HASH_MULTIPLIER + (
        windows[ends - widths] << unused_bits >> unused_bits
    )
    return ((hashes ^ hashes >> 32) * HASH_MULTIPLIER >> 64 - SLOT_BITS).view(np.int64)


def _flatten_stage(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []
