"""Helpers for comparing results that may contain nulls and duplicate rows."""

import math
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.support import collect_row_counts

FRAGMENTS = [
    *("a", "A", "the", "é", "É", "ß", "Σ", "́", "😀", "1", "23"),
    *(" ", "  ", "\n", "\r", "\t", "\x1c", "\x85", " ", " ", "​", "　"),
    *("'", "s", "re", "ll", ".", ",", "!", "-", "<|", "<|endoftext|>"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=12)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, selecting ``columns`` first if given."""
    return collect_row_counts(df.select(*columns) if columns else df)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def spark_xxhash64(*values: np.int32 | np.int64) -> np.int64:
    """Reproduce Spark's ``xxhash64`` for integers, using each value's hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value.tobytes(), state)
    return np.uint64(state).astype(np.int64)


def feistel_permute(index: int, size: int, seed: np.int32 | np.int64) -> int:
    """Apply eight Feistel rounds over the smallest square domain covering ``size``, cycle-walking until in range."""
    side = math.isqrt(size - 1) + 1
    left, right = divmod(index, side)
    for round_index in range(8):
        left, right = (
            right,
            (left + int(spark_xxhash64(seed, np.int32(round_index), np.int64(right))))
            % side,
        )
    permuted = left * side + right
    return permuted if permuted < size else feistel_permute(permuted, size, seed)
