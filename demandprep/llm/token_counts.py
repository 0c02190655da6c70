"""Compute exact token counts for every prefix of a text using dynamic programming over BPE merges.

Truncating a text changes its trailing tokens, so prefix counts cannot be derived from token offsets, and a
longer prefix can even have fewer tokens. However, dropping the last token of an encoding gives the encoding
of a shorter prefix, so only each prefix's last token is needed: ``count[i] = count[i - len(last[i])] + 1``.
"""

import json
import operator
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    to_binary_array,
    ship_package,
    encode_utf8,
)
from demandprep.llm.tokenizer import (
    PLAIN_WORD_PATTERN,
    CachedChunkMapper,
    to_byte_alphabet,
    load_tokenizer,
    read_tokenizer_definition,
    supports_chunking,
)

DELTA_DTYPE = np.dtype("<i2")
PAIR_CACHE_SIZE = 1 << 18
# Contractions in the byte-level split pattern that split into two pre-tokens without their last letter.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 512
) -> DataFrame:
    """Count the tokens in each text and in all of its prefixes using a byte-level BPE tokenizer.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, ``fitting_chars`` (the length of the
    longest prefix with at most ``limit`` tokens) and ``prefix_table``. The prefix table holds the token count
    delta for each code point; persist it to query later with `tokens_in_prefix` and `longest_prefix_within`.

    No shuffle is required. Each input row produces one output row, including duplicates and rows with a null
    ID. Null text is treated as empty (zero tokens), long texts are never truncated, and other columns are
    ignored. Empty input returns no rows.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    definition = read_tokenizer_definition(documents.sparkSession, tokenizer_path)
    _validate_byte_level_bpe(json.loads(definition))
    return map_batches(
        documents.select("doc_id", encode_utf8("text").alias("text")),
        partial(_count_batch_tokens, definition, limit),
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long, "
        "prefix_table binary",
    )


def tokens_in_prefix(prefix_table: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points when encoded on their own.

    Returns null if either argument is null.
    """
    return _query_prefix_table(
        lambda steps, length: int(steps[: max(length, 0)].sum()), prefix_table, n_chars
    )


def longest_prefix_within(prefix_table: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Returns null if ``budget`` is null or negative.
    """
    return _query_prefix_table(_longest_prefix_length, prefix_table, budget)


class PrefixTokenCounter:
    """Computes prefix token counts for one vocabulary by running the dynamic program on each pre-token."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        self._split = load_tokenizer(definition).pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._byte_ids = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._merges, self._origins = {}, {}
        for rank, (left, right) in enumerate(_parse_merges(config)):
            self._merges[vocabulary[left], vocabulary[right]] = (
                rank,
                vocabulary[left + right],
            )
            self._origins[vocabulary[left + right]] = rank, vocabulary[right]
        self._grown = lru_cache(PAIR_CACHE_SIZE)(self._grow)

    def steps(self, text: str) -> list[int]:
        """Return the change in token count caused by each successive code point."""
        counts, start = [0], 0
        for special_match in self._special.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            self._extend(counts, text[start : special_match.end() - 1])
            counts.append(counts[special_match.start()] + 1)
            start = special_match.end()
        self._extend(counts, text[start:])
        return list(map(operator.sub, counts[1:], counts))

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the running token count after each code point of a text with no special tokens."""
        total = prev_total = counts[-1]
        prev_piece = ""
        pieces = (
            [(to_byte_alphabet(text), (0, len(text)))]
            if PLAIN_WORD_PATTERN.fullmatch(text)
            else self._split(text)
        )
        for byte_chars, (start, end) in pieces:
            piece, first_index = text[start:end], len(counts)
            counts_by_byte = self._count_bytes(byte_chars, total)
            if len(piece) == len(byte_chars):
                counts += counts_by_byte[1:]
            else:
                counts += [
                    counts_by_byte[n_bytes]
                    for n_bytes in accumulate(map(len, map(str.encode, piece)))
                ]
            if piece in LONG_CONTRACTIONS:
                counts[first_index + 1] = total + 2
            elif (
                prev_piece.isspace()
                and len(resplit := self._split(prev_piece + piece[0])) == 1
            ):
                # A whitespace run has its last character split off before a word, but not at the end of a text.
                counts[first_index] = self._count_bytes(resplit[0][0], prev_total)[-1]
            prev_piece = piece
            prev_total = total
            total = counts_by_byte[-1]

    def _count_bytes(self, byte_chars: str, initial_count: int) -> list[int]:
        """Return the token count after 0, 1, 2 ... bytes of a pre-token, starting at ``initial_count``."""
        find_merge, lengths = self._grown, self._lengths
        last_tokens, counts = [None], [initial_count]
        for start, token_id in enumerate(map(self._byte_ids.__getitem__, byte_chars)):
            end = start + 1
            while (
                start
                and (merged_id := find_merge(last_tokens[start], token_id)) is not None
            ):
                token_id = merged_id
                start = end - lengths[merged_id]
            last_tokens.append(token_id)
            counts.append(counts[start] + 1)
        return counts

    def _grow(self, left_id: int | None, token_id: int) -> int | None:
        """Return the first token that ``token_id`` merges into after a text ending in ``left_id``, if any.

        The left token was built up from the text's last byte, each time as the right operand of a merge.
        The result comes from the earliest token in that chain whose merge with ``token_id`` takes priority
        over its next merge in the chain.
        """
        result, next_merge_rank = None, len(self._merges)
        while left_id is not None:
            rank, merged_id = self._merges.get(
                (left_id, token_id), (next_merge_rank, None)
            )
            if rank < next_merge_rank:
                result = merged_id
            next_merge_rank, left_id = self._origins.get(left_id, (0, None))
        return result


def _count_batch_tokens(
    definition: str, limit: int, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        deltas, offsets = _get_delta_mapper(definition)(batch["text"])
        prefix_tables = np.split(deltas, offsets[1:-1])
        n_tokens = np.array([table.sum() for table in prefix_tables])
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
            "fitting_chars": [
                _longest_prefix_length(table, limit) for table in prefix_tables
            ],
            "prefix_table": to_binary_array(
                deltas.astype(DELTA_DTYPE, copy=False), offsets
            ),
        }


@lru_cache(maxsize=1)
def _get_delta_mapper(definition: str) -> CachedChunkMapper:
    return CachedChunkMapper(PrefixTokenCounter(definition).steps, pa.int16())


def _longest_prefix_length(steps: np.ndarray, budget: int) -> int | None:
    if budget < 0:
        return None
    return int(np.flatnonzero(np.cumsum(steps) <= budget).max(initial=-1)) + 1


def _query_prefix_table(
    query_fn: Callable[[np.ndarray, int], int | None],
    prefix_table: Column,
    query_arg: Column,
) -> Column:
    ship_package(SparkSession.active())

    @F.arrow_udf("long")
    def query_udf(tables: pa.Array, query_args: pa.Array) -> pa.Array:
        pairs = zip(tables.to_pylist(), query_args.to_pylist(), strict=True)
        results = [
            None if None in (t, n) else query_fn(np.frombuffer(t, DELTA_DTYPE), n)
            for t, n in pairs
        ]
        return pa.array(results, pa.int64())

    return query_udf(prefix_table, query_arg.cast("long"))


def _parse_merges(definition: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    ]


def _validate_byte_level_bpe(definition: dict) -> None:
    """Require plain byte-level BPE in which each merge builds a distinct new token from earlier ones."""
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if not (
        is_plain_bpe
        and supports_chunking(definition)
        and definition["pre_tokenizer"]["type"] == "ByteLevel"
    ):
        raise InputError("prefix counts need a plain byte-level BPE tokenizer")
    known_tokens = {token for token in model["vocab"] if len(token) == 1}
    for left, right in _parse_merges(definition):
        if left + right in known_tokens or not known_tokens.issuperset((left, right)):
            raise InputError(
                f"the merge of {left!r} and {right!r} is repeated or out of order"
            )
        known_tokens.add(left + right)
