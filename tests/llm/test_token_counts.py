"""Test prefix token counts against encoding each prefix independently."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.llm import queries
from demandprep.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from demandprep.llm.tokenizer import CachedChunkMapper, tokenizer_path
from demandprep.session import saved
from tests.llm.odd_corpus import generate_text
from tests.llm.support import count_rows, encode_token_ids, edge_case_texts
from tests.support import make_df, collect_sorted_rows


def count_prefix_tokens(tokenizer, text):
    return [
        len(encode_token_ids(tokenizer, text[:end])) for end in range(len(text) + 1)
    ]


@pytest.fixture(scope="module")
def steps_of(byte_tokenizer):
    return CachedChunkMapper(
        PrefixTokenCounter(byte_tokenizer.to_str()).steps, pa.int16()
    )


@given(text=edge_case_texts)
@example(text="a" * 70 + " " + "=" * 150 + "\n" * 9 + "x")
@example(text="they're  here <|endoftext|><|endoftext|>!")
@example(text=generate_text(60, seed=1))
@settings(deadline=None, max_examples=500)
def test_prefix_counts_match_independent_encoding(steps_of, byte_tokenizer, text):
    deltas, _ = steps_of(pa.array([text.encode()]))
    assert [0, *deltas.cumsum()] == count_prefix_tokens(byte_tokenizer, text)


def test_document_token_counts_match_tokenizer(
    spark, corpus, corpus_dir, byte_tokenizer
):
    def build_expected_row(row):
        n_tokens = len(encode_token_ids(byte_tokenizer, row["text"]))
        return (
            row["doc_id"],
            len((row["text"] or "").encode()),
            n_tokens,
            n_tokens > 512,
        )

    counts_df = queries.document_token_counts(spark, corpus_dir)
    assert count_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == Counter(map(build_expected_row, corpus))


def test_stored_prefix_table_supports_lookups_without_text(spark, byte_tokenizer):
    text = "😀 internationalization matters"
    counts = count_prefix_tokens(byte_tokenizer, text)
    assert counts != sorted(counts)
    documents = make_df(spark, "doc_id long, text string", [(1, text)])
    counts_df = saved(
        count_tokens(documents, tokenizer_path(queries.BYTE_TOKENIZER), limit=3)
    )
    lookups_df = counts_df.withColumn("n", F.explode(F.lit([None, -1, *range(40)])))
    result_df = lookups_df.select(
        "n",
        tokens_in_prefix(F.col("prefix_table"), F.col("n")).alias("tokens"),
        longest_prefix_within(F.col("prefix_table"), F.col("n")).alias("chars"),
    )

    def get_max_prefix_length(max_tokens):
        return max(end for end, count in enumerate(counts) if count <= max_tokens)

    expected = [
        (n, counts[min(n, len(text))], get_max_prefix_length(n)) for n in range(40)
    ]
    assert collect_sorted_rows(result_df) == [
        (None, None, None),
        (-1, 0, None),
        *expected,
    ]
    assert counts_df.first().fitting_chars == get_max_prefix_length(3)


def test_rejects_non_byte_level_tokenizers(documents):
    with pytest.raises(InputError, match="byte-level"):
        count_tokens(documents, tokenizer_path(queries.WORD_TOKENIZER))
