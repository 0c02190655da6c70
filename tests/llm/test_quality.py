"""Test boilerplate line removal and compare quality metrics with a reference implementation."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandprep.llm import queries, queries_sql
from demandprep.llm.quality import QualityRules, filter_documents, evaluate_quality
from tests.llm.odd_corpus import CONFLICTING_COLUMNS, split_words
from tests.llm.support import count_rows
from tests.support import assert_same_rows, make_df, run_sql


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated_words = sum(
        any(counts[t] > 1 for t in trigrams[max(0, n - 2) : n + 1])
        for n in range(len(words))
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_metrics_match_reference_and_duplicates_are_not_boilerplate(
    spark, corpus, corpus_dir
):
    def build_expected_row(row):
        *counts, failed = compute_expected_metrics(row["text"])
        has_footer = row["doc_id"] in range(40, 48)
        return (
            row["doc_id"],
            *counts,
            failed,
            not failed,
            4 * has_footer,
            int(has_footer),
        )

    assert count_rows(queries.document_quality(spark, corpus_dir)) == Counter(
        map(build_expected_row, corpus)
    )


def test_filter_preserves_passing_rows_and_schema_and_strips_footers(corpus, documents):
    passing = [
        (row["doc_id"], row["text"])
        for row in corpus
        if not compute_expected_metrics(row["text"])[-1]
    ]
    filtered_df = filter_documents(documents)
    assert filtered_df.dtypes == documents.dtypes
    rows = filtered_df.collect()
    expected = Counter(
        (doc_id, text.partition("\nAll rights")[0]) for doc_id, text in passing
    )
    assert Counter((row.doc_id, row.text) for row in rows) == expected
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
        for row in rows
    )


def test_line_frequency_counts_distinct_documents_per_host(spark):
    rows = [
        (1, "small", "Menu  Page 1\nalpha beta gamma"),
        (2, "small", "delta epsilon zeta\n\n menu page 2\r"),
        (3, "small", "MENU PAGE 3\ndepleted"),
        (4, "other", "Menu  Page 1\nalpha beta gamma"),
        (5, "other", "menu page 4\neta theta iota"),
        (6, "small", "twice\ntwice\ntwice\nkappa"),
        (7, "small", "twice\nlambda"),
        *((10 + n, None, f"common\n{'own ' * (n + 1)}") for n in range(3)),
        *((20 + n, None, "word " * (n + 1)) for n in range(9)),
    ]
    rules = QualityRules(
        min_words=1,
        max_repeat_percent=100,
        max_line_documents=2,
        max_phrase_documents=3,
    )
    filtered_df = filter_documents(
        make_df(spark, "doc_id long, source string, text string", rows), rules
    )
    cleaned_texts = {
        1: "alpha beta gamma",
        2: "delta epsilon zeta\n",
        4: "alpha beta gamma",
    }
    expected = {doc_id: text for doc_id, _, text in rows if doc_id != 3} | cleaned_texts
    assert dict(filtered_df.select("doc_id", "text").collect()) == expected


@pytest.mark.parametrize("host_size", [100, 50_000])
def test_boilerplate_thresholds_are_independent_of_host_size(
    spark, tmp_path, host_size
):
    # Each synthetic line maps to (number of documents containing it, whether it should be removed).
    passage = " ".join("x" * length for length in range(1, 61))
    cases = {
        passage: (20, True),
        "Subscribe to our newsletter": (20, True),
        "本网站的所有内容均受版权保护": (20, True),
        "Back to top": (6, True),
        "Five documents may share a sentence": (5, False),
        "Thank you.": (13, False),
        "Read more": (16, True),
    }
    lines = [line for line, (count, _) in cases.items() for _ in range(count)]
    lines += [""] * (host_size - len(lines))
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    texts = [
        f"{str(n).translate(digits_to_letters)}\n{line}" for n, line in enumerate(lines)
    ]
    table = pa.table(
        {"doc_id": range(host_size), "source": ["host"] * host_size, "text": texts}
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    quality_df = queries.document_quality(spark, str(tmp_path))
    stripped_ids = {
        row.doc_id for row in quality_df.filter("n_removed_lines > 0").collect()
    }
    assert stripped_ids == {
        n for n, line in enumerate(lines) if line and cases[line][1]
    }
    assert [row.kept for row in quality_df.filter("NOT base_failed").collect()] == [
        False
    ] * 20
    assert_same_rows(
        quality_df, run_sql(str(tmp_path), queries_sql.DOCUMENT_QUALITY, ["documents"])
    )


@pytest.mark.parametrize("host_size", [100, 50_000])
def test_drops_mostly_boilerplate_documents_at_any_host_size(spark, host_size):
    menu = "".join(
        f"\nMenu {first}{second}" for first in "abcde" for second in "fghijklm"
    )
    unique_line = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    text = F.concat(unique_line, F.when(F.col("id") < 20, menu).otherwise("")).alias(
        "text"
    )
    documents = spark.range(host_size).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source"), text
    )
    quality_df = evaluate_quality(documents).filter("NOT base_failed")
    assert count_rows(quality_df, "doc_id", "kept", "n_removed_words") == Counter(
        (n, False, 80) for n in range(20)
    )


def test_tables_with_same_layout_and_different_values_are_not_boilerplate(spark):
    def make_table_text(doc_id):
        return "\n".join(
            f"Row {row} | {100 + 10 * doc_id + row} | {doc_id}.{row}5"
            for row in range(10)
        )

    rows = [(doc_id, "host", make_table_text(doc_id)) for doc_id in range(8)]
    filtered_df = filter_documents(
        make_df(spark, "doc_id long, source string, text string", rows)
    )
    assert count_rows(filtered_df) == Counter(rows)
