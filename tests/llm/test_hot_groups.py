"""Data skew tests: a duplicate group with a third of the corpus is spread across tasks without losing rows."""

import pytest
from pyspark.sql import functions as F

from demandprep.llm import mixing, quality, queries, simhash, tables, token_files
from demandprep.llm.tokenizer import tokenizer_path
from demandprep.session import (
    BYTES_PER_PARTITION,
    INITIAL_PARTITIONS_KEY,
    run_concurrently,
)
from tests.llm.support import count_rows
from tests.support import count_rows_per_task, with_fixed_partitions

ROWS = 6000


@pytest.fixture(scope="module")
def crowded(spark):
    text = F.when(F.col("id") % 3 == 0, "one and the same").otherwise(
        F.md5(F.col("id").cast("string"))
    )
    df = with_fixed_partitions(spark).range(ROWS, numPartitions=8)
    return df.select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("web").alias("source")
    )


def test_component_assignment_spreads_duplicates_across_tasks(crowded):
    rows_per_task = count_rows_per_task(
        simhash.find_near_duplicate_groups(crowded), "component_id"
    )
    assert sum(rows_per_task) == ROWS and max(rows_per_task) < ROWS / 6


def test_boilerplate_removal_spreads_duplicates_across_tasks(crowded):
    with_footer = crowded.withColumn(
        "text", F.concat("text", F.lit("\nAll rights reserved"))
    )
    rows_per_task = count_rows_per_task(
        quality.evaluate_quality(with_footer), "n_removed_words"
    )
    assert sum(rows_per_task) == ROWS and max(rows_per_task) < ROWS / 6


def test_token_file_write_spreads_duplicate_rows_across_tasks(crowded, tmp_path):
    skewed_df = crowded.withColumn("doc_id", F.expr("IF(doc_id % 3 = 0, 3000, doc_id)"))
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    manifest = token_files.write_token_files(
        skewed_df, str(tmp_path), tokenizer_file, end_id=2
    )
    assert max(entry.n_documents for entry in manifest.collect()) < ROWS / 6
    written_df = token_files.read_token_files(
        crowded.sparkSession, str(tmp_path)
    ).select("start", "doc_id")
    assert [doc_id for _, doc_id in sorted(written_df.collect())] == sorted(
        r.doc_id for r in skewed_df.collect()
    )


def test_results_match_without_broadcast_joins(spark, documents, monkeypatch):
    def collect_results():
        return run_concurrently(
            spark,
            lambda: count_rows(quality.filter_documents(documents), "doc_id", "text"),
            lambda: count_rows(
                simhash.drop_near_duplicates(documents), "doc_id", "text"
            ),
            lambda: count_rows(
                mixing.mix_sources(documents, queries.MIX_SETTINGS).usage(),
                "doc_id",
                "target",
                "taken",
            ),
        )

    with_broadcasts = collect_results()
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    assert collect_results() == with_broadcasts


def test_shuffle_partitions_scale_with_corpus_size(spark, corpus_dir):
    session = spark.newSession()
    session.conf.set(BYTES_PER_PARTITION, 1000)
    queries.read_table(session, corpus_dir, "documents")
    assert int(session.conf.get(INITIAL_PARTITIONS_KEY)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
