"""Test each stage of the corpus pipeline and run the document jobs on empty input."""

from collections import Counter
from functools import partial

import corpus_pipeline
from demandprep.llm import queries
from demandprep.session import run_concurrently, saved
from tests.llm.support import count_rows, encode_token_ids

DOCUMENT_JOBS = [
    corpus_pipeline.run,
    corpus_pipeline.training_shards,
    queries.document_token_counts,
    queries.document_quality,
    queries.near_duplicates,
    queries.personal_data,
    queries.document_shards,
    queries.packed_pieces,
    queries.source_mix,
    queries.stored_token_ids,
]


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, documents, word_tokenizer, monkeypatch
):
    stage_outputs = []

    def save_and_record(df):
        stage_outputs.append(saved(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "saved", save_and_record)
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert [df.dtypes for df in stage_outputs[:-1]] == [documents.dtypes] * 4
    filtered, deduplicated, redacted, mixed = (
        df.collect() for df in stage_outputs[:-1]
    )

    base_ids = [-5, *range(48), 3, None, None, 307, 308, 309, 310, 320]
    duplicates = [7, 7, *range(100, 140), *range(200, 204)]
    assert Counter(row.doc_id for row in filtered) == Counter([*base_ids, *duplicates])
    assert not any("All rights" in row.text for row in filtered)
    assert Counter(row.doc_id for row in deduplicated) == Counter([*base_ids, 100, 200])

    unredacted_texts = {row.text for row in deduplicated}
    assert len(redacted) == len(deduplicated)
    assert sorted(
        row.doc_id for row in redacted if row.text not in unredacted_texts
    ) == [308, 309]

    duplicates = Counter(row.text for row in mixed)
    assert (
        duplicates.keys() <= {row.text for row in redacted}
        and max(duplicates.values()) == 3
    )
    expected_tokens = Counter()
    packed_tokens = Counter()
    for row in mixed:
        expected_tokens[row.doc_id] += (
            len(encode_token_ids(word_tokenizer, row.text)) + 1
        )
    for piece in pieces:
        packed_tokens[piece.doc_id] += piece.length
    assert packed_tokens == expected_tokens


def test_stored_shards_match_packing_plan(spark, corpus_dir, tmp_path):
    planned_df, stored_df = run_concurrently(
        spark,
        lambda: corpus_pipeline.run(spark, corpus_dir),
        lambda: corpus_pipeline.training_shards(
            spark, corpus_dir, str(tmp_path / "shards")
        ),
    )
    columns = ["sequence_id", "offset", "length", "doc_id", "piece", "ids_crc32"]
    assert count_rows(stored_df, *columns) == count_rows(planned_df, *columns)
    assert count_rows(stored_df, "is_intact").keys() == {(True,)}
    assignments = sorted(count_rows(stored_df, "slot", "shard", "sequence_id"))
    assert [row[:2] for row in assignments] == [
        divmod(n, queries.NUM_SHARDS) for n in range(len(assignments))
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    def collect_rows(job):
        return job(spark, empty_dir).collect()

    assert run_concurrently(
        spark, *(partial(collect_rows, job) for job in DOCUMENT_JOBS)
    ) == [[]] * len(DOCUMENT_JOBS)
