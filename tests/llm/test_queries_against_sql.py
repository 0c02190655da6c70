"""Compare corpus jobs with their reference SQL queries on the shared tables."""

import pytest

from demandprep.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql, get_scale_dir

TABLES = ("documents", "pages", "embeddings", "benchmark")
CASES = {
    queries.document_quality: queries_sql.DOCUMENT_QUALITY,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.benchmark_leakage: queries_sql.BENCHMARK_LEAKAGE,
}


@pytest.mark.parametrize("query", CASES)
def test_job_matches_reference_sql(spark, query):
    data_dir = get_scale_dir("sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, CASES[query], TABLES))
