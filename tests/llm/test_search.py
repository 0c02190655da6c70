"""Test pivot-based top-k search against brute-force scoring."""

import math

import numpy as np
import pytest

from demandprep.errors import InputError
from demandprep.llm import queries, search
from demandprep.llm.search import PivotIndex, quantize_embeddings
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def embeddings():
    """Return vectors with widely varying norms, a third of them identical, plus edge-case rows."""
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(330, 6)) * rng.lognormal(size=(330, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
        [0.0] * 6,
        [-0.0001],
        [2.0] * 8,
    ]
    rows = [
        *enumerate(vectors.tolist(), -100),
        *((100 * n, vector) for n, vector in enumerate(edge_cases, 3)),
    ]
    return [*rows, rows[0], (1, [-50.0]), (None, [9.0] * 6)]


def frame(spark, rows):
    schema = "vec_id long, embedding array<float>, vector string, score string"
    return make_df(spark, schema, [(*row, "mine", "mine") for row in rows])


def brute_force_top_k(rows, is_query, k):
    vectors = {}
    for vec_id, values in rows:
        if None not in (vec_id, values) and all(
            x is not None and math.isfinite(x) for x in values
        ):
            vector = [math.floor(1024 * x) for x in values]
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    for query_id in sorted(filter(is_query, vectors)):
        scores = {
            n: sum(map(int.__mul__, vectors[query_id], vectors[n]))
            for n in vectors
            if n != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_top_10_matches_brute_force(spark, embeddings, tmp_path):
    frame(spark, embeddings).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force_top_k(embeddings, lambda vec_id: vec_id % 100 == 0, 10)
    assert collect_sorted_rows(
        queries.nearest_embeddings(spark, str(tmp_path))
    ) == list(expected)


@pytest.mark.parametrize(("rows", "block_rows"), [(0, 5), (1, 5), (4, 1), (400, 70)])
def test_top_k_is_exact_for_any_row_count_and_block_size(
    spark, embeddings, rows, block_rows
):
    index = PivotIndex.build(
        quantize_embeddings(frame(spark, embeddings[:rows])), pivots=8, sample_rows=50
    )
    expected = brute_force_top_k(embeddings[:rows], lambda _: True, 5)
    assert collect_sorted_rows(index.top_k(index.table, 5, block_rows)) == list(
        expected
    )


def test_prunes_clustered_data_without_losing_recall(spark):
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(12, 24))
    vectors = centroids[rng.integers(0, 12, 1500)] + rng.normal(0, 0.05, (1500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    index = PivotIndex.build(quantize_embeddings(frame(spark, rows)))
    n_scored = spark.sparkContext.accumulator(0)
    top_k_df = index.top_k(
        index.table.filter("vec_id % 20 = 0"), block_rows=50, scored=n_scored
    )
    assert collect_sorted_rows(top_k_df) == list(
        brute_force_top_k(rows, lambda vec_id: vec_id % 20 == 0, 10)
    )
    assert 75 * 10 <= n_scored.value < 75 * 1500 / 6


def test_uniform_vectors_give_balanced_cells_and_exact_multi_pass_search(
    spark, monkeypatch
):
    vectors = np.random.default_rng(10).normal(size=(400, 64))
    rows = list(
        enumerate(
            (vectors / np.linalg.norm(vectors, axis=1)[:, None])
            .astype(np.float32)
            .tolist()
        )
    )
    index = PivotIndex.build(quantize_embeddings(frame(spark, rows)))
    cell_sizes = [size for _, size in index.table.groupBy("cell").count().collect()]
    assert len(cell_sizes) == 20 and max(cell_sizes) < 40

    monkeypatch.setattr(search, "QUERY_BYTES_PER_PASS", 8000)
    top_k_df = index.top_k(index.table.filter("vec_id % 20 = 0"))
    assert collect_sorted_rows(top_k_df) == list(
        brute_force_top_k(rows, lambda vec_id: vec_id % 20 == 0, 10)
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2.0**20, n / 1024]) for n in range(1, 6)]
    index = PivotIndex.build(quantize_embeddings(frame(spark, rows)))
    assert collect_sorted_rows(index.top_k(index.table, 2)) == list(
        brute_force_top_k(rows, lambda _: True, 2)
    )


def test_handles_external_queries_assigned_to_empty_cells(spark):
    rows = [(1, [4.0, 0.0]), (2, [0.0, 4.0]), (3, [-4.0, 0.0])]
    query_rows = [(9, [0.25, 0.125, 7.0])]
    for indexed_rows in (rows, []):
        top_k_df = PivotIndex.build(
            quantize_embeddings(frame(spark, indexed_rows))
        ).top_k(quantize_embeddings(frame(spark, query_rows)), 2)
        assert collect_sorted_rows(top_k_df) == list(
            brute_force_top_k(indexed_rows + query_rows, lambda vec_id: vec_id == 9, 2)
        )


def test_prunes_most_candidates_in_low_dimensional_data(spark):
    rows = list(
        enumerate(
            (np.random.default_rng(8).integers(-1000, 1000, (5000, 4)) / 1024).tolist()
        )
    )
    index = PivotIndex.build(quantize_embeddings(frame(spark, rows)))
    n_scored = spark.sparkContext.accumulator(0)
    top_k_df = index.top_k(index.table.filter("vec_id < 20"), scored=n_scored)
    assert collect_sorted_rows(top_k_df) == list(
        brute_force_top_k(rows, lambda vec_id: vec_id < 20, 10)
    )
    assert n_scored.value < 20 * len(rows) / 10


def test_rejects_vectors_that_would_overflow_scores(spark):
    with pytest.raises(InputError, match="too large"):
        PivotIndex.build(quantize_embeddings(frame(spark, [(1, [1e9, 1e9])])))
