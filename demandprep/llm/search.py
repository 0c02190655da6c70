"""Exact top-k inner product search using a pivot distance table (Micó, Oncina and Vidal, 1994).

By the triangle inequality, ``|d(q, p) - d(x, p)| <= d(q, x)`` for every pivot ``p``. The largest of these
lower bounds gives an upper bound on the score, because ``2 dot(q, x) = |q|^2 + |x|^2 - d(q, x)^2``. Candidates
are scored in descending order of their upper bounds until no remaining bound reaches the k-th score.

Rows are clustered into *cells*, and each cell's centre is an extra pivot for its own rows. The index is not
shuffled at query time; instead, batches of queries are sent to it. Applying the same bound to a whole block
of a cell prunes that block for a query. Pruning skips most of clustered or low-dimensional data, but little
of uniformly distributed high-dimensional data; the result is exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.llm.tasks import Batches, Columns, batch_to_columns, map_batches
from demandprep.operators.tables import union_all
from demandprep.session import saved

# Relative tolerance added to the score upper bounds to absorb floating-point rounding error.
CAP_TOLERANCE = 1e-9
MAX_SQUARED_NORM = 2.0**62
# Up to this squared norm, dot products are exact in doubles, which multiply much faster than integers.
EXACT_IN_DOUBLES = 2.0**52
NO_SCORE = 1 - (1 << 63)
QUERY_BYTES_PER_PASS = 32 << 20
PAIRS_PER_STEP = 1 << 16
VECTOR = "vec_id long, vector array<long>"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each ``embedding`` quantized to integers as ``floor(scale * x)``.

    Rows are dropped if their id or embedding is null, or a component is null or not finite. Duplicate ids
    are deduplicated by keeping the smallest vector. Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    vector = F.transform(values, lambda x: F.floor(x * scale))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


@dataclass(frozen=True)
class PivotIndex:
    """A search index of pivots, cell centres, and a materialized table of vectors sorted by ``cell``.

    Each row has ``vec_id``, ``vector`` and ``distances``: one per pivot, then one to its cell's centre.
    """

    pivots: np.ndarray
    centres: np.ndarray
    table: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 32, sample_rows: int = 8192
    ) -> PivotIndex:
        """Index all vectors from `quantize_embeddings`, choosing pivots and centres from ``sample_rows`` samples.

        The number of cells is the square root of the row count, limited by the distinct vectors in the sample.
        Short or empty vectors are zero-padded to the longest length. Empty input gives an index that returns
        no results. Raises `InputError` if a vector is so large that a score could overflow 64 bits.
        """
        vectors = saved(vectors.select("vec_id", "vector"))
        count, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample_df = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
        sample = _to_matrix(saved(sample_df).toArrow()["vector"], dimension or 0)
        unique_idx = np.sort(np.unique(sample, axis=0, return_index=True)[1])
        pivot_vectors = select_farthest_first_pivots(sample, pivots)
        centres = sample[unique_idx[: math.isqrt(count)]]

        schema = f"{VECTOR}, distances array<double>, cell int"
        indexed_df = saved(
            map_batches(
                vectors, partial(_index_batches, pivot_vectors, centres), schema
            )
        )
        return cls(
            pivot_vectors,
            centres,
            saved(indexed_df.orderBy("cell", F.element_at("distances", -1), "vec_id")),
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int = 10,
        block_rows: int = 1024,
        scored: Accumulator | None = None,
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` rows.

        Queries must also come from `quantize_embeddings`, and never match the row with their own id. Ties are
        broken by the smaller id. If there are fewer than ``k`` other rows, all of them (possibly none) match.

        The queries are counted and split into passes of about `QUERY_BYTES_PER_PASS`. Each query searches its
        home cell (that of the nearest centre) first, then the other cells for rows that outrank its k-th result.
        Only those rows are shuffled. The ``scored`` accumulator counts the pairs whose score was computed.
        """
        if k < 1 or block_rows < 1:
            raise ValueError("k and the size of a block must be at least 1")
        queries = saved(queries.select("vec_id", "vector"))
        query_bytes = 8 * (sum(self.pivots.shape) + 2 * k)
        num_passes = max(
            1, math.ceil(queries.count() * query_bytes / QUERY_BYTES_PER_PASS)
        )

        def search(query_batch: QueryBatch, at_home: bool) -> DataFrame:
            search_fn = partial(
                _search_cells, self.centres, query_batch, at_home, k, block_rows, scored
            )
            return map_batches(
                self.table, search_fn, "query_id long, vec_id long, score long"
            )

        def run_pass(pass_id: int) -> DataFrame:
            query_batch = self._located(
                queries.filter(
                    F.pmod(F.xxhash64("vec_id"), F.lit(num_passes)) == pass_id
                )
            )
            home_matches = saved(_select_top_k(search(query_batch, at_home=True), k))
            kth_matches = home_matches.filter(F.col("rank") == k).toArrow()
            other_matches = search(query_batch.with_floors(kth_matches), at_home=False)
            return saved(
                _select_top_k(home_matches.drop("rank").unionByName(other_matches), k)
            )

        return union_all(map(run_pass, range(num_passes)))

    def _located(self, queries: DataFrame) -> QueryBatch:
        table = queries.toArrow().sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        vectors = _to_matrix(table["vector"], self.pivots.shape[1])
        home_cells = _assign_cells(self.centres, vectors)
        initial_thresholds = np.tile([NO_SCORE, 0], (len(ids), 1))
        return QueryBatch(
            ids,
            vectors,
            compute_pivot_distances(self.pivots, vectors),
            home_cells,
            initial_thresholds,
        )


@dataclass(frozen=True)
class QueryBatch:
    """The queries of one pass, sorted by id. ``floors`` holds each query's (score, id) threshold for a match."""

    ids: np.ndarray
    vectors: np.ndarray
    to_pivots: np.ndarray
    homes: np.ndarray
    floors: np.ndarray

    def with_floors(self, kth_matches: pa.Table) -> QueryBatch:
        thresholds = self.floors.copy()
        query_idx = np.searchsorted(self.ids, kth_matches["query_id"].to_numpy())
        thresholds[query_idx] = np.column_stack(
            [kth_matches["score"].to_numpy(), kth_matches["vec_id"].to_numpy()]
        )
        return replace(self, floors=thresholds)


class TopKSearch:
    """A task's running top ``k`` ``scores`` and ``ids`` for each query, initialized to the query's threshold."""

    def __init__(self, queries: QueryBatch, k: int) -> None:
        self._queries = queries
        self.scores, self.ids = np.repeat(queries.floors.T[:, :, None], k, axis=2)
        self.scored = 0

    def visit(
        self, query_idx: np.ndarray, centre: np.ndarray, block: pa.RecordBatch
    ) -> None:
        """Search one block of a cell for the queries in ``query_idx``, skipping those pruned by its bounds."""
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["vector"], len(centre))
        distances = pc.list_flatten(block["distances"]).to_numpy().reshape(len(ids), -1)
        centre_dists = compute_pivot_distances(
            centre[None], self._queries.vectors[query_idx]
        )
        query_dists = np.hstack([self._queries.to_pivots[query_idx], centre_dists])

        # The first pivot is the origin, so distances to it are norms.
        min_dists = distances.min(axis=0)
        max_dists = distances.max(axis=0)
        lower_bounds = np.maximum(min_dists - query_dists, query_dists - max_dists).max(
            axis=1, initial=0
        )
        bounds = _score_upper_bounds(
            query_dists[:, 0] ** 2 + max_dists[0] ** 2,
            lower_bounds,
            max_dists.max() ** 2,
        )
        active_idx = np.flatnonzero(bounds >= self.scores[query_idx, -1])
        chunk_size = max(1, PAIRS_PER_STEP // len(ids))
        for start in range(0, len(active_idx), chunk_size):
            chunk = active_idx[start : start + chunk_size]
            self._score_by_caps(
                query_idx[chunk],
                _row_score_upper_bounds(query_dists[chunk], distances),
                ids,
                vectors,
            )

    def found(self) -> Columns:
        """Return the matches that outrank their query's threshold."""
        thresholds = self._queries.floors
        query_idx, rank_idx = np.nonzero(
            (self.scores != thresholds[:, :1]) | (self.ids != thresholds[:, 1:])
        )
        matches = {
            "vec_id": self.ids[query_idx, rank_idx],
            "score": self.scores[query_idx, rank_idx],
        }
        return {"query_id": self._queries.ids[query_idx]} | matches

    def _score_by_caps(
        self,
        query_idx: np.ndarray,
        bounds: np.ndarray,
        ids: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Score rows in growing chunks, highest upper bound first, for queries whose top k could still change."""
        pending = np.argsort(-bounds.max(axis=0))
        chunk_size = self.scores.shape[1]
        while (is_candidate := bounds[:, pending] >= self.scores[query_idx, -1:]).any():
            remaining = np.flatnonzero(is_candidate.any(axis=0))
            queries = query_idx[is_candidate[:, remaining[:chunk_size]].any(axis=1)]
            chunk, pending = np.split(pending[remaining], [chunk_size])
            self._keep_best(
                queries,
                ids[chunk],
                _dot_products(self._queries.vectors[queries], rows[chunk]),
            )
            chunk_size *= 4

    def _keep_best(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.scored += scores.size
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        is_better &= ids != self._queries.ids[queries, None]
        changed = is_better.any(axis=1)
        queries, scores = queries[changed], np.where(
            is_better[changed], scores[changed], NO_SCORE
        )
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.where(is_better[changed], ids, 0)])
        top_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[queries], self.ids[queries] = (
            np.take_along_axis(arr, top_idx, 1) for arr in (scores, ids)
        )


def select_farthest_first_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_sq_dists = _squared_norms(sample)
    while len(pivots) < max_pivots and min_sq_dists.any():
        pivots.append(sample[min_sq_dists.argmax()])
        min_sq_dists = np.minimum(min_sq_dists, _squared_norms(sample - pivots[-1]))
    return np.array(pivots)


def compute_pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return np.sqrt(
        np.column_stack([_squared_norms(vectors - pivot) for pivot in pivots])
    )


def _row_score_upper_bounds(
    query_dists: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return a matrix of score upper bounds, with one row per query and one column per indexed vector."""
    lower_bounds, diffs = np.zeros((2, len(query_dists), len(distances)))
    for query_to_pivot, row_to_pivot in zip(
        query_dists.T, np.ascontiguousarray(distances.T), strict=True
    ):
        np.subtract(query_to_pivot[:, None], row_to_pivot, out=diffs)
        np.maximum(lower_bounds, np.abs(diffs, out=diffs), out=lower_bounds)
    return _score_upper_bounds(
        query_dists[:, :1] ** 2 + distances[:, 0] ** 2,
        lower_bounds,
        distances.max() ** 2,
    )


def _score_upper_bounds(
    squared_norms: np.ndarray, min_dists: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Bound ``dot(q, x)`` from above, given upper bounds on ``|q|^2 + |x|^2`` and lower bounds on the distance."""
    return (squared_norms - min_dists**2) / 2 + CAP_TOLERANCE * (
        squared_norms + max_sq_dist
    )


def _dot_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if (
        max(_squared_norms(queries).max(), _squared_norms(rows).max())
        > EXACT_IN_DOUBLES
    ):
        return queries @ rows.T
    return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)


def _assign_cells(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Assign each vector to its nearest centre. Rounding may pick a slightly farther one, which is harmless."""
    if not len(centres):
        return np.zeros(len(vectors), int)
    centres_t = centres.T.astype(float)
    half_sq_norms = _squared_norms(centres) / 2
    chunks = np.array_split(
        vectors, 1 + len(vectors) * len(centres) // (16 * PAIRS_PER_STEP)
    )
    return np.concatenate(
        [(chunk @ centres_t - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _index_batches(
    pivots: np.ndarray, centres: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], pivots.shape[1])
        cells = _assign_cells(centres, vectors)
        centre_dists = np.sqrt(_squared_norms(vectors - centres[cells]))
        distances = np.column_stack(
            [compute_pivot_distances(pivots, vectors), centre_dists]
        )
        yield batch_to_columns(batch) | {"distances": list(distances), "cell": cells}


def _search_cells(
    centres: np.ndarray,
    queries: QueryBatch,
    at_home: bool,
    k: int,
    block_rows: int,
    scored: Accumulator | None,
    batches: Batches,
) -> Iterator[Columns]:
    """Search a partition, covering each query's home cell if ``at_home`` is set and its other cells otherwise."""
    search = TopKSearch(queries, k)
    for batch in batches:
        cells = batch["cell"].to_numpy()
        cell_offsets = np.flatnonzero(np.diff(cells, prepend=-1, append=-1)).tolist()
        for cell_start, cell_end in pairwise(cell_offsets):
            query_idx = np.flatnonzero((queries.homes == cells[cell_start]) == at_home)
            for start in range(
                cell_start, cell_end if len(query_idx) else cell_start, block_rows
            ):
                search.visit(
                    query_idx,
                    centres[cells[cell_start]],
                    batch[start : min(start + block_rows, cell_end)],
                )
    if scored:
        scored.add(search.scored)
    yield search.found()


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Zero-pad or truncate vectors into a matrix. Truncated components would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    if (_squared_norms(matrix) > MAX_SQUARED_NORM).any():
        raise InputError(
            "a vector is too large for 64-bit scores; quantize with a smaller scale"
        )
    return matrix[:, :dimension]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=-1)
