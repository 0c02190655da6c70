"""Exact Hamming-distance self-join of 64-bit fingerprints, based on the general pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more, so that the thresholds sum to
``distance - m + 1``. Two fingerprints within the distance are then within the threshold in some partition
(Qin et al., "GPH: Similarity search in Hamming space", 2018). Thresholds can therefore be allocated per
fingerprint, skipping partitions where its value is common and using a larger radius where it is rare.
Selectivity estimates affect only performance: every valid allocation finds every link.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.llm.components import reduce_to_star_edges
from demandprep.llm.tables import join_lookup_table
from demandprep.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    rebatch_by_group,
)
from demandprep.session import saved

BITS = 64
HISTOGRAM_BITS = 16
# Shuffling and sorting one probe takes about as long as verifying this many candidates.
PROBE_COST = 40
PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, split into groups small enough for a full lookup table.

    ``shares[g][d, v]`` is the fraction of all fingerprints that differ from ``v`` in ``d`` bits of group ``g``.
    """

    bits: list[int]
    shares: list[np.ndarray]

    def share_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the candidate fraction per threshold and fingerprint, assuming independent groups."""
        pmf, *other_pmfs = (
            table[:, _extract_bits(fingerprints, group)]
            for group, table in zip(
                _split_histogram_groups(self.bits), self.shares, strict=True
            )
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in range(len(pmf))]
            )
        return pmf.cumsum(axis=0)


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all near-duplicate pairs.

    ``fingerprints`` must be a materialized table of distinct fingerprints. By default, ``partitions`` is
    chosen to minimize cost: larger tables get fewer, wider bit partitions, which keeps buckets small. Buckets
    that are still skewed are split into tiles of about ``tile_rows`` rows per side, and each task returns a
    spanning forest instead of all its pairs.
    """
    total = fingerprints.count()
    bit_groups = group_correlated_bits(
        _sum_counters(fingerprints, _count_bit_pairs, BITS * BITS).reshape(BITS, BITS)
        / max(total, 1),
        partitions or choose_partition_count(total, max_distance),
    )
    plan = _with_histograms(fingerprints, bit_groups, total, max_distance)
    entries_df = map_batches(
        fingerprints,
        partial(_generate_index_and_probes, plan, total, max_distance),
        "part byte, value long, is_probe boolean, fingerprint long",
    ).select(F.xxhash64("part", "value").alias("bucket"), "is_probe", "fingerprint")
    tiled_df = _assign_tiles(entries_df, tile_rows).repartition("tile")
    sorted_df = tiled_df.sortWithinPartitions("tile", "fingerprint", F.desc("is_probe"))
    return map_batches(
        sorted_df, partial(_verify_candidates, max_distance), "high long, low long"
    )


def choose_partition_count(total: int, max_distance: int) -> int:
    """Return the bit partition count with the lowest cost for ``total`` uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        allocations = np.array_split(range(max_distance + 1), num_partitions)
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1) for units in allocations
        )
        return (
            num_partitions + num_probes
        ) * PROBE_COST + num_probes * total / 2**width

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Split the bits into partitions of nearly equal width, given their pairwise co-occurrence frequencies.

    Grouping correlated bits confines a cluster's skew to a few partitions, which its probes can then skip.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    affinity = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(affinity, 0)
    unassigned, groups = list(range(BITS)), []
    for chunk in np.array_split(range(BITS), num_partitions):
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(group) < len(chunk):
            group.append(
                unassigned.pop(affinity[np.ix_(group, unassigned)].sum(axis=0).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint using dynamic programming.

    ``costs[p, t + 1, i]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``i``, for ``t``
    from -1 to the distance. A threshold uses ``t + 1`` units, and the units must sum to ``distance + 1``.
    """
    num_partitions, num_options, num_fingerprints = costs.shape
    min_costs = costs[0]
    choices = np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(num_options)[:, None]
    for part in range(1, num_partitions):
        totals = [
            costs[part, : units + 1] + min_costs[units::-1]
            for units in range(num_options)
        ]
        choices[part] = [total.argmin(axis=0) for total in totals]
        min_costs = np.array([total.min(axis=0) for total in totals])
    allocated = np.zeros((num_partitions, num_fingerprints), np.int64)
    for part in reversed(range(num_partitions)):
        allocated[part] = choices[
            part, num_options - 1 - allocated.sum(axis=0), np.arange(num_fingerprints)
        ]
    return allocated - 1


def _sum_counters(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum a fixed-size array of counters over all fingerprints."""

    def sum_batches(batches: Batches) -> Iterator[Columns]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            counters += count_fn(batch["fingerprint"].to_numpy())
        yield {"slot": np.flatnonzero(counters), "counter": counters[counters > 0]}

    partial_sums_df = map_batches(fingerprints, sum_batches, "slot int, counter long")
    slots, counters = partial_sums_df.groupBy("slot").sum("counter").toArrow().columns
    totals = np.zeros(size)
    totals[slots.to_numpy()] = counters.to_numpy()
    return totals


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    bits = ((fingerprints[:, None] >> np.arange(BITS)) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _with_histograms(
    fingerprints: DataFrame, partitions: list[list[int]], total: int, max_distance: int
) -> list[BitPartition]:
    groups = [group for bits in partitions for group in _split_histogram_groups(bits)]
    offsets = sizes_to_offsets([1 << len(group) for group in groups])

    def count_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, g), minlength=1 << len(g))
                for g in groups
            ]
        )

    histograms = np.split(
        _sum_counters(fingerprints, count_values, offsets[-1]) / max(total, 1),
        offsets[1:-1],
    )
    tables = (
        _build_distance_table(histogram, max_distance) for histogram in histograms
    )
    return [
        BitPartition(bits, [next(tables) for _ in _split_histogram_groups(bits)])
        for bits in partitions
    ]


def _build_distance_table(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    table = np.zeros((max_distance + 1, len(histogram)), np.float32)
    table[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return table


def _split_histogram_groups(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _build_bit_masks(bit_sets: list) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _generate_index_and_probes(
    plan: list[BitPartition], total: int, max_distance: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        costs = np.zeros((len(plan), max_distance + 2, len(batch)))
        for cost, partition in zip(costs, plan, strict=True):
            num_probes = np.array(
                [
                    _hamming_ball_size(len(partition.bits), t)
                    for t in range(max_distance + 1)
                ],
                float,
            )
            cost[1:] = PROBE_COST * num_probes[
                :, None
            ] + total * partition.share_within(fingerprints)
        for part, (partition, thresholds) in enumerate(
            zip(plan, allocate_thresholds(costs), strict=True)
        ):
            yield from _generate_bucket_entries(
                part, partition.bits, fingerprints, 0, is_probe=False
            )
            for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                yield from _generate_bucket_entries(
                    part,
                    partition.bits,
                    fingerprints[thresholds == radius],
                    radius,
                    True,
                )


def _generate_bucket_entries(
    part: int,
    bits: list[int],
    all_fingerprints: np.ndarray,
    radius: int,
    is_probe: bool,
) -> Iterator[Columns]:
    """Yield an entry for every partition value within Hamming distance ``radius`` of each fingerprint's value."""
    flip_masks = _build_bit_masks(
        [
            flipped
            for count in range(radius + 1)
            for flipped in combinations(bits, count)
        ]
    )
    batch_size = max(1, PROBES_PER_BATCH // len(flip_masks))
    for start in range(0, len(all_fingerprints), batch_size):
        fingerprints = all_fingerprints[start : start + batch_size]
        values = (
            (fingerprints & _build_bit_masks([bits]))[:, None] ^ flip_masks
        ).ravel()
        yield {
            "part": np.full(len(values), part, np.int8),
            "value": values,
            "is_probe": np.full(len(values), is_probe),
            "fingerprint": np.repeat(fingerprints, len(flip_masks)),
        }


def _assign_tiles(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign a ``tile`` key, salting skewed buckets so each (probe, index entry) pair is in exactly one tile."""
    is_probe = F.col("is_probe")
    skewed_buckets_df = (
        entries_df.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_probe) / tile_rows).alias("probe_slices"),
            F.ceil(F.count_if(~is_probe) / tile_rows).alias("member_slices"),
        )
        .filter(F.greatest("probe_slices", "member_slices") > 1)
    )

    def explode_salts(count_column: str, is_salted_side: Column) -> Column:
        num_salts = F.greatest(count_column, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), num_salts))
        return F.explode(
            F.when(is_salted_side, salt).otherwise(F.sequence(F.lit(0), num_salts - 1))
        )

    return (
        join_lookup_table(
            entries_df,
            saved(skewed_buckets_df),
            ["bucket"],
            "left",
            spread_by="fingerprint",
        )
        .withColumn("probe_slice", explode_salts("probe_slices", is_probe))
        .withColumn("member_slice", explode_salts("member_slices", ~is_probe))
        .select(
            F.xxhash64("bucket", "probe_slice", "member_slice").alias("tile"),
            "is_probe",
            "fingerprint",
        )
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Iterator[Columns]:
    """Compare each probe with the smaller indexed fingerprints in its tile.

    Pairs with larger fingerprints are found by the probes of those fingerprints.
    """
    for batch in rebatch_by_group(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        indexed = fingerprints[~is_probe]
        probes = fingerprints[is_probe]
        index_offsets = sizes_to_offsets(~is_probe)[:-1]
        cursors = index_offsets[np.searchsorted(tiles, tiles[is_probe])]
        ends = index_offsets[is_probe]
        edges = [np.zeros((2, 0), np.int64)]
        while (active := cursors < ends).any():
            probes = probes[active]
            cursors = cursors[active]
            ends = ends[active]
            is_match = (
                np.bitwise_count((probes ^ indexed[cursors]).view(np.uint64))
                <= max_distance
            )
            edges.append([probes[is_match], indexed[cursors[is_match]]])
            cursors += 1
        high, low = reduce_to_star_edges(*np.concatenate(edges, axis=1))
        yield {"high": high, "low": low}
