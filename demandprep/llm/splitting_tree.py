"""Allocate source blocks to shards with the same distribution as a full shuffle, without shuffling the blocks.

Each tree node is a range of shards and the blocks allocated to it. A multivariate hypergeometric sample of
those blocks goes to the left child, and the rest to the right. Nodes are rows, and each sample is seeded by
the node's position in the tree, so subtrees are split independently and task retries are deterministic.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions.arrays import let
from demandprep.llm.expressions import integer_divide, prefix_scan
from demandprep.operators.tables import aggregate_to_rows, record

# Outcomes more than TAIL_CUTOFF * (stddev + 1) from the mean have a probability below 1e-15.
TAIL_CUTOFF = 12
LEVELS_PER_STAGE = 2


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of a population's ``successes`` appear in ``draws`` draws without replacement.

    Iterates over the outcomes using the ratio of consecutive probabilities, and selects one by weighted
    reservoir sampling. The cost is proportional to the standard deviation, and no factorials are needed.
    """
    success_rate = successes / population
    margin = TAIL_CUTOFF * (
        F.sqrt(draws * success_rate * (1 - success_rate) * (1 - draws / population)) + 1
    )
    min_outcome = F.greatest(F.lit(0), draws + successes - population)
    max_outcome = F.least(successes, draws)
    low = F.greatest(min_outcome, F.floor(draws * success_rate - margin))
    high = F.least(max_outcome, F.ceil(draws * success_rate + margin))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / float(1 << 53)
        weight = state["weight"]
        total = state["total"] + state["weight"]
        remaining_failures = population - successes - draws + outcome
        return record(
            weight=weight
            * (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1),
            total=total,
            kept=F.when(uniform * total < weight, outcome).otherwise(state["kept"]),
        )

    reservoir = F.aggregate(
        F.sequence(low, high), record(weight=1.0, total=0.0, kept=low), update_reservoir
    )
    return F.when(min_outcome < max_outcome, reservoir["kept"]).otherwise(max_outcome)


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source_index``'s ``quota`` across shards. Indices must be zero-based and all fit in one row.

    Returns ``shard``, ``source_index``, ``first`` and ``blocks``: the shard takes that many of the source's
    draws, starting at ``first``. A source's ranges cover its quota exactly once, and shard sizes differ by at
    most one block.
    """
    (total_blocks,) = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()
    full_share = record(
        source_index=F.col("source_index"),
        first=F.lit(0).cast("long"),
        blocks=F.col("quota"),
    )
    root = record(
        shard=0, end=num_shards, shares=F.sort_array(F.collect_list(full_share))
    )
    nodes = aggregate_to_rows(quotas.filter(F.col("quota") > 0), [root])
    for level in range((num_shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
        nodes = nodes.select(
            F.inline_outer(_split_node(total_blocks, num_shards, seed))
        )
    return nodes.select("shard", F.inline("shares"))


def _split_node(total_blocks: int, num_shards: int, seed: int) -> Column:
    """Split a node into its children. Sources with no blocks are dropped, so nodes shrink with depth."""
    shard = F.col("shard")
    end = F.col("end")
    shares = F.col("shares")
    middle = integer_divide(shard + end, 2).cast("int")

    def blocks_before(boundary: Column) -> Column:
        return boundary.cast("long") * (total_blocks // num_shards) + F.least(
            boundary, F.lit(total_blocks % num_shards)
        )

    def build_child(
        start: Column, stop: Column, share_fn: Callable[[Column, Column], Column]
    ) -> Column:
        child_shares = F.filter(
            F.transform(shares, share_fn), lambda share: share["blocks"] > 0
        )
        return record(shard=start, end=stop, shares=child_shares)

    def build_children(cum_draws: Column) -> Column:
        def left_share(share: Column, index: Column) -> Column:
            return share.withField("blocks", cum_draws[index + 1] - cum_draws[index])

        def right_share(share: Column, index: Column) -> Column:
            num_left = cum_draws[index + 1] - cum_draws[index]
            return share.withField("first", share["first"] + num_left).withField(
                "blocks", share["blocks"] - num_left
            )

        children = F.array(
            build_child(shard, middle, left_share),
            build_child(middle, end, right_share),
        )
        return F.filter(children, lambda node: node["shard"] < node["end"])

    draws = blocks_before(middle) - blocks_before(shard)
    node_seed = F.xxhash64(F.lit(seed), shard, end)
    cum_blocks = prefix_scan(
        F.array_prepend(shares["blocks"], F.lit(0).cast("long")), operator.add
    )
    return let(
        let(
            cum_blocks,
            lambda sums: _sample_multivariate_hypergeometric(sums, draws, node_seed),
        ),
        build_children,
    )


def _sample_multivariate_hypergeometric(
    cum_blocks: Column, draws: Column, seed: Column
) -> Column:
    """Sample draw counts for several sources. ``cum_blocks`` and the result are prefix sums starting at 0.

    The draws are split between the two halves of the sources, then recursively within each half.
    """
    num_sources = F.size(cum_blocks) - 1

    def blocks_before(source: Column) -> Column:
        return cum_blocks[F.least(source, num_sources)]

    def bisect_ranges(cum_draws: Column, half_width: Column) -> Column:
        def insert_midpoint(offset: Column, index: Column) -> Column:
            start = 2 * half_width * index
            population, successes = (
                blocks_before(start + step * half_width) - blocks_before(start)
                for step in (2, 1)
            )
            split_seed = F.xxhash64(seed, start + half_width)
            left_draws = sample_hypergeometric(
                population, successes, cum_draws[index + 1] - offset, split_seed
            )
            is_last = index == F.size(cum_draws) - 1
            return F.when(is_last, F.array(offset)).otherwise(
                F.array(offset, offset + left_draws)
            )

        return F.flatten(F.transform(cum_draws, insert_midpoint))

    levels = F.sequence(
        F.length(F.bin(F.greatest(num_sources - 1, F.lit(1)))) - 1, F.lit(0)
    )
    half_widths = F.transform(
        levels, lambda level: F.call_function("shiftleft", F.lit(1), level)
    )
    return F.aggregate(
        half_widths, F.array(F.lit(0), draws).cast("array<long>"), bisect_ranges
    )
