"""Deterministic shuffling into shards of equal row counts, using only built-in Spark functions.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers (Black and Rogaway,
"Ciphers with arbitrary finite domains", 2002). The mapping from row number to shard and slot is arithmetic
and invertible, so a data loader can resume at any position without a lookup table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions.arrays import let
from demandprep.llm.expressions import integer_divide
from demandprep.llm.tables import (
    wrap_with_content_key,
    with_global_offset,
    unwrap_rows,
    with_rows,
)

FEISTEL_ROUNDS = 8


def permute_index(
    index: Column, size: Column, seed: Column, inverse: bool = False
) -> Column:
    """Map an index in ``[0, size)`` through the pseudorandom permutation selected by ``seed``.

    The network's domain is the smallest perfect square of at least ``size``. An out-of-range result is
    permuted again until it is in range (cycle walking). No out-of-range value is visited twice, so the
    number of such values is an exact bound on the iterations.
    """
    radix = F.ceil(F.sqrt(size))
    rounds = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=inverse))

    def forward_round(value: Column, round_idx: Column) -> Column:
        left = integer_divide(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(seed, round_idx, right), radix)) % radix
        )

    def inverse_round(value: Column, round_idx: Column) -> Column:
        right = integer_divide(value, radix)
        mixed = value % radix
        return (
            F.pmod(mixed - F.pmod(F.xxhash64(seed, round_idx, right), radix), radix)
            * radix
            + right
        )

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(rounds, value, inverse_round if inverse else forward_round)

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return F.when(value >= size, apply_feistel(value)).otherwise(value)

    def cycle_walk(value: Column) -> Column:
        iterations = F.sequence(F.lit(1), radix * radix - size)
        return F.when(
            value >= size, F.aggregate(iterations, value, cycle_walk_step)
        ).otherwise(value)

    return let(apply_feistel(index.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 42, id_column: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns to every row.

    Slots are contiguous, and shard row counts differ by at most one. The result doesn't depend on the
    order or partitioning of the input. Only ids and keys are sorted; the full rows are shuffled once.

    Null ids are numbered last, ties are broken by a row hash, and each duplicate row gets its own slot.
    Other values, including null or long ones, pass through unchanged. Existing columns with any of the
    three names are overwritten. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ids = wrap_with_content_key(df).select("key", F.col("row")[id_column].alias("id"))
    numbered_df = with_global_offset(ids, [F.asc_nulls_last("id"), F.col("key")])
    position = permute_index(F.col("number"), F.lit(numbered_df.count()), F.lit(seed))
    assignments = numbered_df.withColumn("position", position).select(
        "key",
        F.col("number").alias("row_number"),
        (F.col("position") % num_shards).cast("int").alias("shard"),
        integer_divide(F.col("position"), num_shards).alias("slot"),
    )
    return unwrap_rows(
        with_rows(assignments, df, numbered_df), "row_number", "shard", "slot"
    )


def row_number_at(
    shard: Column, slot: Column, total_rows: int, num_shards: int, seed: int = 42
) -> Column:
    """Return the ``row_number`` that `assign_shards` maps to the given shard and slot."""
    return permute_index(
        slot * num_shards + shard, F.lit(total_rows), F.lit(seed), inverse=True
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns as a new Parquet table partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
