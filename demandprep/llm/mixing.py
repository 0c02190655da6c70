"""Weighted mixing of data sources, using only built-in Spark functions.

Each source's documents are ordered by id and split into blocks with a fixed word count. A document belongs to
the block in which it starts. A source's *draws* iterate over a new permutation of its blocks in each epoch, and
its quota is the number of draws needed to reach its target. A splitting tree distributes each quota across the
shards. Each shard looks up the blocks for its range of draws and shuffles their documents. Document text is
moved only in the final step.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.llm.expressions import integer_divide
from demandprep.llm.sharding import permute_index
from demandprep.llm.splitting_tree import split_quotas
from demandprep.llm.tables import (
    content_key,
    wrap_with_content_key,
    join_lookup_table,
    with_global_offset,
    unwrap_rows,
    with_rows,
)
from demandprep.operators.tables import named, union_all
from demandprep.session import saved

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Source weights, output size and sharding settings for a mixture.

    ``weights`` maps sources to weights; omitted sources get 0. If it is a sequence, the weights are assigned
    round-robin to the sources in code point order, nulls last. The mixture has ``share`` times the corpus word
    count, and no document is sampled more than ``max_epochs`` times. The root of the splitting tree lists every
    source, so inputs with more than ``max_sources`` sources are rejected.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 8_000_000
    min_shards: int = 8
    seed: int = 42
    max_sources: int = 1_000_000

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share) < 0:
            raise ValueError(
                "there must be weights, and neither they nor the share may be negative"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_words, self.min_shards)
            < 1
        ):
            raise ValueError("epochs, blocks and shards must be at least 1")


@dataclass(frozen=True)
class Mixture:
    """A planned mixture: the input documents, per-document metadata, per-source plans and one row per draw."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def rows(self) -> DataFrame:
        """Return the full document row for each draw, in the format expected by `sharding.write_shards`.

        Adds zero-based ``epoch``, ``shard`` and ``slot`` columns, replacing input columns with the same names.
        """
        return unwrap_rows(
            with_rows(self.draws, self.documents, self.sizes), "epoch", "shard", "slot"
        )

    def in_order(self) -> DataFrame:
        """Return the mixture sorted by shard and slot, with only the input columns."""
        sampled = with_rows(
            self.draws.select("key", "shard", "slot"), self.documents, self.sizes
        )
        return unwrap_rows(sampled.orderBy("shard", "slot"))

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row: its ``doc_id``, ``source``, the ``places`` of its draws,
        and the word counts ``size``, ``source_size``, ``target`` (for its source) and ``taken`` (total sampled).
        """
        positions = F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias(
            "places"
        )
        draw_stats = self.draws.groupBy("number", "size").agg(
            F.sum("size").alias("taken"), positions
        )
        return self.sizes.join(
            draw_stats.hint("merge"), ["number", "size"], "left"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("places", F.array()).alias("places"),
        )


def mix_sources(documents: DataFrame, settings: MixSettings) -> Mixture:
    """Plan a mixture of whole documents in which each source's word count is proportional to its weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight to
    the other sources. A source deviates from its target by at most half a document, and the sample counts of
    its documents differ by at most one. The result is deterministic for the same rows and seed, regardless of
    row order or partitioning.

    Null is treated as a separate source. Null, empty or blank texts have size 0 and are never sampled, and long
    texts are never truncated. Duplicate rows and rows with null ids are treated as ordinary documents. Empty
    input produces an empty mixture. Other columns are passed through, regardless of their names.
    """
    word_count = F.coalesce(
        F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    id_columns = {
        "doc_id": F.col("row.doc_id").cast("long"),
        "source": F.col("row.source").cast("string"),
    }
    sizes = wrap_with_content_key(documents).select(
        "key", *named(id_columns), word_count.alias("size")
    )
    sizes = saved(
        with_global_offset(
            sizes, [F.col("source"), F.col("doc_id"), F.col("key")], "size"
        )
    )

    sources = saved(_with_targets(_assign_source_weights(sizes, settings), settings))
    source_key = content_key(F.col("source"))
    source_plans = sources.withColumn("source_key", source_key).drop("source")
    sizes = join_lookup_table(
        sizes.withColumn("source_key", source_key),
        source_plans,
        ["source_key"],
        "inner",
        "number",
    )

    block_docs = saved(_plan_last_epoch(sizes, settings))
    block_draws = saved(_build_block_draws(_with_quotas(sources, block_docs), settings))
    doc_draws = block_docs.join(block_draws.hint("merge"), ["source_index", "block"])
    gap_fillers = _select_gap_fillers(block_docs).join(
        block_draws.filter("is_last").hint("merge"), "source_index"
    )
    sampled = union_all(
        df.select("key", "number", "size", "epoch", "shard")
        for df in (
            doc_draws.filter((F.col("epoch") < F.col("epochs")) | F.col("fits")),
            gap_fillers,
        )
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "number", "epoch"), "number", "epoch"
    )
    draws = sampled.withColumn(
        "slot", F.row_number().over(shard_window).cast("long") - 1
    )
    return Mixture(documents, sizes, sources, saved(draws))


def _assign_source_weights(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    aggregations = F.sum("size").alias("source_size"), F.min("number").alias(
        "source_start"
    )
    sources = saved(sizes.groupBy("source").agg(*aggregations))
    if (count := sources.count()) > settings.max_sources:
        raise InputError(f"there are {count} sources; group them, or raise max_sources")
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("source_index", index).withColumn(
        "weight", _source_weight(settings.weights)
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_index") % len(weights)
        ]
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's word target by water-filling.

    The number of words per unit of weight is raised until the uncapped sources absorb the capped sources' excess.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(settings.max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_words = settings.share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(weight * scale, cap)
    source_size = F.col("source_size")
    epochs = integer_divide(F.floor(target), F.greatest(source_size, F.lit(1)))
    num_blocks = integer_divide(
        source_size + settings.block_words - 1, settings.block_words
    )
    return sources.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "rest": target - epochs * source_size,
            "source_blocks": num_blocks,
        }
    )


def _permute_block_index(
    index: Column, epoch: Column, settings: MixSettings, inverse: bool = False
) -> Column:
    """Map a draw position within an epoch to a block index, or the reverse if ``inverse`` is set."""
    seed = F.xxhash64(F.lit(settings.seed), "source_index", epoch)
    return permute_index(index, F.col("source_blocks"), seed, inverse)


def _plan_last_epoch(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each document its ``block``, and its draw position (``turn``) and ``offset`` in the partial epoch.

    The partial epoch follows the full ``epochs`` and has a budget of ``rest`` words; ``fits`` flags the documents
    within it. The document that crosses the budget boundary would block any shorter ones after it, so it is moved
    to the end, unless the source needs it to get close to its target.
    """
    size = F.col("size")
    source_size = F.col("source_size")
    budget = F.col("rest")
    offset = F.col("number") - F.col("source_start")
    with_blocks = sizes.filter(size > 0).withColumn(
        "block", integer_divide(offset, settings.block_words)
    )
    permuted = with_blocks.withColumn(
        "turn",
        _permute_block_index(F.col("block"), F.col("epochs"), settings, inverse=True),
    )
    permuted = permuted.withColumnRenamed("number", "stored_at").drop(
        "doc_id", "source_key", "weight", "target"
    )
    documents = saved(
        with_global_offset(
            permuted, [F.col("source"), F.col("turn"), F.col("stored_at")], "size"
        )
    )

    crosses_boundary = (offset <= budget) & (budget < offset + size)
    can_defer = (source_size - size >= budget) | (size > 2 * (budget - offset))
    deferred = documents.filter(crosses_boundary & can_defer).select(
        "source_index", offset.alias("moved_from"), size.alias("moved_size")
    )
    new_offset = F.when(offset > F.col("moved_from"), offset - F.col("moved_size"))
    new_offset = new_offset.when(
        offset == F.col("moved_from"), source_size - size
    ).otherwise(offset)
    return documents.join(F.broadcast(saved(deferred)), "source_index", "left").select(
        *("key", "size", "source_index", "epochs", "rest", "block", "turn"),
        *named(
            {
                "number": F.col("stored_at"),
                "offset": new_offset,
                "fits": new_offset + size <= budget,
            }
        ),
    )


def _with_quotas(sources: DataFrame, block_docs: DataFrame) -> DataFrame:
    """Add each source's ``quota``: one draw per block per full epoch, plus the draws needed to fill ``rest``."""
    last_positions = (
        block_docs.filter("fits")
        .groupBy("source_index")
        .agg(F.max("turn").alias("last_turn"))
    )
    extra_draws = F.when(
        F.col("rest") > 0, F.coalesce("last_turn", F.lit(0)) + 1
    ).otherwise(0)
    quota = F.col("epochs") * F.col("source_blocks") + extra_draws
    return saved(
        sources.join(last_positions.hint("merge"), "source_index", "left").withColumn(
            "quota", quota
        )
    )


def _build_block_draws(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per source and draw, with its ``shard``, ``epoch``, ``block`` and ``is_last`` flag."""
    (total_words,) = sources.agg(F.coalesce(F.sum(F.ceil("target")), F.lit(0))).first()
    num_shards = max(settings.min_shards, math.ceil(total_words / settings.shard_words))
    quotas = sources.select("source_index", "source_blocks", "quota")
    ranges = split_quotas(quotas, num_shards, settings.seed).join(
        F.broadcast(quotas), "source_index"
    )
    draws = ranges.withColumn(
        "draw", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    )
    draw = F.col("draw")
    num_blocks = F.col("source_blocks")
    epoch = integer_divide(draw, num_blocks)
    block = _permute_block_index(draw % num_blocks, epoch, settings)
    is_last = draw == F.col("quota") - 1
    return draws.select(
        "source_index",
        "shard",
        *named({"epoch": epoch, "block": block, "is_last": is_last}),
    )


def _select_gap_fillers(block_docs: DataFrame) -> DataFrame:
    """Select the document that best fills each source's remaining budget. It is assigned to the last draw."""
    overflow_docs = block_docs.filter(~F.col("fits"))
    filled_words = saved(
        overflow_docs.groupBy("source_index").agg(F.min("offset").alias("filled"))
    )
    size = F.col("size")
    gap = F.col("rest") - F.col("filled")
    return (
        overflow_docs.join(F.broadcast(filled_words), "source_index")
        .filter(size < 2 * gap)
        .groupBy("source_index")
        .agg(F.min(F.struct(F.abs(size - gap), "number", "size", "key")).alias("best"))
        .select("source_index", "best.*")
    )
