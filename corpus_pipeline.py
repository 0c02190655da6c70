"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the output of the previous stage, and the directory of the input tables.
Its result is written to shared storage and read back, so losing an executor never recomputes an earlier stage.
All stages except the last preserve their input columns, whatever their names. In every stage, empty input
gives empty output, long texts are not truncated, null text is treated as empty, and a null id or source is
treated as a regular value.
"""

from pyspark.sql import DataFrame, SparkSession

from demandprep.llm import mixing, packing, pii, quality, queries, simhash
from demandprep.session import saved, resolve_work_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, and drop texts that are empty, short, repetitive or mostly boilerplate.

    Duplicate rows and identical texts are either all kept or all dropped.
    """
    return quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of duplicate rows and identical or near-identical texts."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=3)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped, and texts without PII are unchanged."""
    return pii.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document appears once per draw, with its original id.

    Rows are returned in shuffled shard order. Texts without words are never sampled, and each duplicate
    row is eligible for sampling.
    """
    return mixing.mix_sources(docs, queries.MIX_SETTINGS).in_order()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences and return one row per document piece."""
    return queries.pack(docs).pieces()


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(STAGES, spark, sf_dir)


def training_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sequences planned by `run`, with their ids, to shuffled shards and read back the pieces."""
    shard_dir = resolve_work_dir(spark, output_dir)
    queries.pack(_run_stages(STAGES[:-1], spark, sf_dir)).write_shards(
        shard_dir, queries.NUM_SHARDS
    )
    return packing.read_stored_pieces(spark, shard_dir)


def _run_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
