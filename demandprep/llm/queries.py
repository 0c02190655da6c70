"""Predefined jobs, each applying one operator with its production settings to a full table in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandprep.functions.arrays import array_literal
from demandprep.llm import (
    alignment,
    decontamination,
    mixing,
    packing,
    pii,
    quality,
    search,
    sharding,
    simhash,
    token_counts,
    token_files,
    vectors,
    warc,
    whitening,
)
from demandprep.llm.tasks import encode_utf8
from demandprep.llm.tokenizer import tokenizer_path
from demandprep.session import saved, scale_shuffle_partitions, resolve_work_dir
from demandprep.sources.storage import Location

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
BASE_PII_KINDS = ("email", "ip", "card", "phone")
NUM_SHARDS = 8
QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10
NUM_COMPONENTS = 16
LEVELS_PER_UNIT, ZERO_LEVEL = 64, 1_000_000
MIX_SETTINGS = mixing.MixSettings(weights=(5, 2, 1), share=1.0, max_epochs=3)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and scale the session's shuffle partitions to its size."""
    location = Location(spark, sf_dir) / f"{name}.parquet"
    scale_shuffle_partitions(spark, location.size())
    return spark.read.parquet(location.path)


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the token limit, and how much fits."""
    documents = read_table(spark, sf_dir, "documents")
    counts_df = token_counts.count_tokens(
        documents, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), TOKEN_LIMIT
    )
    return counts_df.drop("prefix_table")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and its boilerplate line and word counts."""
    quality_df = quality.evaluate_quality(read_table(spark, sf_dir, "documents"))
    return quality_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return every record after validation."""
    work_dir = resolve_work_dir(spark, output_dir)
    warc.write_archives(read_table(spark, sf_dir, "pages"), work_dir)
    records_df = warc.read_archives(spark, work_dir, strict=True)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for `BASE_PII_KINDS`."""
    spans = F.col("spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        labels = F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    return pii.find_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    Shards are balanced by row count, so assignments are not stable when a shard is added and ``grown_shard``
    is always null.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return pack(read_table(spark, sf_dir, "documents"), tokenizer_dir).pieces()


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> packing.PackingPlan:
    """Pack the given documents with the production tokenizer and sequence length."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(
        documents, tokenizer_file, WORD_END_ID, SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top-k neighbours among all embeddings for those whose id is a multiple of `QUERY_STRIDE`."""
    index = search.PivotIndex.build(
        search.quantize_embeddings(read_table(spark, sf_dir, "embeddings"))
    )
    return index.top_k(
        index.table.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, ``shard:slot`` positions and source target in the data mix."""
    usage_df = mixing.mix_sources(
        read_table(spark, sf_dir, "documents"), MIX_SETTINGS
    ).usage()
    labels = F.transform(
        "places", lambda position: F.concat_ws(":", position["shard"], position["slot"])
    )
    return usage_df.withColumn("places", F.array_join(labels, ","))


def stored_token_ids(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read them back and return each document's offset and checksum."""
    work_dir = resolve_work_dir(spark, output_dir)
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), work_dir, tokenizer_file, BYTE_END_ID
    )
    tokens_df = token_files.read_token_files(spark, work_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit whitening on the distinct quantized embeddings and return one row per embedding and leading component.

    Each row also has the distinct vector count ``n``, the vector's exact squared distance from their mean
    times n ** 2 (null on 64-bit overflow), the component's explained variance ratio, and the deviation of
    the whitened covariance from the identity matrix.
    """
    valid_df = whitening.prepare_vectors(read_table(spark, sf_dir, "embeddings"))
    quantized_df = vectors.quantize_vectors(valid_df, LEVELS_PER_UNIT, ZERO_LEVEL)
    distinct_df = saved(quantized_df.select("vector").distinct())
    model = whitening.WhiteningModel.fit(distinct_df, NUM_COMPONENTS)
    whitened_df = vectors.ExactMean.of(distinct_df).with_deviation(
        model.apply(quantized_df)
    )
    # posexplode_outer stops the optimizer from inferring a non-empty filter that would whiten every vector again.
    exploded_df = whitened_df.select(
        "*", F.posexplode_outer("whitened").alias("place", "value")
    )
    return exploded_df.dropna(subset="place").select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(array_literal(model.explained.tolist(), "double"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error(distinct_df)).alias("identity_error"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, with a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_leakage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each benchmark item's overlap with the corpus, matching document count and best-matching document."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaked_items(documents, benchmark)


def aligned_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment against corpus-wide counts."""
    paths = (
        tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    aligned_df = alignment.align_documents(
        read_table(spark, sf_dir, "documents"), *paths, alignment.SAME_END
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    base_columns = ("doc_id", "n_a", "n_b", "n_groups")
    scores_df = alignment.count_links(
        aligned_df.select(*base_columns, digest, "id_pairs")
    ).scores()
    return scores_df.select(
        *base_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )
