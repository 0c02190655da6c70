"""Benchmark decontamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document span of
the same length *contains* the window if enough of those shingles match at the same offsets. A span allowed m
mismatches must match one of any m + 1 shingles, and two of any m + 2 (Chaudhuri et al., 2006; Wang et al., "Can
we beat the prefix filtering?", 2012). Only that prefix of each window, its rarest shingles in the corpus, is
therefore joined with the documents. Candidates are pruned by length and match count, then verified word by word.

Texts are scanned once for shingles. Only texts with candidates are tokenized again or shuffled.
"""

from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions.arrays import count_where, let
from demandprep.llm.tables import content_key, join_lookup_table, recounted, unwrap_rows
from demandprep.operators.joins import BloomFilter
from demandprep.operators.tables import record
from demandprep.session import saved

# Runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Word separators for text that has not been lowercased.
SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
MASK = "[BENCHMARK]"
PREFIX_MATCHES = 2
SPAN_KEY_COLUMNS = ["text_key", "start", "length"]


@dataclass(frozen=True)
class OverlapRules:
    """Criteria for matching a benchmark item in a document.

    Items are split into sliding windows of ``window_words`` words. An item forms a single window if it is
    shorter than that, or if ``window_words`` is None. A ``min_containment`` of 1 requires an exact match. A lower
    value requires that fraction of the window's shingles to match, which detects passages with substituted words.
    """

    window_words: int | None = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("windows and shingles need a word")
        if not 0 < self.min_containment <= 1:
            raise ValueError("the containment must be above 0, and 1 at most")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Find the passages in each document that overlap with benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``passages`` (zero-based word offsets ``start`` and exclusive ``end``, with
    overlapping or adjacent windows merged), ``n_hit`` (the number of words in those passages), and the sorted,
    distinct ``item_ids`` of the matched windows. Matching ignores ASCII punctuation and case.

    There is one output row per input row, including duplicates and rows with null ids. In both inputs, null and
    empty texts have no words, and long texts are not truncated. Duplicate items count once. An item with a null
    id produces matches but is omitted from ``item_ids``. Other columns are ignored. An empty corpus produces no
    rows, and an empty benchmark produces no matches.
    """
    scanned, contamination = _summarize_contamination(documents, benchmark, rules)
    rows = scanned.filter("is_first").select("doc_id", "text_key", "n_words")
    return join_lookup_table(
        rows, contamination, ["text_key"], "left", spread_by="doc_id"
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("passages", F.array()).alias("passages"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    _, contamination = _summarize_contamination(documents, benchmark, rules)
    rows = documents.select(_text_key(), F.struct("*").alias("row"))
    return join_lookup_table(
        rows, contamination.select("text_key"), ["text_key"], "left_anti", "text_key"
    ).select("row.*")


def mask_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: OverlapRules = OverlapRules(),
    mask: str = MASK,
) -> DataFrame:
    """Replace each passage found by `find_contamination` with ``mask``, preserving all rows and columns.

    This avoids dropping a long document that quotes a single item. Everything else is unchanged, including
    surrounding punctuation and null texts. The mask should contain a word; otherwise the words on either side
    could form a new match. An integer ``n_chars`` column, if present, is recomputed.
    """
    _, contamination = _summarize_contamination(documents, benchmark, rules)
    rows = documents.select(_text_key(), F.struct("*").alias("row"))
    text = F.col("row.text")
    joined = join_lookup_table(
        rows,
        contamination.select("text_key", "passages"),
        ["text_key"],
        "left",
        "text_key",
    )
    masked = F.when(F.isnull("passages"), text).otherwise(
        _mask_passages(text, F.col("passages"), mask)
    )
    return recounted(unwrap_rows(joined.withColumn("text", masked), "text"))


def find_leaked_items(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Aggregate `find_contamination` matches by ``item_id``, so leaked items can be excluded from evaluation.

    ``n_found`` of an item's ``n_windows`` distinct windows occur in the corpus, across ``n_documents`` rows.
    ``most_in_one`` is the maximum number matched by a single row, and ``doc_id`` is the smallest id among the
    rows with that maximum, or null. This distinguishes copied items from those that only use common phrases.

    Rows with the same item id, including null, form one item. An item without words has no windows. Duplicate
    documents are counted separately and other columns are ignored. The result is empty only if the benchmark is.
    """
    scanned, item_windows, matches = _find_matches(documents, benchmark, rules)
    window_items = saved(item_windows.select("window", "item_id").distinct())
    matched_windows = saved(matches.select("text_key", "window").distinct())
    matched_windows = saved(
        join_lookup_table(
            matched_windows, window_items, ["window"], "inner", spread_by="text_key"
        )
    )

    text_stats = scanned.filter("is_first").groupBy("text_key")
    text_stats = text_stats.agg(
        F.count("*").alias("n_documents"), F.min("doc_id").alias("doc_id")
    )
    overlap_counts = matched_windows.groupBy("item_id", "text_key").agg(
        F.count("*").alias("shared")
    )
    metric_dfs = [
        benchmark.select("item_id"),
        window_items.groupBy("item_id").agg(F.count("*").alias("n_windows")),
        matched_windows.groupBy("item_id").agg(
            F.count_distinct("window").alias("n_found")
        ),
        overlap_counts.join(text_stats.hint("merge"), "text_key").drop("text_key"),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    best_match = F.min(
        F.when(
            F.col("shared") > 0,
            F.struct(-F.col("shared"), F.isnull("doc_id"), "doc_id"),
        )
    )
    return metrics.groupBy("item_id").agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_windows", "n_found", "n_documents")
        ),
        F.zeroifnull(F.max("shared")).alias("most_in_one"),
        best_match["doc_id"].alias("doc_id"),
    )


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters. Null text gives an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> tuple[DataFrame, DataFrame]:
    """Return the `_scan_documents` output and a materialized summary with one row per distinct matching text."""
    scanned, item_windows, matches = _find_matches(documents, benchmark, rules)
    item_matches = join_lookup_table(
        matches,
        item_windows.select("window", "item_id"),
        ["window"],
        "inner",
        spread_by="text_key",
    )
    items_by_text = item_matches.groupBy("text_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return scanned, saved(
        _merge_passages(matches).join(items_by_text.hint("merge"), "text_key")
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> tuple[DataFrame, ...]:
    """Return the materialized outputs of `_scan_documents`, `_build_item_windows` and `_verify_candidates`."""
    item_windows = saved(_build_item_windows(benchmark, rules))
    windows = saved(_deduplicate_windows(item_windows, rules))
    window_shingles = saved(_explode_window_shingles(windows, rules))
    scanned = saved(_scan_documents(documents, window_shingles))

    # Deduplicate identical texts before any join.
    text_shingles = saved(
        scanned.dropna(subset="shingle").drop("doc_id", "is_first").distinct()
    )
    candidates = saved(
        _generate_candidates(
            text_shingles, _select_prefix_shingles(window_shingles, text_shingles)
        )
    )
    return (
        scanned,
        item_windows,
        saved(_verify_candidates(candidates, windows, documents)),
    )


def _build_item_windows(benchmark: DataFrame, rules: OverlapRules) -> DataFrame:
    word_count = F.size("words")
    length = F.least(word_count, F.lit(rules.window_words))
    starts = F.explode(
        F.when(word_count > 0, F.sequence(F.lit(1), word_count - length + 1))
    )
    return (
        benchmark.select("item_id", split_words(F.col("text")).alias("words"))
        .withColumn("start", starts)
        .select("item_id", F.slice("words", "start", length).alias("words"))
        .withColumn("window", content_key(F.array_join("words", " ")))
    )


def _deduplicate_windows(item_windows: DataFrame, rules: OverlapRules) -> DataFrame:
    """Return distinct windows with their ``length``, shingle ``width`` and ``slack`` (allowed mismatches)."""
    length = F.size("words")
    width = F.least(length, F.lit(rules.shingle_words))
    shingle_count = length - width + 1
    min_matches = F.ceil(
        shingle_count * F.lit(rules.min_containment).cast("decimal(16, 15)")
    )
    size_columns = {
        "length": length,
        "width": width,
        "shingles": shingle_count,
        "slack": shingle_count - min_matches,
    }
    return item_windows.select("window", "words").distinct().withColumns(size_columns)


def _explode_window_shingles(windows: DataFrame, rules: OverlapRules) -> DataFrame:
    exploded = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1))
    )
    widths = range(1, rules.shingle_words + 1)
    shingle = F.coalesce(
        *(
            F.when(F.col("width") == width, _hash_shingle("offset", width))
            for width in widths
        )
    )
    return exploded.withColumn("shingle", shingle).drop("words")


def _scan_documents(documents: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return each document ``position`` whose ``shingle`` passes the benchmark's Bloom filter.

    The first position of each document is always kept. Items shorter than the configured shingle width use
    narrower shingles, so each position is hashed once per width in use.
    """
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    ) or [1]
    tokenized = documents.select(
        "doc_id", _text_key(), split_words(F.col("text")).alias("words")
    )
    positions = F.explode_outer(
        F.sequence(F.lit(0), F.greatest(F.size("words") - widths[0], F.lit(0)))
    )
    exploded = tokenized.withColumn("position", positions)
    hashes = F.array(*(_hash_shingle("position", width) for width in widths))
    shingles = exploded.select(
        "*", F.posexplode_outer(hashes).alias("choice", "shingle")
    )
    is_first = (F.col("position") == 0) & (F.col("choice") == 0)
    return (
        BloomFilter.of(window_shingles, F.col("shingle"))
        .flagged(shingles, F.col("shingle"), "is_member")
        .filter(is_first | F.col("is_member"))
        .select(
            "doc_id",
            "text_key",
            F.size("words").alias("n_words"),
            is_first.alias("is_first"),
            "position",
            F.when(F.col("is_member"), F.col("shingle")).alias("shingle"),
        )
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, text_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles, up to its ``slack`` plus `PREFIX_MATCHES`."""
    frequencies = saved(
        text_shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    )
    with_frequencies = join_lookup_table(
        window_shingles, frequencies, ["shingle"], "left", spread_by="window"
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("uses"), "offset")
    )
    ranked = with_frequencies.withColumn("rank", rank).filter(
        F.col("rank") <= F.col("slack") + PREFIX_MATCHES
    )
    return saved(ranked.dropna(subset="uses").drop("uses", "width", "rank"))


def _generate_candidates(text_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the spans that could contain a window, filtered by length and number of prefix matches.

    A shingle's position and offset determine the start of the span. Every unmatched prefix shingle is a
    mismatch, so a span can reach the threshold only if their count is within the slack.
    """
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    prefix_size = F.least("shingles", F.col("slack") + PREFIX_MATCHES)
    return (
        join_lookup_table(
            text_shingles, prefixes, ["shingle"], "inner", spread_by="text_key"
        )
        .filter(in_bounds)
        .withColumns({"start": start, "needed": prefix_size - F.col("slack")})
        .groupBy(*SPAN_KEY_COLUMNS, "window", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(*SPAN_KEY_COLUMNS, "window")
    )


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, documents: DataFrame
) -> DataFrame:
    """Keep the candidates that match enough shingles, comparing words to rule out hash collisions."""
    span_set = F.collect_set(F.struct("start", "length")).alias("stretches")
    spans_by_text = saved(candidates.groupBy("text_key").agg(span_set))
    key_hash = F.col("text_key.low")
    texts = BloomFilter.of(spans_by_text, key_hash).passing(
        documents.select(_text_key(), "text"), key_hash
    )
    span_words = (
        texts.dropDuplicates(["text_key"])
        .join(spans_by_text.hint("merge"), "text_key")
        .withColumn("words", split_words(F.col("text")))
        .select("text_key", "words", F.inline_outer("stretches"))
        .select(
            *SPAN_KEY_COLUMNS,
            F.slice("words", F.col("start") + 1, "length").alias("quoted"),
        )
    )
    candidate_words = saved(candidates.join(span_words.hint("merge"), SPAN_KEY_COLUMNS))

    def is_mismatch(offset: Column) -> Column:
        return F.slice("quoted", offset, "width") != F.slice("words", offset, "width")

    mismatch_count = count_where(F.sequence(F.lit(1), "shingles"), is_mismatch)
    joined = join_lookup_table(
        candidate_words,
        windows.drop("length"),
        ["window"],
        "inner",
        spread_by="text_key",
    )
    return joined.filter(mismatch_count <= F.col("slack")).select(
        *SPAN_KEY_COLUMNS, "window"
    )


def _merge_passages(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into passages. Each window partition holds only one text's spans."""
    window_spec = Window.partitionBy("text_key").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    is_new_passage = F.col("start") > F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    passage = F.col("passage")
    return (
        matches.select(*SPAN_KEY_COLUMNS)
        .distinct()
        .withColumn("opens", is_new_passage)
        .withColumn("number", F.count_if("opens").over(window_spec))
        .groupBy("text_key", "number")
        .agg(record(start=F.min("start"), end=F.max(end)).alias("passage"))
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list(passage)).alias("passages"),
            F.sum(passage["end"] - passage["start"]).alias("n_hit"),
        )
    )


def _mask_passages(text: Column, passages: Column, mask: str) -> Column:
    """Replace each passage in the text with ``mask``.

    Prepending a space makes the tokens alternate between separators and words, so word i is token 2 * i + 1.
    """

    def join_with_mask(tokens: Column) -> Column:
        starts = F.array_prepend(F.transform(passages["end"], lambda end: 2 * end), 0)
        ends = F.array_append(
            F.transform(passages["start"], lambda start: 2 * start + 1), F.size(tokens)
        )
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(
                F.slice(tokens, start + 1, end - start), ""
            ),
        )
        return F.substr(F.array_join(segments, mask), F.lit(2))

    token_pattern = F.lit(f"[{SEPARATOR_CHARS}]+|[^{SEPARATOR_CHARS}]+")
    return let(
        F.regexp_extract_all(F.concat(F.lit(" "), text), token_pattern, 0),
        join_with_mask,
    )


def _text_key() -> Column:
    return content_key(F.col("text")).alias("text_key")


def _hash_shingle(position_col: str, width: int) -> Column:
    return F.xxhash64(
        F.lit(width), *(F.get("words", F.col(position_col) + i) for i in range(width))
    )
