"""Document quality metrics, filtering, and removal of boilerplate lines repeated across a host's documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions.arrays import let
from demandprep.llm.tables import (
    KEY_TYPE,
    content_key,
    wrap_with_content_key,
    join_lookup_table,
    recounted,
    unwrap_rows,
    with_rows,
)
from demandprep.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    split_batches,
    encode_utf8,
)
from demandprep.operators.joins import salted_join
from demandprep.session import saved

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Every non-ASCII character counts as a letter.
NON_LETTER_START_BYTES = bytes(
    byte for byte in range(0xC0) if not bytes([byte]).isalpha()
)
DIGITS = b"0123456789"
DIGITS_TO_ZERO = bytes.maketrans(DIGITS, b"0" * len(DIGITS))
# Lines with at least this many letters per digit are treated as templated text rather than numeric data.
LETTERS_PER_DIGIT = 4


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality checks, boilerplate detection and the maximum share of removed words.

    A line is boilerplate if it appears in more than ``max_line_documents`` of its host's documents. Short
    phrases can recur by chance, so they use the higher limit ``max_phrase_documents``. A phrase has at most
    ``max_phrase_words`` words and at most ``max_phrase_bytes`` UTF-8 bytes after normalization. The byte cap
    is needed because a long URL, or a line in a script without spaces, counts as a single word. Neither
    document limit depends on the size of the host.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_phrase_documents: int = 15
    max_removed_share: float = 0.5
    host_column: str = "source"
    max_phrase_words: int = 2
    max_phrase_bytes: int = 20


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each document's quality metrics, find its boilerplate lines, and flag whether it is kept.

    Returns ``doc_id`` and
    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
      trigrams that occur more than once in the text);
    - ``base_failed`` (too short or too repetitive) and ``kept`` (not failed, and within ``max_removed_share``);
    - ``removed_lines`` (zero-based line numbers) and ``n_removed_words``.

    Line comparison ignores case and spacing, and also digit values if the line is mostly letters. Identical
    texts count as one document and have the same lines removed on all their hosts, so they remain exact
    duplicates for deduplication.

    Produces one row per input row, including duplicates and null ids. Null or empty texts have no words
    and fail, long texts are not truncated, null is treated as a separate host, and other columns are ignored.
    Empty input produces no rows.
    """
    return _apply_quality_rules(_compute_metrics(documents, rules), rules).drop("key")


def filter_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows kept by `evaluate_quality`, with all columns preserved and boilerplate lines removed.

    An ``n_chars`` column is recomputed if it has an integer type, and is otherwise unchanged.
    """
    metrics_df = _compute_metrics(documents, rules)
    passed_df = (
        _apply_quality_rules(metrics_df, rules)
        .filter("kept")
        .select("key", "removed_lines")
    )
    joined_df = with_rows(passed_df, documents, metrics_df)
    cleaned_df = joined_df.withColumn(
        "text", _remove_lines(F.col("row.text"), F.col("removed_lines"))
    )
    return recounted(unwrap_rows(cleaned_df, "text"))


def _compute_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute metrics in a single pass over the texts; the quality rules need only these hashes and counts."""
    texts_df = wrap_with_content_key(documents).select(
        "key",
        "row.doc_id",
        F.xxhash64(F.col("row")[rules.host_column]).alias("host"),
        content_key(F.col("row.text")).alias("text_key"),
        encode_utf8("row.text").alias("text"),
    )
    schema_fields = [
        f"key {KEY_TYPE}, doc_id long, host long, text_key {KEY_TYPE}",
        *(f"{name} long" for name in METRIC_COLUMNS),
        "lines array<struct<line: int, words: long, line_bytes: int, line_hash: long>>",
    ]
    return saved(
        map_batches(texts_df, _compute_batch_metrics, ", ".join(schema_fields))
    )


def _apply_quality_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    lines_df = metrics_df.select("host", "text_key", F.inline("lines"))
    removed_df = (
        join_lookup_table(
            lines_df,
            _find_boilerplate_lines(lines_df, rules),
            ["host", "line_hash"],
            "left_semi",
            "text_key",
        )
        .select("text_key", "line", "words")
        .distinct()
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list("line")).alias("lost_lines"),
            F.sum("words").alias("lost_words"),
        )
    )
    n_words = F.col("n_words")
    n_removed_words = F.coalesce("lost_words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return salted_join(
        metrics_df, saved(removed_df), ["text_key"], "left", spread_by="doc_id"
    ).select(
        "key",
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (n_removed_words <= rules.max_removed_share * n_words)).alias(
            "kept"
        ),
        F.coalesce("lost_lines", F.array()).alias("removed_lines"),
        n_removed_words.alias("n_removed_words"),
    )


def _find_boilerplate_lines(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines whose document frequency on a host exceeds their limit.

    The distinct count also shuffles by text key, which spreads hot lines across partitions.
    """
    is_phrase = (F.col("words") <= rules.max_phrase_words) & (
        F.col("line_bytes") <= rules.max_phrase_bytes
    )
    limit = (
        F.when(is_phrase, rules.max_phrase_documents)
        .otherwise(rules.max_line_documents)
        .alias("limit")
    )
    counts_df = lines_df.groupBy("host", "line_hash", limit).agg(
        F.count_distinct("text_key").alias("documents")
    )
    return saved(
        counts_df.filter(F.col("documents") > F.col("limit")).select(
            "host", "line_hash"
        )
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(
        F.size(removed_lines) > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _compute_batch_metrics(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        metrics = zip(
            *map(_compute_text_metrics, batch["text"].to_pylist()), strict=True
        )
        yield batch_to_columns(batch) | dict(
            zip((*METRIC_COLUMNS, "lines"), metrics, strict=True)
        )


def _compute_text_metrics(text: bytes) -> tuple:
    """Return the `METRIC_COLUMNS` values, plus the number, word count, size and hash of each non-blank line."""
    words, lines, distinct_lines = [], [], set()
    for line_number, line in enumerate(text.split(b"\n")):
        if line_words := line.split():
            words += line_words
            distinct_lines.add(line)
            lines.append((line_number, len(line_words), *_size_and_hash(line_words)))
    word_chars = len(text.translate(None, WHITESPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(distinct_lines),
        _count_repeated_words(words),
        lines,
    )


def _size_and_hash(words: list[bytes]) -> tuple[int, int]:
    line = b" ".join(words)
    n_digits = len(line) - len(line.translate(None, DIGITS))
    if (
        n_digits
        and len(line.translate(None, NON_LETTER_START_BYTES))
        >= LETTERS_PER_DIGIT * n_digits
    ):
        line = line.translate(DIGITS_TO_ZERO)
    normalized = line.decode(errors="replace").casefold().encode()
    return len(normalized), int.from_bytes(
        xxhash.xxh3_64_digest(normalized), signed=True
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = (start for start, trigram in enumerate(trigrams) if counts[trigram] > 1)
    return len({start + offset for start in starts for offset in range(3)})
