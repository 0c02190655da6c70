"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.llm.components import connected_components
from demandprep.llm.pigeonhole import BITS, find_near_duplicate_links
from demandprep.llm.tables import (
    KEY_TYPE,
    wrap_with_content_key,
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

SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity settings. ``partitions`` and ``tile_rows`` only affect cost; see `find_near_duplicate_links`."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    partitions: int | None = None
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS:
            raise ValueError(
                f"a shingle needs a word, and the distance must be from 0 to {BITS - 1} bits"
            )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is labelled
    with its smallest id. Fingerprints are deduplicated first, so a huge group of copies costs no more than a pair.

    There is one output row per input row, including duplicates. Null and empty texts have fingerprint 0, which
    is linked like any other, and long texts are not truncated. Rows with a null id are included, but
    ``component_id`` is null only if all ids in the component are. Other columns are ignored, and empty input
    gives empty output.
    """
    fingerprinted = _compute_fingerprints(documents, settings)
    agg_exprs = F.min("doc_id").alias("id"), F.count("*").alias("rows")
    members = saved(
        _with_component_roots(
            fingerprinted.groupBy("fingerprint").agg(*agg_exprs), settings
        )
    )
    groups = members.groupBy("root").agg(
        F.min("id").alias("smallest"), F.sum("rows").alias("size")
    )
    duplicates = salted_join(
        members,
        groups.filter(F.col("size") > 1),
        ["root"],
        "inner",
        spread_by="fingerprint",
    )
    return salted_join(
        fingerprinted, duplicates, ["fingerprint"], "left", spread_by="doc_id"
    ).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each component, with all its columns.

    Ties on the id are broken by a content hash.
    """
    fingerprinted = _compute_fingerprints(documents, settings)
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    members = _with_component_roots(
        fingerprinted.groupBy("fingerprint").agg(first_row.alias("first")), settings
    )
    representatives = members.groupBy("root").agg(F.min("first")["key"].alias("key"))
    return unwrap_rows(
        with_rows(representatives.select("key"), documents, fingerprinted)
    )


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Only ASCII letters are
    lowercased, repeated shingles count each time, and a text with too few words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    votes = np.zeros(BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), ">u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _compute_fingerprints(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    texts = wrap_with_content_key(documents).select(
        "key", "row.doc_id", encode_utf8("row.text").alias("text")
    )
    schema = f"key {KEY_TYPE}, doc_id long, fingerprint long"
    return saved(map_batches(texts, partial(_fingerprint_texts, settings), schema))


def _fingerprint_texts(
    settings: SimHashSettings, batches: Batches
) -> Iterator[Columns]:
    fingerprint_fn = partial(
        fingerprint, shingle_words=settings.shingle_words, seed=settings.seed
    )
    for batch in split_batches(batches, "text"):
        yield batch_to_columns(batch) | {
            "fingerprint": list(map(fingerprint_fn, batch["text"].to_pylist()))
        }


def _with_component_roots(
    distinct_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each component, to a table with one row per fingerprint."""
    distinct_df = saved(distinct_df)
    fingerprints = distinct_df.select("fingerprint")
    links = find_near_duplicate_links(
        fingerprints, settings.max_distance, settings.partitions, settings.tile_rows
    )
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = distinct_df.join(roots.hint("merge"), "fingerprint", "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))
