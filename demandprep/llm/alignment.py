"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Both tokenizations decode to the same bytes, so each defines a token-by-byte incidence matrix. The product
``A @ B.T`` gives the byte overlap of every token pair. A *group* ends at each token boundary common to both
tokenizers; multiplying the token-by-group matrices gives the pairs in the same group. Each task concatenates
many texts, which makes the matrices block-diagonal, so a single product aligns them all. Counting links by
token id pair then gives a mapping between the vocabularies, as needed for distillation and embedding transfer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.llm.incidence import IncidenceMatrix
from demandprep.llm.tables import join_lookup_table
from demandprep.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    to_binary_array,
    encode_utf8,
)
from demandprep.llm.tokenizer import CachedChunkMapper
from demandprep.llm.vocabulary import Vocabulary, read_vocabulary
from demandprep.operators.tables import named
from demandprep.session import saved

# Depending on the rule, two tokens are linked if they overlap, end at the same byte, or are in the same group.
OVERLAP, SAME_END, SAME_GROUP = LINK_RULES = ("overlap", "same_end", "same_group")
ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups string, "
    "a_places array<int>, b_places array<int>, id_pairs array<long>"
)
TRANSFER_SCHEMA = "doc_id long, b_ids array<int>, b_values array<double>"
ID_BITS = 32
# The arrays for a batch take about 60 times as much memory as its text.
TEXT_BYTES_PER_BATCH = 512 << 10
CACHE_BYTES = 32 << 20
# Spark reads stored rows in batches of thousands, so limit the number of links per row.
LINKS_PER_PIECE = 128
# Separator after an id in ``groups``: within a side, after the A side, after a group, and at the end of a text.
SEPARATORS = (",", "|", ";", "")


def align_documents(
    documents: DataFrame, a_path: str, b_path: str, rule: str = OVERLAP
) -> DataFrame:
    """Tokenize each space-prefixed text with both vocabularies and link the tokens using one of `LINK_RULES`.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, and
    - ``groups``: all token ids in order, formatted as ``a1,a2|b1;a3|b2,b3``;
    - ``a_places`` and ``b_places``: for each link, the zero-based positions of its two tokens in the text;
    - ``id_pairs``: for each link, both ids packed as ``a_id * 2 ** 32 + b_id``.

    Special-token strings are treated as plain text. A text has no tokens if it is null, is empty, or fails to
    round-trip through either tokenizer. Long texts are not truncated. Only `SAME_GROUP` can produce more links
    than tokens, since it links all pairs in each group. Each input row yields one output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
    No shuffle is required.
    """
    if rule not in LINK_RULES:
        raise ValueError(f"the rule must be one of {', '.join(LINK_RULES)}")
    vocab_contents = [
        read_vocabulary(documents.sparkSession, path) for path in (a_path, b_path)
    ]
    return map_batches(
        documents.select("doc_id", _space_prefixed_text()),
        partial(_align_batches, *vocab_contents, rule),
        ALIGNMENT_SCHEMA,
    )


def transfer_values(
    documents: DataFrame, a_path: str, b_path: str, column: str, additive: bool = True
) -> DataFrame:
    """Project the array ``column``, which has one value per A token of `align_documents`, onto the B tokens.

    ``additive`` values, such as log-probabilities, are distributed in proportion to byte overlap, preserving
    each group's sum. Otherwise, as for a loss mask, each B token gets the byte-weighted mean of the A values.

    Returns ``doc_id``, ``b_ids`` and ``b_values``, which is null unless the array length matches the number of
    A tokens. A null or NaN input makes every value it contributes to null. Edge cases are handled as in
    `align_documents`.
    """
    vocab_contents = [
        read_vocabulary(documents.sparkSession, path) for path in (a_path, b_path)
    ]
    input_df = documents.select(
        "doc_id",
        _space_prefixed_text(),
        F.col(column).cast("array<double>").alias("values"),
    )
    return map_batches(
        input_df, partial(_transfer_batches, *vocab_contents, additive), TRANSFER_SCHEMA
    )


@dataclass(frozen=True)
class LinkCounts:
    """Materialized alignments, split into pieces, and the link count for each token id pair."""

    pieces: DataFrame
    counts: DataFrame

    def lexicon(self) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``links`` and ``is_best``, which flags the most frequent pairs per B id."""
        pair = F.col("pair")
        id_cols = F.shiftright(pair, ID_BITS).alias("a_id"), (
            pair % (1 << ID_BITS)
        ).alias("b_id")
        return self.counts.select(*id_cols, "links", "is_best")

    def scores(self) -> DataFrame:
        """Return each alignment with ``id_pairs`` replaced by scores for how common its links are in the corpus.

        ``n_best`` is how many of its ``n_links`` have an ``is_best`` pair; ``count_sum`` sums their pair counts
        over all links.
        """
        links_df = self.pieces.select(
            "alignment_id", F.explode("id_pairs").alias("pair")
        )
        joined_df = join_lookup_table(
            links_df, self.counts, ["pair"], "inner", spread_by="alignment_id"
        )
        aggregations = {
            "n_links": F.count("*"),
            "n_best": F.count_if("is_best"),
            "count_sum": F.sum("links"),
        }
        totals_df = joined_df.groupBy("alignment_id").agg(*named(aggregations))
        alignments_df = self.pieces.dropna(subset="row").select("alignment_id", "row.*")
        scored_df = alignments_df.join(totals_df.hint("merge"), "alignment_id", "left")
        return scored_df.fillna(0, totals_df.columns).drop("alignment_id")


def count_links(alignments: DataFrame) -> LinkCounts:
    """Count ``id_pairs`` across all alignments. The input is materialized, so select only the columns needed.

    Partial aggregation within each task keeps frequent pairs from becoming hot keys.
    """
    first_link = F.col("first_link")
    row_struct = F.struct(*alignments.drop("id_pairs").columns)
    piece_starts = F.sequence(
        F.lit(1), F.greatest(F.size("id_pairs"), F.lit(1)), F.lit(LINKS_PER_PIECE)
    )
    piece_cols = {
        "row": F.when(first_link == 1, F.col("row")),
        "id_pairs": F.slice("id_pairs", first_link, LINKS_PER_PIECE),
    }
    pieces_df = saved(
        alignments.select(row_struct.alias("row"), "id_pairs")
        .withColumn("alignment_id", F.monotonically_increasing_id())
        .withColumn("first_link", F.explode_outer(piece_starts))
        .select("alignment_id", *named(piece_cols))
    )
    links_df = pieces_df.select(F.explode("id_pairs").alias("pair"))
    counts_df = saved(links_df.groupBy("pair").agg(F.count("*").alias("links")))
    # Each window partition holds the pairs of one B id, so its size is bounded by A's vocabulary size.
    max_links = F.expr(f"max(links) OVER (PARTITION BY pair % {1 << ID_BITS})")
    return LinkCounts(
        pieces_df, saved(counts_df.withColumn("is_best", F.col("links") == max_links))
    )


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated token ``ids``, their byte offsets (``bounds``) and each text's token offset (``firsts``)."""

    ids: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray


class Aligner:
    """Holds both tokenizers in task memory. A shared cache stores each chunk's A ids followed by its B ids."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self._b_shift = b_shift = len(a.spellings)
        self._spellings = [
            pa.array(vocab.spellings, pa.large_binary()) for vocab in (a, b)
        ]
        token_ids = range(max(len(a.spellings), len(b.spellings)))
        self._labels = pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in SEPARATORS],
            pa.large_binary(),
        )
        self._mapper = CachedChunkMapper(
            lambda chunk: [
                *a.encode(chunk),
                *(b_shift + token_id for token_id in b.encode(chunk)),
            ],
            pa.int32(),
            cut=a.by_chunks and b.by_chunks,
            cache_bytes=CACHE_BYTES,
        )

    def align(self, texts: pa.Array, rule: str) -> Columns:
        """Compute the `align_documents` columns for space-prefixed UTF-8 texts."""
        a, b = self._tokens(texts)
        a_idx, b_idx, _ = IncidenceMatrix.of_parts(a.bounds).times(
            IncidenceMatrix.of_elements(b.bounds)
        )
        is_same_end = a.bounds[1:].take(a_idx) == b.bounds[1:].take(b_idx)
        a_group_ends = a_idx[is_same_end]
        b_group_ends = b_idx[is_same_end]
        a_groups = np.append(0, a_group_ends + 1)
        b_groups = np.append(0, b_group_ends + 1)
        if rule == SAME_END:
            a_idx, b_idx = a_group_ends, b_group_ends
        elif rule == SAME_GROUP:
            a_idx, b_idx, _ = IncidenceMatrix.of_elements(a_groups).times(
                IncidenceMatrix.of_parts(b_groups)
            )

        link_offsets = np.searchsorted(a_idx, a.firsts)
        split_by_text = partial(pa.ListArray.from_arrays, link_offsets)
        return {
            "n_a": np.diff(a.firsts),
            "n_b": np.diff(b.firsts),
            "n_groups": np.diff(np.searchsorted(a_groups, a.firsts)),
            "groups": self._listed(a, b, a_groups, b_groups),
            "a_places": split_by_text(
                a_idx - np.repeat(a.firsts[:-1], np.diff(link_offsets))
            ),
            "b_places": split_by_text(
                b_idx - np.repeat(b.firsts[:-1], np.diff(link_offsets))
            ),
            "id_pairs": split_by_text(
                a.ids.take(a_idx).astype(np.int64) << ID_BITS | b.ids.take(b_idx)
            ),
        }

    def transfer(self, texts: pa.Array, values: pa.Array, additive: bool) -> Columns:
        """Compute the `transfer_values` columns, weighting values by overlap relative to A or B token length."""
        a, b = self._tokens(texts)
        length_matches = pc.list_value_length(values).fill_null(
            -1
        ).to_numpy() == np.diff(a.firsts)
        a_values = np.zeros(len(a.ids))
        a_values[np.repeat(length_matches, np.diff(a.firsts))] = np.asarray(
            pc.list_flatten(values.filter(length_matches))
        )

        a_idx, b_idx, overlap_bytes = IncidenceMatrix.of_parts(a.bounds).times(
            IncidenceMatrix.of_elements(b.bounds)
        )
        weights = overlap_bytes / (
            np.diff(a.bounds)[a_idx] if additive else np.diff(b.bounds)[b_idx]
        )
        projected = np.bincount(b_idx, a_values[a_idx] * weights, len(b.ids)).astype(
            float
        )
        split_by_text = partial(pa.ListArray.from_arrays, b.firsts)
        b_values = split_by_text(
            pa.array(projected, mask=np.isnan(projected)),
            mask=pa.array(~length_matches),
        )
        return {"b_ids": split_by_text(b.ids), "b_values": b_values}

    def _tokens(self, texts: pa.Array) -> list[TokenBatch]:
        combined_ids, offsets = self._mapper(texts)
        is_b = combined_ids >= self._b_shift
        token_batches = []
        round_trips = np.ones(len(texts), bool)
        for token_bytes, mask, shift in zip(
            self._spellings, (~is_b, is_b), (0, self._b_shift), strict=True
        ):
            positions = np.flatnonzero(mask)
            ids = combined_ids.take(positions) - shift
            text_offsets = np.searchsorted(positions, offsets).astype(np.int32)
            decoded, byte_offsets = _concat_entries(token_bytes, ids)
            round_trips &= pc.equal(
                to_binary_array(decoded, byte_offsets[text_offsets]), texts
            ).to_numpy(zero_copy_only=False)
            token_batches.append(TokenBatch(ids, byte_offsets, text_offsets))
        return (
            token_batches
            if round_trips.all()
            else self._tokens(pc.if_else(round_trips, texts, b""))
        )

    def _listed(
        self, a: TokenBatch, b: TokenBatch, a_groups: np.ndarray, b_groups: np.ndarray
    ) -> pa.Array:
        """Format each text's ``groups`` string. Each group lists its A ids followed by its B ids."""
        side_sizes = np.column_stack([np.diff(a_groups), np.diff(b_groups)]).ravel()
        is_b = np.repeat(np.tile([False, True], len(a_groups) - 1), side_sizes)
        label_idx = np.empty(len(is_b), np.int32)
        label_idx[~is_b], label_idx[is_b] = a.ids, b.ids
        label_idx *= len(SEPARATORS)
        text_offsets = a.firsts + b.firsts
        label_idx[a_groups[1:] + b_groups[:-1] - 1] += SEPARATORS.index("|")
        label_idx[a_groups[1:] + b_groups[1:] - 1] += SEPARATORS.index(";")
        label_idx[np.unique(text_offsets)[1:] - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        label_bytes, byte_offsets = _concat_entries(self._labels, label_idx)
        return to_binary_array(label_bytes, byte_offsets[text_offsets]).view(
            pa.large_string()
        )


def _space_prefixed_text() -> Column:
    return encode_utf8(F.concat(F.lit(" "), F.nullif("text", F.lit("")))).alias("text")


def _concat_entries(
    entries: pa.Array, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the entries at ``indices``, and their byte offsets."""
    _, offsets, data = entries.take(indices).buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(
        offsets, np.int64, len(indices) + 1
    )


@lru_cache(maxsize=1)
def _get_aligner(a_content: bytes, b_content: bytes) -> Aligner:
    return Aligner(Vocabulary.of(a_content), Vocabulary.of(b_content))


def _align_batches(
    a_content: bytes, b_content: bytes, rule: str, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        yield {"doc_id": batch["doc_id"]} | _get_aligner(a_content, b_content).align(
            batch["text"], rule
        )


def _transfer_batches(
    a_content: bytes, b_content: bytes, additive: bool, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        transferred = _get_aligner(a_content, b_content).transfer(
            batch["text"], batch["values"], additive
        )
        yield {"doc_id": batch["doc_id"]} | transferred
