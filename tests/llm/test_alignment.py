"""Tests for token alignment, checked against tokenizer output and a brute-force comparison of byte spans."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandprep.errors import InputError
from demandprep.llm import alignment, queries, tables
from demandprep.llm.alignment import LINK_RULES, OVERLAP, SAME_END, SAME_GROUP, Aligner
from demandprep.llm.incidence import IncidenceMatrix
from demandprep.llm.tokenizer import tokenizer_path
from demandprep.llm.vocabulary import Vocabulary
from tests.llm.support import count_rows, edge_case_texts
from tests.support import make_df


@pytest.fixture(scope="module")
def paths():
    return [
        tokenizer_path(name)
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    ]


@pytest.fixture(scope="module")
def aligner(paths):
    return Aligner(*(Vocabulary.of(Path(path).read_bytes()) for path in paths))


@pytest.fixture(scope="module")
def tokens_of(paths):
    """Return a function that encodes a text with both tokenizers as (token ID, start byte, end byte) tuples."""
    a_tokenizer = Tokenizer.from_file(paths[0])
    b_tokenizer = SentencePieceProcessor(model_file=paths[1])
    a_tokenizer.encode_special_tokens = True

    def decode_piece(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def with_byte_spans(token_ids, tokens):
        spans = pairwise(accumulate(map(len, tokens), initial=0))
        return [
            (token_id, *span) for token_id, span in zip(token_ids, spans, strict=True)
        ]

    def tokenize(text):
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return [], []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        return with_byte_spans(encoded.ids, encoded.tokens), with_byte_spans(
            b_ids, map(decode_piece, b_ids)
        )

    return tokenize


def format_aligned_groups(a, b):
    boundaries = {end for *_, end in a} & {end for *_, end in b}

    def format_groups(tokens):
        return "".join(
            f"{token_id}{' ' if end in boundaries else ','}"
            for token_id, _, end in tokens
        ).split()

    return ";".join(map("|".join, zip(format_groups(a), format_groups(b), strict=True)))


def compute_expected_links(a, b, rule):
    boundaries = {end for *_, end in a} & {end for *_, end in b}
    is_linked = {
        OVERLAP: lambda x, y: max(x[1], y[1]) < min(x[2], y[2]),
        SAME_END: lambda x, y: x[2] == y[2],
        SAME_GROUP: lambda x, y: all(
            (x[1] < boundary) == (y[1] < boundary) for boundary in boundaries
        ),
    }[rule]
    return [
        (i, j, x[0] * 2**32 + y[0])
        for i, x in enumerate(a)
        for j, y in enumerate(b)
        if is_linked(x, y)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts, max_size=5), st.sampled_from(LINK_RULES))
@example(
    ["", "a▁b", "<s> <unk> <0x41> <|endoftext|>", "\0", "▁", "x" * 70, "a     b  "],
    SAME_GROUP,
)
def test_alignment_matches_brute_force_reference(aligner, tokens_of, texts, rule):
    prefixed_texts = pa.array(
        [f" {text}".encode() if text else b"" for text in texts], pa.binary()
    )
    for text, row in zip(
        texts, pa.table(aligner.align(prefixed_texts, rule)).to_pylist(), strict=True
    ):
        a, b = tokens_of(text)
        assert (row["n_a"], row["n_b"], row["groups"]) == (
            len(a),
            len(b),
            format_aligned_groups(a, b),
        )
        assert row["n_groups"] == row["groups"].count("|")
        links = zip(row["a_places"], row["b_places"], row["id_pairs"], strict=True)
        assert list(links) == compute_expected_links(a, b, rule)


@pytest.mark.parametrize("broadcast_bytes", [tables.MAX_BROADCAST_BYTES, -1])
def test_links_are_counted_corpus_wide(
    spark, corpus, corpus_dir, tokens_of, monkeypatch, broadcast_bytes
):
    def find_same_end_links(a, b):
        b_id_by_end = {end: token_id for token_id, _, end in b}
        return [
            (token_id, b_id_by_end[end]) for token_id, _, end in a if end in b_id_by_end
        ]

    tokenized = [(row["doc_id"], *tokens_of(row["text"])) for row in corpus]
    counts = Counter(
        link for _, a, b in tokenized for link in find_same_end_links(a, b)
    )
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_expected_row(doc_id, a, b):
        links = find_same_end_links(a, b)
        num_best = sum(counts[link] == max_counts[link[1]] for link in links)
        total = sum(map(counts.get, links))
        digest = (
            hashlib.sha256(format_aligned_groups(a, b).encode()).hexdigest()
            if a
            else ""
        )
        return doc_id, len(a), len(b), len(links), len(links), num_best, total, digest

    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert count_rows(queries.aligned_tokens(spark, corpus_dir)) == Counter(
        build_expected_row(*row) for row in tokenized
    )


def test_lexicon_flags_most_frequent_links_including_ties(spark, paths, tokens_of):
    texts = make_df(
        spark,
        "doc_id long, text string",
        list(enumerate(["10", "20", "20", "30", "30"])),
    )
    lexicon = alignment.count_links(
        alignment.align_documents(texts, *paths, SAME_END)
    ).lexicon()
    last_ids = ((a[-1][0], b[-1][0]) for a, b in map(tokens_of, ["10", "20", "30"]))
    (ten, zero), (twenty, _), (thirty, _) = last_ids
    assert set(count_rows(lexicon)) == {
        (ten, zero, 1, False),
        (twenty, zero, 2, True),
        (thirty, zero, 2, True),
    }


def test_empty_corpus_returns_no_alignments(spark, empty_dir):
    assert queries.aligned_tokens(spark, empty_dir).collect() == []


def test_rejects_tokenizer_with_word_boundary_markers():
    with pytest.raises(InputError, match="spell out bytes"):
        Vocabulary.of(Path(tokenizer_path(queries.WORD_TOKENIZER)).read_bytes())


def test_unchunked_tokenization_produces_same_alignment(
    aligner, paths, corpus, monkeypatch
):
    monkeypatch.setattr("demandprep.llm.vocabulary._spans_chunks", lambda _: True)
    a_vocab, b_vocab = (Vocabulary.of(Path(path).read_bytes()) for path in paths)
    texts = pa.array([f" {row['text']}".encode() for row in corpus if row["text"]])
    assert not b_vocab.by_chunks
    assert pa.table(Aligner(a_vocab, b_vocab).align(texts, OVERLAP)) == pa.table(
        aligner.align(texts, OVERLAP)
    )


def test_sparse_matrix_product_matches_dense(monkeypatch):
    def to_sparse(matrix):
        return IncidenceMatrix(
            np.append(0, matrix.sum(axis=1).cumsum()), matrix.nonzero()[1]
        )

    monkeypatch.setattr("demandprep.llm.incidence.ENTRIES_PER_STEP", 7)
    rng = np.random.default_rng(4)
    for density in (0, 0.05, 0.5):
        left, right = (
            (rng.random(shape) < density).astype(int) for shape in ((30, 20), (20, 25))
        )
        rows, columns, values = to_sparse(left).times(to_sparse(right))
        assert np.array_equal([rows, columns], (left @ right).nonzero())
        assert np.array_equal(values, (left @ right)[rows, columns])


@pytest.mark.parametrize("additive", [True, False])
@settings(deadline=None)
@given(texts=st.lists(st.text(max_size=30), min_size=1, max_size=4))
def test_value_transfer_matches_per_byte_reference(aligner, tokens_of, additive, texts):
    tokenized = list(map(tokens_of, texts))
    values = pa.array(
        [[float(token_id) for token_id, *_ in a] for a, _ in tokenized],
        pa.list_(pa.float64()),
    )
    prefixed_texts = pa.array([f" {text}".encode() if text else b"" for text in texts])
    actual = aligner.transfer(prefixed_texts, values, additive)["b_values"].to_pylist()
    for (a, b), transferred in zip(tokenized, actual, strict=True):
        byte_values = [
            n / (end - start if additive else 1)
            for n, start, end in a
            for _ in range(start, end)
        ]
        aggregate = np.sum if additive else np.mean
        assert transferred == pytest.approx(
            [aggregate(byte_values[start:end]) for _, start, end in b]
        )


def test_value_count_mismatch_returns_null_without_affecting_other_rows(
    spark, paths, tokens_of
):
    text = "the 2024"
    long_text = "tokenizers disagree 12345 " * 5000
    a, b = tokens_of(long_text)
    rows = [
        (1, text, [1.0]),
        (2, text, None),
        (3, None, []),
        (4, "", [1.0]),
        (5, "the cat", [None, -2.0]),
    ]
    rows.append((None, long_text, [-1.0] * len(a)))
    documents = make_df(
        spark, "doc_id long, text string, b_ids array<float>", rows
    ).coalesce(1)
    actual = {
        row.doc_id: row
        for row in alignment.transfer_values(documents, *paths, "b_ids").collect()
    }
    assert [actual[n].b_values for n in range(1, 6)] == [
        None,
        None,
        [],
        None,
        [None, -2.0],
    ]
    assert actual[None].b_ids == [token_id for token_id, *_ in b]
    assert sum(actual[None].b_values) == pytest.approx(-len(a))
    assert alignment.transfer_values(documents.limit(0), *paths, "b_ids").isEmpty()
