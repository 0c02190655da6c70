"""Tests for sequence packing: completeness, capacity limits, the two-for-one swap and packed token IDs."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from demandprep.llm import queries
from demandprep.llm.packing import best_two_fit, pack_documents
from demandprep.llm.tokenizer import tokenizer_path
from tests.llm.support import count_rows, checksum, encode_token_ids


def compute_expected_chunks(corpus, tokenizer, capacity):
    for row in corpus:
        token_ids = [*encode_token_ids(tokenizer, row["text"]), 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield row["doc_id"], chunk_index, start, len(chunk), checksum(chunk)


@given(st.lists(st.integers(1, 30)))
def test_every_length_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert all(0 < sum(contents) <= 30 for contents in bins)


def naive_best_two_fit(lengths, capacity):
    unpacked = list(lengths)
    while unpacked:
        contents = []
        while candidates := [
            length for length in unpacked if sum(contents) + length <= capacity
        ]:
            contents.append(max(candidates))
            unpacked.remove(max(candidates))
        swap_capacity = capacity - sum(contents[:-1])
        pairs = combinations(sorted(unpacked, reverse=True), 2)
        better_pairs = [
            pair for pair in pairs if contents[-1] < sum(pair) <= swap_capacity
        ]
        if better_pairs and len(contents) > 1:
            unpacked.append(contents.pop())
            for length in max(better_pairs, key=lambda pair: (sum(pair), min(pair))):
                contents.append(length)
                unpacked.remove(length)
        yield contents


def compute_min_bins(lengths, capacity):
    def count_next_fit_bins(order):
        count, remaining = 0, 0
        for length in order:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, capacity - length)
            )
        return count

    return min(map(count_next_fit_bins, permutations(lengths)))


@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_naive_reference(lengths):
    assert list(best_two_fit(lengths, 30)) == list(naive_best_two_fit(lengths, 30))


def test_bin_count_is_near_optimal_for_small_inputs():
    rng = random.Random(5)
    cases = [[rng.randint(3, 20) for _ in range(7)] for _ in range(200)]
    excess_bins = Counter(
        len(list(best_two_fit(lengths, 30))) - compute_min_bins(lengths, 30)
        for lengths in cases
    )
    assert excess_bins.keys() <= {0, 1} and excess_bins[0] >= 190


def test_two_for_one_swap_uses_fewer_bins_than_greedy_packing():
    assert list(best_two_fit([4, 4, 3, 3, 3, 3], 10)) == [[4, 3, 3], [4, 3, 3]]


def test_bin_count_is_near_optimal_for_skewed_lengths():
    rng = random.Random(6)
    lengths = [int(rng.lognormvariate(6.5, 1.1)) % 4096 + 1 for _ in range(5000)]
    assert len(list(best_two_fit(lengths, 4096))) <= 1.002 * sum(lengths) / 4096


def test_chunks_cover_all_tokens_and_are_packed_contiguously(
    spark, corpus, corpus_dir, word_tokenizer
):
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        compute_expected_chunks(corpus, word_tokenizer, 4096)
    )
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= 4096
    lower_bound = math.ceil(sum(row.length for row in rows) / 4096)
    assert len(sequences) <= lower_bound + 1
    contents = sorted(
        [chunk.length for chunk in chunks] for chunks in sequences.values()
    )
    assert contents == sorted(naive_best_two_fit([row.length for row in rows], 4096))


def test_packing_with_multiple_pools_is_correct_and_deterministic(
    corpus, documents, reordered, word_tokenizer
):
    packing, reordered_packing = (
        pack_documents(
            df,
            tokenizer_path(queries.WORD_TOKENIZER),
            end_id=1,
            capacity=512,
            pool_pieces=50,
        )
        for df in (documents, reordered)
    )
    assert count_rows(packing.pieces()) == count_rows(reordered_packing.pieces())
    actual = Counter()
    for sequence in packing.sequences().collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == sequence.n_tokens <= 512
        for offset, length, doc_id, chunk_index in sequence.pieces:
            actual[
                doc_id, chunk_index, checksum(token_ids[offset : offset + length])
            ] += 1
    assert actual == Counter(
        (*chunk[:2], chunk[4])
        for chunk in compute_expected_chunks(corpus, word_tokenizer, 512)
    )
