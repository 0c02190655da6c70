"""Tests for source mixing: per-source targets, exact quotas and hypergeometric sampling."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandprep.llm import queries
from demandprep.llm.mixing import MixSettings, mix_sources
from demandprep.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.odd_corpus import split_words
from tests.llm.support import count_rows, feistel_permute, spark_xxhash64
from tests.support import make_df


def compute_source_sizes(corpus):
    sizes = Counter()
    for row in corpus:
        sizes[row["source"]] += len(split_words(row["text"]))
    return sizes


def compute_expected_targets(sizes, weights, total):
    """Allocate ``total`` by weight, capping each source at three times its size and redistributing the excess."""
    shares = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 3 * sizes[source]
        for source in weights
        if shares[source] > 3 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | compute_expected_targets(
            sizes, uncapped_weights, total - sum(capped.values())
        )
        if capped
        else shares
    )


def draws_of(spark, num_samples, population, successes, draws):
    params = (F.lit(value).cast("long") for value in (population, successes, draws))
    return (
        spark.range(num_samples)
        .select(sample_hypergeometric(*params, F.col("id")))
        .toArrow()[0]
        .to_numpy()
    )


def test_sampled_sizes_are_close_to_source_targets(spark, corpus, corpus_dir):
    sizes = compute_source_sizes(corpus)
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    assert targets[""] == 3 * sizes[""] and targets["b"] < sizes["b"]

    rows = queries.source_mix(spark, corpus_dir).collect()
    expected = Counter(
        (row["doc_id"], len(split_words(row["text"])), sizes[row["source"]])
        for row in corpus
    )
    assert Counter(row[:3] for row in rows) == expected
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target / max(sizes[source], 1)
        assert all(
            row.taken in (math.floor(epochs) * row.size, math.ceil(epochs) * row.size)
            for row in source_rows
        )


def test_oversized_document_does_not_block_later_documents(spark):
    rows = [(n, str(n % 6), "word " * (5000 if n < 6 else 10)) for n in range(6 * 101)]
    documents = make_df(
        spark, "doc_id long, source string, text string", rows
    ).coalesce(1)
    usage = mix_sources(documents, MixSettings(weights=[1], share=0.15)).usage()
    assert count_rows(usage.groupBy("source").sum("taken").drop("source")) == {
        (900,): 6
    }


def compute_expected_draws(sizes, source_index, target, block_words):
    """Return (epoch, document IDs) for each sampled block, assuming documents are much smaller than the target."""
    blocks = defaultdict(list)
    num_blocks = math.ceil(sum(sizes.values()) / block_words)
    for doc_id, start in zip(
        sizes, accumulate(sizes.values(), initial=0), strict=False
    ):
        blocks[start // block_words].append(doc_id)

    def permute_blocks(epoch):
        seed = spark_xxhash64(np.int32(42), np.int32(source_index), np.int64(epoch))
        return [
            blocks[feistel_permute(position, num_blocks, seed)]
            for position in range(num_blocks)
        ]

    def take_within_budget(order):
        cumulative_sizes = accumulate(map(sizes.get, order))
        return order[
            : len(list(takewhile(lambda end: end <= budget, cumulative_sizes)))
        ]

    epochs = int(target // sum(sizes.values()))
    budget = target % sum(sizes.values())
    order = [doc_id for block in permute_blocks(epochs) for doc_id in block]
    order.append(order.pop(len(take_within_budget(order))))
    partial_epoch = [
        [doc_id for doc_id in block if doc_id in take_within_budget(order)]
        for block in permute_blocks(epochs)
    ]
    while not partial_epoch[-1]:
        partial_epoch.pop()
    shortfall = budget - sum(map(sizes.get, take_within_budget(order)))
    candidates = [
        (abs(sizes[n] - shortfall), n)
        for n in sizes.keys() - take_within_budget(order)
        if sizes[n] < 2 * shortfall
    ]
    partial_epoch[-1] += [doc_id for _, doc_id in sorted(candidates)[:1]]
    full_epoch_draws = [
        (epoch, block) for epoch in range(epochs) for block in permute_blocks(epoch)
    ]
    return full_epoch_draws + [(epochs, block) for block in partial_epoch]


def test_shards_contain_permuted_blocks_assigned_by_splitting_tree(spark):
    sizes = [{n: 1 + n * n % 23 for n in range(source, 150, 3)} for source in range(3)]
    rows = [
        (n, str(n % 3), "word " * size)
        for doc_sizes in sizes
        for n, size in doc_sizes.items()
    ]
    documents = make_df(
        spark, "doc_id long, source string, text string", rows
    ).coalesce(2)
    mixture = mix_sources(
        documents, MixSettings(weights=[5, 2, 1], block_words=25, min_shards=5)
    )

    total = sum(sum(doc_sizes.values()) for doc_sizes in sizes)
    draws = [
        compute_expected_draws(doc_sizes, n, total * (5, 2, 1)[n] / 8, 25)
        for n, doc_sizes in enumerate(sizes)
    ]
    quotas = make_df(
        spark, "source_index int, quota long", list(enumerate(map(len, draws)))
    )
    expected = Counter(
        (allocation.shard, epoch, doc_id)
        for allocation in split_quotas(quotas, 5, seed=42).collect()
        for epoch, block in draws[allocation.source_index][
            allocation.first : allocation.first + allocation.blocks
        ]
        for doc_id in block
    )
    actual = sorted(mixture.rows().select("shard", "slot", "epoch", "doc_id").collect())
    assert Counter((row.shard, row.epoch, row.doc_id) for row in actual) == expected
    assert [row.doc_id for row in mixture.in_order().collect()] == [
        row.doc_id for row in actual
    ]

    positions = defaultdict(list)
    for row in actual:
        positions[row.doc_id].append(row[:2])
    for row in mixture.usage().collect():
        assert (row.places, row.taken) == (
            positions[row.doc_id],
            len(positions[row.doc_id]) * row.size,
        )


def test_mix_is_deterministic_and_every_shard_has_multiple_sources(
    corpus, documents, reordered
):
    weights = {"hot": 3, "é": 1, None: 1, "absent": 9}
    settings = MixSettings(weights, share=0.5, block_words=64, min_shards=5)
    columns = ["shard", "slot", "epoch", "doc_id", "source", "text", "size"]
    mixed, reordered_mixed = (
        count_rows(mix_sources(df, settings).rows(), *columns)
        for df in (documents, reordered)
    )
    assert mixed == reordered_mixed

    rows = [
        dict(zip(columns, row, strict=True))
        for row in sorted(mixed.elements(), key=lambda row: row[:2])
    ]
    sizes = compute_source_sizes(corpus)
    targets = compute_expected_targets(
        sizes, {"hot": 3, "é": 1, None: 1}, sizes.total() / 2
    )
    assert dict(compute_source_sizes(rows)) == pytest.approx(targets, abs=750)
    assert {row["size"] for row in rows} == {"mine"}
    for shard in range(5):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert len({row["source"] for row in shard_rows}) > 1


@pytest.mark.parametrize(
    ("quotas", "shards"),
    [([7], 1), ([2, 0, 1], 5), ([60_000, 0, 30_000, 9_990, 10], 100)],
)
def test_split_quotas_assigns_each_block_once_and_balances_shards(
    spark, quotas, shards
):
    quotas_df = make_df(spark, "source_index int, quota long", list(enumerate(quotas)))
    allocations = (
        split_quotas(quotas_df, shards, seed=1).toPandas().sort_values("shard")
    )
    for source, quota in enumerate(quotas):
        source_allocations = allocations[allocations.source_index == source]
        assert [*source_allocations["first"], quota] == [
            0,
            *source_allocations.blocks.cumsum(),
        ]
    totals = (
        allocations.groupby("shard").blocks.sum().reindex(range(shards), fill_value=0)
    )
    assert totals.max() - totals.min() <= 1
    if shards == 100:
        full_shuffle_std = math.sqrt(1000 * 0.6 * 0.4)
        assert allocations[allocations.source_index == 0].blocks.std() == pytest.approx(
            full_shuffle_std, rel=0.25
        )


def test_small_hypergeometric_samples_match_exact_distribution(spark):
    frequencies = np.bincount(draws_of(spark, 20_000, 12, 8, 7), minlength=8) / 20_000
    expected_pmf = [
        math.comb(8, k) * math.comb(4, 7 - k) / math.comb(12, 7) for k in range(8)
    ]
    assert frequencies == pytest.approx(expected_pmf, abs=0.012)


def test_large_hypergeometric_samples_have_expected_mean_and_std(spark):
    samples = draws_of(spark, 100, 10**12, 10**11, 10**7)
    expected_std = math.sqrt(10**7 * 0.1 * 0.9)
    assert samples.mean() == pytest.approx(10**6, abs=0.4 * expected_std)
    assert samples.std() == pytest.approx(expected_std, rel=0.25)
    assert set(draws_of(spark, 10, 10**12, 10**12 - 20, 30)) == {30}
