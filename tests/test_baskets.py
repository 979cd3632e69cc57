"""Tests for market basket analysis and customer similarity against brute-force references."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from beatbook.operators import similarity, skew
from beatbook.operators.baskets import frequent_sku_sets, sku_basket_pairs
from beatbook.operators.similarity import choose_lsh_bands, similar_customers
from beatbook.plans.sql import with_entry_ctes
from beatbook.sources.tables import read_entries
from tests.support import make_entries_df, make_entry, rows, run_sql, scratch_rows


def make_baskets_df(spark, sku_sets):
    """Build an entries DataFrame with one customer and one visit per SKU set."""
    return make_entries_df(
        spark,
        [
            make_entry(customer=n, sku=sku)
            for n, skus in enumerate(sku_sets)
            for sku in skus
        ],
    )


def test_pair_counts_include_large_baskets_without_exploding_them(scattered):
    rng = Random(2)
    skus = [f"sku {n}" for n in range(40)]
    baskets = [skus, skus[:35], skus[3:]] + [
        rng.sample(skus, rng.randint(1, 5)) for _ in range(150)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual = {
        (row.sku_a, row.sku_b): row.baskets
        for row in sku_basket_pairs(make_baskets_df(scattered, baskets)).collect()
    }
    assert actual == {pair: count for pair, count in pair_counts.items() if count >= 5}


def test_finds_frequent_itemsets_of_every_size(scattered):
    rng = Random(4)
    baskets = [rng.sample("abcdefghi", rng.randint(1, 6)) for _ in range(93)] + [
        "abcdef"
    ] * 7
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 7)
        for itemset in combinations(sorted(basket), size)
    )
    result_df = frequent_sku_sets(
        make_baskets_df(scattered, baskets), min_baskets=2, min_support=0.07
    )
    assert sorted(rows(result_df)) == sorted(
        (list(itemset), len(itemset), n, n / 100)
        for itemset, n in itemset_counts.items()
        if n >= 7
    )


def assert_true_neighbours(actual, skus_by_customer):
    expected = defaultdict(dict)
    for a, b in combinations(
        [customer for customer, skus in skus_by_customer.items() if len(skus) >= 5], 2
    ):
        intersection_size, union_size = len(
            skus_by_customer[a] & skus_by_customer[b]
        ), len(skus_by_customer[a] | skus_by_customer[b])
        if 2 * intersection_size >= union_size:
            expected[a][b] = expected[b][a] = (
                intersection_size,
                intersection_size / union_size,
            )
    assert all(
        expected[customer][neighbour] == (intersection_size, jaccard)
        for customer, neighbour, intersection_size, jaccard in actual
    )
    assert (
        len(set(actual)) == len(actual)
        and max(Counter(row[0] for row in actual).values()) <= 5
    )
    assert len(actual) >= 0.97 * sum(
        min(len(neighbours), 5) for neighbours in expected.values()
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_neighbour_search_has_high_recall_and_no_false_positives(spark, request, data):
    data_dir = request.getfixturevalue(data)
    statement = with_entry_ctes(
        "SELECT customer_id, list(sku_name) FROM sales WHERE customer_id IS NOT NULL GROUP BY 1"
    )
    skus_by_customer = {
        customer: set(skus) for customer, skus in run_sql(data_dir, statement)[1]
    }
    assert_true_neighbours(
        rows(similar_customers(read_entries(spark, data_dir))), skus_by_customer
    )


def test_many_near_identical_customers_do_not_reduce_recall(scattered):
    rng = Random(6)
    sku_sets = [set("abcdefg") | {f"extra {rng.randrange(30)}"} for _ in range(150)]
    sku_sets += [
        set(rng.sample("abcdefghijklmnopqrst", rng.randint(4, 7))) for _ in range(200)
    ]
    assert_true_neighbours(
        rows(similar_customers(make_baskets_df(scattered, sku_sets), crowd=6)),
        dict(enumerate(sku_sets)),
    )


def test_splitting_buckets_skewed_by_popular_skus_preserves_recall(
    scattered, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_ROWS", 8)
    rng = Random(7)
    sku_sets = [
        set("abcd") | {f"sku {n}" for n in rng.sample(range(120), 8)}
        for _ in range(400)
    ]
    assert_true_neighbours(
        rows(similar_customers(make_baskets_df(scattered, sku_sets), crowd=6)),
        dict(enumerate(sku_sets)),
    )


def reference_top_five_neighbours(sku_sets, threshold=0.5):
    expected = []
    for customer, customer_skus in enumerate(sku_sets):
        pairs = [
            (
                customer,
                n,
                len(customer_skus & skus),
                len(customer_skus & skus) / len(customer_skus | skus),
            )
            for n, skus in enumerate(sku_sets)
        ]
        similar_pairs = [
            pair for pair in pairs if pair[1] != customer and pair[3] >= threshold
        ]
        expected += sorted(similar_pairs, key=lambda pair: -pair[3])[:5]
    return sorted(expected)


def test_neighbour_search_materializes_fewer_rows_than_it_reads(scattered):
    rng = Random(8)
    sku_sets = [
        set("abcd") | {f"sku {n}" for n in rng.sample(range(120), 8)}
        for _ in range(400)
    ]
    with scratch_rows() as row_counts:
        actual = rows(similar_customers(make_baskets_df(scattered, sku_sets)))
    assert sum(row_counts) < sum(map(len, sku_sets))
    assert sorted(actual) == reference_top_five_neighbours(sku_sets)


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_small_and_large_sku_sets_match_across_blocks_and_tiles(
    scattered, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "WIDE", 10)
    monkeypatch.setattr(similarity, "BLOCK_MEMBERS", 3)
    monkeypatch.setattr(skew, "TILE_ROWS", 4)
    rng = Random(9)
    sku_sets = [
        {f"sku {n}" for n in rng.sample(range(26), rng.randint(5, 24))}
        for _ in range(200)
    ]
    sku_sets = [
        skus | {f"sold once {n}"} if n % 5 == 0 else skus
        for n, skus in enumerate(sku_sets)
    ] + [sku_sets[1]] * 9
    result_df = similar_customers(
        make_baskets_df(scattered, sku_sets), threshold=threshold, miss=1e-9
    )
    assert sorted(rows(result_df)) == reference_top_five_neighbours(sku_sets, threshold)


@pytest.mark.parametrize("customers", [0, 10**3, 10**6, 10**10])
def test_lsh_uses_fewest_bands_that_meet_false_negative_rate(customers):
    num_bands, rows_per_band = choose_lsh_bands(customers, 0.5, miss=0.01)
    assert (
        (1 - 0.5**rows_per_band) ** num_bands
        <= 0.01
        < (1 - 0.5**rows_per_band) ** (num_bands - 1)
    )
