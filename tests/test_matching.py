"""Test connected components, near-duplicate names and territories against brute-force references."""

from itertools import combinations
from random import Random

import pytest

from beatbook.operators import skew
from beatbook.operators.graph import connected_components
from beatbook.operators.identity import (
    customer_identity_groups,
    near_duplicate_customer_names,
)
from beatbook.operators.territories import rep_territories
from tests.support import make_entries_df, make_entry, make_df, rows


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(5)
    path_nodes = rng.sample(range(-200, 200), 400)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(2000, leaf) for leaf in range(1000, 1300)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ] + [(7000, 7000)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    result = connected_components(make_df(spark, edges, {"a": "bigint", "b": "bigint"}))
    assert sorted(rows(result)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_identity_matches_are_transitive_but_codes_never_match_names(spark):
    customers = [
        (1, "007", "Mart"),
        (2, "007 ", "Kiosk"),
        (3, None, "KIOSK"),
        (4, "7", " "),
        (5, "mart", "\t"),
    ]
    entries = [
        make_entry(customer=id_, customer_code=code, customer_name=name)
        for id_, code, name in customers
    ]
    groups = sorted(rows(customer_identity_groups(make_entries_df(spark, entries))))
    assert groups == [
        (1, 1, 3, 15),
        (2, 1, 3, 15),
        (3, 1, 3, 15),
        (4, 4, 1, 5),
        (5, 5, 1, 5),
    ]


@pytest.mark.parametrize("chunk", [1, 3, 128])
def test_finds_all_name_pairs_at_edit_distance_one(spark, chunk):
    rng = Random(chunk)
    names = {"".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(250)}
    long_name = "".join(rng.choices("abc", k=384))
    names |= {
        long_name[:i] + edit + long_name[i + 1 :]
        for i in (0, 127, 128, 383, 384)
        for edit in ("", "x", "xy")
    }
    ids = {name: index for index, name in enumerate(sorted(names))}
    entries = make_entries_df(
        spark,
        [
            make_entry(customer=id_, customer_name=name.upper())
            for name, id_ in ids.items()
        ],
    )
    expected = [
        (a, b, ids[a], ids[b])
        for a, b in combinations(ids, 2)
        if is_one_edit_apart(a, b)
    ]
    assert sorted(rows(near_duplicate_customer_names(entries, chunk))) == expected


@pytest.mark.parametrize("hub_reps", [1, 4, 1000])
def test_territories_are_independent_of_hub_threshold(spark, hub_reps):
    rng = Random(9)
    customers_by_rep = {rep: {0} for rep in range(60)}
    for customer in range(1, 70):
        region_start = rng.randrange(5) * 12
        for rep in rng.sample(
            range(region_start, region_start + 12), rng.choice([1, 2, 2, 3, 3, 8])
        ):
            customers_by_rep[rep].add(customer)
    assert_territories(spark, customers_by_rep, hub_reps)


@pytest.mark.parametrize("share", [0.5, 0.17])
def test_territories_with_many_partially_overlapping_hubs(
    scattered, monkeypatch, share
):
    monkeypatch.setattr(skew, "TILE_ROWS", 8)
    rng = Random(2)
    customers_by_rep = {
        rep: {hub for hub in range(20) if rng.random() < share} for rep in range(150)
    }
    assert_territories(scattered, customers_by_rep, hub_reps=4)


def assert_territories(spark, customers_by_rep, hub_reps):
    edges = [
        (a, b)
        for a, b in combinations(customers_by_rep, 2)
        if len(customers_by_rep[a] & customers_by_rep[b]) >= 3
    ]
    territory_ids = reference_components(customers_by_rep, edges)
    expected = []
    for rep in customers_by_rep:
        members = [
            other
            for other in customers_by_rep
            if territory_ids[other] == territory_ids[rep]
        ]
        customers = set().union(*(customers_by_rep[member] for member in members))
        expected.append(
            (
                rep,
                territory_ids[rep],
                len(members),
                sum(rep in edge for edge in edges),
                len(customers),
            )
        )

    entries = [
        make_entry(rep, customer)
        for rep, customers in customers_by_rep.items()
        for customer in [*customers, None]
    ]
    assert (
        sorted(
            rows(
                rep_territories(make_entries_df(spark, entries * 2), hub_reps=hub_reps)
            )
        )
        == expected
    )
