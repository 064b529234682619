"""Tests comparing the graph, claim and co-occurrence operators with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from lakewright.operators.claims import (
    KEY_TAKEN,
    UNMET_DEPENDENCY,
    find_rejected_claimants,
)
from lakewright.operators.components import connected_components
from lakewright.operators.cooccurrence import compare_members, find_frequent_pairs
from lakewright.operators.page_rank import NotConvergedError, page_rank
from lakewright.operators.shortest_chains import find_shortest_paths
from lakewright.plans.booking.queries import airport_hub_rank
from lakewright.plans.booking.sql import CURATED_CTES
from lakewright.runtime.sizes import ROWS_PER_TASK_SETTING
from lakewright.session import setting
from tests import brute_force
from tests.support import to_multiset, make_df, fetch_sql_rows


@pytest.mark.usefixtures("any_task_size")
def test_connected_components_with_long_path_star_and_cycles(spark):
    path = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *pairwise(path),
        *[(2**40, leaf) for leaf in range(20)],
        (-1, -2),
        (-2, -1),
        (-1, -2),
        (50, 50),
    ]
    components = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "source bigint, target bigint", edges)
    ).collect():
        components[component].add(node)
    assert set(
        map(frozenset, components.values())
    ) == brute_force.find_connected_components(edges)
    assert all(component in nodes for component, nodes in components.items())


def test_giant_component_is_distributed_across_partitions(spark):
    star_df = spark.range(1, 20_000).selectExpr("0L AS source", "id AS target")
    with (
        setting(spark, ROWS_PER_TASK_SETTING, "1000"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_sizes = to_multiset(
            connected_components(star_df).selectExpr(
                "component", "spark_partition_id()"
            )
        )
    assert {component for component, _ in partition_sizes} == {0}
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 6000


def test_page_rank_raises_when_not_converged(spark, tiny_tasks):
    nodes = list("abcdefg")
    edges_df = make_df(
        spark,
        "source string, target string, weight bigint",
        [(*edge, 1) for edge in pairwise(nodes)],
    )
    with pytest.raises(NotConvergedError):
        page_rank(make_df(spark, "node string", zip(nodes)), edges_df, max_passes=1)


@pytest.mark.parametrize(
    ("rows_per_task", "damping", "tolerance"), [("1000", 0.85, 1e-12), ("9", 0.3, 1e-4)]
)
def test_page_rank_with_sinks_and_isolated_nodes(
    spark, rows_per_task, damping, tolerance
):
    nodes = list("abcdefg")
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("c", "d", 2),
        ("e", "a", 5),
        ("e", "f", 5),
        ("f", "e", 1),
    ]
    with setting(spark, ROWS_PER_TASK_SETTING, rows_per_task):
        scores_df = page_rank(
            make_df(spark, "node string", zip(nodes)),
            make_df(spark, "source string, target string, weight bigint", edges),
            damping,
            tolerance,
        )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.page_rank(nodes, edges, damping), abs=tolerance
    )


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_airport_hub_rank_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes = [
        code
        for (code,) in fetch_sql_rows(
            data_dir, f"WITH {CURATED_CTES} SELECT DISTINCT iata FROM ports"
        )
    ]
    routes = fetch_sql_rows(
        data_dir,
        f"""WITH {CURATED_CTES} SELECT airport_origin AS a, airport_destination AS b, count(DISTINCT id_request)
        FROM requests WHERE a <> b AND a IN (SELECT iata FROM ports) AND b IN (SELECT iata FROM ports) GROUP BY ALL""",
    )
    hubs = airport_hub_rank(spark, data_dir).collect()
    expected = brute_force.page_rank(nodes, routes) if nodes else {}
    assert {hub.iata: hub.hub_score for hub in hubs} == pytest.approx(
        expected, abs=1e-11
    )
    for hub in hubs:
        assert hub.requests_out == sum(
            weight for origin, _, weight in routes if origin == hub.iata
        )
        assert hub.requests_in == sum(
            weight for _, destination, weight in routes if destination == hub.iata
        )


@pytest.mark.usefixtures("any_task_size")
def test_shortest_paths_match_brute_force(spark):
    rng = random.Random(0)
    nodes = ["É", "a", "Z", *[f"n{i}" for i in range(70)]]
    edges = [(rng.choice(nodes[:6]), node) for node in nodes] + [
        (node, rng.choice(nodes)) for node in nodes[::4]
    ]
    edges = [(source, target) for source, target in edges if source != target]
    paths_df = find_shortest_paths(
        make_df(spark, "source string, target string", edges * 2)
    )
    assert to_multiset(paths_df) == Counter(brute_force.shortest_chains(edges))


@pytest.mark.usefixtures("any_task_size")
def test_rejected_claimant_neither_reserves_keys_nor_satisfies_dependencies(spark):
    provided_keys = {
        "1": "a",
        "2": "ab",
        "3": "bc",
        "4": "cd",
        "5": "e",
        "6": "e",
        "7": "fa",
        "8": "g",
    }
    required_keys = {"5": "d", "6": "ac", "7": "z", "8": "e"}
    claims = [
        (int(claimant), claimant, key, is_provided)
        for keys_by_claimant, is_provided in (
            (provided_keys, True),
            (required_keys, False),
        )
        for claimant, keys in keys_by_claimant.items()
        for key in keys
    ]
    rejected_df = find_rejected_claimants(
        make_df(spark, "turn int, claimant string, key string, brings boolean", claims)
    )
    assert to_multiset(rejected_df) == Counter(
        [("2", KEY_TAKEN), ("4", KEY_TAKEN), ("5", UNMET_DEPENDENCY), ("7", KEY_TAKEN)]
    )


@pytest.mark.parametrize(
    ("min_groups", "items_per_tile"), [(1, 2048), (3, 2048), (3, 7)]
)
def test_frequent_pairs_match_brute_force(spark, min_groups, items_per_tile):
    rng = random.Random(0)
    items = [-5, 2**40, *range(25)]
    groups = {
        0: items,
        1: items[3:],
        **{group: rng.sample(items, rng.randrange(1, 6)) for group in range(2, 60)},
    }
    item_counts = Counter(item for members in groups.values() for item in members)
    pair_counts = Counter(
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    )
    df = make_df(
        spark,
        "group bigint, item bigint",
        [(group, item) for group in groups for item in groups[group]],
    )
    assert to_multiset(find_frequent_pairs(df, min_groups, items_per_tile)) == Counter(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_groups
    )


def test_compare_members(spark):
    rows = [
        (1, "ca", 5),
        (1, "us", 7),
        (1, "é", 5),
        (2, "us", 1),
        (2, "ca", 4),
        (3, "gb", 0),
    ]
    assert to_multiset(
        compare_members(make_df(spark, "group int, member string, value int", rows))
    ) == Counter(
        [("ca", "us", 2, 1, 1, -1), ("ca", "é", 1, 0, 0, 0), ("us", "é", 1, 0, 1, -2)]
    )
