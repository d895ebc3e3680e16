"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from funnelhouse.operators import graphs, sequences, spans
from funnelhouse.operators.checks import NOT_NULL, UNIQUE, Check, run_checks
from funnelhouse.operators.joins import flag_followed_within
from funnelhouse.operators.percentiles import describe_distribution
from funnelhouse.operators.ranking import latest_per_key
from tests.builders import parse_timestamp, make_dataframe
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture
def draw():
    return random.Random(7)


def generate_skewed_key(rng):
    return rng.choice([0, 0, rng.randint(1, 12)])


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_are_computed_per_key(spark, request, draw, sliced):
    if sliced:
        request.getfixturevalue("tiny_slices")
    rows = [
        (
            draw.choice([generate_skewed_key(draw)] * 9 + [None]),
            draw.choice([None, 1, 1, 1, 2]),
            tiebreaker,
            value,
        )
        for tiebreaker in range(400)
        for value in [draw.choice([None] * 8 + [draw.randint(-9, 9)])]
    ]
    result = sequences.with_running_aggregates(
        make_dataframe(spark, "key int, time int, tie int, value int", rows),
        ["key"],
        ["time", "tie"],
        before=sequences.previous_value("value"),
        after=sequences.next_value("value"),
        highest=sequences.max_before("value"),
        total=sequences.sum_before("value"),
    )

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] or 0, row[2]),
        )
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ]
            nearest = (next(reversed(preceding), None), next(iter(following), None))
            expected.append(
                (*row, *nearest, max(preceding, default=None), sum(preceding))
            )
    assert_same_rows(collect_tuples(result), expected)


def test_asof_join_matches_first_row_at_or_after_left_time(spark, draw, tiny_slices):
    left_rows = [
        (generate_skewed_key(draw), draw.randint(0, 60)) for _ in range(150)
    ] + [(0, None), (None, 1)]
    right_rows = {(generate_skewed_key(draw), draw.randint(0, 50)) for _ in range(60)}
    result = sequences.join_asof_forward(
        make_dataframe(spark, "key int, time int", left_rows),
        make_dataframe(
            spark,
            "key int, time int, found int",
            [(*row, row[1]) for row in right_rows],
        ),
        "key",
        "time",
        "found",
    )
    expected = [
        (key, time, min(candidate_times))
        for key, time in left_rows[:-2]
        if (candidate_times := [t for k, t in right_rows if k == key and t >= time])
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_span_aggregations_match_brute_force_range_join(spark, draw, tiny_slices):
    starts = [(generate_skewed_key(draw), draw.randint(0, 40)) for _ in range(60)]
    span_rows = [
        (n, key, start, start + draw.randint(0, 9))
        for n, (key, start) in enumerate(starts)
    ]
    point_rows = [
        (generate_skewed_key(draw), draw.randint(0, 50), n) for n in range(80)
    ]
    spans_df = make_dataframe(
        spark, "weight int, key int, start int, end int", span_rows
    )
    points_df = make_dataframe(spark, "key int, time int, name int", point_rows)

    expected_summaries = []
    weight_by_point = Counter()
    for weight, key, start, end in span_rows:
        matches = [
            name
            for k, time, name in sorted(point_rows)
            if k == key and start <= time <= end
        ]
        expected_summaries.append(
            (weight, key, len(matches), *(matches[:1] + matches[-1:] or [None, None]))
        )
        weight_by_point.update(dict.fromkeys(matches, weight))

    summary_df = spans.summarize_points(spans_df, points_df, "key", "name")
    assert_same_rows(collect_tuples(summary_df), expected_summaries)
    assert_same_rows(
        collect_tuples(
            spans.sum_covering_spans(spans_df, points_df, "key", ["weight"])
        ),
        [(*point, weight_by_point[point[2]]) for point in point_rows],
    )


def test_merge_spans_handles_gaps_and_nested_spans(spark, tiny_slices):
    rows = [(1, 0, 100, 1), *((1, n, n, 1) for n in range(5, 99, 5)), (1, 102, 103, 1)]
    rows += [(1, 106, 106, 1), (1, 106, 106, 1), (2, 104, 104, 1)]
    merged_df = spans.merge_spans(
        make_dataframe(spark, "key int, start int, end int, n int", rows),
        "key",
        lit(2),
        ["n"],
    )
    assert sorted(collect_tuples(merged_df)) == [
        (1, 0, 103, 21),
        (1, 106, 106, 2),
        (2, 104, 104, 1),
    ]


def test_flag_followed_within_uses_inclusive_bounds(spark, draw):
    def generate_timestamp():
        jitter = timedelta(microseconds=draw.choice([-1, 0, 0, 1]))
        return (
            parse_timestamp("1969-12-01")
            + timedelta(days=5 * draw.randint(0, 40))
            + jitter
        )

    left_rows = [(generate_skewed_key(draw), generate_timestamp()) for _ in range(300)]
    right_rows = [(generate_skewed_key(draw), generate_timestamp()) for _ in range(25)]
    ddl = "key int, time timestamp_ntz"
    input_dfs = make_dataframe(spark, ddl, [*left_rows, (0, None)]), make_dataframe(
        spark, ddl, right_rows
    )
    result = flag_followed_within(*input_dfs, "key", "time", 10, "hit")
    expected = [
        (
            key,
            time,
            any(
                k == key and time <= t <= time + timedelta(days=10)
                for k, t in right_rows
            ),
        )
        for key, time in left_rows
    ]
    assert_same_rows(collect_tuples(result), [*expected, (0, None, False)])


def test_percentiles_are_exact(spark, draw, tiny_slices):
    rows = [
        (generate_skewed_key(draw), draw.choice([5, draw.randint(0, 999)]))
        for _ in range(300)
    ]
    df = make_dataframe(spark, "key int, value int", [*rows, (0, None)])
    result = describe_distribution(df, ["key"], "value", {"p50": 0.5, "p90": 0.9})
    groups = {key: [v for k, v in rows if k == key] for key, _ in rows}
    expected = [
        (
            key,
            len(group),
            float(np.mean(group)),
            *np.percentile(group, [50, 90]).tolist(),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_latest_per_key_prefers_null_time_and_highest_tiebreaker(spark):
    rows = [(1, 9, 5), (1, None, 1), (1, None, 2), (2, 3, 1), (2, 3, 2), (2, 1, 9)]
    versions_df = make_dataframe(spark, "key int, time int, tie int", rows)
    latest_df = latest_per_key(versions_df, ["key"], "time", "tie")
    assert sorted(collect_tuples(latest_df)) == [(1, None, 2), (2, 3, 2)]


def test_find_forest_roots_handles_long_chains_hubs_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 300)]
    hub = [(n, 150) for n in range(1000, 1050)]
    cycle_with_tail = [(500, 501), (501, 502), (502, 500), (503, 500)]
    edges_df = make_dataframe(
        spark, "node bigint, parent bigint", chain + hub + cycle_with_tail
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 151) for node, _ in hub
    ]
    expected += [(node, None, None) for node, _ in cycle_with_tail]
    assert_same_rows(collect_tuples(graphs.find_forest_roots(edges_df)), expected)


def compute_shortest_distances(neighbours, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_handles_shuffled_path_star_and_random_edges(spark, draw):
    path = draw.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, n) for n in range(100, 130)),
        (7, 7),
        (900, 900),
    ]
    edges += [(draw.randint(200, 260), draw.randint(200, 260)) for _ in range(30)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = [
        (node, min(compute_shortest_distances(neighbours, node))) for node in neighbours
    ]
    result = graphs.connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges)
    )
    assert_same_rows(
        collect_tuples(result),
        [(node, label) for node, label in labels if node != label],
    )


def test_find_ancestors_returns_shortest_distances_in_cyclic_graph(spark):
    edges = [*((n, n + 1) for n in range(20)), (3, 15), (20, 10), (5, 5), (3, 4)]
    parents = defaultdict(set)
    for node, parent in edges:
        parents[node].add(parent)
    expected = [
        (node, ancestor, distance)
        for node in range(21)
        for ancestor, distance in compute_shortest_distances(parents, node).items()
        if distance
    ]
    result = graphs.find_ancestors(
        make_dataframe(spark, "node int, parent int", [*edges, (1, None)])
    )
    assert_same_rows(collect_tuples(result), expected)


def test_checks_count_nulls_and_duplicate_values(spark):
    df = make_dataframe(
        spark, "code string", [("a",), ("a",), ("a",), ("A",), ("",), (None,), (None,)]
    )
    checks = [Check("all", "code", NOT_NULL), Check("all", "code", UNIQUE)]
    checks.append(Check("none", "code", UNIQUE, where="false"))
    assert sorted(collect_tuples(run_checks(df, checks))) == [
        ("all", "code", "not_null", 2, False),
        ("all", "code", "unique", 1, False),
        ("none", "code", "unique", 0, True),
    ]
