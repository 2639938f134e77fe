"""Test generic operators against brute-force references on random data biased to edge cases."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import INF, NAN
from tests.comparing import collect_sorted_tuples
from tripmill.operators.components import connected_components, with_min_node
from tripmill.operators.fingerprints import compare_contents
from tripmill.operators.joins import join_salted, size_in_bytes, split_hot_keys
from tripmill.operators.nearby import count_close_pairs, match_next_target
from tripmill.operators.page_rank import page_rank
from tripmill.operators.proximity import find_proximity_clusters
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.sequences import daily_peak_overlap, with_preceding
from tripmill.operators.shortest_paths import shortest_paths
from tripmill.session import session_settings

SECOND = 1_000_000
DAY = 86_400 * SECOND


@pytest.fixture(params=[1, 2])
def rng(request):
    return random.Random(request.param)


def random_epoch_micros(rng, spread_seconds):
    """Return random epoch microseconds around zero, on or adjacent to a whole or half second."""
    return rng.randint(-spread_seconds, spread_seconds) * SECOND + rng.choice(
        [0, 1, 500_000, 500_001, 999_999]
    )


def make_timestamp_df(spark, rows, schema, *timestamp_cols):
    timestamp_exprs = {name: F.timestamp_micros(name) for name in timestamp_cols}
    return spark.createDataFrame(rows, schema).withColumns(timestamp_exprs)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(
            components[src] | components[dst], components[src] | components[dst]
        )
    return components


@pytest.mark.parametrize("reach", [1, 4])
def test_count_close_pairs(spark, rng, reach):
    rows = [
        (rng.choice([1, 1, 1, 1, 2, None]), random_epoch_micros(rng, 150))
        for _ in range(500)
    ]
    pairs = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if rows[i][0] == rows[j][0] and abs(rows[i][1] - rows[j][1]) <= reach * SECOND
    ]
    pair_counts = Counter(rows[i][0] for i, _ in pairs)
    paired_row_counts = Counter(
        rows[index][0] for index in {index for pair in pairs for index in pair}
    )
    group_sizes = Counter(group for group, _ in rows)

    counts_df = count_close_pairs(
        make_timestamp_df(spark, rows, "g int, t long", "t"), ["g"], "t", reach
    )
    assert collect_sorted_tuples(
        counts_df.groupBy("g").sum("rows", "pairs", "paired")
    ) == [
        (group, group_sizes[group], pair_counts[group], paired_row_counts[group])
        for group in (1, 2, None)
    ]


@pytest.mark.parametrize("reach", [1, 4])
def test_match_next_target(spark, rng, reach):
    rows = [
        (rng.choice([1, 1, 1, 2]), random_epoch_micros(rng, 150), rng.random() < 0.25)
        for _ in range(900)
    ]
    expected = []
    for group in (1, 2):
        target_times = [
            time
            for row_group, time, is_target in rows
            if row_group == group and is_target
        ]
        waits = [
            min(
                (
                    target_time - time
                    for target_time in target_times
                    if target_time > time
                ),
                default=INF,
            )
            / SECOND
            for row_group, time, is_target in rows
            if row_group == group and not is_target
        ]
        matched_waits = [wait for wait in waits if wait <= reach]
        expected.append(
            (
                group,
                len(waits),
                len(matched_waits),
                pytest.approx(sum(matched_waits), abs=1e-9),
            )
        )

    events_df = make_timestamp_df(
        spark, rows, "g int, time long, is_target boolean", "time"
    )
    waits = match_next_target(events_df, "g", reach)
    assert (
        collect_sorted_tuples(waits.groupBy("g").sum("waiting", "matched", "seconds"))
        == expected
    )


@pytest.mark.parametrize("reach", [1, 4])
def test_match_next_target_handles_skewed_and_unskewed_blocks(spark, rng, reach):
    events = [
        (
            rng.choice([1, None]),
            random_epoch_micros(rng, 40 * reach),
            rng.choice([True, False, False, None]),
        )
        for _ in range(400)
    ]
    events += [(1, None, True), (1, None, False), (1, -1, False), (None, 0, True)]
    event_counts = Counter(events) + Counter(dict.fromkeys(events[-8:], 3000))
    expected = []
    for group in (1, None):
        group_events = [
            event
            for event in event_counts
            if event[0] == group and event[1] is not None
        ]
        target_times = [time for _, time, is_target in group_events if is_target]
        wait_counts = Counter()
        for _, time, is_target in group_events:
            if is_target is False:
                wait = min(
                    (
                        target_time - time
                        for target_time in target_times
                        if target_time > time
                    ),
                    default=INF,
                )
                wait_counts[wait / SECOND] += event_counts[group, time, False]
        matched_waits = [wait for wait in wait_counts.elements() if wait <= reach]
        expected.append(
            (
                group,
                wait_counts.total(),
                len(matched_waits),
                pytest.approx(sum(matched_waits), 1e-9),
            )
        )

    events_df = make_timestamp_df(
        spark,
        list(event_counts.elements()),
        "g int, time long, is_target boolean",
        "time",
    )
    actual_df = match_next_target(events_df.repartition(8), "g", reach)
    assert (
        collect_sorted_tuples(
            actual_df.groupBy("g").sum("waiting", "matched", "seconds")
        )
        == expected
    )


def test_only_hot_keys_are_split(spark):
    skewed_df = spark.range(50_000, numPartitions=8).select(
        F.when(F.col("id") % 5 > 0, F.col("id"))
    )
    split_df = split_hot_keys(skewed_df.toDF("key"), ["key"])
    *hot_key_groups, unsplit_group = collect_sorted_tuples(
        split_df.groupBy("piece", F.isnull("key")).count()
    )
    assert unsplit_group == (None, False, 40_000)
    assert sum(count for _, _, count in hot_key_groups) == 10_000
    assert all(is_null and count < 5000 for _, is_null, count in hot_key_groups)


@pytest.mark.parametrize(("reach", "span"), [(1, 10), (3, 35)])
def test_proximity_clusters(spark, rng, reach, span):
    rows = {
        (
            rng.choice([1, 1, None]),
            random_epoch_micros(rng, span),
            random_epoch_micros(rng, span),
        )
        for _ in range(500)
    }
    edges = [
        (left, right)
        for left, right in combinations(rows, 2)
        if left[0] == right[0]
        and max(abs(left[1] - right[1]), abs(left[2] - right[2])) <= reach * SECOND
    ]
    expected = [
        (*row, min(member[1] for member in cluster), len(cluster))
        for row, cluster in reference_components(rows, edges).items()
        if len(cluster) > 1
    ]
    points_df = make_timestamp_df(spark, rows, "g int, x long, y long", "x", "y")
    actual_df = find_proximity_clusters(points_df, ["g"], "x", "y", reach)
    micros_exprs = {name: F.unix_micros(name) for name in ("x", "y", "cluster_start")}
    assert Counter(
        collect_sorted_tuples(actual_df.withColumns(micros_exprs))
    ) == Counter(expected)


@pytest.mark.parametrize("hub_degree", [20, 1000])
def test_connected_components_of_a_long_chain_and_a_random_graph(
    spark, rng, hub_degree
):
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), (7, 7)]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(60)]
    components = reference_components({node for edge in edges for node in edge}, edges)
    roots_df = connected_components(
        spark.createDataFrame(edges, "node int, other int"), hub_degree
    )
    assert dict(collect_sorted_tuples(roots_df)) == {
        node: min(component)
        for node, component in components.items()
        if node > min(component)
    }


def test_hub_edges_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    node = F.when(F.col("id") % 2 == 1, 9000).otherwise(F.col("id") + 10_000)
    edges_df = session.range(4000).select(
        node.alias("node"), F.col("id").alias("other")
    )
    rows = (
        with_min_node(edges_df, 500)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(rows) == 4000
    assert all(row.least == (1 if row.node == 9000 else row.other) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 700


def test_daily_peak_overlap(spark, rng):
    starts = [
        rng.choice([0, DAY, 5 * DAY]) + random_epoch_micros(rng, 30) for _ in range(300)
    ]
    intervals = [
        (start, start + rng.choice([1, SECOND, 9 * SECOND, 3 * DAY]))
        for start in starts
    ]
    overlaps_by_day = defaultdict(list)
    for time in starts:
        overlaps_by_day[time // DAY].append(
            (sum(start <= time < end for start, end in intervals), -time)
        )
    peaks_df = daily_peak_overlap(
        make_timestamp_df(spark, intervals, "a long, b long", "a", "b"), "a", "b"
    )
    numeric_peaks_df = peaks_df.select(
        F.unix_date("date"), "starts", "peak", F.unix_micros("peak_at")
    )
    assert collect_sorted_tuples(numeric_peaks_df) == [
        (day, len(overlaps), max(overlaps)[0], -max(overlaps)[1])
        for day, overlaps in sorted(overlaps_by_day.items())
    ]


def test_preceding_values_cross_block_boundaries(spark, rng):
    rows = [
        (position, rng.choice([1] * 20 + [2, None]), rng.random())
        for position in range(120)
    ]
    history, expected = defaultdict(list), {}
    for position, group, value in rows:
        expected[position] = history[group][-5:]
        history[group].append(value)
    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "place int, g int, v double"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_preceding(input_df, ["g"], ["place"], "v", 5).select(
            "place", "preceding"
        )
        assert dict(actual_df.collect()) == expected


@pytest.mark.parametrize("max_sorted", [3, 10_000])
def test_exact_quantiles(spark, rng, max_sorted):
    values_by_group = {
        1: [rng.lognormvariate(0, 1) for _ in range(2000)] + [1e300],
        2: [rng.choice([-1.0, 0.0, 5.0]) for _ in range(300)],
        3: [7.0],
        None: [1 + rng.randrange(50) * 2.0**-52 for _ in range(100)] + [-1e9],
    }
    rows = [
        (group, value)
        for group, group_values in values_by_group.items()
        for value in [*group_values, NAN, INF, None]
    ]
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "p95": 0.95}
    values_df = spark.createDataFrame(rows, "g int, v double")
    actual = collect_sorted_tuples(
        exact_quantiles(values_df, ["g"], "v", probabilities, max_sorted=max_sorted)
    )
    assert [row[:2] for row in actual] == [
        (group, len(group_values)) for group, group_values in values_by_group.items()
    ]
    expected = [
        np.quantile(group_values, list(probabilities.values()))
        for group_values in values_by_group.values()
    ]
    np.testing.assert_allclose([row[2:] for row in actual], expected, rtol=1e-15)


@pytest.mark.parametrize("limit_bytes", [0, 1_000_000], ids=["joined", "broadcast"])
def test_page_rank(spark, limit_bytes):
    weights = np.random.default_rng(1).integers(-8, 6, (12, 12)).clip(0)
    weights[:2] = 0
    weights[2] = 1
    expected_out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        expected_out_weights > 0,
        0.85 * weights / expected_out_weights.clip(1) + 0.15 / 12,
        1 / 12,
    )
    edges = [
        (*map(int, endpoints), int(weights[endpoints]))
        for endpoints in zip(*weights.nonzero())
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    _, out_weights, scores = zip(
        *collect_sorted_tuples(page_rank(edges_df, 0.85, 1e-5, limit_bytes))
    )
    assert list(out_weights) == expected_out_weights.ravel().tolist()
    np.testing.assert_allclose(
        scores, np.linalg.matrix_power(transition_matrix, 500)[0], atol=1e-5
    )


@pytest.mark.parametrize("limit_bytes", [0, 1_000_000], ids=["joined", "broadcast"])
def test_shortest_paths(spark, rng, limit_bytes):
    nodes = range(-3, 12)
    pairs = [(src, dst) for src, dst in product(nodes, nodes) if src != dst]
    edges = [(*pair, rng.randint(1, 3)) for pair in rng.sample(pairs, 30)]
    best_paths = defaultdict(
        lambda: (INF, 0), {(src, dst): (cost, 1) for src, dst, cost in edges}
    )
    for via, (src, dst) in product(nodes, pairs):
        candidate_path = tuple(
            map(sum, zip(best_paths[src, via], best_paths[via, dst]))
        )
        best_paths[src, dst] = min(best_paths[src, dst], candidate_path)
    edges_df = spark.createDataFrame(edges, "source long, target long, cost long")
    assert collect_sorted_tuples(shortest_paths(edges_df, limit_bytes)) == [
        (*pair, *best_paths[pair]) for pair in pairs if best_paths[pair][0] < INF
    ]


def test_salted_join_returns_each_matching_row_once(spark):
    rows = [(1, i % 3) for i in range(100)] + [(2, 0), (3, 0), (None, 0)]
    summary_df = spark.createDataFrame([(1, 100), (2, 1), (4, 1)], "key int, rows int")
    joined_df = join_salted(
        spark.createDataFrame(rows, "key int, v int"), summary_df, "key", "rows", 7
    )
    assert collect_sorted_tuples(joined_df) == sorted(
        (*row, 100) for row in rows[:100]
    ) + [(2, 0, 1)]


def test_size_in_bytes_uses_string_byte_length(spark):
    strings_df = spark.createDataFrame([("é" * 1000,), (None,)], "text string")
    assert size_in_bytes(strings_df) == 2032
    assert size_in_bytes(strings_df.limit(0)) == 0


def test_fingerprints_ignore_row_order_and_detect_other_changes(spark):
    cases = {
        "reordered": ([(1.0, NAN), (2.0, None)], [(2.0, None), (1.0, NAN)], "match"),
        "null moved": ([(1.0, None)], [(None, 1.0)], "other_values"),
        "null for nan": ([(1.0, NAN)], [(1.0, None)], "other_values"),
        "other twins": ([(1.0, 1.0)] * 2, [(2.0, 2.0)] * 2, "other_values"),
        "gone": ([(1.0, 1.0)], [], "other_count"),
    }
    current_df, candidate_df = (
        spark.createDataFrame(
            [(name, *row) for name, case in cases.items() for row in case[side]],
            "name string, a double, b double",
        )
        for side in (0, 1)
    )
    comparison_df = compare_contents(current_df, candidate_df, F.col("name")).select(
        "name", "parity"
    )
    assert dict(collect_sorted_tuples(comparison_df)) == {
        name: case[2] for name, case in cases.items()
    }
    with pytest.raises(ValueError, match="differ in their columns"):
        compare_contents(current_df, candidate_df.drop("b"), F.col("name"))
