"""Unit tests for the generic DataFrame operators, using inline test data."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfstream import workspace
from shelfstream.operators import graph, skew
from shelfstream.operators.dominance import count_points_in_quadrants
from shelfstream.operators.latest import earliest, latest
from shelfstream.operators.messages import (
    filter_containing,
    decode,
    parse_payload,
    to_messages,
)
from shelfstream.operators.numbering import number_rows
from shelfstream.operators.ordered import (
    Scan,
    Timeline,
    lead_scan,
    lag_scan,
    row_number_scan,
    apply_scans,
)
from shelfstream.operators.reshape import flatten, nest, presence_flags
from shelfstream.operators.sequences import as_of_join, runs
from shelfstream.operators.spelling import find_closest_words
from shelfstream.plans.catalog.variations import get_missing_variations
from tests import models
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def largest_task_share(df) -> float:
    partition_counts = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(row[1] for row in partition_counts) / sum(
        row[1] for row in partition_counts
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one hot key accounts for half of the rows."""
    return spark.range(1_000_000).selectExpr("IF(id % 2 = 0, -1, id % 5000) AS k", "id")


def test_nest_appends_structs_and_flatten_restores_columns(spark):
    flat_df = spark.createDataFrame(
        [(1, None, None, "x")], "a int, b int, `c.d` double, e string"
    )
    nested_df = nest(flat_df, {"outer": {"inner": ["c.d", "b"]}, "single": ["a"]})
    assert nested_df.schema.simpleString() == (
        "struct<e:string,outer:struct<inner:struct<c.d:double,b:int>>,single:struct<a:int>>"
    )
    message = to_messages(nested_df, "e").first()
    assert message.value == '{"e":"x","outer":{"inner":{}},"single":{"a":1}}'
    assert flatten(nested_df).first().asDict() == flat_df.first().asDict()


def test_presence_flags_treat_empty_string_and_nan_as_present(spark):
    df = spark.createDataFrame(
        [(7, "", float("nan"), None)], "id int, a string, b double, c int"
    )
    assert presence_flags(df, ["a", "b", "c"]).first() == (7, 1, 1, 0)


def test_messages_round_trip_with_key_cast_to_string(spark):
    schema = "id long, value string, list array<int>"
    df = spark.createDataFrame([(1 << 40, "a", [1, None])], schema)
    messages_df = to_messages(df, "id").selectExpr(
        "binary(key) AS key", "binary(value) AS value"
    )
    assert parse_payload(decode(messages_df), df.schema).first() == (
        str(1 << 40),
        *df.first(),
    )


def test_filter_containing_matches_substrings_not_json_fields(spark):
    values = ['{"_id":"1"}', '{"user_id":3}', "oops _id", '{"_ID":"9"}', None]
    filtered_df = filter_containing(
        spark.createDataFrame(zip(values), "value string"), "_id"
    )
    assert [row.value for row in filtered_df.collect()] == values[:3]


def test_latest_and_earliest_return_entire_rows(spark):
    rows = [("a", None, 1), (None, None, 2), ("c", "k", None), ("d", "k", 0)]
    df = spark.createDataFrame(rows, "v string, k string, n int")
    assert set(latest(df, ["k"], ["n"]).collect()) == {rows[1], rows[3]}
    assert set(earliest(df, ["k"], ["n"]).collect()) == {rows[0], rows[2]}


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_scans_match_native_window_functions(spark, as_if_large, keys):
    rng = Random(0)
    rows = [
        (rng.choice([None, "hot", "hot", str(n)]), rng.choice([None, *"abé"]), n, value)
        for n, value in enumerate(rng.choices([None] * 20 + [1, 5, -2], k=400))
    ]
    df = spark.createDataFrame(rows, "k string, t string, n int, v int")
    window = Window.partitionBy(*keys).orderBy("t", "n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "place": (row_number_scan(), F.row_number().over(window)),
        "lag": (lag_scan("v"), F.lag(F.struct("v")).over(window)),
        "lead": (lead_scan("v"), F.lead(F.struct("v")).over(window)),
        "total": (Scan(F.col("v"), F.sum, inclusive=True), F.sum("v").over(window)),
        "highest": (Scan(F.col("v"), F.max), F.max("v").over(preceding_window)),
        "filled": (Scan(F.col("v")), F.last("v", True).over(preceding_window)),
        "upcoming": (
            Scan(F.col("v"), ahead=True),
            F.first("v", True).over(following_window),
        ),
    }
    scanned_df = apply_scans(
        df, keys, ["t", "n"], **{name: pair[0] for name, pair in cases.items()}
    )
    assert "_slice" in get_physical_plan(scanned_df)
    assert_same_rows(
        scanned_df,
        collect_rows(df.withColumns({name: pair[1] for name, pair in cases.items()})),
    )


def test_scan_distributes_hot_key_across_partitions(spark, lopsided):
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            largest_task_share(
                apply_scans(lopsided, ["k"], ["id"], place=row_number_scan())
            )
            < 0.25
        )


def test_scan_distributes_hot_key_with_identical_timestamps(spark, lopsided):
    timestamped_df = lopsided.withColumn(
        "at", F.expr("TIMESTAMP_NTZ '2024-03-01 08:00:00.123456'")
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            largest_task_share(
                apply_scans(
                    timestamped_df, ["k"], ["at", "id"], place=row_number_scan()
                )
            )
            < 0.25
        )


def test_scan_handles_many_hot_keys_mixed_with_cold_keys(spark, as_if_large):
    df = spark.range(2000).selectExpr("IF(id % 5 = 0, id, id % 12) AS k", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert len(skew.sample_hot_keys(df, "struct(k AS key_hash)")) == 12
        numbered_rows = collect_rows(
            apply_scans(df, ["k"], ["id"], place=row_number_scan())
        )
    native_row_number = F.row_number().over(Window.partitionBy("k").orderBy("id"))
    assert_same_rows(df.withColumn("place", native_row_number), numbered_rows)


def test_ties_are_broken_by_unsampled_columns(spark, as_if_large):
    df = spark.range(300).selectExpr("id % 40 AS at", "md5(string(id)) AS text")
    timeline = Timeline(df, [], ["at"], ties=["text"])
    assert timeline.is_sliced
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.orderBy("at", "text"))
    )
    assert_same_rows(
        timeline.scan(df, place=row_number_scan()), collect_rows(expected_df)
    )


def test_uniform_keys_are_not_sliced_or_salted(spark):
    uniform_df = spark.range(100_000).selectExpr("id % 5000 AS k", "id")
    assert "_slice" not in get_physical_plan(
        Timeline(uniform_df, ["k"], ["id"]).scan(uniform_df, place=row_number_scan())
    )
    assert skew.JoinSalter(uniform_df, ["k"]).columns == []


def test_lookup_join_distributes_hot_key_across_partitions(spark, lopsided):
    with settings(spark, FORCE_SHUFFLE_CONF):
        lookup_df = spark.range(-1, 5000).selectExpr(
            "int(id) AS k", "string(id) AS name"
        )
        joined_df = skew.lookup_join(lopsided, lookup_df, ["k"])
        assert joined_df.count() == lopsided.count()
        assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, as_if_large, how):
    fact_df = spark.range(300).selectExpr(
        "nullif(IF(id < 200, id % 4, id), 3) AS k", "id"
    )
    lookup_df = spark.range(1, 250).selectExpr("id AS k", "-id AS partner")
    assert_same_rows(
        skew.lookup_join(fact_df, lookup_df, ["k"], how),
        collect_rows(fact_df.join(lookup_df, "k", how)),
    )


def test_grid_join_matches_native_join_when_both_sides_are_skewed(spark, as_if_large):
    left_df = spark.range(60).selectExpr("IF(id < 50, id % 2, id) AS k", "id AS l")
    right_df = spark.range(60).selectExpr(
        "IF(id < 50, id % 2 * 55, id - 50) AS k", "id AS r"
    )
    assert_same_rows(
        skew.grid_join(left_df, right_df, ["k"]),
        collect_rows(left_df.join(right_df, "k")),
    )


def test_broadcasts_only_below_size_threshold(spark):
    with settings(spark, {**FORCE_SHUFFLE_CONF, skew.BROADCAST_BYTES_SETTING: "10000"}):
        for length, expected in [(10, True), (10_000, False)]:
            lookup_df = spark.range(3).selectExpr(
                "id", f"repeat('x', {length}) AS text"
            )
            joined_df = spark.range(10).join(skew.broadcast_if_small(lookup_df), "id")
            assert ("Broadcast" in get_physical_plan(joined_df)) == expected


@pytest.mark.parametrize(
    "ahead, expected", [(False, [None, "b", "b", "c"]), (True, ["a", "a", "c", None])]
)
def test_as_of_join_includes_equal_times_and_never_matches_nulls(
    spark, ahead, expected
):
    left_rows = [
        ("k", 4),
        ("k", 5),
        ("k", 6),
        ("k", 10),
        ("k", None),
        (None, 5),
        ("other", 5),
    ]
    right_rows = [
        ("k", 5, "b"),
        ("k", 5, "a"),
        ("k", 9, "c"),
        (None, 5, "x"),
        ("k", None, "y"),
    ]
    left_df = spark.createDataFrame(left_rows, "k string, asked int")
    right_df = spark.createDataFrame(right_rows, "k string, since int, v string")
    joined_rows = as_of_join(
        left_df, right_df, ["k"], "asked", "since", ["v"], ahead
    ).collect()
    assert {(row.k, row.asked): row.v for row in joined_rows} == dict(
        zip(left_rows, expected + [None] * 3)
    )


def test_runs_treat_null_as_a_value(spark, as_if_large):
    values = [None] * 30 + ["a"] + [None] * 2 + ["a"] * 40
    df = spark.createDataFrame(enumerate(values), "n int, v string")
    assert sorted(runs(df, [], ["n"], "v").collect()) == [
        (0, None, 1, 30, 30),
        (30, "a", 2, 1, 31),
        (31, None, 3, 2, 33),
        (33, "a", 4, 40, None),
    ]


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    df = spark.range(0, 100, numPartitions=7).filter(
        "id % 3 = 0 AND id NOT BETWEEN 20 AND 50"
    )
    with_partition_id_df = df.withColumn("task", F.spark_partition_id())
    numbered_rows = sorted(number_rows(with_partition_id_df, [], "task").collect())
    assert [row.sequence_no for row in numbered_rows] == list(range(df.count()))


def test_quadrant_counts_with_three_digit_ranks(spark):
    rng = Random(0)
    points = [(rng.randrange(-40, 40), rng.randrange(30)) for _ in range(300)]
    corners = rng.sample(list(product(range(-45, 45), range(-2, 32))), 1100)
    expected = []
    for x, y in corners:
        matching_ys = [py for px, py in points if px >= x and py <= y]
        expected.append(
            {
                "x": x,
                "y": y,
                "points": len(matching_ys),
                "min_y": min(matching_ys, default=None),
            }
        )
    input_dfs = (
        spark.createDataFrame(rows, "x long, y long") for rows in (points, corners)
    )
    assert_same_rows(count_points_in_quadrants(*input_dfs, []), expected)


def test_closest_words_match_brute_force_for_all_short_words(spark):
    words = [
        "".join(letters)
        for n in range(1, 5)
        for letters in product("aB\U0001f600", repeat=n)
    ]
    vocabulary = [word.swapcase() for word in Random(0).sample(words, 12)] + [
        "AAB",
        "ABa",
        "aBB",
        "ab",
    ]
    expected = []
    for word in words:
        distance, match = min(
            (models.edit_distance(word.lower(), term.lower()), term)
            for term in vocabulary
        )
        if distance <= 1:
            expected.append({"word": word, "match": match, "edits": distance})
    input_dfs = (
        spark.createDataFrame(zip(texts), "word string")
        for texts in (words, vocabulary)
    )
    assert_same_rows(find_closest_words(*input_dfs), expected)


CHAIN = [(n, n + 1) for n in range(100, 170)]
CYCLE = [(200 + n, 200 + (n + 1) % 9) for n in range(9)]
HUB = [edge for n in range(301, 330) for edge in ((300, n), (n, 300))]
LADDER = [(400 + n, 400 + n // 2 * 2 + step) for n in range(24) for step in (2, 3)]
RANDOM_GRAPH = Random(0).sample(list(product(range(40), repeat=2)), 60)
EDGES = CHAIN + CYCLE + HUB + LADDER + RANDOM_GRAPH + [(500, 500), (204, 150)]


def build_adjacency_list(edges) -> dict[int, list[int]]:
    neighbors = defaultdict(list)
    for source, target in edges:
        neighbors[source].append(target)
    return dict(neighbors)


@pytest.fixture(params=["small", "as if large"])
def edges(spark, request):
    if request.param != "small":
        request.getfixturevalue("as_if_large")
    return spark.createDataFrame(EDGES, "source long, target long")


def test_shortest_paths(edges):
    neighbors = build_adjacency_list(EDGES)
    expected = [
        {"source": source, "target": target, "depth": depth}
        for source in neighbors
        for target, depth in models.distances(neighbors, source).items()
        if depth
    ]
    assert_same_rows(graph.shortest_paths(edges), expected)


def test_nearest_goals(spark, edges):
    neighbors = build_adjacency_list(EDGES)
    goals = {3, 4, 5, 170, 310, 311, 424, 425}
    expected = []
    for node in neighbors.keys() - goals:
        distances = models.distances(neighbors, node)
        reachable_goals = [
            (hops, goal) for goal, hops in distances.items() if goal in goals
        ]
        if reachable_goals:
            expected.append(
                {
                    "node": node,
                    "goal": min(reachable_goals)[1],
                    "hops": min(reachable_goals)[0],
                }
            )
    nearest_df = graph.find_nearest_goals(
        edges, spark.createDataFrame(zip(goals), "node long")
    )
    assert_same_rows(nearest_df, expected)


def test_nearer_goal_on_branching_path_replaces_goal_at_end_of_chain(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "_STEPS_PER_FOLD", 2)
    chain_edges = [(0, 10), *((n, n + 1) for n in range(10, 19))]
    branch_edges = [edge for n in range(-1, 3) for edge in ((n, n + 1), (n, 99))]
    edges_df = spark.createDataFrame(
        chain_edges + branch_edges, "source long, target long"
    )
    nearest_df = graph.find_nearest_goals(
        edges_df, spark.createDataFrame([(3,), (19,)], "node long")
    )
    expected = [
        *((n, 3, 3 - n) for n in range(-1, 3)),
        *((n, 19, 19 - n) for n in range(10, 19)),
    ]
    assert sorted(nearest_df.collect()) == expected


def test_nearest_goal_search_writes_only_frontier_per_iteration(spark, monkeypatch):
    written_row_counts = []
    original_write = workspace.write_table

    def write_spy(df, path):
        table = original_write(df, path)
        written_row_counts.append(pq.read_table(path.removeprefix("file:")).num_rows)
        return table

    monkeypatch.setattr(workspace, "write_table", write_spy)
    unrelated_edges = [(n, n + step) for n in range(1000, 1500) for step in (1, 2)]
    edges_df = spark.createDataFrame(
        LADDER[12:] + unrelated_edges, "source long, target long"
    )
    assert (
        graph.find_nearest_goals(
            edges_df, spark.createDataFrame([(424,)], "node long")
        ).count()
        == 18
    )
    assert sum(written_row_counts) < 3 * len(unrelated_edges)


def test_connected_components(edges):
    neighbors = build_adjacency_list(
        e for a, b in EDGES if a != b for e in ((a, b), (b, a))
    )
    components = models.group_rows(
        collect_rows(graph.connected_components(edges)), "component"
    )
    assert sorted(
        sorted(row["node"] for row in rows) for rows in components.values()
    ) == sorted(
        map(
            sorted, {frozenset(models.distances(neighbors, node)) for node in neighbors}
        )
    )


def test_long_words_are_matched_without_truncation(spark):
    word = "".join(Random(0).choices("abc😀", k=60_000))
    word_lists = ([word[:1500] + word[1501:], word[:-2]], [word])
    input_dfs = (
        spark.createDataFrame(zip(words), "word string") for words in word_lists
    )
    assert find_closest_words(*input_dfs).collect() == [(word_lists[0][0], word, 1)]


@pytest.fixture
def most_equal_rows_salted(monkeypatch) -> list[int]:
    """Record each salted join's maximum count of identical rows, which share a salt bucket."""
    max_duplicate_counts = []
    original_split = skew.JoinSalter.split

    def split_spy(salter, df):
        max_duplicate_counts.append(
            df.groupBy(*df.columns).count().agg(F.max("count")).first()[0] or 0
        )
        return original_split(salter, df)

    monkeypatch.setattr(skew.JoinSalter, "split", split_spy)
    return max_duplicate_counts


def test_hub_node_produces_no_duplicate_edges_in_salted_join(
    spark, most_equal_rows_salted
):
    hub_edges_df = spark.range(1, 300).selectExpr("0L AS source", "id AS target")
    assert (
        graph.connected_components(hub_edges_df).select("component").distinct().count()
        == 1
    )
    assert max(most_equal_rows_salted) == 1


def test_variations_are_deduplicated_per_parent_before_join(
    spark, most_equal_rows_salted
):
    items_df = spark.range(300).selectExpr(
        *["id AS row_id", "string(id) AS _id", "string(id) AS SKU"],
        "string(NULL) AS attribute2Values",
        "IF(id = 0, 'variable', 'variation') AS type",
        "IF(id = 0, NULL, '0') AS Parent",
        "IF(id = 0, 'red, blue', 'red') AS attribute1Values",
    )
    assert get_missing_variations(items_df).collect() == [("0", "blue", "")]
    assert max(most_equal_rows_salted) == 1
