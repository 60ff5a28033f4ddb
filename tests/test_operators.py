"""Tests comparing the skew-safe operators with naive, single-task equivalents."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, nullif, spark_partition_id

from broadsheet.operators import day_ranges, graph, joins, ranking, sequences, skew
from broadsheet.session import fixed_partitioning, materialize, overriding
from tests.by_hand import group_by
from tests.support import assert_rows_equal, parse_timestamp, get_physical_plan

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def log(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    rng = random.Random(1)
    values = [-900, 0, 5, 5, 5, 6]
    rows = [(n % 2 * rng.randrange(40), n, rng.choice(values)) for n in range(900)]
    return spark.createDataFrame(rows, "key int, n int, value bigint")


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, log, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    lookup_df = spark.range(0, 40, 3).selectExpr("int(id) AS key", "id * 2 AS found")
    assert_rows_equal(
        skew.salted_join(log, lookup_df, ["key"], ["n"], how),
        log.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark):
    key_expr = "element_at(array(0, NULL, id), int(id % 3) + 1) AS key"
    df = spark.range(30_000).selectExpr("id", key_expr)
    lookup_df = (
        spark.range(30_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("found"))
    )
    with overriding(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = skew.salted_join(df, lookup_df, ["key"], ["id"], "left")
        assert (
            get_max_partition_fraction(joined_df.filter("coalesce(found, id) >= 0"))
            < 0.25
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000, True), (100, False)])
def test_semi_join_broadcasts_keys_only_below_size_limit(
    spark, log, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with overriding(spark, NO_AQE_OR_BROADCAST_CONF):
        keys_df = spark.range(20).selectExpr("int(id % 10) AS key")
        matched_df = joins.semi_join(log, keys_df, lambda df: df.groupBy("key").count())
        assert ("SortMergeJoin" not in get_physical_plan(matched_df)) == is_broadcast
        assert_rows_equal(
            matched_df, log.filter("key < 10").groupBy("key").count().collect()
        )


@pytest.mark.parametrize(
    ("words", "most_passing"), [(joins.BITMAP_WORDS, 1_010), (2, 20_000)]
)
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(1_000).selectExpr("int(nullif(id, 0)) AS key")
    candidates_df, unmatched_df = joins.split_by_keys(df, keys_df)
    assert unmatched_df.filter("key IS NULL OR key < 1000").isEmpty()
    assert candidates_df.count() == 20_000 - unmatched_df.count() <= most_passing


def test_hot_key_threshold_decreases_with_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    df = spark.range(100_000).selectExpr("id", "if(id < 50, 0, id) AS key")
    for num_partitions, is_salted in ((8, False), (4_000, True)):
        with overriding(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            joined_df = skew.salted_join(
                df, df.select("key").distinct(), ["key"], ["id"]
            )
            assert ("_salt" in get_physical_plan(joined_df)) == is_salted


def test_group_totals_match_window_aggregates_without_skew(spark, log, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    log = log.withColumn("key", nullif("key", lit(3)))
    window = Window.partitionBy("key")
    expected_df = log.select("*", F.sum("value").over(window), F.min("n").over(window))
    totals_df = skew.with_group_totals(
        log, ["key"], ["n"], sum=(F.sum, "value"), min=(F.min, "n")
    )
    assert_rows_equal(totals_df, expected_df.collect())
    with overriding(spark, NO_AQE_OR_BROADCAST_CONF):
        assert get_max_partition_fraction(totals_df.filter("min >= 0")) < 0.3
        assert (
            get_physical_plan(totals_df.select("*")).count("Exchange hashpartitioning")
            == 3
        )


@pytest.mark.parametrize("slice_size", [1, 10])
def test_with_previous_matches_lag_across_slices(spark, log, monkeypatch, slice_size):
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", slice_size)
    expected_df = log.select("n", lag("n").over(Window.partitionBy("key").orderBy("n")))
    lagged_df = sequences.with_previous(log, ["key"], ["n"], ["n"])
    assert_rows_equal(lagged_df.select("n", "previous.n"), expected_df.collect())
    with overriding(spark, NO_AQE_OR_BROADCAST_CONF):
        assert get_max_partition_fraction(lagged_df.filter("previous.n >= 0")) < 0.3


@pytest.mark.parametrize("slice_size", [1, 7, 10_000])
def test_consecutive_runs_are_merged_across_slices(log, monkeypatch, slice_size):
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", slice_size)
    expected = []
    for key, rows in group_by(log.collect(), lambda row: row.key).items():
        runs = [list(run) for _, run in groupby(rows, lambda row: row.value)]
        starts = [run[0].n for run in runs] + [None]
        for run_no, run in enumerate(runs, 1):
            expected.append(
                (
                    key,
                    run_no,
                    run[0].value,
                    len(run),
                    run[0].n,
                    run[-1].n,
                    starts[run_no],
                )
            )
    runs_df = sequences.consecutive_runs(log, ["key"], ["n"], "value")
    columns = ("key", "run_no", "value", "length", "first.n", "last.n", "next.n")
    assert_rows_equal(runs_df.select(*columns), expected)


def test_rows_are_numbered_across_partitions(spark, log):
    with overriding(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = ranking.number_in_order(log, "place", [desc("value"), "n"])
    sorted_rows = sorted(log.collect(), key=lambda row: (-row.value, row.n))
    assert_rows_equal(
        numbered_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )
    assert (
        ranking.number_rows(numbered_df, "again", first=11)
        .filter("again <> place + 10")
        .isEmpty()
    )
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_exact_percentiles(log):
    scaled_df = log.withColumn("value", expr("value * n"))
    expected = [
        (
            key,
            *(
                sorted(r.value for r in rows)[-(-p * len(rows) // 100) - 1]
                for p in (1, 50, 95)
            ),
        )
        for key, rows in group_by(scaled_df.collect(), lambda row: row.key).items()
    ]
    assert_rows_equal(
        ranking.exact_percentiles(scaled_df, ["key"], "value", a=1, b=50, c=95),
        expected,
    )


def test_aggregates_are_exact_for_all_short_date_ranges(spark):
    days = [date(1969, 12, 25) + timedelta(days=n) for n in range(20)]
    times = ("00:00:00", "23:59:59", "23:59:59.000001")
    events = [
        (parse_timestamp(f"{day} {time}"), day.day * len(time) % 7)
        for day in days
        for time in times
    ]
    events_df = spark.createDataFrame(events, "time timestamp_ntz, value int")
    date_ranges = [(first, last) for first in days for last in days]
    ranges_df = spark.createDataFrame(date_ranges, "first_day date, last_day date")

    totals_df = day_ranges.totals_per_range(
        ranges_df, events_df, "time", rows_in=(F.sum, lit(1))
    )
    distinct_counts_df = day_ranges.distinct_per_range(
        ranges_df, events_df, "time", "value", "values"
    )
    expected = []
    for first, last in date_ranges:
        if values := [
            v
            for ts, v in events
            if parse_timestamp(f"{first}") <= ts <= parse_timestamp(f"{last} 23:59:59")
        ]:
            expected.append((first, last, len(values), len(set(values))))
    assert_rows_equal(
        totals_df.join(distinct_counts_df, list(day_ranges.RANGE_COLUMNS), "full"),
        expected,
    )


def test_label_propagation_lowers_existing_labels(spark):
    links = [("a", ["b", "a"]), ("b", ["c"]), ("c", ["d", "a"])]
    pages_df = spark.createDataFrame(links, "url string, targets array<string>")
    seeds_df = spark.createDataFrame([("a", 0), ("c", 5)], "url string, hops int")
    labels_df = graph.propagate_min_labels(
        pages_df, seeds_df, {"hops": col("hops") + 1}
    )
    assert_rows_equal(labels_df, [("a", 0), ("b", 1), ("c", 2), ("d", 3)])


def test_label_propagation_on_chain_does_not_materialize_all_labels_per_hop(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    monkeypatch.setattr(graph, "HOPS_PER_MERGE", 5)
    pages_df = spark.range(12).selectExpr("id AS url", "array(id + 1, 0) AS targets")
    seeds_df = spark.range(1).selectExpr("id AS url", "0 AS hops")
    labels_df = graph.propagate_min_labels(
        pages_df, seeds_df, {"hops": col("hops") + 1}
    )
    assert_rows_equal(labels_df, [(n, n) for n in range(13)])
    assert sum(row_counts) <= 2 * 13


def test_fixed_partitioning_survives_checkpoints_and_restores_session_conf(spark, log):
    with fixed_partitioning(log):
        counts_df = materialize(log.groupBy("key").count())
        sums_df = materialize(log.groupBy("key").sum("value"))
        assert "Exchange" not in get_physical_plan(counts_df.join(sums_df, "key"))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_connected_components_on_long_chain_and_star(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((600, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 601)
    ]
    assert_rows_equal(
        graph.connected_components(spark.createDataFrame(edges, "node int, root int")),
        expected,
    )
