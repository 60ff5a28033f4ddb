"""Tests for the table, bucket, database and Kafka sources, with a focus on failure handling."""

from __future__ import annotations

import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from broadsheet.plans.news.reading import filter_articles_by_date
from broadsheet.sources import tables
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.folders import HadoopFolder
from broadsheet.sources.inputs import (
    split_by_date_range,
    read_input,
    repartition_if_skewed,
)
from broadsheet.sources.stores import KeyRange, Store, open_store
from broadsheet.sources.tables import BatchId, KeyedTable, Table
from broadsheet.sources.topic import Topic, normalize_kafka_records
from tests.by_hand import landing_key
from tests.support import (
    assert_rows_equal,
    create_input_df,
    get_physical_plan,
    read_files,
    write_files,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_repartitions_only_skewed_input(spark, monkeypatch):
    monkeypatch.setattr("broadsheet.sources.inputs.parallelism", lambda _: 8)
    balanced_df = spark.range(1_600, numPartitions=16)
    assert repartition_if_skewed(balanced_df) is balanced_df
    skewed_df = balanced_df.union(spark.range(800, numPartitions=1))
    sizes_df = repartition_if_skewed(skewed_df).groupBy(spark_partition_id()).count()
    assert sizes_df.agg(F.max("count") < 200, F.sum("count")).first() == (True, 2_400)


def test_failed_write_leaves_table_unchanged(spark, out):
    table = Table(spark, out, "id bigint")
    assert_rows_equal(table.read(), [])
    table.append(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).filter("id < 99 OR boolean(raise_error('broken row'))")
        )
    assert_rows_equal(Table(spark, out, "id bigint").read(), [(0,), (1,)])


def test_self_overwrite_preserves_earlier_snapshots(spark, out):
    table = Table(spark, out, "id bigint")
    snapshot_df = table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert_rows_equal(table.read().union(snapshot_df), [(0,), (1,), (5,), (6,)])


def test_append_is_idempotent_per_stream_and_batch(spark, out):
    schema = "stream string, number int"
    for stream, batch_number in [
        ("a", 0),
        ("a", 1),
        ("a", 1),
        ("b", 0),
        ("a", 1),
        ("b", 0),
    ]:
        batch_df = spark.createDataFrame([(stream, batch_number)], schema)
        Table(spark, out, schema).append(batch_df, BatchId(stream, batch_number))
    assert_rows_equal(Table(spark, out, schema).read(), [("a", 0), ("a", 1), ("b", 0)])


def test_date_range_splits_cover_all_rows_and_push_down_filters(spark, data):
    batches = list(
        split_by_date_range(
            read_input(spark, data.dir, "page_fetches"), "fetched_at", 3
        )
    )
    assert sum(batch_df.count() for batch_df in batches) == len(data["page_fetches"])
    assert "GreaterThanOrEqual(fetched_at,2025-03-03" in get_physical_plan(batches[0])


def test_replace_days_preserves_other_partitions_and_supports_pruning(spark, out):
    schema = "id int, day date"
    table = Table(spark, out, schema, divided_by="day")
    table.append(spark.createDataFrame([(1, MONDAY), (2, TUESDAY), (3, None)], schema))
    table.replace_days(spark.createDataFrame([(4, None)], schema), [MONDAY, None])
    assert_rows_equal(table.read(), [(2, TUESDAY), (4, None)])
    assert table.days() == {TUESDAY, None}
    filtered_df = table.read().filter("day > '2025-01-01'")
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(filtered_df)


def test_upserts_survive_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 3)
    table = KeyedTable(spark, out, "id bigint, version int", ["id"])
    folder_counts = []
    for version in range(7):
        table.upsert(spark.range(7 - version).withColumn("version", lit(version)))
        assert_rows_equal(
            table.read(), [(key, min(version, 6 - key)) for key in range(7)]
        )
        folder_counts.append(
            len({Path(path).parent for path in table.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 2, 3, 3, 4, 2]


def test_small_key_lookup_uses_broadcast_join_before_shuffle(spark, out):
    table = KeyedTable(spark, out, "id bigint, version int", ["id"])
    for version in range(2):
        table.upsert(spark.range(5 - version).withColumn("version", lit(version)))
    matched_df = table.matching(spark.range(3, 9))
    plan = get_physical_plan(matched_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert_rows_equal(matched_df, [(3, 1), (4, 0)])


def test_compaction_preserves_date_partitions_and_stream_progress(
    spark, out, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 3)
    table = Table(spark, out, "id int, day date", divided_by="day")
    rows = [(0, MONDAY), (1, None), (2, MONDAY)]
    for n in (0, 1, 1, 2):
        table.append(
            spark.createDataFrame([rows[n]], "id int, day date"), BatchId("stream", n)
        )
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read([None]), [rows[1]])


def test_publish_does_not_overwrite_existing_file(spark, out):
    folder = HadoopFolder(spark, out)
    folder.publish("mark", "first")
    with pytest.raises(FileExistsError):
        folder.publish("mark", "second")
    assert folder.read("mark") == "first"


def test_bucket_round_trips_keys_and_contents(spark, data, out):
    bucket = Bucket(spark, out)
    objects = data["bucket_objects"]
    assert bucket.put(create_input_df(spark, "bucket_objects", objects)) == len(objects)
    assert read_files(out) == {item["object_key"]: item["body"] for item in objects}
    assert_rows_equal(
        bucket.read(bucket.list()).select("object_key", "body"), read_files(out).items()
    )


def test_files_are_written_in_small_batches(spark, out, monkeypatch):
    batch_count = spark.sparkContext.accumulator(0)

    def for_each_row_spy(store, action, batch):
        batch_count.add(1)
        return [action(store, *row.values()) for row in batch.to_pylist()]

    monkeypatch.setattr("broadsheet.sources.bucket._for_each_row", for_each_row_spy)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    files_df = spark.range(60, numPartitions=1).selectExpr("string(id) AS object_key")
    assert Bucket(spark, out).put(files_df.withColumn("body", lit("x" * 100_000))) == 60
    assert read_files(out) == {str(n): b"x" * 100_000 for n in range(60)}
    assert batch_count.value >= 6
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_parallel_listing_is_balanced_and_includes_boundary_keys(spark, out):
    boundary_keys = [
        f"unprocessed/{n:x}000{suffix}"
        for n in range(16)
        for suffix in (".", "0/a", "/x/y")
    ]
    keys = [
        *map(landing_key, map(str, range(400))),
        *boundary_keys,
        "processed/8000",
        "top",
        "zz/é",
    ]
    keys.append("_drafts/keep")
    write_files(out, dict.fromkeys([*keys, "_drafts/a/" + "a0" * 16], b""))
    bucket = Bucket(spark, out)
    assert_rows_equal(bucket.list().select("object_key"), [(key,) for key in keys])
    top_level_df = bucket.list("unprocessed/", recursive=False)
    partition_sizes = [
        row["count"]
        for row in top_level_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 416
    assert max(partition_sizes) <= 2 * 416 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_listing_of_unknown_size_is_not_broadcast(spark, out):
    keys_df = spark.range(10**9).selectExpr("string(id) AS object_key")
    assert "Broadcast" not in get_physical_plan(
        keys_df.join(Bucket(spark, out).list(), "object_key")
    )


def test_store_lists_generic_arrow_filesystem(out):
    write_files(out, {"in/a": b"12", "in/deep/b": b"", "other": b""})
    store = Store(LocalFileSystem(), out)
    for recursive, expected in (
        (False, [("in/a", 2)]),
        (True, [("in/a", 2), ("in/deep/b", 0)]),
    ):
        assert (
            sorted(entry[:2] for entry in store.entries("in/", KeyRange(), recursive))
            == expected
        )
    assert not list(store.entries("missing/", KeyRange(), deep=True))


def test_s3_listing_uses_key_range_and_session_settings(monkeypatch):
    # The client, endpoint and credentials are fake; no network requests are made.
    stored_keys = [
        f"lake/in/{name}" for name in ("1", "2", "3/", "3/deep", "4", "5", "6")
    ]
    client_options, listed_keys = [], []

    def fake_paginate(Bucket, Prefix, StartAfter):
        assert (Bucket, Prefix) == ("news", "lake/in/")
        for key in (key for key in stored_keys if key > StartAfter):
            listed_keys.append(key)
            yield {"Contents": [{"Key": key, "Size": 0, "LastModified": None}]}

    def fake_client(service, **options):
        client_options.append(options)
        return SimpleNamespace(
            get_paginator=lambda _: SimpleNamespace(paginate=fake_paginate)
        )

    monkeypatch.setitem(sys.modules, "boto3", SimpleNamespace(client=fake_client))
    monkeypatch.setitem(sys.modules, "botocore.config", SimpleNamespace(Config=dict))
    settings = {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.endpoint.region": "us-east-1",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.proxy.host": "proxy.example",
        "fs.s3a.proxy.port": "3128",
    }
    store = open_store("s3a://news/lake", settings.get)
    entries = store.entries("in/", KeyRange("in/1", "in/4"), deep=False)
    assert [entry[0] for entry in entries] == ["in/2", "in/4"]
    assert listed_keys == stored_keys[1:6]
    assert client_options[0]["endpoint_url"] == "http://store.example:9000"
    assert client_options[0]["config"] == {
        "proxies": dict.fromkeys(["http", "https"], "http://proxy.example:3128"),
        "s3": {"addressing_style": "path"},
    }


def test_s3_store_requires_boto3(monkeypatch):
    monkeypatch.setitem(sys.modules, "boto3", None)
    with pytest.raises(ImportError):
        open_store("s3a://news/lake", {}.get)


def test_bucket_rejects_path_traversal_keys(spark, out):
    traversal_df = create_input_df(
        spark, "bucket_objects", [{"object_key": "a/../../b", "body": b""}]
    )
    with pytest.raises(PySparkException, match="inside the bucket"):
        Bucket(spark, out).put(traversal_df)


def test_move_is_idempotent_but_raises_on_missing_file(spark, out):
    write_files(out, {"a": b"1"})
    bucket = Bucket(spark, out)
    schema = "source_key string, object_key string"
    for _ in range(2):
        bucket.move(spark.createDataFrame([("a", "x/b")], schema))
    assert read_files(out) == {"x/b": b"1"}
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        bucket.move(spark.createDataFrame([("a", "c")], schema))


def test_kafka_records_are_normalized_to_input_schema(spark):
    kafka_df = spark.sql(
        "SELECT binary(NULL) AS key, binary('v') AS value, 2 AS partition, 7L AS offset,"
        " timestamp_millis(1234) AS timestamp"
    )
    assert (
        normalize_kafka_records(kafka_df).dtypes
        == create_input_df(spark, "topic_messages", []).dtypes
    )
    assert_rows_equal(normalize_kafka_records(kafka_df), [(7, 2, 1234, None, b"v")])
    assert Topic("broker:9092").source_options(10) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "info-news",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
