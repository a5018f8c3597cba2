from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedline.catalog import JOBS
from feedline.operators.aggregates import top_k, with_sorted_position
from feedline.operators.deliveries import drop_repeated_rows, newest_delivery
from feedline.operators.joins import join_small
from feedline.operators.records import compute_once
from feedline.plans import voters

SCHEMA = "path STRING, offset BIGINT, line STRING, arrived_at TIMESTAMP_NTZ"
T1, T2 = datetime(2020, 1, 1), datetime(2020, 2, 1)


def test_sorted_position_splits_a_hot_key(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(30000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("title")
        )
        pos = with_sorted_position(df, ["title"])
        sizes = [r["count"] for r in pos.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 10000
        rows = pos.orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.pos for r in rows] == list(range(1, 30001))
    titles = [r.title for r in rows]
    assert titles == sorted(titles, key=lambda s: s.encode())


def test_top_k_orders_and_ranks(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "k STRING, n BIGINT")
    got = [tuple(r) for r in top_k(df, 3, [F.col("n").desc(), F.col("k")]).select("rank", "k").collect()]
    assert sorted(got) == [(1, "c"), (2, "a"), (3, "b")]


def test_join_small_uses_both_strategies(spark):
    big = spark.createDataFrame([(i % 5, i) for i in range(100)], "k INT, v INT")
    small = spark.createDataFrame([(k, k * 10) for k in range(4)], "k INT, w INT")
    broadcast = join_small(big, small, "k")
    shuffled = join_small(big, small, "k", max_bytes=2)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
    assert broadcast.count() == 80


def test_newest_delivery_rules(spark):
    rows = [
        ("a", 0, "old", None), ("a", 5, "old only", None),
        ("a", 0, "new", T1), ("a", 0, "new", T1),
        ("b", 0, "x", None), ("b", 0, "x", None), ("b", 2, None, None),
        ("c", 0, "first", T1), ("c", 0, "second", T2),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in newest_delivery(df).collect())
    assert got == [("a", 0, "new", T1), ("b", 0, "x", None), ("b", 2, None, None), ("c", 0, "second", T2)]
    kept = sorted(map(tuple, drop_repeated_rows(df).collect()), key=repr)
    assert len(kept) == 7


def test_compute_once_keeps_one_row_per_input(spark):
    df = spark.createDataFrame([("a,b",), (None,), ("",)], "line STRING")
    out = compute_once(df, parts=F.split("line", ","), n=F.length("line"))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("a,b", ["a", "b"], 3), (None, None, None), ("", [""], 0)], key=repr
    )


def test_voter_roll_prefers_later_arrival_path_and_offset(spark):
    # Made-up voter records for the test.
    rows = [
        ("p/2", 9, "1,Ann,F,30", None),
        ("p/1", 1, "1,Ann,F,31", T1),
        ("p/2", 1, "1,Ann,F,32", T1),
        ("p/2", 3, "1,Ann,F,33", T1),
        ("p/3", 0, "1,Ann,F,34,x", T2),
        ("p/1", 0, "2,Bo,M,40", None),
    ]
    roll = sorted(tuple(r) for r in voters.current_roll(spark.createDataFrame(rows, SCHEMA)).collect())
    assert roll == [("1", "Ann", "F", "33", T1), ("2", "Bo", "M", "40", None)]


def test_report_plans_prune_columns_and_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("token_count", "min_temperature_by_year", "reviews_per_user", "comedy_movies", "drama_romantic_count"):
        plan = JOBS[name](spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<line:string>" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_sorted_positions_over_many_partitions(spark, coalesce):
    n = 200_000
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": coalesce, "spark.sql.shuffle.partitions": "40"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(n, numPartitions=16).select(
            ((F.col("id") * 7919) % n).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other")
        )
        placed = with_sorted_position(rows, ["k"])
        found = placed.agg(F.count("*"), F.sum((F.col("pos") != F.col("k") + 1).cast("int")), F.countDistinct("other"))
        assert tuple(found.first()) == (n, 0, n)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_new_files_count_in_the_same_session(spark, tmp_path):
    folder = str(tmp_path / "landing.parquet")
    first = spark.createDataFrame([("a", 0, "old", T1), ("b", 0, "kept", T1)], SCHEMA)
    first.coalesce(1).write.parquet(folder)
    assert {r["line"] for r in newest_delivery(spark.read.parquet(folder)).collect()} == {"old", "kept"}
    pq.write_table(
        pa.table({"path": ["a"], "offset": [0], "line": ["new"], "arrived_at": pa.array([T2], pa.timestamp("us"))}),
        f"{folder}/part-later.parquet",
    )
    assert {r["line"] for r in newest_delivery(spark.read.parquet(folder)).collect()} == {"new", "kept"}


def test_voter_history_keeps_changes_only(spark):
    T0 = datetime(2019, 6, 1)
    # Made-up voter records for the test.
    rows = [
        ("p/0", 0, "1,Ann,F,29", None),
        ("p/1", 0, "1,Ann,F,30", T1),
        ("p/1", 0, "1,Ann,F,30", T1),
        ("p/2", 5, "1,Ann,F,30", T2),
        ("p/3", 0, "1,Ann Lee,F,30", datetime(2020, 3, 1)),
        ("p/1", 9, "2,Bo,M,40", T0),
        ("p/1", 12, "id,name,gender,age", T0),
    ]
    got = sorted(tuple(r) for r in voters.record_history(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [
        ("1", "Ann", "F", "29", None, T1, False),
        ("1", "Ann", "F", "30", T1, datetime(2020, 3, 1), False),
        ("1", "Ann Lee", "F", "30", datetime(2020, 3, 1), None, True),
        ("2", "Bo", "M", "40", T0, None, True),
    ]
