"""Work on whole records that must not grow into whole-record shuffles, sorts or hash tables."""

import pytest
from pyspark.sql import functions as F

from specweave.operators import catalog, groups, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_broadcasts(spark):
    """Only tables of up to 50 kB are sent to all workers, so that small inputs count as large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "50kb")
    yield
    spark.conf.set(name, before)


def _records(spark, n=50_000):
    """Records made up for the test: three makes of very different size, one of them NULL."""
    make = F.when(F.col("id") == 7, "rare").when(F.col("id") % 10 > 0, "common")
    return spark.range(n).select(F.col("id").alias("batch_id"), F.lit(0).alias("pos"), make.alias("make"),
                                 F.repeat(F.col("id").cast("string"), 20).alias("text"))


def test_latest_rows_are_found_before_whole_rows_are_compared(spark, small_broadcasts):
    key = F.col("batch_id") % 100
    rows = _records(spark).withColumns({"key": F.when(key > 0, key), "at": F.floor(F.col("batch_id") / 200)})
    latest = groups.latest_per_key(rows, ["key"], ["at", "pos"], ["text"])
    plan = _plan(latest)
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan
    # Two rows of each key share the greatest order; the larger text wins.
    got = {r["key"]: (r["at"], r["text"]) for r in latest.collect()}
    assert got == {k or None: (249, max(str(49_800 + k) * 20, str(49_900 + k) * 20)) for k in range(100)}


def test_latest_rows_are_dealt_over_all_tasks_before_they_are_sorted(spark):
    rows = _records(spark).withColumn("key", F.col("batch_id") % 100)
    plan = _plan(groups.latest_per_key(rows, ["key"], ["batch_id", "pos"], ["text"]))
    assert plan.rindex("SortAggregate") < plan.rindex("Exchange hashpartitioning")


def test_latest_row_of_a_key_without_any_order(spark):
    rows = spark.createDataFrame([("a", None, "x"), ("a", None, "y"), (None, 1, "z")], "k string, t int, p string")
    got = {r["k"]: (r["t"], r["p"]) for r in groups.latest_per_key(rows, ["k"], ["t"]).collect()}
    assert got == {"a": (None, "y"), None: (1, "z")}


def test_snapshot_diff_joins_only_the_latest_rows(spark, small_broadcasts):
    # Specifications made up for the test.
    rows = _records(spark).select(F.lit("m").alias("make"), (F.col("batch_id") % 100).cast("string").alias("model"),
                                  F.lit(2020).alias("year"), "text", "batch_id", "pos")
    snapshot = rows.withColumn("landed_at", F.col("batch_id"))
    loaded = rows.filter("model != '5'").select("*", F.col("batch_id").alias("loaded_at"), F.lit(1).alias("load_id"))
    loaded = loaded.withColumn("text", F.when(F.col("batch_id") == 49_907, "other").otherwise(F.col("text")))
    diff = catalog.snapshot_diff(snapshot, loaded, ["text"])
    assert _plan(diff).count("LeftSemi") == 2
    assert {(r["model"], r["change"]) for r in diff.collect()} == {("5", "added"), ("7", "changed")}


def test_duplicates_are_counted_without_keeping_texts(spark):
    rows = spark.createDataFrame([("a", None, 1), (None, "a", 1), ("a", None, 2), ("a", None, 1), ("", "a", 1)], "p string, q string, n int")
    report = quality.duplicate_report(rows)
    assert tuple(report.first()) == (5, 4, 1)
    assert "keys=[p#" not in _plan(report)
