"""API response operators: classify responses, decode bodies, flatten and summarise batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.functions.jsonbody import array_length, json_objects
from specweave.operators.groups import top_n_per_group

OK_STATUS = 200


def dedupe_responses(df: DataFrame, key: str = "response_id") -> DataFrame:
    """Drop repeated log rows.  Rows sharing ``key`` are exact copies, so a hash distinct
    over the row removes them (no sort, unlike keeping one row per key)."""
    return df.distinct()


def _flags(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Classified responses without their bodies, copies removed after the body is gone."""
    c = classify(df)
    return c.select(*keep, "status", "n_elements", "ok", "reason").distinct()


def classify(df: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Add ``n_elements`` (array size when the body is wholly one JSON array), ``ok`` and ``reason``.

    ``ok`` is status 200 with such a body (an empty array counts).  ``reason`` names the
    failure: "transport" (NULL status), "status" (not 200) or "malformed" (200 with a body
    that is NULL or not a JSON array); NULL for usable responses.
    """
    n = F.when(F.col(status) == OK_STATUS, array_length(body))
    ok = F.coalesce(n.isNotNull(), F.lit(False))
    reason = (
        F.when(F.col(status).isNull(), F.lit("transport"))
        .when(F.col(status) != OK_STATUS, F.lit("status"))
        .when(~ok, F.lit("malformed"))
    )
    return df.withColumns({"n_elements": n, "ok": ok, "reason": reason})


def split_responses(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, failed) responses; failed rows carry ``reason``.  Nothing is dropped silently."""
    c = classify(df)
    return c.filter("ok"), c.filter(~F.col("ok"))


def failed_responses(df: DataFrame) -> DataFrame:
    """Every unusable response: response_id, run_id, make, year, attempt, status, reason."""
    c = _flags(df, ["response_id", "run_id", "make", "year", "attempt"])
    return c.filter(~F.col("ok")).select(
        "response_id", "run_id", "make", "year", "attempt", "status", "reason"
    )


def batch_sizes(df: DataFrame) -> DataFrame:
    """Usable, non-empty responses with their element counts (arrays over 30 counted whole)."""
    c = _flags(df, ["response_id", "make", "year"])
    return c.filter(F.col("ok") & (F.col("n_elements") > 0)).select(
        "response_id", "make", "year", F.col("n_elements").cast("int").alias("records")
    )


def with_records(df: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Add ``records``: the body's objects as key-to-text maps, for status 200 bodies that are
    wholly a JSON array of objects (NULL otherwise)."""
    return df.withColumn("records", F.when(F.col(status) == OK_STATUS, json_objects(body)))


def split_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(responses with ``records``, failed ones with ``reason``).

    Beside the reasons of :func:`classify`, an array that holds anything but objects is a
    failure ("not records"), so every response is in one of the two.
    """
    c = classify(with_records(df))
    no_records = F.when(F.col("records").isNull(), F.lit("not records"))
    c = c.withColumn("reason", F.coalesce("reason", no_records))
    return c.filter("reason IS NULL"), c.filter("reason IS NOT NULL")


def drop_empty(df: DataFrame, array_col: str = "records") -> DataFrame:
    """Drop batches whose record array is empty (or NULL)."""
    return df.filter(F.size(array_col) > 0)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all of batches held as separate DataFrames, keys missing in some as NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def flatten_records(
    df: DataFrame, keep: Sequence[str] = ("response_id",), records: str = "records"
) -> DataFrame:
    """One row per element of the record arrays: ``keep`` columns, ``pos`` and ``record``.

    Empty arrays and NULL arrays give no rows (union all of the batches, duplicates kept).
    """
    return df.select(*keep, F.posexplode(records).alias("pos", "record")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def parse_records(df: DataFrame, keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """Decode usable responses (after dropping repeated rows) into one row per record."""
    return flatten_records(with_records(dedupe_responses(df)), keep)


def first_records(
    df: DataFrame, n: int = 30, keys: Sequence[str] = ("make", "year")
) -> DataFrame:
    """At most the first ``n`` records per request make and year.

    Order: requested_at, response_id, then place in the array.  Records of one response
    share a salt bucket, so the two-phase top-n never splits a response.
    """
    recs = parse_records(df, keep=("make", "year", "response_id", "requested_at"))
    order = [F.col("requested_at"), F.col("response_id"), F.col("pos")]
    top = top_n_per_group(recs, list(keys), order, n)
    return top.select("make", "year", "response_id", "pos", F.col("rank").cast("int"), "record")


def record_keys(records: DataFrame, record: str = "record") -> DataFrame:
    """Distinct keys present (with a non-null value) in any record; only key names."""
    return records.select(F.explode(F.map_keys(record)).alias("key")).distinct()


def records_to_table(
    records: DataFrame,
    keep: Sequence[str] = ("response_id", "pos"),
    record: str = "record",
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Turn record maps with differing keys into columns: one text column per key, by name.

    The key set is found with a distributed distinct; only key names reach the driver.
    A record lacking a key has NULL there.  Pass ``keys`` to use a known schema instead.
    """
    if keys is None:
        keys = sorted(r["key"] for r in record_keys(records, record).collect())
    return records.select(*keep, *[F.col(record).getItem(k).alias(k) for k in keys])


def keys_by_make(df: DataFrame) -> DataFrame:
    """Per request make and record key: records holding it and the first request time."""
    recs = parse_records(df, keep=("make", "requested_at"))
    keyed = recs.select("make", "requested_at", F.explode(F.map_keys("record")).alias("key"))
    return keyed.groupBy("make", "key").agg(
        F.count(F.lit(1)).alias("records"), F.min("requested_at").alias("first_seen")
    )


def status_summary(df: DataFrame) -> DataFrame:
    """Per run: requests, retries, ok, empty, failed, transport errors, records, first/last."""
    c = _flags(df, ["response_id", "run_id", "attempt", "requested_at"])
    return (
        c.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if("ok").alias("ok"),
            F.count_if(F.col("ok") & (F.col("n_elements") == 0)).alias("empty"),
            F.count_if(F.col("status").isNull()).alias("transport_errors"),
            F.coalesce(F.sum(F.when(F.col("ok"), F.col("n_elements"))), F.lit(0)).cast("bigint").alias("records"),
            F.min("requested_at").alias("first_request"),
            F.max("requested_at").alias("last_request"),
        )
        .withColumn("failed", F.col("requests") - F.col("ok"))
        .select("run_id", "requests", "retries", "ok", "empty", "failed",
                "transport_errors", "records", "first_request", "last_request")
    )


def log_dedupe(df: DataFrame) -> DataFrame:
    """Each logged request once, with ``copies``, the number of log rows holding it."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def retry_outcomes(df: DataFrame) -> DataFrame:
    """Per failure status (NULL as -1): failures, rescued by a later ok attempt, rescue_rate.

    The best ok attempt per cell is an aggregate joined back on the cell key, so no cell
    is gathered into one task.
    """
    c = _flags(df, ["response_id", "run_id", "make", "year", "attempt"])
    cell = ["run_id", "make", "year"]
    last_ok = c.filter("ok").groupBy(*cell).agg(F.max("attempt").alias("_ok_attempt"))
    failed = c.filter(~F.col("ok")).join(last_ok, cell, "left")
    rescued = F.coalesce(F.col("_ok_attempt") > F.col("attempt"), F.lit(False))
    return (
        failed.groupBy(F.coalesce("status", F.lit(-1)).alias("status"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_if(rescued).alias("rescued"))
        .withColumn("rescue_rate", (F.col("rescued") / F.col("failures")).cast("double"))
    )
