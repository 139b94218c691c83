"""Streaming catalogue jobs: landing, hourly outcomes, late arrivals, totals, progress.

Each builder takes a streaming DataFrame and returns a started query (or a DataFrame to
start).  Exactly-once output comes from Spark's file sink, whose commit log lists the
files of each finished micro-batch, together with a checkpoint folder per query; a query
restarted on the same checkpoint resumes where it stopped.  Sinks written with
``foreachBatch`` append into a folder per batch id, and their readers tolerate a batch
replayed after a failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from specweave import storage
from specweave.operators import responses as R
from specweave.operators.runs import planned_cells
from specweave.sources import landed

LATE_ALLOWANCE = "3 days"


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


@dataclass
class StreamOutput:
    path: str  # sink folder
    checkpoint: str  # checkpoint folder; restart a query on it to resume


def _run(writer, once: bool) -> StreamingQuery:
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _file_sink(df: DataFrame, out: StreamOutput, once: bool, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode).format("parquet")
        .option("path", out.path).option("checkpointLocation", out.checkpoint)
    )
    return _run(writer, once)


def landing_records(responses: DataFrame) -> DataFrame:
    """Records of each distinct usable response; a response id seen before is ignored."""
    once = responses.dropDuplicates(["response_id"])
    recs = R.flatten_records(
        R.with_records(once), keep=("response_id", "make", "year", "requested_at")
    )
    return recs.select("response_id", "make", "year", "pos", "record", "requested_at")


def land_responses(responses: DataFrame, out: StreamOutput, once: bool = False) -> StreamingQuery:
    """Land the records of arriving responses, exactly once per response."""
    return _file_sink(landing_records(responses), out, once)


def window_counts(responses: DataFrame) -> DataFrame:
    """Outcome counts per one-hour window of request time (UTC-aligned)."""
    st = F.col("status")
    return responses.groupBy(F.window("requested_at", "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(st == 200).alias("ok"),
        F.count_if(st == 429).alias("throttled"),
        F.count_if(st == 500).alias("server_errors"),
        F.count_if(st == 400).alias("client_errors"),
        F.count_if(st.isNull()).alias("transport_errors"),
    )


WINDOW_COUNTS = ["requests", "ok", "throttled", "server_errors", "client_errors", "transport_errors"]


def status_windows(responses: DataFrame, allowance: str = LATE_ALLOWANCE) -> DataFrame:
    """Hourly outcome counts by request time; a window closes once the watermark passes it.

    Responses may arrive up to ``allowance`` late; repeated response ids inside that
    allowance are counted once, and state older than the watermark is dropped.
    """
    once = responses.withWatermark("requested_at", allowance).dropDuplicatesWithinWatermark(["response_id"])
    return window_counts(once)


def emit_status_windows(responses: DataFrame, out: StreamOutput, once: bool = False) -> StreamingQuery:
    """Append each hourly window to the sink once its watermark has passed."""
    return _file_sink(status_windows(responses), out, once)


def final_watermark(query: StreamingQuery):
    """The event-time watermark after the query's last batch (None before any data)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return None if mark in (None, "1970-01-01T00:00:00.000Z") else mark


def status_windows_result(spark: SparkSession, out: StreamOutput, source: DataFrame, watermark) -> DataFrame:
    """All windows over the input so far: those emitted, plus those still open.

    A window is emitted once the watermark reaches its end; the open ones are counted
    from the source rows in the tail after the watermark (a filter pushed into the scan),
    so a bounded run reports every window exactly once.
    """
    closed = spark.read.parquet(out.path).select(F.col("window.start").alias("window_start"), *WINDOW_COUNTS)
    tail = source.select("response_id", "requested_at", "status")
    if watermark is not None:
        mark = F.to_timestamp(F.lit(watermark))
        tail = tail.filter(F.col("requested_at") >= mark - F.expr("INTERVAL 1 HOUR"))
        open_ = window_counts(tail.distinct()).filter(F.col("window.end") > mark)
    else:
        open_ = window_counts(tail.distinct())
    return closed.unionByName(open_.select(F.col("window.start").alias("window_start"), *WINDOW_COUNTS))


def late_responses(responses: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Distinct responses received more than ``max_delay_seconds`` after their request."""
    once = responses.dropDuplicates(["response_id"])
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return once.filter(delay_us > max_delay_seconds * 1_000_000).select(
        "response_id", "run_id", "make", "year", "requested_at", "received_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def flag_late_responses(responses: DataFrame, out: StreamOutput, once: bool = False) -> StreamingQuery:
    return _file_sink(late_responses(responses), out, once)


def _epoch_writer(path: str, prepare=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("append").parquet(f"{path}/epoch={epoch_id}")
    return write


def records_per_make(responses: DataFrame) -> DataFrame:
    """Running totals per request make over usable responses (each response once)."""
    once = R.classify(responses.dropDuplicates(["response_id"]))
    return once.filter("ok").groupBy("make").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("n_elements").cast("bigint").alias("records"),
        F.max("requested_at").alias("last_requested_at"),
    )


def update_records_per_make(responses: DataFrame, out: StreamOutput, once: bool = False) -> StreamingQuery:
    """Write the totals that changed in each micro-batch (update mode) to a batch folder."""
    writer = (
        records_per_make(responses).writeStream.outputMode("update")
        .option("checkpointLocation", out.checkpoint).foreachBatch(_epoch_writer(out.path))
    )
    return _run(writer, once)


def latest_totals(spark: SparkSession, out: StreamOutput, key: str = "make") -> DataFrame:
    """The newest total per key across batch folders (a replayed batch repeats rows)."""
    rows = spark.read.parquet(out.path).withColumn("epoch", F.col("epoch").cast("bigint"))
    newest = rows.groupBy(key).agg(F.max("epoch").alias("epoch"))
    return rows.join(newest, [key, "epoch"]).drop("epoch").distinct()


def _cell_progress(runs: DataFrame):
    cells = planned_cells(runs).withColumn("_planned", F.lit(True))

    def prepare(batch: DataFrame) -> DataFrame:
        c = R.classify(batch)
        planned = c.join(cells, ["run_id", "make", "year"], "left")
        answering = F.col("ok") & F.coalesce("_planned", F.lit(False))
        return planned.groupBy("run_id", "make", "year").agg(
            F.max(answering.cast("int")).cast("boolean").alias("answered"),
            F.max(F.when(answering, F.col("requested_at"))).alias("last_answer_at"),
        )
    return prepare


def track_run_progress(responses: DataFrame, runs: DataFrame, out: StreamOutput,
                       once: bool = False) -> StreamingQuery:
    """Per micro-batch, record which planned cells each run answered and when.

    Cell facts are combined with max, so a replayed batch changes nothing.  The static
    plan (one row per cell of each run) grows with the number of runs, so it is joined
    normally and adaptive execution broadcasts it only when it is small.
    """
    writer = (
        responses.dropDuplicates(["response_id"]).writeStream.outputMode("append")
        .option("checkpointLocation", out.checkpoint).foreachBatch(_epoch_writer(out.path, _cell_progress(runs)))
    )
    return _run(writer, once)


def run_progress(spark: SparkSession, out: StreamOutput, runs: DataFrame) -> DataFrame:
    """Per run with a response so far: answered cells, planned cells, last answer time."""
    cells = spark.read.parquet(out.path).groupBy("run_id", "make", "year").agg(
        F.max(F.col("answered").cast("int")).alias("answered"), F.max("last_answer_at").alias("last_answer_at")
    )
    per_run = cells.groupBy("run_id").agg(
        F.sum("answered").cast("bigint").alias("answered_cells"), F.max("last_answer_at").alias("last_answer_at")
    )
    planned = planned_cells(runs).groupBy("run_id").agg(F.count(F.lit(1)).alias("planned_cells"))
    return per_run.join(planned, "run_id", "left").select(
        "run_id", "answered_cells", F.coalesce("planned_cells", F.lit(0)).cast("bigint").alias("planned_cells"),
        "last_answer_at",
    )


def landed_doc_records(docs: DataFrame) -> DataFrame:
    """Records of each newly landed file (each doc once), with make, model and year."""
    once = docs.dropDuplicates(["doc_id"])
    recs = landed.doc_records(once)
    return recs.select("doc_id", "pos", *landed.catalog_fields("record", ["make", "model", "year"]))


def unreadable_docs(docs: DataFrame) -> DataFrame:
    once = docs.dropDuplicates(["doc_id"])
    return landed.readability(once).filter(~F.col("readable")).select("doc_id", "path")


def ingest_landed_docs(docs: DataFrame, records_out: StreamOutput, quarantine_out: StreamOutput,
                       once: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over the landed-file stream: records of readable files, and the
    unreadable files set aside.  Each has its own checkpoint, so each file is read once."""
    return (
        _file_sink(landed_doc_records(docs), records_out, once),
        _file_sink(unreadable_docs(docs), quarantine_out, once),
    )


def outputs(spark: SparkSession, name: str) -> StreamOutput:
    root = storage.work_dir(spark, name)
    return StreamOutput(f"{root}/out", f"{root}/checkpoint")
