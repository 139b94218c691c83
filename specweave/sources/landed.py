"""Landed raw files (JSON arrays in .json files, JSON Lines in .jsonl files) as records.

Files arrive as rows of (doc_id, path, content).  Parsing is expression-only: a .json
file may hold several arrays separated by white space, each line of a .jsonl file is one
object, and a leading byte-order mark is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specweave.functions.jsonbody import json_object, json_object_arrays, strip_bom
from specweave.schema import CATALOG_COLUMNS

_BLANK = r"^\s*$"


def _is_json(path: str = "path") -> Column:
    return F.col(path).endswith(".json")


def _is_jsonl(path: str = "path") -> Column:
    return F.col(path).endswith(".jsonl")


def _lines(text: Column) -> Column:
    """Array of (line_no, line, record) for every line; record NULL unless a JSON object."""
    return F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            line.alias("line"),
            F.when(~line.rlike(_BLANK), json_object(line)).alias("record"),
        ),
    )


def parse_docs(docs: DataFrame, content: str = "content") -> DataFrame:
    """Add the parse of each landed file.

    ``blank``: content empty or only white space.  For .json files ``arrays`` holds the
    record arrays (NULL when the text is not wholly arrays of objects).  For .jsonl files
    ``lines`` holds every line with its number and record.
    """
    text = strip_bom(content)
    return docs.withColumns({
        "blank": F.coalesce(text.rlike(_BLANK), F.lit(True)),
        "arrays": F.when(_is_json(), json_object_arrays(text)),
        "lines": F.when(_is_jsonl(), _lines(text)),
    })


def _good_lines(lines: Column) -> Column:
    return F.filter(lines, lambda x: ~x["line"].rlike(_BLANK) & x["record"].isNotNull())


def _bad_lines(lines: Column) -> Column:
    return F.filter(lines, lambda x: ~x["line"].rlike(_BLANK) & x["record"].isNull())


def file_records(parsed: DataFrame) -> Column:
    """Records of a parsed file in order: all array elements, or the good .jsonl lines."""
    return F.when(_is_json(), F.flatten("arrays")).when(
        _is_jsonl(), F.transform(_good_lines(F.col("lines")), lambda x: x["record"])
    )


def catalog_fields(record: str | Column = "record", keys: Sequence[str] = CATALOG_COLUMNS) -> list[Column]:
    rec = F.col(record) if isinstance(record, str) else record
    return [rec.getItem(k).alias(k) for k in keys]


def json_array_records(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per element of the .json files that parse wholly: keep columns, pos, record.

    pos runs over all arrays of a file in order; files that fail to parse give no rows.
    """
    parsed = parse_docs(docs.filter(_is_json()))
    return parsed.select(*keep, F.posexplode(F.flatten("arrays")).alias("pos", "record")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def json_lines_records(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """(records, corrupt): one row per good .jsonl line, and per file its corrupt line count."""
    parsed = parse_docs(docs.filter(_is_jsonl()))
    records = parsed.select(*keep, F.explode(_good_lines(F.col("lines"))).alias("l")).select(
        *keep, F.col("l.line_no").alias("line_no"), F.col("l.record").alias("record")
    )
    corrupt = parsed.select(*keep, "path", F.size(_bad_lines(F.col("lines"))).alias("corrupt_lines"))
    return records, corrupt


def doc_records(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Records of every readable file, .json and .jsonl alike, with pos over the file."""
    parsed = parse_docs(docs)
    return parsed.select(*keep, F.posexplode(file_records(parsed)).alias("pos", "record")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def quarantine(docs: DataFrame) -> DataFrame:
    """Findings for files or lines that cannot be read as records.

    reason: "empty" (blank file), "multiple_arrays" (valid .json with several arrays, still
    readable), "malformed" (a .json file that does not parse, or a bad .jsonl line).
    line_no is NULL for whole-file findings.
    """
    parsed = parse_docs(docs)
    whole = F.when(F.col("blank"), F.lit("empty")).when(
        _is_json() & F.col("arrays").isNull(), F.lit("malformed")
    ).when(_is_json() & (F.size("arrays") > 1), F.lit("multiple_arrays"))
    files = parsed.select(
        "doc_id", "path", F.lit(None).cast("int").alias("line_no"), whole.alias("reason")
    ).filter(F.col("reason").isNotNull())
    lines = (
        parsed.filter(_is_jsonl() & ~F.col("blank"))
        .select("doc_id", "path", F.explode(_bad_lines(F.col("lines"))).alias("l"))
        .select("doc_id", "path", F.col("l.line_no").alias("line_no"), F.lit("malformed").alias("reason"))
    )
    return files.unionByName(lines)


def _readable() -> Column:
    return F.when(_is_json(), F.col("arrays").isNotNull()).when(
        _is_jsonl(), F.size(_bad_lines(F.col("lines"))) == 0
    ).otherwise(F.lit(False))


def readability(docs: DataFrame) -> DataFrame:
    """Per file: readable flag and record count (of readable files).

    A .json file is readable when it is one or more arrays of objects; a .jsonl file when
    every non-blank line is a JSON object.
    """
    parsed = parse_docs(docs)
    readable = _readable()
    n = F.when(readable, F.size(file_records(parsed))).otherwise(F.lit(0))
    return parsed.select("doc_id", "path", readable.alias("readable"), n.cast("bigint").alias("records"))


def slug(make: str | Column) -> Column:
    """A make's folder slug: lower case with spaces replaced by hyphens."""
    c = F.col(make) if isinstance(make, str) else make
    return F.replace(F.lower(c), F.lit(" "), F.lit("-"))


def _cell_of_path() -> list[Column]:
    return [
        F.regexp_extract("path", r"make=([^/]+)/", 1).alias("_slug"),
        F.regexp_extract("path", r"/year=([0-9]{4})/", 1).try_cast("int").alias("year"),
    ]


def latest_files(cells: DataFrame, docs: DataFrame) -> DataFrame:
    """(make, year, records) for each cell that has a readable file: the records of the one
    landed last (then of the greatest doc_id), which may be none."""
    parsed = parse_docs(docs)
    files = parsed.filter(_readable()).select(*_cell_of_path(), "landed_at", "doc_id", file_records(parsed).alias("records"))
    latest = files.groupBy("_slug", "year").agg(F.max_by("records", F.struct("landed_at", "doc_id")).alias("records"))
    return cells.withColumn("_slug", slug("make")).join(latest, ["_slug", "year"]).select("make", "year", "records")


def cache_check(grid: DataFrame, docs: DataFrame) -> DataFrame:
    """Per planned cell: landed files, readable files, their records and reuse/extract.

    Files are matched to cells by ``make=<slug>/year=<yyyy>`` in their path; the join key is
    (slug, year), so the hot make is split over its years and files.
    """
    files = readability(docs).select(*_cell_of_path(), "readable", "records")
    per_cell = files.groupBy("_slug", "year").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("readable").alias("readable_files"),
        F.sum("records").cast("bigint").alias("records"),
    )
    cells = grid.select("make", "year").distinct().withColumn("_slug", slug("make"))
    out = cells.join(per_cell, ["_slug", "year"], "left")
    return out.select(
        "make", "year",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("readable_files", F.lit(0)).cast("bigint").alias("readable_files"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.when(F.coalesce("readable_files", F.lit(0)) > 0, F.lit("reuse")).otherwise(F.lit("extract")).alias("action"),
    )
