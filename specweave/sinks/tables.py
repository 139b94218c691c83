"""Warehouse tables kept as Parquet folders, with a stored definition.

A table lives under ``root``: ``_definition`` holds its columns, types and required
columns (written once, when the table is created); each overwrite starts a new version
folder and each load (the overwrite's first, then every append) is a ``load=<id>`` folder
inside it.  A load counts once its ``_SUCCESS`` marker exists, so a failed load is never
read, and nothing is deleted to truncate: readers see only the newest version.

A table can adopt rows loaded before it was defined, by reference: ``_base`` names
their location, which counts as the oldest version.  Appending to it starts a version
that still includes the adopted rows (``<version>/_base``); an overwrite starts one that
does not.  No adopted row is copied.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specweave import storage
from specweave.operators.records import RequiredFieldError, column_or_null
from specweave.schema import Contract

# Where a load written in one pass with its rejected rows keeps the accepted ones.
ACCEPTED = "accepted=true"
DEFINITION_SCHEMA = "position int, column string, type string, required boolean"


@dataclass
class ParquetTable:
    """A catalogue table at ``root`` (any Hadoop file-system URI)."""

    spark: SparkSession
    root: str

    @property
    def definition_path(self) -> str:
        return f"{self.root.rstrip('/')}/_definition"

    def exists(self) -> bool:
        return storage.finished(self.spark, self.definition_path)

    def definition(self) -> DataFrame:
        return self.spark.read.schema(DEFINITION_SCHEMA).json(self.definition_path).orderBy("position")

    def schema(self) -> tuple[T.StructType, tuple[str, ...]]:
        rows = self.definition().collect()
        fields = [T.StructField(r["column"], T.DataType.fromDDL(r["type"]), True) for r in rows]
        return T.StructType(fields), tuple(r["column"] for r in rows if r["required"])

    def ensure(self, contract: Contract, adopt: str | None = None) -> DataFrame:
        """Create the table if absent; repeating it changes nothing.

        With ``adopt``, the location of rows loaded before the table was defined, the
        definition takes their column types and lists their extra columns after the
        contract's; the rows stay where they are and are read as the table's oldest
        version.
        """
        if not self.exists():
            existing = self.spark.read.parquet(adopt) if adopt else None
            rows = _definition_rows(contract, existing)
            if adopt:
                self._write_marker(f"{self.root.rstrip('/')}/_base", adopt)
            self.spark.createDataFrame(rows, DEFINITION_SCHEMA).coalesce(1).write.mode("ignore").json(
                self.definition_path
            )
        return self.definition()

    def _write_marker(self, path: str, target: str) -> None:
        self.spark.createDataFrame([(target,)], "path string").coalesce(1).write.mode("ignore").json(path)

    def _marker(self, path: str) -> str | None:
        if not storage.finished(self.spark, path):
            return None
        row = self.spark.read.schema("path string").json(path).first()
        return row["path"] if row else None

    def _version_paths(self, version: str) -> list[str]:
        base = self._marker(f"{version}/_base")
        return ([base] if base else []) + self._loads(version)

    def current_version(self) -> str | None:
        for name in reversed(storage.list_dirs(self.spark, self.root)):
            if name.startswith(storage.VERSION_PREFIX):
                path = f"{self.root.rstrip('/')}/{name}"
                if self._version_paths(path) or storage.finished(self.spark, path):
                    return path
        return None

    def _current_paths(self) -> list[str]:
        version = self.current_version()
        if version is not None:
            return self._version_paths(version)
        base = self._marker(f"{self.root.rstrip('/')}/_base")
        return [base] if base else []

    def _loads(self, version: str) -> list[str]:
        names = storage.list_dirs(self.spark, version)
        first = [f"{version}/{ACCEPTED}"] if ACCEPTED in names and storage.finished(self.spark, version) else []
        return first + [
            f"{version}/{d}" for d in names if d.startswith("load=") and storage.finished(self.spark, f"{version}/{d}")
        ]

    def read(self) -> DataFrame:
        """All rows of the newest version, in the defined column order and types."""
        schema, _ = self.schema()
        paths = self._current_paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _conformed(self, df: DataFrame, verified: bool = False) -> DataFrame:
        schema, required = self.schema()
        for c in required:
            if c not in df.columns:
                raise RequiredFieldError(-1, [c])
        if not verified:
            cond = F.lit(False)
            for c in required:
                cond = cond | F.col(c).isNull()
            bad = df.agg(F.count_if(cond).alias("n")).first()["n"]
            if bad:
                raise RequiredFieldError(bad, required)
        return df.select(*[column_or_null(df, f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _write_load(self, df: DataFrame, version: str, load_id: int) -> str:
        path = f"{version}/load={load_id}"
        df.write.parquet(path)
        return path

    def next_load_id(self) -> int:
        """One more than any load id used so far: in load folder names of every version,
        and in a ``load_id`` column when the rows carry one (rows kept from before)."""
        used = [0]
        for v in storage.list_dirs(self.spark, self.root):
            if v.startswith(storage.VERSION_PREFIX):
                for d in storage.list_dirs(self.spark, f"{self.root.rstrip('/')}/{v}"):
                    if d.startswith("load=") and d[5:].isdigit():
                        used.append(int(d[5:]))
        if self._current_paths() and "load_id" in self.read().columns:
            top = self.read().agg(F.max("load_id").alias("m")).first()["m"]
            used.append(int(top or 0))
        return max(used) + 1

    def overwrite(self, df: DataFrame, stamp: bool = False, verified: bool = False) -> str:
        """Replace the contents, keeping the definition; required columns are checked
        before anything is written.  Returns the new load folder.

        ``verified`` says the rows already passed the required-field check (for example
        the accepted side of :func:`require_columns`), which saves a pass over them.
        """
        load_id = self.next_load_id()
        rows = self._stamped(df, load_id) if stamp else df
        return self._write_load(self._conformed(rows, verified), storage.new_version(self.root), load_id)

    def overwrite_complete(self, df: DataFrame) -> DataFrame:
        """Replace the contents with the rows that hold all required columns, in one pass.

        The other rows are written beside the load, never read with the table, and returned.
        Each task keeps a file of both kinds open; with one at a time, it would have to sort
        its rows by kind first and hold them all in memory.
        """
        schema, required = self.schema()
        version = storage.new_version(self.root)
        complete = F.forall(F.array(*[F.col(c).isNotNull() for c in required]), lambda x: x)
        marked = self._conformed(df, verified=True).withColumn("accepted", complete)
        with storage.setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            marked.write.partitionBy("accepted").parquet(version)
        rejected = f"{version}/accepted=false"
        if not storage.exists(self.spark, rejected):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(rejected)

    def append(self, df: DataFrame, stamp: bool = True, not_before=None, verified: bool = False) -> str:
        """Add rows as a new load with a fresh ``load_id`` and ``loaded_at``.

        ``loaded_at`` is the load time, or ``not_before`` when that is later.  Required
        columns are checked first.  Spark commits a load per job, so a failed append
        leaves no visible rows; the previous contents stay as they were.
        """
        version = self.current_version()
        if version is None:
            base = self._marker(f"{self.root.rstrip('/')}/_base")
            if base is None:
                return self.overwrite(df, stamp, verified)
            version = storage.new_version(self.root)
            self._write_marker(f"{version}/_base", base)
        load_id = self.next_load_id()
        rows = self._stamped(df, load_id, not_before) if stamp else df
        return self._write_load(self._conformed(rows, verified), version, load_id)

    def _stamped(self, df: DataFrame, load_id: int, not_before=None) -> DataFrame:
        now = _dt.datetime.now(_dt.timezone.utc)
        if not_before is not None:
            if not_before.tzinfo is None:
                not_before = not_before.replace(tzinfo=_dt.timezone.utc)
            now = max(now, not_before)
        return df.withColumns({
            "load_id": F.lit(load_id).cast("bigint"),
            "loaded_at": F.lit(now).cast("timestamp"),
        })


def _definition_rows(contract: Contract, existing: DataFrame | None) -> list[tuple]:
    types = {f.name: f.dataType.simpleString() for f in contract.schema.fields}
    names = list(types)
    if existing is not None:
        have = {f.name: f.dataType.simpleString() for f in existing.schema.fields}
        types.update({k: v for k, v in have.items() if k in types})
        names += [c for c in have if c not in types]
        types.update(have)
    return [(i + 1, c, types[c], c in contract.required) for i, c in enumerate(names)]


def definition_of(contract: Contract, existing: DataFrame | None = None) -> list[tuple]:
    """The definition rows a table would get: position, column, type, required."""
    return _definition_rows(contract, existing)
