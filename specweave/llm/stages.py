"""Intermediate tables of long jobs, kept where a lost executor can't take them along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specweave.storage import remove_folder, work_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read from there.

    Later steps start from the written table, so the shuffles that led to it are removed
    at once; otherwise a job of many steps would hold the shuffles of all of them.
    """
    return _written(rows, work_dir(rows.sparkSession, name))


class WorkTables:
    """Tables written on the way to a result, each removed when it is dropped or when the
    ``with`` block ends.  What is still to be read then must be written by ``written``."""

    def __init__(self) -> None:
        self._folders: dict[str, tuple[SparkSession, str]] = {}

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written and read again, under a name not in use here."""
        if name in self._folders:
            raise ValueError(f"{name} is in use")
        folder = work_dir(rows.sparkSession, name)
        self._folders[name] = rows.sparkSession, folder
        return _written(rows, folder)

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        for name in names:
            remove_folder(*self._folders.pop(name))


def _written(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        rows.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(folder)
