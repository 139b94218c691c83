"""Vectors compressed to short codes by product quantisation over integers.

A vector's components become integers, its equal consecutive parts are each replaced by
the nearest entry of that part's codebook, and the entry numbers form the code.  Because
components are integers, few distinct ones occur in a dimension: each batch of rows keeps
a dictionary of them, tabulates their squared differences to all entries once, and a
part's distances are then looked up by dictionary code and added.

Codebooks are learnt from all vectors.  Every task adds up the parts that fall to each
entry before anything is shuffled, so only sums as large as the codebooks leave it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specweave.llm.vectors import finite, matrix, padded

LARGEST = 1 << 28  # keeps a part's squared distance within 64 bits


def integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64)


def nearest_entries(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entries, distances), both rows x parts: each part's nearest codebook entry, the
    lower one of equally near ones, and the squared distance to it."""
    parts, entries, width = books.shape
    found = np.empty((len(values), parts), np.int64)
    least = np.empty_like(found)
    for part in range(parts):
        distances = np.zeros((len(values), entries), np.int64)
        for k in range(width):
            dictionary, codes = np.unique(values[:, part * width + k], return_inverse=True)
            distances += ((dictionary[:, None] - books[part, :, k]) ** 2)[codes]
        found[:, part] = distances.argmin(axis=1)
        least[:, part] = distances.min(axis=1)
    return found, least


def _part_sums(books: np.ndarray, scale: int):
    """Rows (vector) -> (cell, total, parts): per codebook component, the sum of the parts
    that are nearest to its entry, and their number."""
    parts, entries, width = books.shape

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            values = integers(matrix(batch.column(0), parts * width), scale)
            found, _ = nearest_entries(values, books)
            for part in range(parts):
                np.add.at(totals[part], found[:, part], values[:, part * width : (part + 1) * width])
                counts[part] += np.bincount(found[:, part], minlength=entries)
        used = np.flatnonzero(np.repeat(counts, width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals.reshape(-1)[used]), pa.array(np.repeat(counts, width)[used])],
            names=["cell", "total", "parts"],
        )

    return compute


def _usable(vectors: DataFrame, embedding: str, parts: int) -> tuple[DataFrame, int]:
    return padded(vectors.filter(finite(embedding)), embedding, parts)


def learn_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> np.ndarray:
    """Codebooks as integers, parts x entries x components of a part.

    They start as the parts of the ``entries`` vectors with the smallest ids.  Each round
    assigns every part of every vector to its nearest entry and then replaces each entry by
    the rounded-down mean of its parts; entries without parts stay.

    Vectors that are NULL or hold a NULL or non-finite component are left out.  Shorter
    vectors count as padded with zeros, also up to a multiple of ``parts``.  Rows without an
    id come last in the start, and equal ids are ordered by vector.  With fewer vectors than
    ``entries`` there are as many entries as vectors, so an empty table has none.
    """
    usable, width = _usable(vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("v")), "v", parts)
    first = usable.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    start = integers(np.array([row["v"] for row in first], np.float64).reshape(-1, width), scale)
    books = np.ascontiguousarray(start.reshape(len(start), parts, width // parts).swapaxes(0, 1))
    if not books.size:
        return books
    for _ in range(rounds):
        sums = usable.select("v").mapInArrow(_part_sums(books, scale), "cell long, total long, parts long")
        for row in sums.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).collect():
            books.reshape(-1)[row["cell"]] = row["total"] // row["parts"]
    return books


def encode(
    vectors: DataFrame,
    books: np.ndarray,
    keep: Sequence[str] = ("vec_id",),
    scale: int = 256,
    embedding: str = "embedding",
) -> DataFrame:
    """The ``keep`` columns of every vector with its ``code``, one byte for each part, and
    ``error``, the squared distance between its integers and the entries that stand for them.

    Vectors that are NULL or hold a NULL or non-finite component are left out, shorter ones
    count as padded with zeros, and other columns are ignored.
    """
    parts, entries, part_width = books.shape
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds at most 256 entries")
    kept = vectors.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(embedding).alias("v"))
    types = StructType(kept.schema.fields[:-1]).add("code", "binary").add("error", "long")
    names = [*keep, "code", "error"]
    if not entries:
        return vectors.sparkSession.createDataFrame([], types).toDF(*names)
    usable, width = _usable(kept, "v", parts)
    if width != parts * part_width:
        raise ValueError(f"the codebooks are for vectors of {parts * part_width} components, not {width}")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, least = nearest_entries(integers(matrix(batch.column("v"), width), scale), books)
            code = pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], code, pa.array(least.sum(axis=1))], names=[f.name for f in types]
            )

    return usable.mapInArrow(compute, types).toDF(*names)


def decode(codes: np.ndarray, books: np.ndarray, scale: int = 256) -> np.ndarray:
    """The vectors that rows of entry numbers stand for: the middle of each integer's range."""
    parts = np.arange(books.shape[0])
    return (books[parts, codes].reshape(len(codes), -1) + 0.5) / scale
