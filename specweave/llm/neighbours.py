"""Nearest vectors by inner product, with cross-polytope hashing.

Fast Hadamard transforms with random signs turn a vector almost at random; its bucket is
the signed axis that it then lies nearest to.  Large tables take several such axes
together, so a bucket keeps about the same size however many vectors there are.  A search
looks into the nearest buckets of every hash table, and scores what it finds there with
the original vectors.

How many buckets must be searched depends on the data, so it is measured: for a bounded
sample of searches the true neighbours are found by comparison with every vector, and the
probes are set such that the tables find the wanted share of them.

Vectors and searches that meet in a bucket are cut into tiles of bounded size.  Each tile
returns a search's best rows only, so a bucket with a third of all vectors is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specweave.llm.stages import written
from specweave.llm.vectors import finite, matrix, padded

TILE_ROWS = 2048
BUCKET_ROWS = 2048
SAMPLE = 256
FOUND = "query_id long, vec_id long, score double"


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; their length is a power of two."""
    size, half = vectors.shape[1], 1
    while half < size:
        pairs = vectors.reshape(len(vectors), -1, 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        vectors, half = vectors.reshape(len(vectors), size), half * 2
    return vectors / np.sqrt(size)


class CrossPolytope:
    """Hash tables for vectors of ``width`` components, about ``rows`` of them."""

    def __init__(self, width: int, rows: int, tables: int, seed: int = 0):
        size = 1 << max(1, (width - 1).bit_length())
        self.axes, self.buckets = [size], 2 * size
        while self.buckets * BUCKET_ROWS < rows:
            lacking = rows / BUCKET_ROWS / self.buckets
            self.axes.append(min(size, 1 << max(0, int(np.ceil(np.log2(lacking / 2))))))
            self.buckets *= 2 * self.axes[-1]
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, len(self.axes), 3, size))

    def gaps(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Rows x buckets: how far each vector is from belonging to a bucket of the table;
        its own bucket has the least."""
        turned = np.zeros((len(vectors), self.signs.shape[-1]))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        np.divide(vectors, norms, out=turned[:, : vectors.shape[1]], where=norms > 0)
        total = np.zeros((len(vectors), 1))
        for axes, signs in zip(self.axes, self.signs[table]):
            along = turned
            for s in signs:
                along = hadamard(along * s)
            both = np.concatenate([along[:, :axes], -along[:, :axes]], axis=1)
            total = (total[:, :, None] + (both.max(axis=1, keepdims=True) - both)[:, None]).reshape(len(vectors), -1)
        return total

    def probes(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """The ``count`` nearest buckets of each vector."""
        step = max(1, (1 << 22) // self.buckets)
        parts = [self.gaps(vectors[k : k + step], table) for k in range(0, len(vectors), step)]
        if count == 1:
            return np.concatenate([p.argmin(axis=1) for p in parts])[:, None]
        if count >= self.buckets:
            return np.broadcast_to(np.arange(self.buckets), (len(vectors), self.buckets))
        return np.concatenate([np.argpartition(p, count - 1, axis=1)[:, :count] for p in parts])

    def probes_needed(self, query: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each of ``others``, the probes that ``query`` needs to find it in any table."""
        needed = np.full(len(others), self.buckets)
        for table in range(len(self.signs)):
            own, gaps = self.probes(others, table, 1)[:, 0], self.gaps(query[None], table)[0]
            needed = np.minimum(needed, np.searchsorted(np.sort(gaps), gaps[own], side="right"))
        return needed


def best_rows(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of each query's ``count`` best rows that don't share its id.

    A matrix product finds all that may be among them; their scores are then added up
    component by component, so that equal vectors score the same and the smaller id wins.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    last = np.partition(rough, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    q, r = np.nonzero((rough >= (last - slack)[:, None]) & (rough > -np.inf))
    scores = np.zeros(len(q))
    for k in range(queries.shape[1]):
        scores += queries[q, k] * vectors[r, k]
    order = np.lexsort((ids[r], -scores, q))
    q, r, scores = q[order], r[order], scores[order]
    first = np.searchsorted(q, q)
    chosen = np.arange(len(q)) - first < count
    return q[chosen], r[chosen], scores[chosen]


def _batch(query_ids, ids, scores, *more) -> pa.RecordBatch:
    names = ["query_id", "vec_id", "score", "v"]
    columns = [pa.array(query_ids), pa.array(ids), pa.array(scores), *more]
    return pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])


def _placed(index: CrossPolytope, width: int, tables: range, count: int):
    """Rows (id, v) -> (bucket, id, v), one for each of the vector's buckets to look into."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width)
            for table in tables:
                buckets = index.probes(vectors, table, count) + table * index.buckets
                for column in buckets.T:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.ascontiguousarray(column)), *batch.columns], names=["bucket", "id", "v"]
                    )

    return compute


def _found_in_tiles(queries: DataFrame, vectors: DataFrame, width: int, count: int) -> DataFrame:
    """(query_id, vec_id, score): the best rows of each query in every tile it meets.

    Both inputs hold (bucket, id, v).  A bucket has as many tiles as its rows and queries
    need, and each side is sent to all of the other side's parts.
    """
    def sizes(rows: DataFrame, parts: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / TILE_ROWS).alias(parts))

    shape = sizes(queries, "down").join(sizes(vectors, "across"), "bucket")

    def tiled(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(shape, "bucket").select(
            "bucket", F.pmod(F.xxhash64("id"), own).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other), "id", "v",
        ).groupBy("bucket", "down", "across")

    def compute(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = left.combine_chunks(), right.combine_chunks()
        if not len(a) or not len(b):
            return pa.Table.from_batches([_batch([], [], [])]).cast(EMPTY)
        ids, others = np.asarray(a["id"]), np.asarray(b["id"])
        q, r, scores = best_rows(
            ids, matrix(a["v"].combine_chunks(), width), others, matrix(b["v"].combine_chunks(), width), count
        )
        return pa.Table.from_batches([_batch(ids[q], others[r], scores)])

    left, right = tiled(queries, "down", "across"), tiled(vectors, "across", "down")
    return left.cogroup(right).applyInArrow(compute, FOUND)


EMPTY = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each query, numbered from 1; ids found repeatedly count once."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _measured_probes(
    points: DataFrame, queries: DataFrame, index: CrossPolytope, width: int, count: int, recall: float
) -> int:
    """Probes for each table with which sampled queries find ``recall`` of their true neighbours."""
    sample = queries.orderBy(F.xxhash64("id"), "v").limit(SAMPLE).collect()
    if not sample:
        return 1
    ids, wanted = np.array([r["id"] for r in sample]), np.array([r["v"] for r in sample], np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = np.asarray(batch.column(0))
            q, r, scores = best_rows(ids, wanted, others, matrix(batch.column(1), width), count)
            yield _batch(q, others[r], scores, batch.column(1).take(pa.array(r)))

    kind = points.schema["v"].dataType.simpleString()
    near = points.mapInArrow(compare, f"{FOUND}, v {kind}")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    true = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    needed = [
        index.probes_needed(wanted[row["query_id"]], np.array(row["vs"], np.float64))
        for row in true.groupBy("query_id").agg(F.collect_list("v").alias("vs")).collect()
    ]
    return int(np.quantile(np.concatenate(needed), recall, method="higher")) if needed else 1


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.95,
    tables: int = 16,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors found with the largest inner
    product with each query, best first and smaller ids first among equals.

    Scores are computed in double precision from the original vectors.  Every vector is
    indexed.  Only the number of buckets to look into comes from a sample, of at most
    ``SAMPLE`` queries, and is such that these find ``recall`` of their true neighbours.
    Queries that find fewer than ``count`` vectors are compared with all of them, so
    each query gets ``count`` rows, or all others if there are fewer.

    Vectors without an id take no part, nor do those that are NULL, zero, or hold a NULL or
    non-finite component.  Shorter vectors count as padded with zeros.  A query never finds
    rows of its own id; where an id has several vectors, its best one counts.  Other
    columns are ignored, and without queries or vectors the result is empty.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"))
        return rows.filter(F.col("id").isNotNull() & finite("v") & F.exists("v", lambda x: x != 0))

    both = usable(vectors).withColumn("asks", F.lit(False)).unionByName(usable(queries).withColumn("asks", F.lit(True)))
    both, width = padded(both, "v")
    both = written(both, "vectors")
    points, asking = both.filter("NOT asks").drop("asks"), both.filter("asks").drop("asks")
    rows, ids = points.agg(F.count("*"), F.count_distinct("id")).first()
    index = CrossPolytope(width, rows, tables)
    probes = _measured_probes(points, asking, index, width, count, recall)

    def search(asking: DataFrame, tables: range, probes: int) -> DataFrame:
        places = "bucket long, id long, v " + points.schema["v"].dataType.simpleString()
        return _found_in_tiles(
            asking.mapInArrow(_placed(index, width, tables, probes), places),
            points.mapInArrow(_placed(index, width, tables, 1), places), width, count,
        )

    found = written(ranked(search(asking, range(tables), probes), count), "neighbours")
    complete = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n")).filter(
        F.col("n") >= min(count, ids - 1)
    )
    short = asking.join(complete, "id", "left_anti")
    if not short.isEmpty():
        whole = ranked(search(short, range(1), index.buckets), count)
        found = found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(whole)
    return found.select("query_id", "rank", "vec_id", "score")
