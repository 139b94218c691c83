"""Near-duplicate embeddings by learned binary codes and Hamming tables.

Iterative quantisation learns rotations after which the signs of a vector's components
are balanced bits that change little between similar vectors.  The bits are cut into
short codes, one per Hamming table; vectors that share a code in any table are
candidates, and their cosine is then computed from the original vectors.

Equal vectors are merged first and counted, so thousands of copies cost one row.  A code
that many vectors share is cut into blocks which are compared pair by pair in separate
tasks.  A block returns each vector's number of links and chains of linked vectors, never
the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.llm.forest import chain_links
from specweave.operators.components import connected_components
from specweave.storage import checkpoint_dir

BLOCK_ROWS = 1024
ROTATION_ROUNDS = 50


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge components stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_projection(sample: np.ndarray, bits: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs ``(x - mean) @ projection > 0`` are a vector's bits.

    The sample is centred and turned to its principal axes; each rotation then
    alternates between taking signs and the orthogonal rotation closest to them.  More
    bits than dimensions take further rotations from other random starts.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1]
    turned, rng, parts = centred @ axes, np.random.default_rng(seed), []
    for _ in range(-(-bits // len(mean))):
        rotation = np.linalg.qr(rng.standard_normal(axes.shape))[0]
        for _ in range(ROTATION_ROUNDS):
            left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        parts.append(axes @ rotation)
    return mean, np.hstack(parts)[:, :bits]


def _matrix(column: pa.Array, width: int, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _coded(width: int, kind: str, mean: np.ndarray, projection: np.ndarray, tables: int):
    """Rows (id, copies, vector) -> a row for each table with the vector's code there."""
    weights = 1 << np.arange(projection.shape[1] // tables)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((batch.num_rows, width), kind)
            for k, v in enumerate(batch.column(2)):
                vectors[k, : len(v)] = v.values
            bits = (_unit(vectors) - mean) @ projection > 0
            codes = (bits.reshape(len(bits), tables, -1) @ weights).astype("<i4")
            raw = pa.array([v.tobytes() for v in vectors], pa.binary())
            every = pa.array([c.tobytes() for c in codes], pa.binary())
            for t in range(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), t, np.int32)), pa.array(codes[:, t]), batch.column(0), batch.column(1), raw, every],
                    names=["table", "code", "id", "copies", "vector", "codes"],
                )

    return compute


def _reranked(width: int, kind: str, tables: int, least: float):
    """Rows (table, rows, others) -> (id, links, peer): links counts the other vectors
    found here and in no earlier table; peer is a vector of the same connected set."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, *sides in zip(*(batch.column(k) for k in range(3))):
                rows = [s.values for s in sides if s.is_valid]
                ids, copies = (np.concatenate([np.asarray(r.field(k)) for r in rows]) for k in (0, 1))
                units = [_unit(_matrix(r.field(2), width, kind)) for r in rows]
                codes = [_matrix(r.field(3), tables, "<i4")[:, : table.as_py()] for r in rows]
                i, j = np.nonzero(units[0] @ units[-1].T >= least)
                new = i < j if len(rows) == 1 else np.ones(len(i), bool)
                for t in range(table.as_py()):
                    new &= codes[0][i, t] != codes[-1][j, t]
                i, j = i[new], j[new] + (len(rows[0]) if len(rows) > 1 else 0)
                if not len(i):
                    continue
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                a, b = chain_links(len(ids), i, j)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids[linked], ids[a]])),
                        pa.array(np.concatenate([links[linked].astype(np.int64), np.zeros(len(a), np.int64)])),
                        pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[b])]),
                    ],
                    names=["id", "links", "peer"],
                )

    return compute


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    tables: int = 16,
    code_bits: int = 12,
    sample_rows: int = 10_000,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors``.

    Vectors are linked when their cosine, computed in double precision, is at least
    ``least_cosine``; ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id that links reach and ``kept`` marks the row that bears it.  Every vector
    is coded and compared; only the rotations are learnt from a sample of at most
    ``sample_rows`` vectors.  A pair is missed when its codes differ in all tables:
    with the defaults about 7% of pairs at cosine 0.9, 1% at 0.95 and none at 0.99.

    Vectors that are NULL, empty, zero or hold a NULL or non-finite component have no
    links.  Shorter vectors count as padded with zeros.  Rows without an id have no links
    and a NULL component.  Rows that repeat an id count as different vectors, and the
    links of all of them are reported for each.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = (
        F.col("id").isNotNull()
        & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"))
    keyed = rows.select(
        "id", F.when(usable, F.xxhash64("v")).alias("h1"), F.when(usable, F.xxhash64(F.lit(1), "v")).alias("h2"), "v"
    )
    distinct = (
        keyed.filter("h1 IS NOT NULL")
        .groupBy("h1", "h2")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("v").alias("v"))
        .checkpoint()
    )
    width = distinct.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return rows.select(
            F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
            F.col("id").isNotNull().alias("kept"),
        )
    kind = "<f4" if dict(distinct.dtypes)["v"] == "array<float>" else "<f8"
    sample = np.zeros((sample_rows, width))
    taken = distinct.select("v").orderBy(distinct["h1"], distinct["h2"]).limit(sample_rows).collect()
    for k, row in enumerate(taken):
        sample[k, : len(row["v"])] = row["v"]
    mean, projection = learn_projection(_unit(sample[: len(taken)]), tables * code_bits)

    coded = distinct.select("first", "copies", "v").mapInArrow(
        _coded(width, kind, mean, projection, tables),
        "table int, code int, id long, copies long, vector binary, codes binary",
    )
    # At most tables * 2^code_bits codes exist, whatever the number of vectors.
    crowds = coded.groupBy("table", "code").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = (
        coded.join(F.broadcast(crowds), ["table", "code"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK_ROWS)))
        .groupBy("table", "code", "block", (F.col("n") > BLOCK_ROWS).alias("cut"))
        .agg(F.collect_list(F.struct("id", "copies", "vector", "codes")).alias("rows"))
        .checkpoint()
    )
    some = blocks.filter("cut").select("table", "code", "block", "rows")
    across = some.join(
        some.select("table", "code", F.col("block").alias("other"), F.col("rows").alias("others")), ["table", "code"]
    ).filter("block < other").select("table", "rows", "others")
    alone = blocks.select("table", "rows", F.lit(None).cast(blocks.schema["rows"].dataType).alias("others"))
    found = alone.unionByName(across).mapInArrow(
        _reranked(width, kind, tables, least_cosine), "id long, links long, peer long"
    ).checkpoint()

    groups = connected_components(found.filter("peer IS NOT NULL"), "id", "peer").withColumnRenamed("node", "first")
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    known = distinct.join(links, "first", "left").join(groups, "first", "left").select(
        "h1", "h2",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    ).checkpoint()
    return keyed.drop("v").join(known, ["h1", "h2"], "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"),
    )
