"""Near-duplicate documents by SimHash: exact comparison of all fingerprints, in tiles.

A document's fingerprint has a bit set where more than half of its word shingles' XXH64
values have it set.  Two documents are linked when their fingerprints differ in at most
``radius`` bits; linked documents form groups.

Equal fingerprints are merged first.  The others are sorted into tiles by the number of
set bits in each quarter of the fingerprint.  One differing bit changes one of these
counts by one, so tiles whose counts are further apart than the radius cannot hold a
link and are never compared; all other pairs of tiles are compared in full with numpy's
exclusive-or and bit counts.  A tile with many fingerprints is cut into blocks, and each
comparison returns chains of linked fingerprints, never all pairs.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specweave.llm.forest import chain_links
from specweave.operators.components import connected_components
from specweave.storage import checkpoint_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
QUARTERS = 4
QUARTER_BITS = 16
BLOCK_ROWS = 4096
HASHES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text; 0 for a text without words."""
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k : k + n] for k in range(min(shingle_words, len(words))))))
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    while part := [digest(s, 42) for s in itertools.islice(shingles, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """(all columns but the text, _fp): each row's fingerprint as a signed long."""
    rest = [c for c in docs.columns if c != text]
    schema = docs.select(*rest).withColumn("_fp", F.lit(0).cast("long")).schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(len(rest))]
            columns = [batch.column(k) for k in range(len(rest))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.array(found, np.uint64).view(np.int64))], names=schema.names
            )

    return docs.select(*rest, text).mapInArrow(compute, schema)


def _tile(counts: list) -> F.Column:
    key = F.lit(0)
    for c in counts:
        key = key * (QUARTER_BITS + 1) + c
    return key


def _nearby_steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of quarter counts within the radius, one of each opposite pair."""
    steps = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]


def _compare(radius: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(k)[row].values for k in (0, 1)]
                (fa, fb), (ia, ib) = ([np.asarray(s.field(k)) for s in sides] for k in (0, 1))
                fa, fb = fa.view(np.uint64), fb.view(np.uint64)
                step = max(1, (1 << 20) // len(fb))
                pairs = [
                    np.argwhere(np.bitwise_count(fa[k : k + step, None] ^ fb[None, :]) <= radius) + (k, len(fa))
                    for k in range(0, len(fa), step)
                ]
                i, j = np.concatenate(pairs).T
                if len(i):
                    ids = np.concatenate([ia, ib])
                    a, b = chain_links(len(ids), i, j)
                    keep = ids[a] != ids[b]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a][keep]), pa.array(ids[b][keep])], names=["a", "b"])

    return compute


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect exactly the rows of ``prints`` (fp long, id long; each
    fp once) whose fingerprints differ in at most ``radius`` bits."""
    quarter = [
        F.bit_count(F.shiftrightunsigned("fp", QUARTER_BITS * k).bitwiseAND(F.lit((1 << QUARTER_BITS) - 1)))
        for k in range(QUARTERS)
    ]
    counted = prints.select("fp", "id", F.array(*quarter).alias("counts")).withColumn(
        "tile", _tile([F.col("counts")[k] for k in range(QUARTERS)])
    )
    # At most 17^4 tiles exist, whatever the number of documents.
    blocks = counted.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    tiles = (
        counted.join(F.broadcast(blocks), "tile")
        .groupBy("tile", "counts", F.pmod(F.xxhash64("fp"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("fp", "id")).alias("rows"))
        .checkpoint()
    )
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _nearby_steps(radius)])
    moved = [F.col("counts")[k] + F.col("step")[k] for k in range(QUARTERS)]
    inside = [m.between(0, QUARTER_BITS) for m in moved]
    guests = (
        tiles.select("tile", "block", "counts", F.col("rows").alias("guests"), F.explode(steps).alias("step"))
        .filter(inside[0] & inside[1] & inside[2] & inside[3])
        .select(F.col("tile").alias("from_tile"), F.col("block").alias("from_block"), "guests", _tile(moved).alias("tile"))
    )
    pairs = tiles.select("tile", "block", "rows").join(guests, "tile").filter(
        (F.col("tile") != F.col("from_tile")) | (F.col("block") <= F.col("from_block"))
    )
    return pairs.select("rows", "guests").mapInArrow(_compare(radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``fingerprint`` is 16 lowercase hexadecimal digits and ``component_id`` the smallest
    id that links can reach.  NULL and empty texts have fingerprint zero and are linked
    like any other.  Rows that repeat an id each count; a row without an id takes the
    group of its fingerprint and never names one, so its component is NULL when no row
    with an id has the same fingerprint.  Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    prints = fingerprints(named, shingle_words).withColumnRenamed("_fp", "fp").checkpoint()
    first = prints.groupBy("fp").agg(F.min("id").alias("id")).filter("id IS NOT NULL").checkpoint()
    groups = connected_components(near_links(first, radius))
    found = first.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    ).checkpoint()
    return prints.join(found, "fp", "left").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that are first of their group: the row with the group's
    smallest id.  Of rows that repeat an id and text one stays.  Of rows without an
    id, which no group can name, one of each text stays."""
    groups = near_duplicate_groups(docs, shingle_words, radius, doc_id, text)
    later = groups.filter(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias("_later")).distinct()
    kept = docs.join(later, docs[doc_id] == later["_later"], "left_anti")
    same = Window.partitionBy(doc_id, F.xxhash64(text)).orderBy(F.lit(0))
    copy = max(docs.columns, key=len) + "_copy"  # longer than any name in use
    return kept.withColumn(copy, F.row_number().over(same)).filter(F.col(copy) == 1).drop(copy)
