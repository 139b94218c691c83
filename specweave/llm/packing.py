"""Packing documents into training sequences of a fixed length with little padding.

Every document is tokenised once, ends with an end token and is cut at the sequence
length; only the last piece of a document is shorter.  Pieces are packed by their
lengths alone: the histogram of lengths, which has at most one entry per possible
length, is worked off from the longest to the shortest, each length going to the
sequences that are emptiest so far.  That gives patterns of lengths and how often each
occurs.  Pieces then find their place by their rank among all pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specweave.llm.tokens import load_encoder
from specweave.storage import checkpoint_dir

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACES = "length long, from_rank long, to_rank long, first_sequence long, offset long"
#: Ranks are counted in this many parts per length, so a common length is no single task's.
RANK_PARTS = 256


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int, end_id: int = 0) -> DataFrame:
    """One row per piece of each document (see PIECES); ``docs`` has doc_id and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.mapInArrow(cut, PIECES)


def plan_packs(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) for a histogram of lengths."""
    by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            space = max((s for s, packs in by_space.items() if packs), default=0)
            pattern, count = by_space[space].pop() if space >= length else ((), left)
            used = min(left, count)
            if used < count:
                by_space[space].append((pattern, count - used))
            by_space[capacity - sum(pattern) - length].append(((*pattern, length), used))
            left -= used
    return [pack for packs in by_space.values() for pack in packs]


def _places(packs: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Where each rank of each length goes (see PLACES)."""
    ranks: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for pattern, count in packs:
        offset = 0
        for length in pattern:
            places.append((length, ranks[length], ranks[length] + count, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return places


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_tokens: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, start (its document's tokens before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens (the
    document's tokens with the end token), sequence_id and offset in that sequence.

    Every token is in exactly one piece and pieces fill a sequence from 0 without gaps.
    A NULL or empty text is a document of the end token alone.  Rows that repeat an id,
    or have none, are packed like others.  ``tokenizer`` is a file that every worker can
    open.  Other columns of ``docs`` are ignored; no rows give an empty result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = token_pieces(named, tokenizer or default_tokenizer(), sequence_tokens).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_PARTS))
    ).checkpoint()
    counts = pieces.groupBy("length", "part").count().checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(_places(plan_packs(histogram, sequence_tokens)), PLACES)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    # Both tables are bounded by the sequence length, not by the number of documents.
    return (
        pieces.withColumn("rank", F.row_number().over(within) - 1)
        .join(F.broadcast(parts), ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .join(F.broadcast(places), "length")
        .filter((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset",
        )
    )
