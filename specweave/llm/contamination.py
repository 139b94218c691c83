"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item counts as contained when a document has at least the given share of the item's
word shingles, however long the document is.  Each item is sketched by the shingles with
its smallest hashes.  An item that is contained must share some of them: with more minima
than the item has shingles to spare, always; with MOST_MINIMA of them, but for one chance
in many billions.  Sketches are kept in partitions by item size, and a document is looked
up only in those whose items it is long enough to hold.  Candidates are then verified by
comparing the shingles themselves.

The items are taken in blocks of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BETWEEN = re.compile(r"[\W_]+")
MOST_MINIMA = 16
BLOCK_ITEMS = 10_000
BLOCK_CHARS = 1 << 24
KNOWN_WORDS = 1 << 19
PAIRS = "doc_id long, item_id long, shared_shingles long, item_shingles long, containment double"


def words_of(text: str | None) -> list[str]:
    """Lower-case words; everything but letters and digits separates them."""
    return BETWEEN.sub(" ", (text or "").lower()).split()


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class ItemIndex:
    """Finds which of some items a text contains."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, share: float):
        self.share, self.hashes = share, _WordHashes()
        self.items: list[tuple[int, int, frozenset[tuple[str, ...]]]] = []
        sketches: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            size = min(shingle_words, len(words))  # a short item is one shingle of all its words
            shingles = frozenset(zip(*(words[k:] for k in range(size))))
            spare = len(shingles) - math.ceil(share * len(shingles) - 1e-9)
            minima = np.unique(self._shingles(words, size))[: min(spare + 1, MOST_MINIMA)]
            partition = (size, len(shingles).bit_length())
            sketches[partition] += [(int(m), len(self.items)) for m in minima]
            self.items.append((item_id, size, shingles))
        self.partitions = [
            (size, share * (1 << (bits - 1)), *(np.array(c, t) for c, t in zip(zip(*sorted(rows)), (np.uint64, np.int64))))
            for (size, bits), rows in sorted(sketches.items())
        ]

    def _shingles(self, words: list[str], size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        each = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        n = len(words) - size + 1
        mixed = np.zeros(n, np.uint64)
        for k in range(size):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + each[k : k + n]
        return mixed

    def contained(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, shared shingles, item's shingles) of the items in a text."""
        words = words_of(text)
        hashed: dict[int, np.ndarray] = {}
        candidates: set[int] = set()
        for size, least, minima, owners in self.partitions:
            if len(words) - size + 1 < max(1, least):
                continue
            if size not in hashed:
                hashed[size] = self._shingles(words, size)
            at = np.searchsorted(minima, hashed[size])
            hits = np.unique(hashed[size][minima[np.minimum(at, len(minima) - 1)] == hashed[size]])
            for low, high in zip(np.searchsorted(minima, hits), np.searchsorted(minima, hits, "right")):
                candidates.update(owners[low:high].tolist())
        found, sets = [], {}
        for k in sorted(candidates):
            item_id, size, shingles = self.items[k]
            if size not in sets:
                sets[size] = set(zip(*(words[j:] for j in range(size))))
            shared = len(shingles & sets[size])
            if shared >= self.share * len(shingles) - 1e-9:
                found.append((item_id, shared, len(shingles)))
        return found


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of at most BLOCK_ITEMS and about BLOCK_CHARS."""
    block, chars = [], 0
    for row in benchmark.select(F.col(item_id).cast("long"), text).filter(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if len(block) >= BLOCK_ITEMS or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, share: float = 0.8,
    doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
) -> DataFrame:
    """A row for each document and each item it contains (see PAIRS).

    Whole documents are searched.  Items of fewer than ``shingle_words`` words are found
    as that run of words; NULL items and items without words are contained in nothing,
    and NULL documents contain nothing.  Repeated documents or items give repeated rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], PAIRS)
    for block in _item_blocks(benchmark, item_id, text):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, shingle_words, share)
            for batch in batches:
                pairs = [
                    (doc, item, shared, size, shared / size)
                    for doc, t in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item, shared, size in index.contained(t.as_py())
                ]
                if pairs:
                    names = ["doc_id", "item_id", "shared_shingles", "item_shingles", "containment"]
                    kinds = [pa.int64()] * 4 + [pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pairs), kinds)], names=names)

        found = found.unionByName(rows.mapInArrow(search, PAIRS))
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, share: float = 0.8,
    item_id: str = "item_id", text: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    place, names = docs.columns.index(text), docs.columns
    for block in _item_blocks(benchmark, item_id, text):

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, shingle_words, share)
            for batch in batches:
                free = [not index.contained(t.as_py()) for t in batch.column(place)]
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(free, pa.bool_())) for c in batch.columns], names=names)

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
