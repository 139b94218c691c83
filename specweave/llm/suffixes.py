"""Removal of passages that an earlier document already has, by sorted suffixes.

Every string of ``least_bytes`` bytes is looked for in all documents.  Neighbouring
strings whose smallest inner hash is the same form a run.  The hashes alone are compared
first, which tells the runs that two different texts may share from the many that only
one has.  The former travel under their hash, so equal strings always meet in one
partition, and of equal texts only the first sends any.

There the suffixes of all different runs are sorted by the difference-cover method: the
suffixes at positions that are no multiple of three are sorted by their first three
symbols, ties are settled by sorting the string of those ranks in the same way, and the
remaining suffixes are merged in by their first symbol and the rank that follows it.
Neighbours in that order with equal beginnings are the repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.llm.stages import written
from specweave.storage import checkpoint_dir

GRAM = 20
#: Runs are sorted together until they hold this many bytes; runs of one hash stay together.
SORTED_BYTES = 1 << 20
ROWS_AT_ONCE = 20_000
#: Hashes are compared together until there are this many; those of one group stay together.
HASHES_AT_ONCE = 1 << 19


def suffix_order(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``s`` (integers above 0) in sorted order."""
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    padded = np.concatenate([s.astype(np.int64), np.zeros(4, np.int64)])
    end = n + (n % 3 == 1)  # an empty suffix keeps the two parts of the sample apart
    sample = np.concatenate([np.arange(1, end, 3), np.arange(2, end, 3)])
    top, size = int(padded.max()) + 1, len(sample) + 1
    pairs = padded[:-1] * top + padded[1:]
    if max(top, n) >= 1 << 21:  # three symbols would not fit in one number
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] * top + padded[sample + 2]
    order = np.argsort(triples)
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.append(True, np.diff(triples[order]) != 0))
    if names.max() < len(sample):
        names[suffix_order(names)] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names

    rest = np.arange(0, n, 3)
    after = padded[rest] * size + rank[rest + 1]
    by_first = np.argsort(after)
    rest, after = rest[by_first], after[by_first]
    sorted_sample = np.empty(len(sample), np.int64)
    sorted_sample[names - 1] = sample
    sorted_sample = sorted_sample[sorted_sample < n]
    ones, twos = (sorted_sample[sorted_sample % 3 == k] for k in (1, 2))
    before = np.searchsorted(padded[ones] * size + rank[ones + 1], after)
    before += np.searchsorted(pairs[twos] * size + rank[twos + 2], pairs[rest] * size + rank[rest + 2])
    result = np.full(n, -1)
    result[before + np.arange(len(rest))] = rest
    result[result < 0] = sorted_sample
    return result


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()


def runs(data: bytes, least_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first start, last start) of the runs of strings in ``data``."""
    if len(data) < least_bytes:
        return (np.array([], np.int64),) * 3
    words, n = _words(np.frombuffer(data, np.uint8)), len(data) - GRAM + 1
    low = np.zeros(n, np.uint64)
    for offset in (0, 8, GRAM - 8):
        low = (low ^ words[offset : offset + n]) * np.uint64(0x9E3779B97F4A7C15)
        low ^= low >> np.uint64(31)
    grams, width = least_bytes - GRAM + 1, 1
    while width * 2 <= grams:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    if width < grams:
        low = np.minimum(low[: width - grams], low[grams - width :])
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    return low[first].view(np.int64), first, np.append(first[1:], len(low)) - 1


def _keys(hashes: np.ndarray) -> np.ndarray:
    """Run hashes as 48 evenly spread bits, enough to leave out nearly all other runs."""
    return hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)


def _by_key(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and texts ordered by key, where each key begins, and which entries have a key
    that different texts share."""
    order = np.argsort(keys)
    keys, texts = keys[order], texts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    several = np.minimum.reduceat(texts, first) != np.maximum.reduceat(texts, first)
    return keys, texts, first, np.repeat(several, np.diff(np.append(first, len(keys))))


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values between neighbouring edges as one binary each."""
    offsets = pa.py_buffer((edges * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _ask(least_bytes: int):
    """Rows (text's hash, data) -> (part, keys, texts): the keys of many texts, each once,
    dealt by their upper bits; and with NULL keys, the (key, text) pairs already known to
    be shared.  However many texts have a key, few rows therefore ask about it."""

    def settle(keys: list[np.ndarray], texts: list[int]) -> Iterator[pa.RecordBatch]:
        owners = np.repeat(np.array(texts, np.int64), [len(k) for k in keys])
        ordered, owners, first, shared = _by_key(np.concatenate(keys), owners)
        pairs = np.stack([ordered[shared].view(np.int64), owners[shared]], axis=1)
        asked, owners = ordered[first], owners[first]
        part = (asked >> np.uint64(32)).astype(np.int32)
        edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
        names = ["part", "keys", "texts"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[edges[:-1]]), _packed(asked.astype(np.uint32), edges), _packed(owners, edges)], names=names
        )
        if len(pairs):
            cuts = np.append(np.arange(0, len(pairs), 1000), len(pairs))
            where = (pairs[cuts[:-1], 0] >> 32).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(where), pa.nulls(len(where), pa.binary()), _packed(pairs.ravel(), cuts * 2)], names=names
            )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for version, value in zip(*batch.columns):
                found = _keys(runs(value.as_py(), least_bytes)[0])
                if len(found):
                    keys.append(found)
                    texts.append(version.as_py())
                    size += len(found)
                if size >= HASHES_AT_ONCE:
                    yield from settle(keys, texts)
                    keys, texts, size = [], [], 0
        if keys:
            yield from settle(keys, texts)

    return compute


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_ask``, sorted by part -> (version, key) of texts and keys they share."""
    names = ["version", "key"]

    def settle(keys: list[np.ndarray], texts: list[np.ndarray]) -> pa.RecordBatch:
        ordered, owners, _, shared = _by_key(np.concatenate(keys), np.concatenate(texts))
        return pa.RecordBatch.from_arrays([pa.array(owners[shared]), pa.array(ordered[shared].view(np.int64))], names=names)

    keys, texts, size, last = [], [], 0, None
    for batch in batches:
        for part, asked, owners in zip(*(c.to_pylist() for c in batch.columns)):
            owners = np.frombuffer(owners, np.int64)
            if asked is None:
                pairs = owners.reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], names=names)
                continue
            if size >= HASHES_AT_ONCE and part != last:
                yield settle(keys, texts)
                keys, texts, size = [], [], 0
            keys.append(np.frombuffer(asked, np.uint32) + (np.uint64(part) << np.uint64(32)))
            texts.append(owners)
            size, last = size + len(owners), part
    if keys:
        yield settle(keys, texts)


def _cut(least_bytes: int):
    """Rows (id, version, data, keys) -> (id, version, start, hash, run) of runs with these keys."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, value, keys in zip(*batch.columns):
                data = value.as_py()
                found = runs(data, least_bytes)
                shared = np.isin(_keys(found[0]).view(np.int64), np.asarray(keys.values))
                found = [x[shared] for x in found]
                for k in range(0, len(found[0]), ROWS_AT_ONCE):
                    hashes, first, last = (x[k : k + ROWS_AT_ONCE] for x in found)
                    cut = [data[a : b + least_bytes] for a, b in zip(first.tolist(), last.tolist())]
                    same = [pa.array(np.full(len(cut), x.as_py())) for x in (doc, version)]
                    yield pa.RecordBatch.from_arrays(
                        [*same, pa.array(first), pa.array(hashes), pa.array(cut, pa.binary())],
                        names=["id", "version", "start", "hash", "run"],
                    )

    return compute


def _first_owners(texts: list[bytes], owners: np.ndarray, least_bytes: int) -> list[np.ndarray]:
    """(run, from, to, owner): the smallest document that has the strings which start at
    these places of a run."""
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    lengths = np.array([len(t) for t in texts])
    begin = np.cumsum(lengths) - lengths
    run = np.repeat(np.arange(len(texts)), lengths)
    order = suffix_order(data[:-8].astype(np.int64) + 1)
    whole = order - begin[run[order]] + least_bytes <= lengths[run[order]]
    order = order[whole]
    words, new = _words(data), np.ones(len(order), bool)
    new[1:] = False
    for offset in {*range(0, least_bytes - 7, 8), least_bytes - 8}:
        at = words[order + offset]
        new[1:] |= at[1:] != at[:-1]
    least = np.minimum.reduceat(owners[run[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    back = np.argsort(order)
    at, least = order[back], least[back]
    first = np.flatnonzero(np.append(True, (run[at[1:]] != run[at[:-1]]) | (least[1:] != least[:-1])))
    last = np.append(first[1:], len(at)) - 1
    run = run[at[first]]
    return [run, at[first] - begin[run], at[last] - begin[run], least[first]]


def _compare(least_bytes: int):
    """Rows (hash, run, owner, key), sorted by hash -> (hash, key, from, to, owner)."""

    def settle(rows: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
        hashes, owners, keys = (np.array([r[k] for r in rows]) for k in (0, 2, 3))
        _, group, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
        # A run with a hash of its own has nothing to be compared with.
        alone, several = np.flatnonzero(sizes[group] == 1), np.flatnonzero(sizes[group] > 1)
        found = [[alone, np.zeros(len(alone), np.int64), np.array([len(rows[k][1]) for k in alone], np.int64) - least_bytes, owners[alone]]]
        if len(several):
            run, *places = _first_owners([rows[k][1] for k in several], owners[several], least_bytes)
            found.append([several[run], *places])
        run, *places = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (hashes[run], keys[run], *places)], names=["hash", "key", "from", "to", "owner"]
        )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_BYTES and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[1])
        if rows:
            yield settle(rows)

    return compute


def _without(data: bytes, first: np.ndarray, last: np.ndarray, least_bytes: int) -> tuple[int, int, str]:
    """(bytes removed, removed runs, digest of the rest), given the first and last starts
    of strings to remove."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + least_bytes, -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


def repeated_passages(docs: DataFrame, least_bytes: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256), one row per row of ``docs``.

    A byte of a text in UTF-8 is removed when a string of ``least_bytes`` (28 or more)
    bytes around it also starts in a document with a smaller id.  NULL texts are empty.
    Rows that repeat an id do not affect each other; rows without an id keep everything
    and affect none.  Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), data.alias("data")).withColumn("version", F.xxhash64("data"))
    long = rows.filter(F.col("id").isNotNull() & (F.octet_length("data") >= least_bytes))
    texts = long.select("id", "version", F.xxhash64(F.lit(1), "data").alias("check"), (F.octet_length("data") - least_bytes).alias("end"))
    firsts = texts.groupBy("version", "check").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    copies = texts.join(firsts.filter("copies > 1"), ["version", "check"]).filter("id > first")

    shared = (
        long.select("version", "data")
        .mapInArrow(_ask(least_bytes), "part int, keys binary, texts binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_answer, "version long, key long")
        .groupBy("version")
        .agg(F.collect_set("key").alias("keys"))
        .join(firsts.select("version", F.col("first").alias("id")), "version")
    )
    cut = written(
        long.join(shared, ["id", "version"]).select("id", "version", "data", "keys").mapInArrow(
            _cut(least_bytes), "id long, version long, start long, hash long, run binary"
        ).withColumn("key", F.xxhash64("run")),
        "runs",
    )
    owners = (
        cut.groupBy("hash", "run").agg(F.min("id").alias("owner"), F.first("key").alias("key"))
        .repartition("hash")
        .sortWithinPartitions("hash")
        .select("hash", "run", "owner", "key")
        .mapInArrow(_compare(least_bytes), "hash long, key long, from long, to long, owner long")
    )
    place = lambda first, last: F.struct(first.cast("int").alias("first"), last.cast("int").alias("last")).alias("place")
    repeated = cut.drop("run").join(owners, ["hash", "key"]).filter("owner < id").select(
        "id", "version", place(F.col("start") + F.col("from"), F.col("start") + F.col("to"))
    )
    places = written(
        repeated.unionByName(copies.select("id", "version", place(F.lit(0), F.col("end"))))
        .groupBy("id", "version")
        .agg(F.collect_set("place").alias("places")),
        "places",
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = pa.array([], pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            values = [d.as_py() for d in batch.column(1)]
            places = [p.values if p.is_valid else none for p in batch.column(2)]
            found = [_without(d, *(np.asarray(p.field(k)) for k in (0, 1)), least_bytes) for d, p in zip(values, places)]
            removed, spans, digests = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(d) for d in values], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return rows.join(places, ["id", "version"], "left").select("id", "data", "places").mapInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
