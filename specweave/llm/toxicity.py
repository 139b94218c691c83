"""Toxicity of texts by a weighted lexicon learnt from labelled documents.

Texts are folded first: letters of other alphabets that look Latin and digits written
for letters become those letters, and anything between words becomes one space.  The
lexicon holds words and word beginnings that toxic documents use far more often than
clean ones, weighted by that ratio.  Phrases of two words in which an entry is harmless,
because clean documents use them too, are exceptions.  An Aho-Corasick automaton finds
all entries and exceptions in one pass; the summed weights, relative to the number of
words, give the score through a logistic curve fitted on the same documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.storage import checkpoint_dir

# Letters that look like Latin ones (Cyrillic, then Greek) and digits used for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝ" "αβεικνορτυχ" "013457@", "abekmhopctyxijsdqw" "abeikvoptux" "oieasta"))
FULL_WIDTH = {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
INVISIBLE = dict.fromkeys("­​‌‍⁠﻿")
FOLD = str.maketrans(FULL_WIDTH | LOOKALIKES | INVISIBLE)
BETWEEN = re.compile(r"[\W_]+")

PREFIX_CHARS = range(4, 10)
LEAST_WEIGHT = 1.2
#: How sure an entry or exception must be: a log-likelihood ratio that chance alone
#: exceeds for about one word in 5,000, however many documents are labelled.
LEAST_EVIDENCE = 14.0
#: A longer entry replaces a shorter one when it keeps this share of its toxic uses.
KEPT_USES = 0.95


def fold(text: str | None) -> str:
    """The text's words, folded, each between single spaces."""
    return f" {BETWEEN.sub(' ', (text or '').lower().translate(FOLD)).strip()} "


@dataclass
class ToxicityModel:
    """``entries`` maps folded text to its weight; ``exceptions`` are two-word phrases;
    a text's score is the logistic of ``slope * density + offset``."""

    entries: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found

    def matches(self, automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, float]]:
        """(start, weight) of the entries in a folded text, outside exception phrases."""
        if not len(automaton):
            return []
        found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
        excepted = [(start, end) for start, end, weight in found if not weight]
        return [
            (start, weight) for start, end, weight in found
            if weight and not (excepted and any(a <= start and end <= b for a, b in excepted))
        ]

    def density(self, automaton: ahocorasick.Automaton, text: str | None) -> float:
        """Summed weights for each word, on a scale that grows like a logarithm."""
        folded = fold(text)
        total = sum(weight for _, weight in self.matches(automaton, folded))
        return math.log1p(1000 * total / (folded.count(" ") + 10))

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * density + self.offset))))


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (text, toxic) -> (entry, toxic, uses): the documents of each batch that use an
    entry, and their words under the empty entry."""
    for batch in batches:
        uses: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = fold(text.as_py()).split()
            uses[toxic][""] += len(words)
            entries = {f" {word} " for word in words}
            entries |= {entry[: size + 1] for entry in entries for size in PREFIX_CHARS if size <= len(entry) - 2}
            uses[toxic].update(entries)
        for toxic, counted in enumerate(uses):
            yield pa.RecordBatch.from_pydict(
                {"entry": list(counted), "toxic": [toxic] * len(counted), "uses": list(counted.values())},
                pa.schema([("entry", pa.string()), ("toxic", pa.int32()), ("uses", pa.int64())]),
            )


def _evidence(more: str, fewer: str, share: float) -> F.Column:
    """The log-likelihood ratio of a column ``more`` that holds this many of both columns'
    uses, where its ``share`` of all words would be expected."""
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col(more) + F.col(fewer)) * expected))).otherwise(0)
    return 2 * (part(more, share) + part(fewer, 1 - share))


def _choose_entries(counts: dict[str, tuple[int, int]], clean_words: int, toxic_words: int) -> dict[str, float]:
    """Entries with their weights; no entry begins with another one."""
    longer: dict[str, int] = {}
    for entry, (_, toxic) in counts.items():
        parent = entry[:-1]
        longer[parent] = max(longer.get(parent, 0), toxic)
    chosen: dict[str, float] = {}
    for entry in sorted(counts, key=lambda e: (len(e), e)):
        clean, toxic = counts[entry]
        weight = math.log((toxic + 1) / (toxic_words + 1)) - math.log((clean + 1) / (clean_words + 1))
        if weight < LEAST_WEIGHT or longer.get(entry, 0) >= KEPT_USES * toxic:
            continue
        if not any(entry[:size] in chosen for size in range(2, len(entry))):
            chosen[entry] = weight
    return chosen


def _phrases(model: ToxicityModel):
    """Rows (text, toxic) -> (entry, toxic, uses) for each two words with a match."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            uses: Counter = Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                folded = fold(text.as_py())
                phrases = set()
                for start, _ in model.matches(automaton, folded):
                    end = folded.index(" ", start + 1)
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
                    phrases |= {folded[before : end + 1]} if before >= 0 else set()
                    phrases |= {folded[start : after + 1]} if after >= 0 else set()
                uses.update((p, toxic) for p in phrases)
            yield pa.RecordBatch.from_pydict(
                {"entry": [p for p, _ in uses], "toxic": [t for _, t in uses], "uses": list(uses.values())},
                pa.schema([("entry", pa.string()), ("toxic", pa.int32()), ("uses", pa.int64())]),
            )

    return count


def _fit_curve(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a little shrinkage."""
    x, weights = np.stack([density, np.ones(len(density))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (toxic - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
    return max(0.0, float(weights[0])), float(weights[1])


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model from rows with a text and a label (0 or 1); rows without a label are left
    out.  The driver receives the entries that the labelled rows give evidence for and a
    number for each row, so the caller bounds the rows (see ``labelled_sample``).  Without
    toxic rows every score is 0, without clean ones 1."""
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).filter(
        "toxic IN (0, 1)"
    ).checkpoint()
    schema = "entry string, toxic int, uses long"

    def per_entry(counted: DataFrame) -> DataFrame:
        split = [F.sum(F.when(F.col("toxic") == k, F.col("uses")).otherwise(0)).alias(n) for k, n in enumerate(("clean", "bad"))]
        return counted.groupBy("entry").agg(*split)

    uses = per_entry(rows.mapInArrow(_uses, schema)).checkpoint()
    total = uses.filter("entry = ''").first()
    clean_words, toxic_words = (total["clean"], total["bad"]) if total else (0, 0)
    if not clean_words or not toxic_words:
        return ToxicityModel({}, offset=500.0 if toxic_words else -500.0)
    share = toxic_words / (clean_words + toxic_words)
    ratio = math.exp(LEAST_WEIGHT) * toxic_words / clean_words
    likely = uses.filter((F.col("entry") != "") & (F.col("bad") >= F.col("clean") * ratio)).filter(
        _evidence("bad", "clean", share) >= LEAST_EVIDENCE
    )
    model = ToxicityModel(_choose_entries({r["entry"]: (r["clean"], r["bad"]) for r in likely.collect()}, clean_words, toxic_words))

    phrases = per_entry(rows.mapInArrow(_phrases(model), schema)).filter("clean > 2 * bad").filter(
        _evidence("clean", "bad", 0.5) >= LEAST_EVIDENCE
    )
    model.exceptions = frozenset(r["entry"] for r in phrases.collect())

    seen = rows.select("text", "toxic").mapInArrow(_densities(model, 1), "toxic int, density double").toPandas()
    model.slope, model.offset = _fit_curve(seen["density"].to_numpy(), seen["toxic"].to_numpy())
    return model


def _densities(model: ToxicityModel, kept: int):
    """Rows (text, ``kept`` other columns) -> (the others, density)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [model.density(automaton, t.as_py()) for t in batch.column(0)]
            names = [batch.schema.names[k + 1] for k in range(kept)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.float64())], names=[*names, "density"])

    return compute


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with its text and a column ``score`` (0 to 1) in place of any of that name.

    The whole text counts.  NULL and empty texts are scored like texts without a match.
    """
    kept = docs.drop(score)
    schema = kept.withColumn(score, F.lit(0.0)).schema
    place = kept.columns.index(text)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [model.score(model.density(automaton, t.as_py())) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=schema.names)

    return kept.mapInArrow(compute, schema)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """True for the fifth of ids that a model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """(text, toxic) of at most ``most_rows`` labelled documents outside the held-out ids,
    taken by a hash of the id."""
    chosen = labels.filter(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic"
    ).limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
