"""Licence notices in documents, by similarity to the texts of common notices.

A document is normalised to lower-case words, whatever its lines, comment signs and
punctuation.  Any stretch of its words is compared with each template by the Dice
coefficient of their distinct word bigrams: twice the shared bigrams over the sum of both.

A stretch that reaches the threshold lacks few of the template's bigrams, so it holds at
least one of any larger set of them.  That set, its anchors, is taken from the longest
words, which few documents have; only documents with an anchor are looked at further.
The most similar stretch begins and ends with a run of shared bigrams, which leaves few
stretches to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.llm.license_templates import TEMPLATES

WORD, BETWEEN = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]"


def _words(text: F.Column) -> F.Column:
    return F.split(F.lower(F.trim(F.regexp_replace(text, f"{BETWEEN}+", " "))), " ")


def _places(array: str) -> F.Column:
    return F.sequence(F.lit(0), F.size(array) - 1)


def _bigrams(words: str) -> F.Column:
    """The bigrams of an array of words in order, hashed; a single word is its own."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(starts, lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1)))


def _known(templates: DataFrame, least_dice: float) -> DataFrame:
    """(license, wanted, least_shared, longest, anchors) of each template."""
    worded = templates.select("license", _words(F.col("template")).alias("words")).withColumn("bigrams", _bigrams("words"))
    shared = F.ceil(F.size("wanted") * (least_dice / (2 - least_dice)) - 1e-9).cast("int")
    ranked = F.array_sort(F.array_distinct(F.transform(
        _places("bigrams"),
        lambda k: F.struct(
            -F.length(F.concat_ws("", F.get("words", k), F.get("words", k + 1))), F.get("bigrams", k).alias("bigram")
        ),
    )))
    return (
        worded.withColumn("wanted", F.array_distinct("bigrams"))
        .withColumn("least_shared", shared)
        .select(
            "license", "wanted", "least_shared",
            F.ceil(F.size("bigrams") * ((2 - least_dice) / least_dice)).cast("int").alias("longest"),
            F.slice(ranked, F.lit(1), F.size("wanted") - F.col("least_shared") + 1)["bigram"].alias("anchors"),
        )
    )


def _stretches() -> F.Column:
    """(less, start, size) of the stretches between two runs of shared bigrams, less being
    the negative Dice coefficient.  ``hits`` are the places of shared bigrams; ``opens``
    and ``closes`` are the places in ``hits`` where runs begin and end."""

    def compared(first: F.Column, last: F.Column) -> F.Column:
        start = F.get("hits", F.get("opens", first))
        size = F.get("hits", F.get("closes", last)) - start + 1
        part = F.slice("bigrams", start + 1, size)
        shared = F.size(F.array_intersect(part, F.col("wanted")))
        dice = 2 * shared / (F.size(F.array_distinct(part)) + F.size("wanted"))
        return F.struct((-dice).alias("less"), start.alias("start"), size.alias("size"))

    def from_run(first: F.Column) -> F.Column:
        ends = F.sequence(first, F.least(F.size("opens") - 1, first + F.col("longest")))
        near = F.filter(ends, lambda last: (
            (F.get("closes", last) - F.get("opens", first) + 1 >= F.col("least_shared"))
            & (F.get("hits", F.get("opens", last)) - F.get("hits", F.get("closes", first)) <= F.col("longest"))
        ))
        return F.transform(near, lambda last: compared(first, last))

    return F.flatten(F.transform(_places("opens"), from_run))


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least_dice: float = 0.8,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, license, dice, passage): each licence found in a document, with the
    highest similarity of any passage to any of its templates and that passage, from its
    first word to its last.

    Licences that share most of their words are all reported; the similarity tells which
    is closest.  Of equally similar passages the first in binary order is given.  Between its first and last
    run of shared words a passage is at most as long as a text of the template's size can
    be to reach the threshold.  Templates have two words or more.  Documents without a
    notice, and NULL or empty ones, have no row; rows that repeat an id, or have none,
    are reported together.  Other columns of ``docs`` are ignored.
    """
    known = _known(docs.sparkSession.createDataFrame(templates, "license string, template string"), least_dice)
    anchors = known.agg(F.array_distinct(F.flatten(F.collect_list("anchors"))).alias("any_anchor"))
    # The templates are a fixed list, whatever the number of documents.
    # An overlap that is never NULL infers no filter, which would compute the words again for each bigram.
    overlap = lambda a, b: F.coalesce(F.arrays_overlap(a, b), F.lit(False))
    likely = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .withColumn("words", _words(F.col("text")))
        .select("doc_id", "text", _bigrams("words").alias("bigrams"))
        .join(F.broadcast(anchors), overlap("bigrams", "any_anchor"))
        .drop("any_anchor")
        .join(F.broadcast(known), overlap("bigrams", "anchors"))
    )
    hit = lambda k: F.get("hits", k)
    runs = (
        likely.withColumn("hits", F.filter(_places("bigrams"), lambda k: F.array_contains("wanted", F.get("bigrams", k))))
        .withColumn("opens", F.filter(_places("hits"), lambda k: (k == 0) | (hit(k) - hit(k - 1) > 1)))
        .withColumn("closes", F.filter(_places("hits"), lambda k: (k == F.size("hits") - 1) | (hit(k + 1) - hit(k) > 1)))
    )
    # Exploded, so that the filter is not moved below the columns it is computed from.
    matches = runs.select("doc_id", "license", "text", F.explode_outer(_stretches()).alias("found")).filter(
        -F.col("found.less") >= least_dice
    )
    word = f"(?:{BETWEEN}*+{WORD}++)"
    pattern = F.concat(
        F.lit(f"^{word}{{"), F.col("found.start"), F.lit(f"}}+{BETWEEN}*+({word}{{"), F.col("found.size") + 1, F.lit("})")
    )
    passage = F.call_function("regexp_extract", F.col("text"), pattern, F.lit(1))
    best = F.min(F.struct("found.less", passage.alias("passage")))
    return matches.groupBy("doc_id", "license").agg(best.alias("best")).select(
        F.col("doc_id").alias(doc_id), "license", (-F.col("best.less")).alias("dice"), "best.passage"
    )
