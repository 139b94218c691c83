"""Spelling variants: words one edit apart, grouped under their far more frequent form.

A word's letters, counted, are a binary vector with one dimension for each letter and
occurrence.  A replaced letter changes two dimensions, an inserted or deleted one changes
one.  With the alphabet dealt into parts, such a change leaves all but two parts, or all
but one, equal; so for some choice of the parts left out, two such words share a signature
made of the others.  Signatures also hold the words' length and the two thirds of the text
that an edit in the remaining third leaves alone, which keeps anagrams apart.  Words that
share a signature are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specweave.llm.stages import written

# Letters a to z from frequent to rare in European languages; then those of Latin-1.
ALPHABET = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 3


def words(docs: DataFrame, least_length: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word, uses) for each different word of at least ``least_length`` letters in
    every text, with A to Z in lower case; accented letters stay as written.  NULL and
    empty texts have no words, and repeated documents count each time."""
    word = re.compile(f"[A-Za-zÀ-ÿ]{{{least_length},}}")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, uses = [], [], []
            for row, text in enumerate(batch.column(1)):
                lowered = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower()
                counts = Counter(word.findall(lowered.decode()))
                rows += [row] * len(counts)
                found += counts
                uses += counts.values()
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            columns = [ids, pa.array(found, pa.string()), pa.array(uses, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "word", "uses"]
    texts = docs.select(F.col(doc_id).alias("doc_id"), text)
    return texts.mapInArrow(compute, f"doc_id {texts.dtypes[0][1]}, word string, uses long")


def _letters(part: int) -> Column:
    """A word's letters that belong to one part of the alphabet, sorted."""
    dealt = F.regexp_replace("word", f"[^{ALPHABET[part::PARTS]}]", "")
    return F.array_join(F.sort_array(F.split(dealt, "")), "")


def _signed(lettered: DataFrame, longer: Column, changed: int) -> DataFrame:
    """(signature, word, n), several for each word.  Two words share a signature if they are
    one edit apart, the longer one has ``longer`` letters, and the edit changes at most
    ``changed`` counted letters."""
    third = F.floor(F.col("longer") / 3).cast("int")
    same = F.array(
        F.concat(F.lit("< "), F.left("word", F.col("longer") - third)),
        F.concat(F.left("word", third), F.lit(" "), F.right("word", third)),
        F.concat(F.lit("> "), F.right("word", F.col("longer") - third)),
    )
    kept = F.array(*[
        F.concat_ws(" ", F.lit(str(parts)), *[f"letters{p}" for p in parts])
        for parts in combinations(range(PARTS), PARTS - changed)
    ])
    rows = lettered.withColumn("longer", longer).withColumn("same", F.explode(same)).withColumn("kept", F.explode(kept))
    return rows.select(F.xxhash64("longer", "same", "kept").alias("signature"), "word", "n")


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each two words of (word, n) that differ by one inserted,
    deleted or replaced letter, both ways round."""
    letters = [_letters(p).alias(f"letters{p}") for p in range(PARTS)]
    lettered = written(counted.select("word", "n", *letters), "letters")
    length = F.char_length("word")

    def near(some: DataFrame, others: DataFrame) -> DataFrame:
        pairs = some.join(others.toDF("signature", "near", "near_n"), "signature")
        return pairs.filter(F.levenshtein("word", "near", 1) == 1).drop("signature").distinct()

    equal = _signed(lettered, length, 2)
    inserted = near(_signed(lettered, length, 1), _signed(lettered, length + 1, 1))
    return near(equal, equal).union(inserted).union(inserted.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where following forms from a word ends."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        further = roots.join(above, "root", "left")
        moved = written(further.select("word", F.coalesce("above", "root").alias("root"), F.isnotnull("above").alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, least_length: int = 7, least_uses: int = 2, ratio: int = 10, word: str = "word", uses: str = "uses"
) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row per different word of at least
    ``least_length`` letters and ``least_uses`` uses over all rows of ``words``.

    ``n`` counts a word's uses and ``n_near`` the words that differ from it by one inserted,
    deleted or replaced letter.  The most frequent of these, of equally frequent ones the
    first in code-point order, is the word's ``form`` if it is at least ``ratio`` times as
    frequent; ``form_n`` is its count.  ``root`` is where following forms ends, or the word
    itself.  NULL words are left out, and an empty table has no variants.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counted = words.filter(F.char_length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(
        F.sum(uses).alias("n")
    )
    counted = written(counted.filter(F.col("n") >= least_uses), "vocabulary")
    near = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    form = F.when(-F.col("best")["order"] >= ratio * F.col("n"), F.col("best"))
    grouped = written(counted.join(near, "word", "left").select(
        "word", form["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-form["order"]).alias("form_n"),
    ), "variants")
    return grouped.join(_roots(grouped.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
