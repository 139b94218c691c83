"""Removal of repeated lines by an exact set-similarity join.

A line's set is its word shingles.  A line goes when an earlier line, by document and
place, has a Jaccard similarity of at least the threshold to it; equal lines are settled
first by their hash.  For the others, each line's shingles are ordered from rare to
common.  Two similar lines must then share one of their first few shingles, so only
those are joined, under the bounds that line lengths and shingle positions set.  How many
come into question depends on both lengths: lines of a template that differ in a word or
more than the threshold allows have only shingles of their own there, and never meet.

Many variants of one line would meet in one shingle.  They are first compared with the
most copied line of that shingle, which settles nearly all of them; only lines still
open are compared with the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.llm.stages import WorkTables, written
from specweave.storage import checkpoint_dir

Write = Callable[[DataFrame, str], DataFrame]

#: Shingles are counted in this many classes, which is enough to tell common ones apart
#: and keeps the table small whatever the number of documents.
RARITY_CLASSES = 1 << 16

#: Size of the bitmap in which rows are looked up before they are moved (16 MB).
MARK_BITS = 1 << 27

#: What separates words, besides the line break.
SPACES = " \t\x0b\f\r"


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, line, content) of every line of the documents with an id."""
    return docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "content")
    )


def _words(content: F.Column) -> F.Column:
    """The lower-case words of a line."""
    content = F.lower(content)
    for space in SPACES[1:]:
        content = F.replace(content, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(content, " "), "")


def _shingled(lines: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, line, h1, h2, n, shingles) of the lines with words: two hashes of all words,
    the number of distinct shingles, and 32 bits of the hash of each."""
    # A filter on the words would split every line twice.
    rows = lines.filter(F.ltrim("content", F.lit(SPACES)) != "").select("doc_id", "line", _words(F.col("content")).alias("spans"))
    rows = rows.select(
        "doc_id", "line", F.xxhash64("spans").alias("h1"), F.xxhash64(F.lit(1), "spans").alias("h2"),
        F.greatest(F.size("spans") - shingle_words + 1, F.lit(1)).alias("n"), "spans",
    )
    # Two spans of words that touch or overlap make a longer one, so few steps reach a shingle.
    width = 1
    while width < shingle_words:
        step = min(width, shingle_words - width)
        later = F.slice("spans", step + 1, F.size("spans"))
        rows = rows.withColumn("spans", F.zip_with("spans", later, lambda a, b: F.xxhash64(a, b)))
        width += step
    if shingle_words == 1:
        rows = rows.withColumn("spans", F.transform("spans", lambda word: F.xxhash64(word)))
    rows = rows.withColumn("spans", F.array_distinct(F.slice("spans", 1, F.col("n"))))
    short = lambda span: F.shiftright(span, 32).cast("int")
    return rows.select("doc_id", "line", "h1", "h2", F.size("spans").alias("n"), F.transform("spans", short).alias("shingles"))


def _levels(shingles: DataFrame) -> F.Column:
    """A number for each class of shingles, larger the more shingles the class has, in the
    upper half of a long."""
    counts = shingles.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(RARITY_CLASSES - 1).alias("id")).count()
    levels = [0] * RARITY_CLASSES
    for row in counts.collect():
        levels[row["id"]] = round(8 * math.log2(row["count"] + 1)) + 1 << 32
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _prefix(levels: F.Column, least: float) -> F.Column:
    """The shingles, rarest first, of which a line must share one with any similar line."""
    ranked = F.sort_array(F.transform("shingles", lambda s: F.get(levels, s.bitwiseAND(RARITY_CLASSES - 1)) + s))
    size = F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1
    return F.transform(F.slice(ranked, 1, size), lambda x: F.shiftright(F.shiftleft(x, 32), 32).cast("int"))


def _possible(least: float) -> F.Column:
    """Whether two lines can be similar if the shingle at these places is the first that
    they share: all others that they share then come later in both."""
    shared = F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at"))
    return shared >= least / (1 + least) * (F.col("a_n") + F.col("b_n")) - 1e-9


def _marked(rows: DataFrame, key: F.Column, wanted: DataFrame, wanted_key: F.Column) -> DataFrame:
    """``rows`` with a column ``marked``: true if ``wanted`` has the row's key, and for few others.

    Each key sets one bit of a bitmap of fixed size.  All workers get the bitmap, so most
    rows without a partner are told apart where they are read, and are never moved.
    """
    place = lambda k: F.xxhash64(k).bitwiseAND(MARK_BITS - 1)
    bits = wanted.select(F.bitmap_bucket_number(place(wanted_key)).alias("_bucket"), F.bitmap_bit_position(place(wanted_key)).alias("at"))
    bitmap = bits.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("at").alias("_bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place(key)) == F.col("_bucket"), "left")
    return found.select(*rows.columns, marked.alias("marked"))


def _candidates(distinct: DataFrame, least: float, write: Write = written) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of a line and the most copied line that it meets, and all meetings of
    lines in a shingle of their prefixes, with that most copied line as ``hub``."""
    entries = distinct.select("id", "copies", "doc_id", "line", "h1", "n", F.posexplode("prefix").alias("at", "shingle")).withColumn(
        # A line meets longer ones in fewer shingles than shorter ones.
        "leads", F.col("n") - F.col("at") >= 2 * least / (1 + least) * F.col("n") - 1e-9
    )
    shared = entries.groupBy("shingle").agg(F.count("*").alias("members"), F.max("leads").alias("led")).filter("members > 1 AND led")
    shared = write(shared.drop("led"), "shared_shingles")
    near = _marked(entries, F.col("shingle"), shared, F.col("shingle")).filter("marked").drop("marked")
    met = write(near.join(shared, "shingle"), "shingle_members")
    hubs = met.groupBy("shingle").agg(F.min(F.struct(-F.col("copies"), "doc_id", "line", "id", "n", "at")).alias("hub")).select(
        "shingle", F.col("hub.id").alias("hub"), F.col("hub.n").alias("b_n"), F.col("hub.at").alias("b_at")
    )
    met = write(met.drop("copies").join(hubs, "shingle"), "meetings")
    to_hub = met.filter("id != hub").withColumnsRenamed({"n": "a_n", "at": "a_at"}).filter(_possible(least))
    return to_hub.select(F.col("id").alias("a"), F.col("hub").alias("b")), met


def _open_pairs(met: DataFrame, settled: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of a line a that is not settled and an earlier line b, without hubs."""
    met = met.filter("members > 2 AND id != hub")
    side = lambda rows, x: rows.select(
        "shingle", *[F.col(c).alias(f"{x}_{c}") for c in ("id", "n", "at", "leads")], F.struct("doc_id", "line").alias(f"{x}_place")
    )
    late, early = side(met.join(settled, "id", "left_anti"), "a"), side(met, "b")
    shorter = late.filter("a_leads").join(early, "shingle").filter("a_n <= b_n")
    longer = late.join(early.filter("b_leads"), "shingle").filter("a_n > b_n")
    return shorter.unionByName(longer).filter((F.col("b_place") < F.col("a_place")) & _possible(least)).select(
        F.col("a_id").alias("a"), F.col("b_id").alias("b")
    )


def _near_places(lines: DataFrame, places: DataFrame) -> DataFrame:
    """The ``lines`` at the ``places`` (doc_id, line), and few others."""
    place = F.struct("doc_id", "line")
    return _marked(lines, place, places, place).filter("marked").drop("marked")


def _compared(keyed: DataFrame, met: DataFrame) -> DataFrame:
    """(id, place, shingles) of the lines that meet others."""
    wanted = met.select("id", "doc_id", "line", "h1").distinct()
    near = _near_places(keyed.select("doc_id", "line", "h1", "shingles"), met)
    return near.join(wanted, ["doc_id", "line", "h1"]).select("id", F.struct("doc_id", "line").alias("place"), "shingles")


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(id, doc_id, line) of the later lines of those distinct ``pairs`` (a, b) that are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = _marked(sets, F.col("id"), ids, F.col("id")).filter("marked")
    side = lambda x: sets.select(*[F.col(c).alias(f"{x}{c}") for c in ("id", "place", "shingles")])
    shared = F.size(F.array_intersect("ashingles", "bshingles"))
    both = pairs.join(side("a"), F.col("a") == F.col("aid")).join(side("b"), F.col("b") == F.col("bid"))
    alike = shared >= least * (F.size("ashingles") + F.size("bshingles") - shared) - 1e-9
    later = F.when(F.col("aplace") > F.col("bplace"), F.struct(F.col("a").alias("id"), F.col("aplace").alias("place"))).otherwise(
        F.struct(F.col("b").alias("id"), F.col("bplace").alias("place"))
    )
    return both.filter(alike).select(later.alias("later")).select("later.id", "later.place.*").distinct()


def _distinct_lines(
    contents: DataFrame, shingle_words: int, least: float, write: Write = written
) -> tuple[DataFrame, DataFrame]:
    """All lines with words by the hashes of their content, and one row for each content:
    its first place, its number of copies and its prefix."""
    keyed = write(_shingled(contents, shingle_words), "shingled_lines")
    first = F.struct("doc_id", "line", "n", _prefix(_levels(keyed), least).alias("prefix"))
    distinct = (
        keyed.select("h1", "h2", first.alias("first"))
        .groupBy("h1", "h2")
        .agg(F.min("first").alias("first"), F.count("*").alias("copies"))
        .select("h1", "h2", "copies", "first.*", F.monotonically_increasing_id().alias("id"))
    )
    return keyed, write(distinct, "distinct_lines")


def repeated_lines(
    docs: DataFrame, shingle_words: int = 5, least_jaccard: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, line): the lines, counted from 0, that repeat an earlier line.

    Case and the white space between words make no difference.  Lines with fewer words
    than a shingle are one shingle; lines without words repeat nothing.  Rows without an
    id are left out, and rows that repeat an id and text count once.
    """
    checkpoint_dir(docs.sparkSession)
    with WorkTables() as tables:
        keyed, distinct = _distinct_lines(_lines(docs, doc_id, text), shingle_words, least_jaccard, tables.write)
        firsts = distinct.filter("copies > 1").select("h1", "h2", F.struct("doc_id", "line").alias("first"))
        equal = keyed.join(firsts, ["h1", "h2"]).filter(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line")
        equal = tables.write(equal, "equal_lines")

        to_hub, met = _candidates(distinct, least_jaccard, tables.write)
        tables.drop("distinct_lines", "shared_shingles", "shingle_members")
        sets = tables.write(_compared(keyed, met), "compared_lines")
        tables.drop("shingled_lines")
        to_hub = tables.write(to_hub.distinct(), "hub_pairs")
        settled = tables.write(_similar(to_hub, sets, least_jaccard), "settled_lines")
        rest = tables.write(_open_pairs(met, settled.select("id"), least_jaccard).distinct(), "open_pairs")
        rest = _similar(rest, sets, least_jaccard)
        near = settled.unionByName(rest).select("doc_id", "line")
        return written(equal.unionByName(near).distinct(), "repeated_lines")


def drop_repeated_lines(
    docs: DataFrame, shingle_words: int = 5, least_jaccard: float = 0.8, doc_id: str = "doc_id", text: str = "text",
    removed: str = "removed_lines",
) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and a column ``removed``
    with their number, in place of any of that name.  Texts without such lines, NULL ones included,
    stay as they are, and a text may become empty."""
    lines = repeated_lines(docs, shingle_words, least_jaccard, doc_id, text)
    gone = written(lines.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("lines")), "lines_by_document")
    # The document is one column here, so that no name of its own can clash.
    key = F.col(f"doc.{doc_id}")
    rows = _marked(docs.select(F.struct("*").alias("doc")), key, gone, F.col("of"))
    # Texts that keep all their lines stay where they are.
    whole = rows.filter(~F.col("marked")).select("doc", F.lit(None).cast(gone.schema["lines"].dataType).alias("lines"))
    rows = rows.filter("marked").join(gone, key == F.col("of"), "left").select("doc", "lines").unionByName(whole)
    content = F.col(f"doc.{text}")
    left = F.filter(F.split(content, "\n"), lambda _, k: ~F.array_contains("lines", k))
    kept = {c: F.col(f"doc.`{c}`") for c in docs.columns if c != removed}
    kept[text] = F.when(F.col("lines").isNull(), content).otherwise(F.array_join(left, "\n"))
    number = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long")
    return rows.select(*[value.alias(name) for name, value in kept.items()], number.alias(removed))
