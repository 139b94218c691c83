"""Lines made from one template, texts of escaped quotes, and lexicons from few labels."""

import glob
import os
import random
import re
import time

from specweave import storage
from specweave.llm import lines, secrets, simhash, toxicity

DOCS = "doc_id long, text string"


def test_lines_of_one_template_never_meet(spark):
    """Lines that differ in a middle word and stay below the threshold give no pairs."""
    before, after = " ".join(f"before{k}" for k in range(12)), " ".join(f"after{k}" for k in range(12))
    docs = spark.createDataFrame([(k, f"{before} item{k} {after}") for k in range(3000)], DOCS)
    _, distinct = lines._distinct_lines(lines._lines(docs, "doc_id", "text"), 5, 0.8)
    to_hub, met = lines._candidates(distinct, 0.8)
    nothing = spark.createDataFrame([], "id long")
    assert distinct.count() == 3000
    assert to_hub.count() + lines._open_pairs(met, nothing, 0.8).count() < 3000
    assert lines.repeated_lines(docs).isEmpty()


def test_similar_lines_of_many_lengths(spark):
    """The length-dependent prefixes lose no similar line."""
    rng = random.Random(5)
    base = [rng.choices([f"w{k}" for k in range(300)], k=rng.randint(5, 60)) for _ in range(12)]
    texts = []
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            at = rng.choice([0, len(words), rng.randrange(len(words))])
            words[at : at + rng.randint(0, 1)] = rng.choices("abcdefgh", k=rng.randint(0, 6))
        texts.append(" ".join(words) or "none")
    seen, want = [], set()
    for doc, text in enumerate(texts):
        words = text.split()
        found = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
        if any(len(found & s) >= 0.8 * len(found | s) for s in seen):
            want.add(doc)
        seen.append(found)
    got = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert {r.doc_id for r in got.collect()} == want


def test_line_removal_leaves_only_its_result(spark):
    """No table written on the way to the cleaned texts stays on disk."""
    docs = spark.createDataFrame([(k, f"one two three four five six\nown{k} line") for k in range(9)], DOCS)
    tables = os.path.join(storage.checkpoint_dir(spark).removeprefix("file:"), "specweave", "*", "run-*")
    files = lambda: set(glob.glob(tables))
    before = files()
    assert [r.text for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()][1] == "own1 line"
    assert {os.path.basename(os.path.dirname(f)) for f in files() - before} == {"repeated_lines", "lines_by_document"}


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 8, 9, 5)], f"{DOCS}, _id int, lines int, _copy int, removed_lines int")
    cleaned = lines.drop_repeated_lines(docs, removed="gone").first()
    assert cleaned.asDict() == {"doc_id": 1, "text": "a b c", "_id": 7, "lines": 8, "_copy": 9, "removed_lines": 5, "gone": 0}
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_few_labels_are_enough(spark):
    """Ten toxic documents teach their words, and one document's own words teach nothing."""
    rng = random.Random(3)
    plain = [f"word{k}" for k in range(200)]
    rows = [(" ".join(rng.choices(plain, k=40)), 0) for _ in range(100)]
    rows += [(" ".join([*rng.choices(plain, k=40), "nitwit", f"own{k}name"]), 1) for k in range(10)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert any("nitwit".startswith(entry.strip()) for entry in model.entries)
    assert not any("own" in entry for entry in model.entries)
    docs = spark.createDataFrame([(1, "word1 you n1twit word2"), (2, "word1 own3name word2"), (3, None)], DOCS)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[1] > 0.5 > scores[2] == scores[3]


def test_escaped_quotes_take_linear_time():
    text = "{" + r"\"a\": \"b\", " * 80_000
    start = time.monotonic()
    assert secrets.scan_text(text)[:3] == (0, 0, 0)
    assert time.monotonic() - start < 30


def test_base_patterns_against_a_plain_reading():
    """Texts of made-up fragments, read character by character."""
    rng = random.Random(11)
    parts = ["password", "Api_Key", "apikey", "token", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "=", ":", " ", '"', "'", "é", "xY-z/9", "\n"]
    value = re.compile(r"[A-Za-z0-9+/_.=-]")

    def run(text, at, allowed):
        end = at
        while end < len(text) and allowed(text[end]):
            end += 1
        return end

    def assign_end(text, at):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(n)].lower() == n), None)
        if not name:
            return None
        at += len(name)
        at = run(text, at + (text[at : at + 1] in ("'", '"')), lambda c: c == " ")
        if text[at : at + 1] not in ("=", ":") or at >= len(text):
            return None
        at = run(text, at + 1, lambda c: c == " ")
        at += text[at : at + 1] in ("'", '"')
        end = run(text, at, value.match)
        return (end, end - at >= 6) if end > at else None

    for _ in range(3000):
        text, want = "".join(rng.choices(parts, k=rng.randint(1, 25))), []
        for kind in range(3):
            at = 0
            while at < len(text):
                if kind == 0:
                    end, long_enough = assign_end(text, at) or (at, False)
                elif kind == 1:
                    end = run(text, at + 4, lambda c: c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") if text.startswith("AKIA", at) else at
                    long_enough = end - at >= 20
                else:
                    end = run(text, at, lambda c: c in "0123456789abcdef")
                    long_enough = end - at >= 24
                if long_enough:
                    want.append((at, kind, end))
                at = max(end, at + 1)
        assert secrets.base_spans(text) == sorted(want)


def test_only_lines_to_compare_are_moved(spark):
    """Lines at other places are left out before their texts are joined with anything."""
    docs = spark.createDataFrame([(k, f"first {k}\nsecond {k}\nthird {k}") for k in range(3000)], DOCS)
    contents = lines._lines(docs, "doc_id", "text")
    places = contents.filter("doc_id % 30 = 7 AND line = 1").select("doc_id", "line")
    near = [tuple(r) for r in lines._near_places(contents, places).collect()]
    assert {(k, 1, f"second {k}") for k in range(7, 3000, 30)} <= set(near)
    assert len(near) == len(set(near)) < 110
