"""Each operator against a plain version on small made-up rows, odd ones included."""

import base64
import hashlib
import itertools
import random

import numpy as np
import pytest

from specweave.llm import contamination, embeddings, licenses, lines, packing, secrets, simhash, suffixes, toxicity, warc
from specweave.llm.license_templates import BSD_CONDITIONS, BSD_DISCLAIMER

DOCS = "doc_id long, text string, id long, rank int, label string"


def _docs(spark, texts, ids=None):
    """Documents with extra columns whose names operators use inside."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, 7, 1, "x") for i, t in zip(ids, texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    base = ["\n".join(line(rng.randint(3, 40)) for _ in range(4)) for _ in range(12)]
    near = [t.replace(t.split()[9], "changed", 1) for t in base[:6]]
    return [*base, *near, base[0], base[1], "", None, "one", " \n\t", "é" * 60, line(3000)]


def _components(n, linked):
    label = list(range(n))
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_simhash_groups(spark, texts):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(_docs(spark, texts)).collect()}
    prints = [simhash.fingerprint(t, 3) for t in texts]
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = _components(len(texts), pairs)
    assert [got[k].component_id for k in range(len(texts))] == want
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    kept = simhash.drop_near_duplicates(_docs(spark, texts).union(_docs(spark, texts[:1])))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == _docs(spark, [""]).columns


def test_repeated_lines(spark, texts):
    got = {(r.doc_id, r.line) for r in lines.repeated_lines(_docs(spark, texts)).collect()}
    seen, want = [], set()
    for doc, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if words:
                found = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
                if any(len(found & s) >= 0.8 * len(found | s) for s in seen):
                    want.add((doc, at))
                seen.append(found)
    assert got == want and want
    out = {r.doc_id: r for r in lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert out[18].text == "" and out[21].text is None and out[0].text == texts[0]


def test_repeated_passages(spark, texts):
    got = {r.doc_id: r for r in suffixes.repeated_passages(_docs(spark, texts)).collect()}
    seen = set()
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[doc].n_removed, got[doc].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_repeated_passages_of_repeated_ids(spark):
    """Rows of one id leave each other alone, and copies lose all but what is too short."""
    rng = random.Random(8)
    a, b = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    docs = _docs(spark, [a, a, a[:200] + b, a, b[:49], b[:49], b + a[100:]], [1, 1, 1, 2, 3, 4, 5])
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in suffixes.repeated_passages(docs).collect())
    assert got == [(1, 300, 0, 0), (1, 300, 0, 0), (1, 500, 0, 0), (2, 300, 300, 1), (3, 49, 0, 0), (4, 49, 0, 0), (5, 500, 500, 1)]


def test_suffix_order():
    rng = np.random.default_rng(0)
    for n in [*range(30), 500]:
        values = rng.integers(1, 4, n)
        assert suffixes.suffix_order(values).tolist() == sorted(range(n), key=lambda i: values[i:].tolist())


def test_packing_places_every_token_once(spark, texts):
    rows = packing.pack_documents(_docs(spark, texts), sequence_tokens=64).toPandas()
    assert sorted(rows.doc_id.unique()) == list(range(len(texts)))
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id").length.cumsum()
    assert (filled - rows.length == rows.offset).all() and filled.max() <= 64
    assert rows.length.sum() > 0.9 * 64 * rows.sequence_id.nunique()


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "x" * 300_000, "<p>é</p>", "y"]
    pages = spark.createDataFrame([(k, None if k == 5 else f"http://e.org/{k} a", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path)), keep_payload=True).collect()}
    for k, h in enumerate(html):
        data = (h or "").encode()
        first = min(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[k].payload_bytes, got[k].refers_to) == (len(data), None if first == k else first)
        assert got[k].intact and (first != k or bytes(got[k].payload) == data)


def test_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    rows = [(centres[k % 20] + 0.05 * rng.standard_normal(16)).tolist() for k in range(60)]
    rows += [rows[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
    unit = np.array(rows[:61]) / np.linalg.norm(rows[:61], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [got[k].n_links for k in range(61)] == (linked.sum(1) - 1).tolist()
    assert [got[k].component_id for k in range(61)] == _components(61, np.argwhere(linked))
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(61, 66))


def test_secrets():
    """Credentials made up for the test."""
    n = secrets.scan_text
    assert n(None)[:3] == (0, 0, 0) and n(None)[3] == hashlib.sha256(b"").hexdigest()
    assert n("Password: abc, api-key=abcdef AKIA" + "Z9" * 8)[4] == "access:30:50"
    assert n('seed = "q7w8e9r0t1"\ndb_password = seed')[4] == "literal:8:18"
    assert n("é token='" + "0a" * 12 + "'")[4] == "assign:2:33,hex:9:33"
    assert [n(f"{name}q7w8e9r0t1")[4] for name in ("DB_PASS=", "smtp_pass: ", "bearer = ", "auth=")] == [
        "literal:8:18", "literal:11:21", "literal:9:19", "literal:5:15"
    ]
    assert n('pw = "SuperSecretWord"\npassword = pw')[4] == "literal:6:21"
    assert n('db_pass = "1234567890"')[4] == "literal:11:21"
    assert n('bypass = "q7w8e9r0t1"\nauthor = "SomeoneElse"\npassword = None')[4] == ""


def test_licenses_and_items(spark, texts):
    noted = _docs(spark, ["Some text.\nreleased under the  MIT license!\nmore", "no licence", None])
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(noted).collect()] == [(0, "MIT")]
    items = spark.createDataFrame(
        [(1, " ".join(texts[3].split()[5:40])), (2, "one"), (3, None), (4, "..."), (5, "absent words only here now ok")],
        "item_id long, text string",
    )
    found = {(r.doc_id, r.item_id) for r in contamination.contained_items(_docs(spark, texts), items).collect()}
    assert {(3, 1), (22, 2)} <= found <= {(3, 1), (15, 1), (22, 2)}
    clean = contamination.drop_contaminated(_docs(spark, texts), items)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_licenses_inside_other_text(spark):
    """Notices in comments, between sentences and in full licence texts."""
    header = """/*
 * This file is part of Example, a program made up for the test.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful.
 */
int main() { return 0; }"""
    inline = "We like it. Licensed under the Apache License, Version 2.0. The other files are described below in detail."
    bsd = f"Copyright (c) 2020, Someone\n\n{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}\n\nint x;"
    plain = "The license of the driver was under review, and the version of the software was free. " * 5
    got = {(r.doc_id, r.license): r for r in licenses.find_licenses(_docs(spark, [header, inline, bsd, plain])).collect()}
    assert set(got) == {(0, "GPL-3.0"), (0, "GPL-2.0"), (1, "Apache-2.0"), (2, "BSD-2-Clause"), (2, "BSD-3-Clause")}
    assert got[0, "GPL-3.0"].dice == 1 > got[0, "GPL-2.0"].dice and got[2, "BSD-2-Clause"].dice == 1
    assert got[1, "Apache-2.0"].passage == "Licensed under the Apache License, Version 2.0"


def test_toxicity_learns_words(spark):
    """Insults made up for the test."""
    rng = random.Random(1)
    rows = []
    for k in range(400):
        words = [f"word{rng.randint(0, 60)}x" for _ in range(40)]
        words[3] = words[9] = "gronkel" if k % 4 == 0 else "plain"
        rows.append((" ".join(words), int(k % 4 == 0)))
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    docs = _docs(spark, ["you gr0nkel you", "you fine you", None, ""])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[0] > 0.5 > max(scores[1], scores[2], scores[3])


def test_empty_tables(spark, tmp_path):
    none = _docs(spark, ["x"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        simhash.near_duplicate_groups(none), lines.drop_repeated_lines(none), suffixes.repeated_passages(none),
        packing.pack_documents(none), embeddings.near_duplicate_vectors(vectors), secrets.scan_secrets(none),
        licenses.find_licenses(none), contamination.contained_items(none, items),
        toxicity.score_toxicity(none, toxicity.ToxicityModel({})), warc.read_archives(warc.write_archives(pages, str(tmp_path))),
    ]
    assert all(r.isEmpty() for r in results)
