"""Secrets in texts: known patterns, and literals that reach variables with telling names.

Beside fixed patterns for assignments, access keys and long hexadecimal strings, source
and configuration syntax is read as pairs of a name and what is assigned to it: literals,
other names, or sums of them.  Names are followed to the literals they stand for, and a
literal is reported when a name that it reaches sounds secret and the literal itself
looks like a value rather than a word.  Where the name leaves no doubt, any quoted
literal of some length is reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# Strings in either kind of quotes; what else lines are made of.
STRINGS = {'"': r'''"(?:[^"\\\n]|\\.)*+"''', "'": r"""'(?:[^'\\\n]|\\.)*+'"""}
OTHERS = (
    r"""|(?P<quote>["'])|(?P<assign>:=|=>|[=:])|(?P<plus>\+)|(?P<name>[^\W\d][\w.-]*)|(?P<bare>[^\s"'=:+,;(){}\[\]]+)"""
    r"""|(?P<end>[\n,;(){}\[\]])"""
)
TOKENS = {
    quotes: re.compile(f"(?P<string>{'|'.join(STRINGS[q] for q in quotes) or '(?!)'}){OTHERS}") for quotes in ("\"'", '"', "'", "")
}
ASSIGNING = re.compile(r"[=:]")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# How much a part of a name says that its value is secret.
SECRET_PARTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 1.0, "secret": 1.0, "token": 0.8,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "key": 0.5, "private": 0.4, "api": 0.4, "access": 0.3,
    "auth": 0.8, "bearer": 0.8, "signing": 0.4, "encryption": 0.4, "salt": 0.5,
}
LEAST_SCORE = 0.8
#: Names from this score on make any quoted literal a secret.
CERTAIN_SCORE = 1.0
LEAST_LITERAL = 8
COLUMNS = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

Span = tuple[int, int, int]  # start, place in KINDS, end


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in code points, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def name_score(name: str) -> float:
    """How secret a variable's name sounds: the sum over its parts."""
    return sum(SECRET_PARTS.get(part.lower(), 0.0) for part in set(NAME_PARTS.findall(name)))


def _assigning_lines(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each line with a sign that assigns."""
    end = -1
    while sign := ASSIGNING.search(text, end + 1):
        start, end = text.rfind("\n", 0, sign.start()) + 1, text.find("\n", sign.end())
        end = len(text) if end < 0 else end
        yield start, end


def _tokens(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the tokens of a line.

    Where a quote opens no string, all later ones of its kind in the line are escaped and
    open none either, so they are not tried again.
    """
    found, quotes = [], "\"'"
    while start < end:
        for m in TOKENS[quotes].finditer(text, start, end):
            if m.lastgroup == "quote" and m[0] in quotes:
                quotes, start = quotes.replace(m[0], ""), m.end()
                break
            if m.lastgroup != "quote":
                found.append((m.lastgroup, m.start(), m.end()))
        else:
            break
    return found


def assignments(text: str) -> Iterator[tuple[str, list[str], list[tuple[int, int]]]]:
    """(name, names it is set from, spans of literals it is set from)."""
    for line in _assigning_lines(text):
        tokens = _tokens(text, *line)
        for k in range(1, len(tokens) - 1):
            before = tokens[k - 1]
            if tokens[k][0] != "assign" or before[0] not in ("name", "string"):
                continue
            names, literals, at = [], [], k + 1
            while at < len(tokens):
                kind, start, end = tokens[at]
                if kind == "name":
                    names.append(text[start:end])
                if kind == "string":
                    literals.append((start + 1, end - 1))
                elif kind in ("name", "bare"):
                    literals.append((start, end))  # configuration files leave values unquoted
                else:
                    break
                if at + 1 >= len(tokens) or tokens[at + 1][0] != "plus":
                    break
                at += 2
            yield text[before[1] : before[2]].strip("\"'"), names, literals


def _looks_secret(literal: str) -> bool:
    return (
        len(literal) >= LEAST_LITERAL
        and not re.search(r"\s", literal)
        and bool(re.search(r"\d", literal))
        and bool(re.search(r"[^\W\d]", literal))
    )


def _quoted(text: str, start: int, end: int) -> bool:
    return end - start >= LEAST_LITERAL and text[start - 1 : start] in ("'", '"') and text[end : end + 1] == text[start - 1]


def _reached(sources: dict[str, set[str]], least_score: float) -> set[str]:
    """Names that sound secret, and those whose values reach them."""
    reached = {name for name in sources if name_score(name) >= least_score}
    ahead = list(reached)
    while ahead:
        new = {n for n in sources[ahead.pop()] if n in sources} - reached
        reached |= new
        ahead += new
    return reached


def literal_spans(text: str) -> list[Span]:
    """Spans of literals that reach a name which sounds secret."""
    sources: dict[str, set[str]] = defaultdict(set)
    literals: dict[str, set[tuple[int, int]]] = defaultdict(set)
    for name, names, spans in assignments(text):
        sources[name].update(names)
        literals[name].update(spans)
    certain = _reached(sources, CERTAIN_SCORE)
    return sorted({
        (a, 3, b)
        for name in _reached(sources, LEAST_SCORE)
        for a, b in literals[name]
        if _looks_secret(text[a:b]) or (name in certain and _quoted(text, a, b))
    })


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_text(text: str | None) -> tuple[int, int, int, str, str]:
    """(assignments, access keys, hexadecimal strings, digest of their spans, all spans)."""
    text = text or ""
    base = base_spans(text)
    found = [kind for _, kind, _ in base]
    starts, ends = [a for a, _, _ in base], [0, *accumulate((b for _, _, b in base), max)]
    more = [s for s in literal_spans(text) if ends[bisect_right(starts, s[0])] < s[2]]  # in no base span
    digest = hashlib.sha256(_joined(base).encode()).hexdigest()
    return found.count(0), found.count(1), found.count(2), digest, _joined(sorted(base + more))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` (see COLUMNS).

    ``spans`` lists ``kind:start:end`` in code points with the end exclusive, by start and
    then in the order of KINDS; ``base_sha256`` is the SHA-256 of the same list without
    the literals found by name.  NULL and empty texts have no spans.  Rows that repeat an
    id, or have none, each get their own row.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        for batch in batches:
            rows = [scan_text(t.as_py()) for t in batch.column(1)]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] or [pa.array([], k) for k in kinds]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(scan, COLUMNS)
