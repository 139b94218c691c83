"""A plain-Python reading of landed raw files, used to check the Spark parsers."""

from __future__ import annotations

import json
import re

_WS = re.compile(r"\s*")
_DEC = json.JSONDecoder()


def _strip(text: str) -> str:
    return text[1:] if text.startswith("﻿") else text


def arrays(text: str):
    """All JSON arrays of objects in the text, or None when it is not wholly such arrays."""
    text = _strip(text)
    i, out = 0, []
    while True:
        i = _WS.match(text, i).end()
        if i == len(text):
            break
        try:
            value, i = _DEC.raw_decode(text, i)
        except ValueError:
            return None
        if not isinstance(value, list) or not all(isinstance(x, dict) for x in value):
            return None
        out.append(value)
    return out or None


def record(obj: dict) -> dict:
    return {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in obj.items() if v is not None}


def lines(text: str):
    """(line_no, record or None) for every non-blank line."""
    out = []
    for n, line in enumerate(_strip(text).split("\n"), start=1):
        if not line.strip():
            continue
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        out.append((n, record(value) if isinstance(value, dict) else None))
    return out
