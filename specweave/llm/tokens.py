"""Token ids of texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@functools.cache
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32) under the ``tokenizers`` file at ``path``.

    Files of plain byte-level BPE, whose ids follow the order of their merges, run on
    tiktoken, which gives the same ids several times as fast.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    vocabulary = model["vocab"]
    plain = (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and not model.get("ignore_merges")
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and all(vocabulary.get(m) == 256 + k for k, m in enumerate(merges))
    )
    if not plain:
        tokenizer = Tokenizer.from_file(path)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    symbols = _byte_symbols()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(symbols[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
