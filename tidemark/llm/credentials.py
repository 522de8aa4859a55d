"""Secrets in texts: known forms, and values named as credentials that are hard to guess.

The known forms are a name like ``password`` with a value assigned, cloud
access keys, and long hexadecimal strings.  Besides, any value that stands
where a credential is named is reported if guessing it takes many tries, so
that placeholders such as ``changeme123`` are left alone.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tidemark.llm.guessing import guess_bits
from tidemark.llm.text import map_spans

#: Known forms over the text with A-Z in lower case, or as it is.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(rb"[0-9a-f]{16,}")
#: A name for a credential and the value after it, in lower case.
NAMED = re.compile(
    rb"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[_\x20-]?key)["']?"""
    rb"""(?:\x20*(?:[:=]|=>|:=)\x20*|\x20is\x20)["']?([^\x00-\x20"'<>,;]{6,})""")
#: The known forms in their order among spans that start together.
KNOWN = ("assign", "access", "hex")


def secret_spans(text: bytes, least_bits: float = 29.0) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets of a text, by start and then kind.

    ``guess`` spans are values that take ``least_bits`` or more to guess.  Nearly
    all random values of eight letters and digits do; common words don't.
    """
    lower = text.lower()
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(lower) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    for match in NAMED.finditer(lower):
        start, end = match.span(1)
        value = text[start:end].decode("utf-8", "replace")
        if guess_bits(value.rstrip(".!?)"), least_bits) >= least_bits:
            found.append((start, 3, end))
    return [((*KNOWN, "guess")[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, least_bits: float = 29.0) -> DataFrame:
    """``doc_id`` and the ``spans`` ``(kind, start, end)`` of the secrets in each whole text.

    Offsets count characters and ends are exclusive.  A missing or empty text has no spans.
    """
    return map_spans(docs, lambda text: secret_spans(text, least_bits))
