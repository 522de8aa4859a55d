"""Personal data in texts: known forms, and looser ones found by a semi-Markov random field.

The known forms are e-mail and IP addresses, card numbers with a valid check
digit, and phone numbers with a country code.  The random field reads runs of
words with digits or an ``@`` and chooses boundaries and kinds together, from
features of whole spans and the word before.  It adds what the known forms miss,
such as phone numbers without a country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.crf import SemiMarkov
from tidemark.llm.text import map_spans

KINDS = ("email", "ip", "card", "phone")
#: The part of an e-mail address from its @ on, and the characters before it.
DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
ADDRESS = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
#: Words with a digit or an @, one space apart.
RUN = re.compile(rb"(?<![^\x00-\x20])[^\x00-\x20]*[0-9@][^\x00-\x20]*(?:\x20[^\x00-\x20]*[0-9@][^\x00-\x20]*)*")
#: Words before a number that tell its kind.
CUES = {"email": ("mail", "email", "e-mail"), "ip": ("ip", "host", "address", "server"), "card": ("card", "visa", "carte", "karte", "tarjeta"),
        "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono")}


def digits(text: bytes) -> bytes:
    return bytes(c for c in text if 48 <= c <= 57)


def check_digit_fits(number: bytes) -> bool:
    """Luhn's check: every second digit from the right doubled, its digits summed."""
    return sum(sum(divmod(2 * (c - 48), 10)) if place % 2 else c - 48 for place, c in enumerate(reversed(number))) % 10 == 0


def is_address(text: bytes) -> bool:
    parts = text.split(b".")
    values = [part.lstrip(b"0") or b"0" for part in parts if part.isdigit()]
    return len(parts) == len(values) == 4 and all(len(value) < 4 and int(value) <= 255 for value in values)


def known_spans(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the known forms in a text, in order."""
    found, free = [], 0
    for match in DOMAIN.finditer(text):
        # The mailbox can't reach over an earlier @ or address.
        free = max(free, text.rfind(b"@", free, match.start()) + 1)
        start = free + len(text[free:match.start()].rstrip(MAILBOX))
        if start < match.start():
            found.append((start, 0, match.end()))
            free = match.end()
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if is_address(m[0])]
    for match in CARD.finditer(text):
        number = digits(match[0])
        if 12 <= len(number) <= 19 and check_digit_fits(number):
            found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def span_features(words: list[bytes], start: int, end: int) -> list[int]:
    """The numbers of the features of a span of words; the first word only gives context."""
    span = b" ".join(words[start:end]).strip(b".,;:!?\"'|")
    number = digits(span)
    other = span.translate(None, b"0123456789 -.()+/")
    groups = [len(g) for g in re.findall(rb"[0-9]+", span)]
    before = (words[start - 1] if start else b"").lower().strip(b".,:;#").decode("utf-8", "replace")
    features = [
        True, not number, not other, b"@" in span, b"@" in span and b"." in span.partition(b"@")[2], span.startswith(b"+"), span.startswith(b"("),
        span.count(b".") == 3 and not other and is_address(span), 12 <= len(number) <= 19 and check_digit_fits(number) and not other,
        groups[-2:] == [3, 4] and not other, len(groups) > 1 and set(groups) == {4} and not other, b":" in span, b"/" in span, end - start > 1,
        end - start > 3, other and number and b"@" not in span, len(set(groups)) == 1, max(groups, default=0) > 4,
        *(before in CUES[kind] for kind in KINDS), start == 0,
        *(min(len(number), 20) == size for size in range(21)),
        *(min(len(groups), 6) == size and not other for size in range(7)),
    ]
    return [number for number, there in enumerate(features) if there]


FEATURES = 23 + 21 + 7


def made_up_examples(count: int = 1500, seed: int = 0) -> list[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """Made-up runs of words with the spans in them: numbers of each kind in several forms among other numbers."""
    rng = np.random.default_rng(seed)

    def some(form: str) -> str:
        """Each # becomes a digit and each ? a letter."""
        return "".join(str(rng.integers(10)) if c == "#" else chr(97 + rng.integers(26)) if c == "?" else c for c in form)

    def card(form: str) -> str:
        while not check_digit_fits(digits((number := some(form)).encode())):
            pass
        return number

    forms = {
        1: ["????.##@????#.example.com", "???@?????.org", "??_###@????.co.uk", "??????@mail#.example.net"],
        2: ["1##.##.#.1##", "10.#.#.##", "##.1##.##.#"],
        3: ["4###############", "5### #### #### ####", "4###-####-####-####", "37## ###### #####"],
        4: ["+1 (###) ###-####", "(###) ###-####", "###-###-####", "+49 ## #######", "###.###.####", "0## ### ####", "+33 # ## ## ## ##"],
        0: ["20##", "##", "#.#", "#.#.#", "##:##", "20##-0#-1#", "1#/0#/20##", "###,###", "#####", "#######", "v#.##", "##%", "?#??##?###?#", "########",
            "$###", "#st", "################################"],
    }
    examples = []
    for _ in range(count):
        words, spans = [], []
        for _ in range(rng.integers(1, 4)):
            kind = int(rng.integers(0, 5))
            form = forms[kind][rng.integers(len(forms[kind]))]
            if kind and rng.random() < 0.3:
                cues = CUES[KINDS[kind - 1]]
                words.append(cues[rng.integers(len(cues))].encode())
            elif rng.random() < 0.6:
                words.append(some("?????").encode())
            made = (card(form) if kind == 3 else some(form)).encode().split()
            if kind:
                spans.append((len(words), len(words) + len(made), kind))
            words += made
        examples.append((words, spans))
    return examples


def train_field(passes: int = 3, seed: int = 0) -> SemiMarkov:
    """A random field for spans of up to six words, trained on made-up examples."""
    return SemiMarkov(span_features, FEATURES, len(KINDS) + 1, 6).fit(made_up_examples(seed=seed), passes, seed=seed)


def personal_spans(text: bytes, field: SemiMarkov) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data of a text, by start and then kind.

    What only the random field finds has a kind that begins with ``likely_``.
    """
    found = known_spans(text)
    # The starts of the known spans in order, and the furthest end up to each.
    starts_taken = sorted(start for start, _, _ in found)
    ends_taken = list(accumulate((end for _, _, end in sorted(found)), max))
    for match in RUN.finditer(text):
        if b"@" not in match[0] and len(digits(match[0])) < 7:
            continue
        # The word before gives context.
        before = text[max(0, match.start() - 20):match.start()].rpartition(b"\n")[2].split()[-1:]
        words = before + match[0].split(b" ")
        starts = np.cumsum([0, *(len(w) + 1 for w in words)]) + match.start() - sum(len(w) + 1 for w in before)
        for first, last, kind in field.best(words):
            start, end = int(starts[first]), int(starts[last]) - 1
            span = text[start:end]
            start, end = start + len(span) - len(span.lstrip(b".,;:!?\"'|")), end - len(span) + len(span.rstrip(b".,;:!?\"'|"))
            before_end = bisect_left(starts_taken, end)
            if start < end and not (before_end and ends_taken[before_end - 1] > start):
                found.append((start, 3 + kind, end))
    names = [*KINDS, *(f"likely_{kind}" for kind in KINDS)]
    return [(names[kind], start, end) for start, kind, end in sorted(found)]


def find_personal_data(docs: DataFrame, field: SemiMarkov | None = None) -> DataFrame:
    """``doc_id`` and the ``spans`` ``(kind, start, end)`` of personal data in each whole text.

    Offsets count characters and ends are exclusive.  A missing or empty text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or train_field())
    return map_spans(docs, lambda text: personal_spans(text, shared.value))
