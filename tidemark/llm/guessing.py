"""How many guesses a password takes, in bits, by the cheapest way to put it together.

A value is cut into parts that a guesser tries early (common words, dates,
repeats, keyboard walks) and single characters tried by brute force.  Dynamic
programming over the positions finds the cut with the fewest guesses.
"""

from __future__ import annotations

import re
from math import log2
from pkgutil import get_data

#: Common passwords and words of credentials, most common first.
COMMON = """password admin welcome login letmein monkey dragon master secret test changeme default example user root guest
access key token demo sample pass love hello freedom whatever football baseball shadow sunshine princess flower summer winter
spring autumn monday january company server system office public private temp temporary your here value string none null true
false undefined placeholder database service account api client manager support super star computer internet money magic
batman superman michael jordan charlie thomas daniel jessica ashley andrew george robert maggie ginger pepper cookie
cheese banana orange purple silver golden diamond tiger eagle falcon killer hunter ranger soccer hockey matrix phoenix""".split()
#: Digits and signs that people write for letters.
SWAPPED = str.maketrans("4@8310!5$7", "aabeioisst")
#: The rows of a keyboard, and the alphabet, that walks follow.
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
#: A year, or a day with a year, in digits.
DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d")
#: Signs between the words of a value.
SEPARATORS = "_-. "
#: The longest part considered; a longer one counts as several.
LONGEST = 32
#: Bits for a part that isn't a single character: its kind and where it goes.
PART_BITS = 2.0

#: Words of prose, most common first; lines that begin with # are the notice of their licence.
PROSE = [line for line in get_data(__package__, "common_words.txt").decode().splitlines() if not line.startswith("#")]
RANKS = {word: log2(rank + 2) for rank, word in enumerate(dict.fromkeys(COMMON + PROSE))}
LONGEST_WORD = max(map(len, RANKS))
PLACES = {key: (row, column + row / 2) for row, keys in enumerate(ROWS) for column, key in enumerate(keys)}


def _step(one: str, other: str) -> tuple | None:
    """The direction from one key to the next, None if they aren't neighbours."""
    if one in PLACES and other in PLACES:
        down, right = PLACES[other][0] - PLACES[one][0], PLACES[other][1] - PLACES[one][1]
        if (down, right) != (0, 0) and abs(down) <= 1 and abs(right) <= 1:
            return down, right
    if one in ALPHABET and other in ALPHABET and abs(ord(one) - ord(other)) == 1:
        return "alphabet", ord(other) - ord(one)
    return None


def _mixed(value: str) -> bool:
    """Whether capitals stand elsewhere than at the start of a value, or of all its letters."""
    return value[1:] != value[1:].lower() and value != value.upper()


def _single(character: str, mixed: bool) -> float:
    """Bits of one character by brute force; a letter of either case takes more if the value mixes them."""
    if character in SEPARATORS:
        return 1.0
    if character.isdigit():
        return log2(10)
    return log2(52 if mixed else 26) if character.isascii() and character.isalpha() else log2(33) if character.isascii() else log2(1000)


def _words(value: str, plain: str, start: int):
    """Common words at a position, with bits for unusual capitals and swapped letters.

    Where a word follows a separator, its place needs no guess.
    """
    lower = value.lower()
    placed = PART_BITS if start and value[start - 1] in SEPARATORS else 0.0
    for end in range(start + 3, min(len(value), start + LONGEST_WORD) + 1):
        bits = RANKS.get(plain[start:end])
        if bits is not None:
            part = value[start:end]
            yield end, bits - placed + (lower[start:end] != plain[start:end]) * 2 + (not part.islower()) * (1 if part.istitle() or part.isupper() else 3)


def _walks(lower: str, start: int):
    """Keyboard walks from a position: bits for the first key and for each turn."""
    bits, last = log2(47), None
    for end in range(start + 1, min(len(lower), start + LONGEST)):
        step = _step(lower[end - 1], lower[end])
        if step is None:
            return
        bits += 0.25 if step == last else 3
        last = step
        if end - start >= 2:
            yield end + 1, bits


def guess_bits(value: str, enough: float = float("inf")) -> float:
    """The base-2 logarithm of the guesses that ``value`` takes.

    Once no way to go on can be cheaper than ``enough``, that is as far as it
    counts: the result is then some number of bits from ``enough`` up.
    """
    lower = value.lower()
    plain = lower.translate(SWAPPED)
    mixed = _mixed(value)
    best = [0.0] + [float("inf")] * len(value)
    for start in range(len(value)):
        so_far = best[start]
        if start >= LONGEST and (least := min(best[start - LONGEST + 1:start + 1])) >= enough:
            return least
        ends = [(start + 1, _single(value[start], mixed) - PART_BITS)]
        ends += _words(value, plain, start)
        ends += _walks(lower, start)
        date = DATE.match(value, start)
        if date:
            ends.append((date.end(), log2(120) + (date.end() - start > 4) * log2(365)))
        for size in range(1, 9):
            unit, end = value[start:start + size], start + size
            while value.startswith(unit, end) and end + size <= start + LONGEST and len(unit) == size:
                end += size
                ends.append((end, sum(_single(c, mixed) for c in unit) + log2((end - start) // size)))
        for end, bits in ends:
            best[end] = min(best[end], so_far + bits + PART_BITS)
    return best[-1]
