"""Words of texts as 64-bit hashes, computed in numpy for a whole Arrow batch at once.

A word rule says which bytes belong to words and how upper-case letters count.  Texts are
handled as UTF-8 bytes: every separator is an ASCII byte, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240611)).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True, eq=False)
class WordRule:
    """``word[b]``: whether byte ``b`` belongs to a word; ``value[b]``: what it adds to a hash."""

    word: np.ndarray
    value: np.ndarray


def _rule(separators: bytes, fold_case: bool) -> WordRule:
    word = np.ones(256, dtype=bool)
    word[list(separators)] = False
    value = _BYTE_VALUES.copy()
    if fold_case:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    return WordRule(word, value)


#: Runs of anything but white space, as written.
SPACED = _rule(WHITE_SPACE, fold_case=False)
#: Runs of anything but white space, A-Z counting as a-z.
SPACED_FOLDED = _rule(WHITE_SPACE, fold_case=True)
#: Runs of ASCII letters, digits and non-ASCII characters, A-Z counting as a-z.
LETTERS_FOLDED = _rule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)

#: Lower-cases A-Z and turns every separator of LETTERS_FOLDED into a space.
LETTERS_TABLE = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32
                      for b in range(256))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _CHUNK + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_chunk(data: np.ndarray, rule: WordRule, prefix: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = rule.word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _POWER, _INVERSE
    if len(data) >= len(power):  # a single word longer than a chunk
        power = _powers(_BASE, len(data) + 1)
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(rule.value[data] * power[:len(data)], out=sums[1:])
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    return starts, ends, mix((sums[ends] - sums[starts]) * inverse[starts])


def _chunks(data: bytes):
    """Cut ``data`` after white space into pieces of about a million bytes."""
    start = 0
    while start < len(data):
        end = start + _CHUNK
        if end < len(data):
            cut = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end))
            if cut < 0:
                later = [p for p in (data.find(b" ", end), data.find(b"\n", end)) if p >= 0]
                cut = min(later, default=len(data) - 1)
            end = cut + 1
        yield start, min(end, len(data))
        start = end


@dataclass(frozen=True)
class Words:
    """The words of some texts: hashes, places in ``data`` and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray


def hash_words(texts: Sequence[bytes | None], rule: WordRule,
               prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The words of ``texts[i]`` are ``hashes[bounds[i]:bounds[i + 1]]``; a null text has none.
    With ``prefix``, only so many bytes of each word count.
    """
    words = locate_words(texts, rule, prefix)
    return words.hashes, words.bounds


def locate_words(texts: Sequence[bytes | None], rule: WordRule, prefix: int | None = None) -> Words:
    """Like ``hash_words``, with the place of every word in the joined texts."""
    data = b"\n".join(t or b"" for t in texts)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths)])
    view = np.frombuffer(data, dtype=np.uint8)
    parts = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64))]
    for start, end in _chunks(data):
        starts, ends, values = _hash_chunk(view[start:end], rule, prefix)
        parts.append((starts + start, ends + start, values))
    starts, ends, hashes = (np.concatenate(arrays) for arrays in zip(*parts))
    return Words(hashes, np.searchsorted(starts, text_starts), data, starts, ends)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for offset in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[offset:offset + count]
    return mix(total)
