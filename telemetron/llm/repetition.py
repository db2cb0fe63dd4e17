"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines.

Rolling hashes give every word sequence of several lengths a number; numpy finds the numbers
that come back and the characters they cover.  One pass, no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemetron.llm.scan import scan_texts
from telemetron.llm.words import SPACED, WHITE_SPACE, hash_ngrams, hash_words

SYMBOLS = b"#*$%&|<>"

#: Largest share of a text's word characters inside repeated sequences of so many words.
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

REPETITION_COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "dup_line_chars": pa.int64(), "repeated_share": pa.float64(),
    "base_failed": pa.bool_(), "kept": pa.bool_(),
}


def _cover(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Words inside the windows of ``size`` words that are marked in ``starts``."""
    covered = np.zeros(total, dtype=bool)
    for offset in range(size):
        covered[offset:offset + len(starts)] |= starts
    return covered


def repeated_windows(hashes: np.ndarray, size: int, with_first: bool) -> np.ndarray:
    """Which windows of ``size`` words stand more than once; the first of each only if asked for."""
    grams = hash_ngrams(hashes, size)
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    marked = np.zeros(len(grams), dtype=bool)
    marked[order[1:][same]] = True
    if with_first:
        marked[order[:-1][same]] = True
    return marked


def _characters(data: bytes) -> int:
    """Code points in UTF-8 bytes."""
    return len(data) if data.isascii() else len(data.decode("utf-8", "replace"))


def judge_text(text: bytes, hashes: np.ndarray, max_repeated: Mapping[int, float], max_lines: float,
               max_line_chars: float, min_words: int) -> dict:
    """REPETITION_COLUMNS of one text whose words have these hashes."""
    words = len(hashes)
    word_chars = _characters(text.translate(None, WHITE_SPACE))
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    dup_lines = dup_line_chars = 0
    for line in lines:
        if line in seen:
            dup_lines += 1
            dup_line_chars += _characters(line.translate(None, WHITE_SPACE))
        seen.add(line)
    triples = repeated_windows(hashes, 3, with_first=True)
    repeat_words = int(_cover(triples, 3, words).sum())
    worst, shares = 0.0, {}
    if repeat_words:  # longer sequences repeat only where triples do
        sizes = np.fromiter(map(_characters, text.split()), dtype=np.int64, count=words)
        for size in max_repeated:
            covered = _cover(repeated_windows(hashes, size, with_first=False), size, words)
            shares[size] = float(sizes[covered].sum() / word_chars)
            worst = max(worst, shares[size])
    base_failed = words < min_words or 100 * repeat_words > 50 * words
    too_much = (any(share > max_repeated[size] for size, share in shares.items())
                or dup_lines > max_lines * len(lines) or dup_line_chars > max_line_chars * word_chars)
    return {
        "n_words": words, "word_chars": word_chars, "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "dup_line_chars": dup_line_chars,
        "repeated_share": worst, "base_failed": base_failed, "kept": not base_failed and not too_much,
    }


def judge_repetition(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                     max_repeated: Mapping[int, float] = MAX_REPEATED, max_lines: float = 0.3,
                     max_line_chars: float = 0.2, min_words: int = 50) -> DataFrame:
    """Repetition measures and a verdict for every row of ``docs``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``dup_line_chars``
    their characters; ``n_repeat_words`` the words in three-word sequences that stand twice or
    more; ``repeated_share`` is the largest share of the text's word characters that lie in
    later copies of a sequence of the lengths in ``max_repeated``.  A text fails outright with
    under ``min_words`` words or over half of its words repeated; it is ``kept`` if it also
    stays within every other limit.

    A null text counts as empty and is not kept.  Repeated rows and null keys stay as they are;
    other columns are ignored.
    """
    limits = dict(max_repeated)

    def judge(texts: list[bytes | None]) -> dict[str, list]:
        hashes, bounds = hash_words(texts, SPACED)
        rows = [judge_text(t or b"", hashes[a:b], limits, max_lines, max_line_chars, min_words)
                for t, a, b in zip(texts, bounds, bounds[1:])]
        return {name: [r[name] for r in rows] for name in REPETITION_COLUMNS}

    return scan_texts(docs, text, keep, REPETITION_COLUMNS, judge)
