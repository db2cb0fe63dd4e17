"""Language of texts: multinomial naive Bayes over hashed character n-grams.

Counting is one pass in which every task adds up its own texts; what reaches the driver is a
matrix of languages by buckets.  Its log probabilities are broadcast, and scoring adds up the rows
of each text's n-grams, again in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.scan import scan_texts
from telemetron.session import ensure_python_workers_import

#: Lengths of the n-grams.
SIZES = (1, 2, 3, 4)

#: For texts without a letter.
UNKNOWN = "und"

_FACTOR = np.uint32(0x9E3779B1)
_AT_ONCE = 1 << 20  # characters; longer texts are counted piece by piece


@dataclass(frozen=True)
class LanguageModel:
    """``log_odds[bucket, k]``: log probability of a bucket's n-grams in ``languages[k]``; ``prior[k]``: of the language."""

    languages: list[str]
    log_odds: np.ndarray
    prior: np.ndarray

    def predict(self, texts: Sequence[bytes | None]) -> tuple[list[str], list[float]]:
        """Likeliest language of each text and its probability."""
        names, scores = [], []
        for text in texts:
            total, letters = self.prior.copy(), 0
            for buckets in ngram_buckets(text, len(self.log_odds)):
                letters += len(buckets)
                if len(self.languages):
                    total += self.log_odds[buckets].sum(axis=0, dtype=np.float64)
            if not letters or not len(total):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), dtype=np.uint32, count=0x110000)


def ngram_buckets(text: bytes | None, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text, in pieces; nothing for a text without a letter.

    Letters are lower-cased; all else between words counts as one space, also at both ends.
    """
    whole = (text or b"").decode("utf-8", "replace")
    shift = np.uint32(33 - buckets.bit_length())
    for start in range(0, len(whole), _AT_ONCE):
        codes = np.frombuffer(f" {whole[start:start + _AT_ONCE].lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = _letters()[codes]
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        if len(codes) < 3:
            continue
        found, hashes = [], np.zeros(len(codes), dtype=np.uint32)
        for size in range(1, max(SIZES) + 1):
            hashes = (hashes[:len(codes) - size + 1] + codes[size - 1:] + np.uint32(size)) * _FACTOR
            hashes ^= hashes >> np.uint32(15)
            if size in SIZES:
                found.append((hashes * _FACTOR) >> shift)
        yield np.concatenate(found)


def train_language_id(docs: DataFrame, text: str = "text", language: str = "lang", buckets: int = 1 << 16,
                         smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of all rows of ``docs`` that have a language.

    ``buckets`` (a power of two) bounds the model: 4 bytes for each bucket and language.
    Texts without a letter add nothing but their part of the language's frequency.
    """
    ensure_python_workers_import(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                own = totals.setdefault(name, np.zeros(buckets + 1, dtype=np.int64))
                own[buckets] += 1  # the last place counts texts
                for found in ngram_buckets(text, buckets):
                    own[:buckets] += np.bincount(found, minlength=buckets)
        for name, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(own[used])],
                                             names=["language", "bucket", "n"])

    found = (docs.where(F.col(language).isNotNull()).select(F.col(language).cast("string"), text)
             .mapInArrow(count, "language string, bucket long, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["language"].unique())
    counts = np.zeros((buckets + 1, len(languages)))
    counts[found["bucket"].to_numpy(np.int64), np.searchsorted(languages, found["language"])] = found["n"]
    ngrams, texts = counts[:buckets] + smoothing, counts[buckets]
    return LanguageModel(languages, (np.log(ngrams) - np.log(ngrams.sum(axis=0))).astype(np.float32),
                         np.log(texts) - np.log(max(1, texts.sum())))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``language`` and ``confidence``, its probability.

    A text that is null or has no letter is ``und`` with confidence 0, as is every text under a
    model that saw no language.  Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scan_texts(docs, text, keep, {"language": pa.string(), "confidence": pa.float64()},
                      lambda texts: dict(zip(("language", "confidence"), shared.value.predict(texts))))
