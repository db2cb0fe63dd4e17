"""An interpolated modified Kneser-Ney bigram model of a corpus.

Spark counts: map tasks combine the word pairs of their texts and send them, as packed arrays,
to shards by hash.  Each shard sorts its pairs into arrays of hashes and counts and writes them
to shared storage; workers map those files into memory and look up the pairs of a text by
binary search.  Pairs lie with their first word, whose totals the shard knows then; a few very
frequent first words are spread over all shards, so none grows with them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.array_files import map_arrays, write_arrays
from telemetron.llm.scan import scan_texts
from telemetron.llm.words import SPACED_FOLDED, hash_words, mix
from telemetron.session import ensure_python_workers_import, scratch_path

START, END = np.uint64(1), np.uint64(2)  # stand before and after the words of a text
_WORDS_AT_ONCE = 500_000


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of texts, each text's words and an end; the token before each; where texts begin."""
    hashes, bounds = hash_words(texts, SPACED_FOLDED)
    bounds = bounds + np.arange(len(bounds))
    tokens = np.full(bounds[-1], END, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = hashes
    before = np.concatenate([[START], tokens[:-1]])[:len(tokens)]
    before[bounds[:-1]] = START
    return tokens, before, bounds


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One hash for each pair of tokens."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(n) for n in counts_of_counts)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *(min(max(d, 0.1), k) for k, d in enumerate(raw, start=1))])


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` hold ``wanted``, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _shard(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), dtype=np.int64)


def _packed(keys: np.ndarray, bits: int, arrays: dict[str, np.ndarray]) -> Iterator[dict]:
    """Rows (shard, arrays) of the entries whose ``keys`` fall into each shard."""
    order = np.argsort(keys, kind="stable")
    edges = np.searchsorted(_shard(keys[order], bits), np.arange((1 << bits) + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        part = order[edges[shard]:edges[shard + 1]]
        yield {"shard": int(shard), "arrays": pickle.dumps({n: a[part] for n, a in arrays.items()}, protocol=5)}


def _unpacked(table: pa.Table) -> dict[str, np.ndarray]:
    parts = [pickle.loads(data) for data in table.column("arrays").to_pylist()]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


@dataclass
class LanguageModel:
    """Where the arrays of a model lie, and its totals."""

    folder: str
    bits: int
    frequent: np.ndarray  # sorted first words that are spread over shards, and their totals
    frequent_totals: np.ndarray
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float  # chance of a token that training never saw
    files: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"files": {}}

    def _arrays(self, kind: str, shard: int) -> list[np.ndarray]:
        name = f"{kind}-{shard}"
        if name not in self.files:
            self.files[name] = map_arrays(self.folder, name)
        return self.files[name]

    def _look_up(self, kind: str, route: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """Values of ``keys`` in the shards that ``route`` leads to; 0 where there are none."""
        out = np.zeros((width, len(keys)), dtype=np.int64)
        order = np.lexsort((keys, _shard(route, self.bits)))
        edges = np.searchsorted(_shard(route, self.bits)[order], np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            part = order[edges[shard]:edges[shard + 1]]
            sorted_keys, values = self._arrays(kind, shard)
            at, found = _find(sorted_keys, keys[part])
            if found.any():
                out[:, part[found]] = values.reshape(-1, width)[at[found]].T
        return out

    def score(self, texts: list[bytes | None]) -> dict[str, list]:
        """Tokens, known tokens, unigram baseline and log10 probability of each text."""
        out: dict[str, list] = {name: [] for name in ("n_tokens", "n_known", "base_score", "score")}
        first, size = 0, 0
        for last, text in enumerate(texts, start=1):
            size += len(text or b"")
            if size > 6 * _WORDS_AT_ONCE or last == len(texts):
                for name, values in self._score(texts[first:last]).items():
                    out[name] += values.tolist()
                first, size = last, 0
        return out

    def _score(self, texts: list[bytes | None]) -> dict[str, np.ndarray]:
        tokens, before, bounds = tokens_of(texts)
        words, which = np.unique(tokens, return_inverse=True)
        count, contexts = self._look_up("words", words, words, 2)
        lower = np.maximum(contexts - self.word_discounts[np.minimum(contexts, 3)], 0) / max(self.pairs, 1) + self.unseen
        base = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))

        keys, pair_first, pair_of = np.unique(pair_keys(before, tokens), return_index=True, return_inverse=True)
        own_before = before[pair_first]
        spread = _find(self.frequent, own_before)[1]
        seen = self._look_up("pairs", np.where(spread, keys, own_before), keys, 1)[0]
        firsts, first_of = np.unique(own_before, return_inverse=True)
        totals = self._look_up("firsts", firsts, firsts, 4)
        at, found = _find(self.frequent, firsts)
        if found.any():
            totals[:, found] = self.frequent_totals[at[found]].T
        total, rest = totals[0], self.pair_discounts[1:] @ totals[1:]
        share = np.where(total > 0, rest / np.maximum(total, 1), 1.0)[first_of]
        higher = (np.maximum(seen - self.pair_discounts[np.minimum(seen, 3)], 0) / np.maximum(total, 1)[first_of])
        chance = np.log10(higher + share * lower[which[pair_first]])
        add = lambda values: np.add.reduceat(values, bounds[:-1])
        return {"n_tokens": np.diff(bounds), "n_known": add((count > 0)[which].astype(np.int64)),
                "base_score": add(base[which]), "score": add(chance[pair_of])}


def _frequent_words(docs: DataFrame, text: str, share: float, one_in: int) -> np.ndarray:
    """Words that make up over ``share`` of a sample: they are only spread differently."""
    def count(texts: list[bytes | None]) -> dict[str, list]:
        found = [np.unique(tokens_of([t])[1], return_counts=True) for t in texts]
        return {"words": [w.view(np.int64) for w, _ in found], "counts": [c for _, c in found]}

    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(one_in)) == 0)
    counted = (scan_texts(sample, text, (), {"words": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}, count)
               .select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
               .groupBy("w.words").agg(F.sum("w.counts").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    rows = counted.where(F.col("n") > share * total).select("words").collect()  # 1 / share rows at most
    return np.sort(np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64))


def train_language_model(docs: DataFrame, text: str = "text", shard_bytes: int = 16_000_000,
                         frequent_share: float = 0.001, one_in: int = 64) -> LanguageModel:
    """Count all word pairs of ``docs`` and write the model to the session's shared folder.

    Words are runs of anything but white space, A-Z lower-cased; each text ends with a token of
    its own.  ``shard_bytes`` is the text for each shard, which bounds the memory of a task.
    First words with over ``frequent_share`` of a sample of one text in ``one_in`` are spread
    over shards; this changes where pairs lie, not what is counted.  Null texts count as empty.
    """
    spark = docs.sparkSession
    ensure_python_workers_import(spark)
    folder = scratch_path(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(0, int(size // shard_bytes)).bit_length()
    frequent = _frequent_words(docs, text, frequent_share, one_in)
    rows = "shard int, arrays binary"

    def pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, before, _ = tokens_of(batch.column(0).cast(pa.binary()).to_pylist())
            keys, first, counts = np.unique(pair_keys(before, tokens), return_index=True, return_counts=True)
            tokens, before = tokens[first], before[first]
            route = np.where(_find(frequent, before)[1], keys, before)
            arrays = {"before": before, "token": tokens, "count": counts.astype(np.uint32)}
            yield pa.RecordBatch.from_pylist(list(_packed(route, bits, arrays)), schema=_ROWS)

    def sort_pairs(table: pa.Table) -> pa.Table:
        shard, pairs = table.column("shard")[0].as_py(), _unpacked(table)
        keys, first, group = np.unique(pair_keys(pairs["before"], pairs["token"]), return_index=True,
                                       return_inverse=True)
        counts = np.bincount(group, weights=pairs["count"]).astype(np.int64)
        before, tokens = pairs["before"][first], pairs["token"][first]
        kind = [(counts == 1).astype(np.int64), (counts == 2).astype(np.int64), (counts > 2).astype(np.int64)]
        firsts, *totals = _sum_by_key(before, counts, *kind)
        at_many = _find(frequent, firsts)[1]
        totals = np.stack(totals, axis=1)
        write_arrays(folder, f"pairs-{shard}", [keys, _narrow(counts)])
        write_arrays(folder, f"firsts-{shard}", [firsts[~at_many], _narrow(totals[~at_many].ravel())])
        words, count, contexts = _sum_by_key(tokens, counts, np.ones(len(tokens), dtype=np.int64))
        spread = {"first": firsts[at_many], "totals": totals[at_many],
                  "of_counts": np.bincount(np.minimum(counts, 5), minlength=6)[1:5]}
        return pa.Table.from_pylist(
            [{"shard": -1, "arrays": pickle.dumps(spread)},
             *_packed(words, bits, {"word": words, "count": _narrow(count), "contexts": _narrow(contexts)})], schema=_ROWS)

    def sort_words(table: pa.Table) -> pa.Table:
        shard, found = table.column("shard")[0].as_py(), _unpacked(table)
        words, count, contexts = _sum_by_key(found["word"], found["count"].astype(np.int64),
                                             found["contexts"].astype(np.int64))
        write_arrays(folder, f"words-{shard}", [words, _narrow(np.stack([count, contexts], axis=1).ravel())])
        of_contexts = np.bincount(np.minimum(contexts, 5), minlength=6)[1:].tolist()
        return pa.table({"tokens": [int(count.sum())], "words": [len(words)], "pairs": [int(contexts.sum())],
                         "of_contexts": [of_contexts]})

    empty = spark.range(1 << bits).select(F.col("id").cast("int").alias("shard"), F.lit(_NOTHING).alias("arrays"))
    packed = docs.select(text).mapInArrow(pack_pairs, rows).union(empty)
    counted = packed.groupBy("shard").applyInArrow(sort_pairs, rows).checkpoint()
    no_words = empty.withColumn("arrays", F.lit(_NO_WORDS))
    sums = (counted.where("shard >= 0").union(no_words).groupBy("shard")
            .applyInArrow(sort_words, "tokens long, words long, pairs long, of_contexts array<long>")
            .toPandas())  # a row for each shard
    of_pairs, totals = np.zeros(4, dtype=np.int64), np.zeros((len(frequent), 4), dtype=np.int64)
    for row in counted.where("shard < 0").toLocalIterator():
        spread = pickle.loads(row["arrays"])
        of_pairs += spread["of_counts"]
        np.add.at(totals, np.searchsorted(frequent, spread["first"]), spread["totals"])
    of_contexts = np.sum(sums["of_contexts"].tolist(), axis=0)
    pairs, vocabulary = int(sums["pairs"].sum()), int(sums["words"].sum())
    off = discounts(of_contexts[:4])
    left = off[1:] @ [of_contexts[0], of_contexts[1], of_contexts[2:].sum()]
    return LanguageModel(folder, bits, frequent, totals, int(sums["tokens"].sum()), vocabulary, pairs,
                         discounts(of_pairs), off, (left / pairs if pairs else 1.0) / (vocabulary + 1))


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest unsigned type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


_ROWS = pa.schema([("shard", pa.int32()), ("arrays", pa.binary())])
_NONE = np.empty(0, dtype=np.uint64)
_NOTHING = pickle.dumps({"before": _NONE, "token": _NONE, "count": _NONE.astype(np.uint32)})
_NO_WORDS = pickle.dumps({"word": _NONE, "count": _NONE, "contexts": _NONE})

SCORE_COLUMNS = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` with SCORE_COLUMNS.

    ``n_tokens`` counts words and the end, ``n_known`` those that training saw; ``base_score``
    is the log10 probability under add-one unigrams and ``score`` that of the model, so
    ``10 ** (-score / n_tokens)`` is the perplexity.  Null texts count as empty: one token.
    Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scan_texts(docs, text, keep, SCORE_COLUMNS, lambda texts: shared.value.score(texts))
