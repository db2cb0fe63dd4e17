"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words and their first letters are hashed into rows of an embedding table (so an inflected word
is known by its stem), a word's rows add up to its vector, filters of several widths slide over them,
each filter keeps its largest response over the whole text (max pooling) and a logistic layer
turns those into a score.  Every labelled text takes part in training: three quarters of them, in shards,
move the weights side by side, and after each pass the shards' changes are averaged.  The rest
calibrates the score and sets a threshold for each language; the language never enters the score.
The driver holds the weights and counts, never texts.  Scoring is one pass over all texts.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.bloom import bloom_filter, may_contain
from telemetron.llm.scan import scan_texts
from telemetron.llm.words import LETTERS_FOLDED, hash_words, mix
from telemetron.session import ensure_python_workers_import

WIDTHS = (1, 2, 3)
#: Bytes of a word that are hashed: all of them, then its beginnings.
PREFIXES = (None, 4, 6)
_WORDS_AT_ONCE = 200_000
#: Labelled texts, about, that one task learns from in a row before changes are averaged.
SHARD_TEXTS = 5000
#: Texts whose slopes are worked out at once.
TEXTS_IN_STEP = 16
#: Changes are added up as whole multiples of this, so their sum does not depend on the order.
_UNIT = 2.0 ** -20
#: Steps of the raw output that calibration tells apart.
_LOGIT_STEPS = 100


@dataclass
class TextClassifier:
    """Weights of the classifier.

    ``owners[b]`` tells which word trained row ``b`` of ``embeddings``; any other word that
    hashes to the row gets the last, neutral one.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, dimensions, filters)
    offsets: list[np.ndarray]
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.7

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding row of each hash."""
        bucket = (hashes & np.uint64(len(self.owners) - 1)).astype(np.int64)
        known = self.owners[bucket] == (hashes >> np.uint64(32)).astype(np.uint32)
        return np.where(known, bucket, len(self.owners))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Vector of each word from its rows."""
        return sum(self.embeddings[rows[:, k]] for k in range(len(PREFIXES)))

    def logits(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Raw outputs for texts whose words, a row of hashes each, lie between ``bounds``."""
        out, first = np.empty(len(bounds) - 1), 0
        while first < len(out):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _WORDS_AT_ONCE, side="right")) - 1)
            part = slice(bounds[first], bounds[last])
            rows, inside, starts = _padded(self.rows(hashes[part]), bounds[first:last + 1] - bounds[first],
                                           len(self.owners))
            vectors = self.vectors(rows)
            pooled = [np.maximum.reduceat(sum((vectors @ part)[inside + k] for k, part in enumerate(filters)), starts)
                      + offset for filters, offset in zip(self.filters, self.offsets)]
            out[first:last] = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.bias
            first = last
        return out

    def scores(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Calibrated chance, 0 to 1, that each text is toxic."""
        if not len(texts):
            return np.empty(0)
        return _sigmoid(self.scale * self.logits(*hash_features(texts)) + self.shift)


def hash_features(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each word the hashes of PREFIXES, told apart by their place; and where each text begins."""
    hashed = [hash_words(texts, LETTERS_FOLDED, prefix) for prefix in PREFIXES]
    return np.stack([mix(h + np.uint64(k)) for k, (h, _) in enumerate(hashed)], axis=1), hashed[0][1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _padded(rows: np.ndarray, bounds: np.ndarray, neutral: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with neutral ones after each text, places where windows begin, and each text's first of those.

    Even an empty text has one window.
    """
    sizes = np.diff(bounds)
    windows = np.maximum(sizes, 1)
    starts = np.cumsum(windows) - windows
    gap = max(WIDTHS) - 1
    inside = np.arange(windows.sum()) + gap * np.repeat(np.arange(len(sizes)), windows)
    out = np.full((windows.sum() + gap * len(sizes), len(PREFIXES)), neutral)
    text = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(rows)) - bounds[text] + starts[text] + gap * text] = rows
    return out, inside, starts


def count_words(hashes: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each hash of some texts with its place in PREFIXES, how many texts hold it and how many toxic ones."""
    parts = [np.unique(hashes[a:b, kind]) for a, b in zip(bounds, bounds[1:]) for kind in range(len(PREFIXES))]
    sizes = [len(part) for part in parts]
    kind = np.repeat(np.tile(np.arange(len(PREFIXES), dtype=np.int8), len(toxic)), sizes)
    of_toxic = np.repeat(np.repeat(toxic == 1, len(PREFIXES)), sizes)
    vocabulary, first, number = np.unique(np.concatenate([hashes[:0, 0], *parts]), return_index=True,
                                          return_inverse=True)
    return (vocabulary, kind[first], np.bincount(number, minlength=len(vocabulary)),
            np.bincount(number[of_toxic], minlength=len(vocabulary)))


def _first_weights(words: tuple[np.ndarray, ...], texts: int, toxic: int, buckets: int, dimensions: int,
                   filters: int, min_texts: int, shrink: float, rng: np.random.Generator) -> TextClassifier:
    """Random weights, but for a dimension for each of PREFIXES that starts as log odds of toxicity.

    ``words`` are counted as in ``count_words``, ``toxic`` of all ``texts`` are toxic.  The odds of
    rare words are drawn towards 0, as if ``shrink`` more texts had them evenly.
    """
    vocabulary, kind, seen, bad = words
    odds = (np.log((bad + 0.5) / (toxic + 1))
            - np.log((seen - bad + 0.5) / (texts - toxic + 1))) * seen / (seen + shrink)
    common = np.flatnonzero(seen >= min_texts)
    common = common[np.lexsort((vocabulary[common], seen[common]))]  # of two words in a bucket, the commoner stays
    bucket = (vocabulary[common] & np.uint64(buckets - 1)).astype(np.int64)
    owners = np.zeros(buckets, dtype=np.uint32)
    owners[bucket] = (vocabulary[common] >> np.uint64(32)).astype(np.uint32)
    embeddings = np.zeros((buckets + 1, dimensions), dtype=np.float32)
    embeddings[bucket] = rng.normal(0, 0.1, (len(bucket), dimensions))
    embeddings[bucket, :len(PREFIXES)] = 0
    embeddings[bucket, kind[common]] = odds[common]
    shapes = [rng.normal(0, 0.1, (width, dimensions, filters)).astype(np.float32) for width in WIDTHS]
    for shape in shapes:
        for kind in range(len(PREFIXES)):
            shape[:, kind, kind] = 1
    weights = rng.normal(0, 0.1, filters * len(WIDTHS))
    weights.reshape(-1, filters)[:, :len(PREFIXES)] = 0.15
    return TextClassifier(owners, embeddings, shapes, [np.zeros(filters, dtype=np.float32) for _ in WIDTHS],
                          weights, -1.0)


@dataclass
class _Training:
    """A classifier in training with the summed squares of its slopes, which set the size of each weight's steps."""

    model: TextClassifier
    filters: list[np.ndarray]
    rows: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, model: TextClassifier) -> _Training:
        return cls(model, [np.full(f.shape, 0.1) for f in model.filters], np.full(len(model.embeddings), 0.1),
                   np.full(len(model.weights), 0.1))

    def table(self) -> np.ndarray:
        """All numbers that training changes: a line for each row of the embeddings, then the others."""
        model = self.model
        lines = np.column_stack([model.embeddings, self.rows])
        others = np.concatenate([np.ravel(part) for part in (*model.filters, *model.offsets, model.weights, model.bias,
                                                             *self.filters, self.dense)])
        width = lines.shape[1]
        return np.vstack([lines, np.pad(others, (0, -len(others) % width)).reshape(-1, width)])

    def load(self, table: np.ndarray) -> None:
        """Take all numbers from a ``table``."""
        model, size = self.model, len(self.rows)
        model.embeddings, self.rows = table[:size, :-1].astype(np.float32), table[:size, -1].copy()
        others, at = table[size:].ravel(), 0

        def take(like: np.ndarray) -> np.ndarray:
            nonlocal at
            at += like.size
            return others[at - like.size:at].reshape(like.shape).astype(like.dtype)

        model.filters = [take(part) for part in model.filters]
        model.offsets = [take(part) for part in model.offsets]
        model.weights = take(model.weights)
        model.bias = float(take(np.zeros(1))[0])
        self.filters = [take(part) for part in self.filters]
        self.dense = take(self.dense)

    def descend(self, hashes: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rate: float) -> None:
        """Stochastic gradient descent with per-weight step sizes, a few texts at a time in the given order."""
        for first in range(0, len(toxic), TEXTS_IN_STEP):
            own = bounds[first:first + TEXTS_IN_STEP + 1]
            self._step(hashes[own[0]:own[-1]], own - own[0], toxic[first:first + TEXTS_IN_STEP], rate)
        self.model.embeddings[-1] = 0

    def _step(self, hashes: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rate: float) -> None:
        model = self.model
        rows, inside, starts = _padded(model.rows(hashes), bounds, len(model.owners))
        vectors = model.vectors(rows)
        text = np.repeat(np.arange(len(toxic)), np.diff(np.append(starts, len(inside))))
        tops, places = [], []
        for filters, offset in zip(model.filters, model.offsets):
            response = sum((vectors @ part)[inside + k] for k, part in enumerate(filters))
            top = np.maximum.reduceat(response, starts)
            window, column = (found[::-1] for found in np.nonzero(response == top[text]))
            place = np.empty(top.shape, dtype=np.int64)
            place[text[window], column] = inside[window]  # of equal responses, the first one stays
            tops.append(top + offset)
            places.append(place)
        pooled = np.maximum(np.concatenate(tops, axis=1), 0)
        error = _sigmoid(pooled @ model.weights + model.bias) - toxic
        back = error[:, None] * model.weights * (pooled > 0)
        slope = error[:, None] * pooled
        self.dense += (slope ** 2).sum(axis=0)
        model.weights = model.weights - rate * slope.sum(axis=0) / np.sqrt(self.dense)
        model.bias -= rate * float(error.sum())
        for w, (place, slope) in enumerate(zip(places, np.split(back, len(WIDTHS), axis=1))):
            model.offsets[w] = model.offsets[w] - (rate * 0.1 * slope.sum(axis=0)).astype(np.float32)
            for k in range(WIDTHS[w]):
                touched = rows[place + k]
                part = model.filters[w][k]
                down = part.T * slope[:, :, None]
                step = vectors[place + k] * slope[:, :, None]
                self.filters[w][k] += (step ** 2).sum(axis=0).T
                part -= (rate * step.sum(axis=0).T / np.sqrt(self.filters[w][k])).astype(np.float32)
                np.add.at(self.rows, touched, (down ** 2).mean(axis=2)[:, :, None])
                down = rate * down[:, :, None] / np.sqrt(self.rows[touched])[..., None]
                np.subtract.at(model.embeddings, touched, down.astype(np.float32))


def _calibrate(model: TextClassifier, logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray,
               languages: Sequence[str | None], counts: np.ndarray, min_toxic: int = 20, ridge: float = 1.0) -> None:
    """Fit scale and shift by logistic regression, then a threshold for each language by F1.

    Each entry stands for ``counts`` texts, which weigh ``weight`` together.
    """
    a, b = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(a * logits + b)
        slope, bend = weight * (p - toxic), weight * p * (1 - p) + 1e-9
        gradient = np.array([(slope * logits).sum() + ridge * (a - 1), slope.sum() + ridge * b])
        hessian = np.array([[(bend * logits ** 2).sum() + ridge, (bend * logits).sum()],
                            [(bend * logits).sum(), bend.sum() + ridge]])
        step = np.linalg.solve(hessian, gradient)
        a, b = a - np.clip(step[0], -0.5, 0.5), b - np.clip(step[1], -2, 2)
    model.scale, model.shift = max(a, 0.05), b
    score = _sigmoid(model.scale * logits + model.shift)
    known = np.array([language or "" for language in languages])
    for language in np.unique(known):
        own = known == language
        if (counts * toxic)[own].sum() < min_toxic:
            continue
        grid = np.linspace(0.3, 0.9, 25)
        hits = [(weight * own * toxic * (score >= t)).sum() for t in grid]
        calls = [(weight * own * (score >= t)).sum() for t in grid]
        f1 = np.array([2 * h / (c + (weight * own * toxic).sum() + 1e-9) for h, c in zip(hits, calls)])
        best = np.flatnonzero(f1 >= f1.max() - 1e-9)
        model.thresholds[str(language)] = float(grid[best[len(best) // 2]])


def _one_score(model: TextClassifier, toxic_share: float) -> TextClassifier:
    """The classifier of labels that are all alike: every text gets the same score."""
    model.weights, model.bias = np.zeros_like(model.weights), 0.0
    model.shift = float(np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3)))
    return model


def fit_classifier(texts: Sequence[bytes | None], toxic: np.ndarray, languages: Sequence[str | None],
                   toxic_share: float, buckets: int = 1 << 18, dimensions: int = 8, filters: int = 6,
                   min_texts: int = 3, shrink: float = 5.0, epochs: int = 4, rate: float = 0.05,
                   seed: int = 7) -> TextClassifier:
    """Train on labelled texts in memory; ``toxic_share`` is the share of toxic texts where the model will be used.

    A quarter of the texts is held back for calibration.  Without texts of both kinds the
    score is the same for every text.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=np.float64)
    order = rng.permutation(len(toxic))
    held, used = order[:len(order) // 4], order[len(order) // 4:]
    hashes, bounds = hash_features([texts[i] for i in used])
    model = _first_weights(count_words(hashes, bounds, toxic[used]), len(used), int(toxic[used].sum()), buckets,
                           dimensions, filters, min_texts, shrink, rng)
    if not 0 < toxic[used].sum() < len(used) or not 0 < toxic[held].sum() < len(held):
        return _one_score(model, toxic_share)
    training = _Training.of(model)
    for _ in range(epochs):
        training.descend(hashes, bounds, toxic[used], rate)
    logits = model.logits(*hash_features([texts[i] for i in held]))
    share = toxic[held].mean()
    weight = np.where(toxic[held] == 1, toxic_share / share, (1 - toxic_share) / (1 - share))
    _calibrate(model, logits, toxic[held], weight, [languages[i] for i in held], np.ones(len(held)))
    return model


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("__text").cast(pa.binary()).to_pylist()


def _toxic(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("__toxic").to_numpy(zero_copy_only=False).astype(np.float64)


def _counted_words(texts: DataFrame, buckets: int, min_texts: int) -> tuple[np.ndarray, ...]:
    """``count_words`` over all of ``texts``, for the commonest word of each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, kind, seen, bad = count_words(*hash_features(_texts(batch)), _toxic(batch))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kind.astype(np.int32)),
                                              pa.array(seen), pa.array(bad)], names=["word", "kind", "seen", "bad"])

    counts = (texts.select("__text", "__toxic").mapInArrow(count, "word long, kind int, seen long, bad long")
              .groupBy("word").agg(F.min("kind").alias("kind"), F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
              .where(F.col("seen") >= min_texts))
    found = (counts.groupBy(F.col("word").bitwiseAND(F.lit(buckets - 1)).alias("bucket"))
             .agg(F.max(F.struct("seen", "word", "kind", "bad")).alias("w")).select("w.*").toArrow())
    word, kind, seen, bad = (found.column(name).to_numpy() for name in ("word", "kind", "seen", "bad"))
    return word.astype(np.int64).view(np.uint64), kind, seen, bad


def _pass_over(texts: DataFrame, training: _Training, rate: float) -> None:
    """One pass over all of ``texts``: each shard learns by itself, then the numbers it changed are averaged.

    ``texts`` hold whole shards in each partition, one after the other.
    """
    before = training.table()
    shared = texts.sparkSession.sparkContext.broadcast(training)
    columns = [f"c{k}" for k in range(before.shape[1])]

    def changes(own: _Training) -> pa.RecordBatch:
        moved = np.rint((own.table() - shared.value.table()) / _UNIT).astype(np.int64)
        lines = np.flatnonzero(moved.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(lines), *(pa.array(part) for part in moved[lines].T.copy())],
                                          names=["line", *columns])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own = None, None
        for batch in batches:
            shards = batch.column("__shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                if shards[first] != shard:
                    if own is not None:
                        yield changes(own)
                    shard, own = shards[first], copy.deepcopy(shared.value)
                part = batch.slice(first, last - first)
                own.descend(*hash_features(_texts(part)), _toxic(part), rate)
        if own is not None:
            yield changes(own)

    moved = (texts.select("__shard", "__text", "__toxic")
             .mapInArrow(learn, ", ".join(f"{name} long" for name in ["line", *columns]))
             .groupBy("line").agg(F.count("*").alias("shards"), *(F.sum(name).alias(name) for name in columns)).toArrow())
    step = np.column_stack([moved.column(name).to_numpy() for name in columns]) * _UNIT
    before[moved.column("line").to_numpy()] += step / moved.column("shards").to_numpy()[:, None]
    training.load(before)
    shared.destroy()


def _outputs(texts: DataFrame, model: TextClassifier) -> pa.Table:
    """How many of ``texts`` have each raw output, in steps, by language and label."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    found = scan_texts(texts, "__text", ("__toxic", "__language"), {"step": pa.int64()}, lambda part: {
        "step": np.rint(np.clip(shared.value.logits(*hash_features(part)), -40, 40) * _LOGIT_STEPS).astype(np.int64)})
    counts = found.groupBy("__toxic", "__language", "step").count().orderBy("__toxic", "__language", "step").toArrow()
    shared.destroy()
    return counts


def _perhaps_labelled(docs: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``docs`` without most rows whose keys are not in ``known``, so that few needless texts are shuffled."""
    kind = known.schema[key].dataType
    place = F.xxhash64(F.col(key).try_cast(kind))
    wanted = docs.sparkSession.sparkContext.broadcast(bloom_filter(known.select(place.alias("place"))))

    @F.pandas_udf("boolean")
    def found(places: pd.Series) -> pd.Series:
        return pd.Series(may_contain(wanted.value, places.to_numpy().astype(np.int64).view(np.uint64)))

    return docs.where(found(place))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", language: str = "lang", buckets: int = 1 << 18, dimensions: int = 8,
                   filters: int = 6, min_texts: int = 3, shrink: float = 5.0, epochs: int = 4, rate: float = 0.05,
                   seed: int = 7) -> TextClassifier:
    """Train on all labelled rows of ``docs``; a quarter of them, by the hash of the key, only calibrates.

    Null labels and keys are left out; a key with several labels counts as toxic if one of them
    says so.  Shards and their order follow from the keys, so the model is the same in every run.
    """
    ensure_python_workers_import(docs.sparkSession)
    known = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .groupBy(key).agg(F.max(label).cast("int").alias("__toxic")))
    shards = max(1, round(known.count() * 0.75 / SHARD_TEXTS))
    place = F.xxhash64(key, F.lit(seed))
    texts = (_perhaps_labelled(docs.select(key, docs[text].alias("__text"),
                                           F.coalesce(docs[language], F.lit("")).alias("__language")), known, key)
             .join(known.hint("merge"), key)
             .select("__text", "__language", "__toxic", place.alias("__place"), (F.pmod(place, F.lit(4)) == 0).alias("__held"),
                     F.pmod(F.xxhash64(F.lit(seed), key), F.lit(shards)).cast("int").alias("__shard"))
             .repartitionById(shards, F.col("__shard")).sortWithinPartitions("__shard", "__place", "__text")
             .persist(StorageLevel.DISK_ONLY))
    sizes = {(r["__held"], r["__toxic"] == 1): r["count"] for r in texts.groupBy("__held", "__toxic").count().collect()}
    used, bad = sizes.get((False, False), 0) + sizes.get((False, True), 0), sizes.get((False, True), 0)
    share = (bad + sizes.get((True, True), 0)) / max(1, sum(sizes.values()))
    learned = texts.where(~F.col("__held"))
    model = _first_weights(_counted_words(learned, buckets, min_texts), used, bad, buckets, dimensions, filters,
                           min_texts, shrink, np.random.default_rng(seed))
    if len(sizes) < 4:
        texts.unpersist()
        return _one_score(model, share)
    training = _Training.of(model)
    for _ in range(epochs):
        _pass_over(learned, training, rate)
    found = _outputs(texts.where("__held"), model)
    texts.unpersist()
    counts = found.column("count").to_numpy().astype(np.float64)
    _calibrate(model, found.column("step").to_numpy() / _LOGIT_STEPS, found.column("__toxic").to_numpy().astype(np.float64),
               counts, found.column("__language").to_pylist(), counts)
    return model


def score_toxicity(docs: DataFrame, model: TextClassifier, text: str = "text",
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` with ``toxicity``, its score from 0 to 1.

    Null and empty texts get the score of a text without known words.  Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scan_texts(docs, text, keep, {"toxicity": pa.float64()},
                      lambda texts: {"toxicity": shared.value.scores(texts)})


def is_toxic(model: TextClassifier, score: str = "toxicity", language: str = "lang"):
    """Column: whether the score reaches the threshold of the row's language."""
    limit = F.lit(model.threshold)
    for name, threshold in model.thresholds.items():
        limit = F.when(F.coalesce(F.col(language), F.lit("")) == name, threshold).otherwise(limit)
    return F.col(score) >= limit
