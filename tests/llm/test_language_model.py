"""The bigram model against a plain version of the same formulas, and on held-out texts."""

import math
import os
import re
import resource
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetron.llm import queries
from telemetron.llm.array_files import map_arrays, write_arrays
from telemetron.llm.language_model import discounts, score_texts, train_language_model

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


class PlainModel:
    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in zip(["<s>", *tokens(t)], tokens(t)))
        self.count, self.contexts, self.total, self.kinds = Counter(), Counter(), Counter(), {}
        for (before, token), n in self.pairs.items():
            self.count[token] += n
            self.contexts[token] += 1
            self.total[before] += n
            self.kinds.setdefault(before, [0, 0, 0])[min(n, 3) - 1] += 1
        self.off, self.word_off = (discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)])
                                   for c in (self.pairs, self.contexts))
        left = sum(self.word_off[min(n, 3)] for n in self.contexts.values())
        self.unseen = (left / len(self.pairs) if self.pairs else 1) / (len(self.count) + 1)

    def chance(self, before, token):
        n = self.contexts[token]
        lower = (n - self.word_off[min(n, 3)]) / len(self.pairs) + self.unseen if n else self.unseen
        if before not in self.kinds:
            return lower
        n = self.pairs[before, token]
        rest = sum(k * d for k, d in zip(self.kinds[before], self.off[1:]))
        return (max(n - self.off[min(n, 3)], 0) + rest * lower) / self.total[before]

    def row(self, text):
        own = tokens(text)
        size, words = sum(self.count.values()), len(self.count)
        return (len(own), sum(self.count[t] > 0 for t in own),
                sum(math.log10((self.count[t] + 1) / (size + words + 1)) for t in own),
                sum(math.log10(self.chance(b, t)) for b, t in zip(["<s>", *own], own)))


@pytest.mark.parametrize("settings", [{}, {"shard_bytes": 50_000, "frequent_share": 0.01, "one_in": 1}])
def test_scores_match_a_plain_model(spark, sf0001, settings):
    """Real rows and texts made up for the test."""
    odd = [(-1, None), (-2, ""), (-3, "The the THE\n of"), (None, "the of"), (-4, "new " * 300), (-4, "new " * 300)]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).withColumns({"score": F.lit("x"), "n_known": F.lit(1)})
    training = docs.where("doc_id % 3 != 0")
    model = train_language_model(training, **settings)
    plain = PlainModel([r[0] for r in training.select("text").collect()])
    assert model.tokens == sum(plain.count.values()) and model.vocabulary == len(plain.count)
    assert sum(plain.chance("the", t) for t in plain.count) + plain.chance("the", "never seen") == pytest.approx(1)
    found = score_texts(docs, model, keep=("text", "score")).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == pytest.approx(plain.row(row["text"]))


def test_model_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = train_language_model(docs.limit(0))
    assert [r["score"] for r in score_texts(docs, model).collect()] == [0.0, 0.0]
    assert score_texts(docs.limit(0), model).collect() == []


def test_held_out_texts_are_likelier_than_under_unigrams(spark, sf001):
    held = queries.language_model_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_more_files_are_mapped_than_may_be_open(tmp_path):
    if sys.version_info < (3, 13):
        pytest.skip("maps keep their file's descriptor before Python 3.13")
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    few = len(os.listdir("/proc/self/fd")) + 20
    for k in range(60):
        write_arrays(str(tmp_path), f"part-{k}", [np.arange(k, dtype=np.uint64), np.arange(3, dtype=np.uint8)])
    resource.setrlimit(resource.RLIMIT_NOFILE, (few, limits[1]))
    try:
        maps = [map_arrays(str(tmp_path), f"part-{k}") for k in range(1, 60)]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert [(len(a), b.tolist()) for a, b in maps] == [(k, [0, 1, 2]) for k in range(1, 60)]
