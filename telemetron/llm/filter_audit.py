"""What each quality filter removes, in every order in which the filters can be applied.

Filters overlap, so what one removes depends on those before it.  Every document is reduced to the
set of filters that it fails, and documents are counted by that set.  What a coalition of filters
removes is then a sum of a few counts, and all orders follow from 32 coalitions: a step
removes the difference of two of them.

A filter's Shapley value, its mean removal over all orders, comes from the game's potential
(Hart and Mas-Colell): the potential of a coalition is built up from those with one filter less, and
the value is the potential of all filters minus the potential without that one.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron.session import ensure_python_workers_import

#: One letter for each filter, in the order of their bits.
FILTERS = "ABCDE"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_SPACE = "[\\x20\\x09-\\x0D]+"


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: under 200 words; B: under half of its words are different; C: over 3 in 100 characters are
    capitals A-Z; D: it has one of ``#$%&*|``.  The last filter, E, needs the other texts.
    """
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    n_words, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = (n_words < 200, 100 * different < 50 * n_words, 100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   part: str = "lang") -> DataFrame:
    """Number of documents ``n``, by ``part`` and ``mask``, the bits of the filters they fail.

    ``good`` and ``toxic`` count those labelled so.  A document fails E if another with a smaller key
    has the same text.  Groups of copies are counted before they meet, so a text that
    very many documents share costs no more than others.
    """
    known = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                       F.md5(whole).alias("content"), failed_filters(whole).alias("mask"))
    cell = ["part", "mask", "good", "toxic"]
    rows = (rows.join(known, "key", "left").fillna(False, ["good", "toxic"])
            .groupBy("key", "content", *cell).agg(F.count("*").alias("n")))
    # Of the documents with one text, those with the smallest key pass; rows without a key all do.
    alike = (rows.groupBy("content", *cell)
             .agg(F.sum("n").alias("n"), F.min("key").alias("least"), F.min_by("n", "key").alias("n_least"),
                  F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("unkeyed")))
    least = F.min("least").over(Window.partitionBy("content"))
    alike = alike.withColumn("first", F.col("unkeyed") + F.when(F.col("least") == least, F.col("n_least")).otherwise(0))
    each = F.explode(F.array(F.struct("mask", F.col("first").alias("n")),
                             F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("first")).alias("n"))))
    return (alike.groupBy(*cell).agg(F.sum("n").alias("n"), F.sum("first").alias("first"))
            .select("part", "good", "toxic", each.alias("of")).where("of.n > 0")
            .groupBy("part", F.col("of.mask").alias("mask"))
            .agg(F.sum("of.n").alias("n"), F.sum(F.when(F.col("good"), F.col("of.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("of.n")).otherwise(0)).alias("toxic")))


def potentials(removed: list[int]) -> list[int]:
    """Potential of every coalition times the number of orders of all filters, from what each coalition removes."""
    orders, found = factorial(len(removed).bit_length() - 1), [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [1 << bit for bit in range(coalition.bit_length()) if coalition >> bit & 1]
        found[coalition] = (orders * removed[coalition] + sum(found[coalition - one] for one in members)) // len(members)
    return found


def _steps(part: str, counts: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """All orders and steps of one part from its counts by mask."""
    every = 1 << len(FILTERS)
    removed, good, toxic = ([sum(n[kind] for mask, n in counts.items() if mask & coalition) for coalition in range(every)]
                            for kind in range(3))
    total, value = sum(n[0] for n in counts.values()), potentials(removed)
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate(order, 1):
            one = 1 << bit
            after = before | one
            here = removed[after] - removed[before]
            rows.append((part, "".join(FILTERS[b] for b in order), step, total - removed[after], here, removed[one] - here,
                         counts.get(one, (0,))[0], good[after] - good[before], toxic[after] - toxic[before],
                         value[-1] - value[every - 1 - one]))
            before = after
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """For each part, order of the filters and step: what the step's filter removes there.

    ``kept`` documents are left after the step, ``removed`` go in it, ``redundant`` ones fail its filter but
    went earlier, ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are removed
    documents with those labels.  ``shapley`` is what the filter removes over all orders together.

    Null texts are empty, a null part is the part ``''``.  A key with several labels has all of them.
    Without documents there are no parts and no rows.
    """
    def expand(own: pd.DataFrame) -> pd.DataFrame:
        counts = {row.mask: (row.n, row.good, row.toxic) for row in own.itertuples()}
        return pd.DataFrame(_steps(own["part"].iloc[0], counts), columns=["part", "filter_order", "step", *_COUNTS])

    ensure_python_workers_import(docs.sparkSession)
    return count_failures(docs, labels, key, text, part).groupBy("part").applyInPandas(
        expand, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _COUNTS))
