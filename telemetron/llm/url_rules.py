"""Allow and block rules for page addresses: a blocked Bloom filter in front of an exact join.

A rule names a host and the beginning of a path.  An address fits a rule if some ending of its
host and some beginning of its path together spell the rule, so each address has a few possible
keys.  The Bloom filter of all rules discards nearly every key that is not listed; the rest
joins the rules, which removes false hits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.bloom import bloom_filter, may_contain
from telemetron.session import ensure_python_workers_import

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",),
               otherwise: str = "allow") -> DataFrame:
    """Host, path, longest fitting rule and verdict for every row of ``pages``.

    ``rules`` has ``host``, ``path`` (a beginning, such as ``/`` or ``/en/1``) and ``verdict``.
    A rule holds for its host and all subdomains; ``rule`` is null and ``verdict`` is
    ``otherwise`` where none fits.  Of equal rules with several verdicts the last in the
    alphabet wins, so block beats allow.

    A null address, or one without ``://``, has an empty host and path and fits no rule.
    Repeated rows stay; other columns of ``pages`` are ignored.  Verdicts are made once for
    each distinct address that hits a rule, so a very common one costs no more.
    """
    spark = pages.sparkSession
    ensure_python_workers_import(spark)
    host, path = host_and_path(pages[url])
    addresses = pages.select(*keep, host.alias("host"), path.alias("path"))
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .groupBy(F.concat("host", "path").alias("rule"), F.length("path").alias("__length"))
              .agg(F.max("verdict").alias("verdict")))
    lengths = sorted(r[0] for r in listed.select("__length").distinct().collect())
    blocks = spark.sparkContext.broadcast(bloom_filter(listed.select(F.xxhash64("rule"))))

    @F.pandas_udf("array<boolean>")
    def possible(hashes: pd.Series) -> pd.Series:
        flat = np.concatenate([np.empty(0, dtype=np.int64), *hashes]).astype(np.int64).view(np.uint64)
        return pd.Series(np.split(may_contain(blocks.value, flat), np.cumsum(hashes.str.len().to_numpy(int))[:-1]))

    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                             lambda n: F.substring("path", 1, n))
    keys = F.flatten(F.transform(endings, lambda e: F.transform(beginnings, lambda b: F.concat(e, b))))
    hits = (addresses.select("host", "path", keys.alias("keys"))
            .withColumn("possible", possible(F.transform("keys", lambda k: F.xxhash64(k))))
            .select("host", "path", F.explode(F.filter(
                F.arrays_zip("keys", "possible"), lambda pair: pair["possible"])["keys"]).alias("rule"))
            .distinct())
    verdicts = (hits.join(listed, "rule").groupBy("host", "path")
                .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
                .select("host", "path", "best.rule", "best.verdict"))
    return addresses.join(verdicts, ["host", "path"], "left").select(
        *keep, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
