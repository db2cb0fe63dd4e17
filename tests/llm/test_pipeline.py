"""The pipeline over real rows and a few made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").first()[0]
    fresh = " ".join(f"unheard{i}" for i in range(80))
    odd = [(-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, fresh, "en", "s", 5), (-4, f"{fresh} more", None, "s", 6),
           (-5, f"{fresh[::-1]} {item}", "en", None, 7), (None, "no key", "en", "s", 6)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert {None, -1, -2, -4 if name in ("toxicity", "line_dedup") else -2} <= left
    assert sizes[0] >= sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0.5 * sizes[0]
    assert -4 in left and -3 not in left and -5 not in left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == len(left - {None})


def test_short_documents_lose_repeated_lines_and_copies_stay(spark):
    """Documents made up for the test: a notice longer than the rest of each, and copies of one document."""
    notice, copy = "please accept all of our made-up cookies", "first line of a copy\nits second line"
    rows = [(i, f"{notice}\nown {i}") for i in range(20)] + [(i, copy) for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'s' as source", "cast(length(text) as long) as n_chars")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    left = {i: f"own {i}" if i < 20 else copy for i in range(40)}
    assert found == {i: (text, len(text)) for i, text in left.items()}


def test_columns_named_like_an_operators_own_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = ["toxicity", "N_dropped", "n_words", "n_hit", "items", "matches", "longest_match"]
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_benchmark_texts):
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns
        rows = found.select("doc_id", *names).collect()
        assert rows and all(list(row)[1:] == [f"{name}{row['doc_id']}" for name in names] for row in rows)


def test_stages_take_empty_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).collect() == []
