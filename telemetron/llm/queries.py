"""The corpus operators applied to the tables of one folder: ``query(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm import (
    boilerplate,
    decontamination,
    filter_audit,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    packing,
    repetition,
    secrets,
    toxicity,
    url_rules,
)


#: Hosts and beginnings of paths whose pages are wanted or not.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.col("phrase_labels").alias("base_labels"), "labels", "score", "spans")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"),
                                               _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    return repetition.judge_repetition(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents never takes part in training."""
    docs = _table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels").where(fold != 1))
    scored = toxicity.score_toxicity(docs, model, keep=("doc_id", "lang"))
    return scored.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
                         toxicity.is_toxic(model).alias("over_language_threshold"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and how many look live."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    generic = F.filter("found", lambda span: span["rank"] < len(secrets.GENERIC))

    def count_of(rank: int) -> Column:
        # a lambda with a second parameter would get each span's place there
        return F.size(F.filter("found", lambda span: span["rank"] == rank)).cast("long")

    counts = [count_of(k).alias(f"n_{pattern.kind}") for k, pattern in enumerate(secrets.GENERIC)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(generic), 256).alias("base_sha256"),
                        secrets.span_text(F.col("found")).alias("spans"), "n_examples", "n_live")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return boilerplate.drop_boilerplate(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it represents the group."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in training sequences, with a checksum of their token ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the corpus without a seventh held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents never takes part in training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train_language_id(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from every language, in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
