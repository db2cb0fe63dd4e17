"""Language identification on texts that training did not see."""

from pyspark.sql import functions as F

from telemetron.llm.language_id import identify_languages, ngram_buckets, train_language_id
from telemetron.llm.queries import document_languages


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).join(docs, "doc_id")
    right = {r["held_out"]: r["right"] for r in
             found.groupBy("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()}
    assert right.keys() == {True, False} and min(right.values()) > 0.98
    assert found.where("score < 0 or score > 1").isEmpty() and found.count() == docs.count()


def test_texts_without_letters_and_empty_tables(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 + 3!", "de"), (None, "Die", None),
            (5, "THE", None), (5, "THE", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("language", F.lit(1))
    model = train_language_id(docs)
    assert model.languages == ["de", "en"]
    found = sorted((r["doc_id"] or 0, r["language"]) for r in identify_languages(docs, model).collect())
    assert found == [(0, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "en"), (5, "en")]
    nothing = train_language_id(docs.limit(0))
    assert {r["language"] for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).collect() == []


def test_every_ngram_of_a_long_text_counts():
    assert sum(map(len, ngram_buckets(b"ab " * 700_000, 1 << 16))) > 4 * 2_000_000
    assert list(ngram_buckets("1 ١ _".encode(), 1 << 16)) == []
