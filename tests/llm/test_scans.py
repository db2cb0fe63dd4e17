"""Operators that read each text once, against brute-force versions on small rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from telemetron.llm import queries
from telemetron.llm.decontamination import find_contamination
from telemetron.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from telemetron.llm.repetition import judge_repetition

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark, sf001):
    """Real rows with texts made up for the test: null, empty, white space, one huge word, repeats."""
    odd = [(-1, None), (-2, ""), (-3, " \n\t\x0b "), (-4, "x" * 2_500_000), (-5, "CC-BY cc by cc BY"),
           (None, "MIT License. Apache  license"), (None, "MIT License. Apache  license"),
           (-6, "gnu General public\nLICENSE gnu general public license " * 3), (-7, "a b c " * 40_000),
           (-8, "É É é\nÉ É é\n\n\nÉ É é"), (-9, TEMPLATES["mit"].replace("charge", "cost") + " Ann")]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    return docs.union(spark.createDataFrame(odd, docs.schema)).withColumns(
        {"n_words": F.lit("clash"), "labels": F.lit(1), "score": F.lit(None).cast("int")}).cache()


def rows(frame):
    return sorted((r.asDict() for r in frame.collect()), key=str)


def test_license_phrases_match_a_plain_search(documents):
    found = rows(scan_licenses(documents, keep=("doc_id", "text", "score")))
    assert len(found) == documents.count()
    for row in found:
        words = LETTERS.findall(fold(row["text"]))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_phrases"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["phrase_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["phrase_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_changed_license_text_is_covered(documents):
    row = scan_licenses(documents.where("doc_id = -9")).collect()[0]
    assert row["labels"] == "mit" and row["phrase_labels"] == ""
    assert row["spans"][0]["first_word"] == 0 and row["spans"][0]["coverage"] > 0.9


def contamination(text, items, window=10):
    words = LETTERS.findall(fold(text))
    hit, ids = set(), set()
    for item, passage in items:
        passage = LETTERS.findall(fold(passage))
        size = min(window, len(passage))
        if not size:
            continue
        grams = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit.update(range(i, i + size))
                ids.add(str(item))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("block_chars", [200, 1_000_000])
def test_contamination_matches_a_plain_search(spark, sf001, documents, block_chars):
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text")
    more = [(900, None), (901, ""), (902, "cc by"), (902, "a b c a b c a b c a b c a b"), (903, "zzz"),
            (904, "b c a b c a b c a b"), (10, "É é")]
    benchmark = benchmark.union(spark.createDataFrame(more, benchmark.schema))
    items = [tuple(r) for r in benchmark.collect()]
    some = documents.where("doc_id % 4 = 0 or doc_id < 0 or doc_id is null")
    found = rows(find_contamination(some, benchmark, keep=("text",), block_chars=block_chars))
    assert any(row["n_hit"] for row in found)
    for row in found:
        assert (row["n_words"], row["n_hit"], row["items"]) == contamination(row["text"], items)
        assert row["longest_match"] == max((m["n_words"] for m in row["matches"]), default=0)
        words = LETTERS.findall(fold(row["text"]))
        for match in row["matches"]:
            passage = " ".join(words[match["first_word"]:match["first_word"] + match["n_words"]])
            assert any(passage in " ".join(LETTERS.findall(fold(text))) for item, text in items
                       if str(item) == match["item_id"])


def test_contamination_query_digests(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    for row in queries.benchmark_contamination(spark, sf0001).collect():
        words, hit, ids = contamination(texts[row["doc_id"]], items)
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (words, hit, len(ids), hit > 0)
        assert row["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest()


def test_repetition_matches_a_plain_count(documents):
    for row in rows(judge_repetition(documents, keep=("text", "labels"))):
        text = row["text"] or ""
        words = SPACED.findall(text)
        triples = list(zip(words, words[1:], words[2:]))
        count = {}
        for triple in triples:
            count[triple] = count.get(triple, 0) + 1
        repeated = {i + k for i, triple in enumerate(triples) if count[triple] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])


@pytest.mark.parametrize("operator", [
    scan_licenses, judge_repetition, lambda docs: find_contamination(docs, docs.select(F.lit(1).alias("item_id"), "text"))])
def test_empty_tables(documents, operator):
    assert operator(documents.limit(0)).collect() == []
