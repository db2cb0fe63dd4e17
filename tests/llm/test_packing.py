"""Packed sequences: an exact round trip, full sequences and the order along the curve."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetron.llm.packing import WordTokenizer, hilbert_keys, pack_documents


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3)])
def test_curve_visits_neighbours(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_marks_after_every_letter():
    """Each letter before a mark, alone and at the end of a word."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        own = WordTokenizer(source.read())
    tokenizer = Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    texts = [" ".join(f"{c}. x{c}," for c in letters[i:i + 500]) for i in range(0, len(letters), 500)]
    found = own.encode([text.encode() for text in texts], 2)
    for text, ids, want in zip(texts, found, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, dtype=own.kind).tolist() == [*want.ids, 2], text


def test_round_trip(spark, sf001):
    """Real rows and texts made up for the test."""
    from tokenizers import Tokenizer

    odd = [(-1, None), (-2, ""), (-3, "á ́b don't\x1cstop now x \x85 <|endoftext|>x 12ab"), (None, "x"),
           (-4, "ΑΣ ΑΣ. İstanbul 한글 한 " * 3), (-5, "y " * 100_000), (-7, "CUMHURİYETİ. ড়. क़, שׁ!"), (-6, "same"), (-6, "same")]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).withColumns({"ids": F.lit(1), "length": F.lit("x")})
    pieces = pack_documents(docs).collect()

    sequences = {}
    for row in pieces:
        sequences.setdefault(row["sequence_id"], []).append(row)
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == list(np.cumsum([0] + [r["length"] for r in rows])[:-1])
        total = sum(r["length"] for r in rows)
        assert total <= 4096 and total & (total - 1) == 0

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {}
    for row in pieces:
        assert len(row["ids"]) == 4 * row["length"] > 0
        found.setdefault(row["doc_id"], []).append((row["start"], row["doc_tokens"], bytes(row["ids"])))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(found[key])
        assert {total for _, total, _ in own} == {len(ids)}
        expected = np.array(ids, dtype="<u4").tobytes()
        assert b"".join(part for _, _, part in own) == expected * (2 if key == -6 else 1)
    assert pack_documents(docs.limit(0)).collect() == []
