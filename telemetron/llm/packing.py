"""Training sequences of neighbouring documents, packed along a Hilbert curve.

A document's words are hashed into a vector, the vector is projected to three dimensions and
the point's place on a Hilbert curve is the sort key: documents with similar words lie close
together.  Spark sorts by range, and each partition is cut into sequences that are full.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from telemetron.llm.scan import scan_texts
from telemetron.llm.words import LETTERS_FOLDED, SPACED, hash_words, locate_words
from telemetron.session import scratch_path

_BUCKETS, _DIMENSIONS, _BITS = 256, 3, 16
_BYTES_AT_ONCE = 8_000_000
_MARKS = b".,;:!?*#$%&"
_PROJECTION = np.random.default_rng(1905).normal(size=(_BUCKETS, _DIMENSIONS))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve through a grid of ``2 ** bits`` steps a side.

    ``points`` has a row for each point and a column for each dimension; all at once, from the
    coarsest cells to the finest: turn each cell as the curve enters it, then read off the
    Gray code of the corners visited.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> level & 1
    return key


def curve_keys(texts: Sequence[bytes | None]) -> np.ndarray:
    """Hilbert key of each text from its hashed words; texts without words share one."""
    hashes, bounds = hash_words(texts, LETTERS_FOLDED)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    bucket = (hashes & np.uint64(_BUCKETS - 1)).astype(np.int64)
    vectors = np.bincount(text * _BUCKETS + bucket, minlength=len(texts) * _BUCKETS).reshape(-1, _BUCKETS)
    norm = np.maximum(np.sqrt((vectors.astype(float) ** 2).sum(axis=1, keepdims=True)), 1)
    place = 1 / (1 + np.exp(-1.7 * (vectors / norm) @ _PROJECTION))  # close to a normal distribution's share below
    return hilbert_keys(np.minimum(place * (1 << _BITS), (1 << _BITS) - 1), _BITS)


class WordTokenizer:
    """A BPE tokenizer with the ids of known words kept.

    It must not join words across white space, must lower-case them and must have nothing else
    to change in a word of a-z.

    Most words of a corpus are common, so nearly all ids come from the table; it is emptied
    when it holds ``most`` words.  New words are tokenized together.
    """

    def __init__(self, definition: str, most: int = 600_000, at_once: int = 5000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        self.most, self.at_once = most, at_once

    def encode(self, texts: Sequence[bytes | None], end: int) -> list[bytes]:
        """Ids of each text and then ``end``, as little-endian numbers of ``kind``."""
        last, out = np.array([end], dtype=self.kind).tobytes(), []
        first, size = 0, 0
        for after, text in enumerate(texts, start=1):
            size += len(text or b"")
            if size > _BYTES_AT_ONCE or after == len(texts):
                out += [ids + last for ids in self._encode(texts[first:after])]
                first, size = after, 0
        return out

    def _encode(self, texts: Sequence[bytes | None]) -> list[bytes]:
        found = locate_words([_folded(text or b"") for text in texts], SPACED)
        _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        words = [found.data[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
        if len(self.known) > self.most:
            self.known.clear()
        self._learn(set(words) - self.known.keys())
        ids = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // self.kind.itemsize
        begins, own = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.concatenate([[0], np.cumsum(own)])
        flat = np.frombuffer(b"".join(ids), dtype=self.kind)
        tokens = flat[np.repeat(begins - ends[:-1], own) + np.arange(ends[-1])]
        return [tokens[a:b].tobytes() for a, b in zip(ends[found.bounds], ends[found.bounds[1:]])]

    def _learn(self, words: set[bytes]) -> None:
        # Marks after a letter or digit are tokenized apart from it.  A few letters become a letter
        # and a combining mark, and that one would stay with the marks.
        marked = {}
        for word in words:
            body = word.rstrip(_MARKS)
            if body and len(body) < len(word) and (body[-1:].isalnum() or body[-1] > 127 and _ends_in_letter(body)):
                marked[word] = body, word[len(body):]
        plain = words.difference(marked).union(*marked.values()) - self.known.keys()
        letters, others = [], []
        for word in plain:
            text = word.decode()
            if word.isalpha() and word.islower():  # a-z only: nothing to normalize or split
                self.known[word] = array(self.kind.char, [t.id for t in self.model.tokenize(text)]).tobytes()
            else:
                (letters if text.isalpha() else others).append((word, text))
        for first in range(0, len(letters), self.at_once):
            part = letters[first:first + self.at_once]
            found = self.tokenizer.encode(" ".join(text for _, text in part), add_special_tokens=False)
            starts = np.flatnonzero(np.diff(found.word_ids, prepend=-1))
            if len(starts) != len(part):  # some letter splits words here
                others += part
                continue
            ids, size = np.array(found.ids, dtype=self.kind).tobytes(), self.kind.itemsize
            edges = [*(starts * size).tolist(), len(ids)]
            self.known.update((word, ids[a:b]) for (word, _), a, b in zip(part, edges, edges[1:]))
        for (word, _), found in zip(others, self.tokenizer.encode_batch_fast([text for _, text in others],
                                                                             add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype=self.kind).tobytes()
        self.known.update((word, self.known[body] + self.known[marks]) for word, (body, marks) in marked.items())


def _ends_in_letter(word: bytes) -> bool:
    """Whether the last character is a letter still after composing and lower-casing it."""
    return normalize("NFC", word.decode()[-1]).lower()[-1].isalpha()


def _folded(text: bytes) -> bytes:
    """``text`` with A-Z in lower case, unless that could change its tokens.

    Special tokens are matched as written, and some letters join a combining mark only in
    lower case.
    """
    return text if b"<|" in text or b"\xcc" in text or b"\xcd" in text else text.lower()


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordTokenizer(definition)


def cut_sequences(documents: Iterator[tuple[object, np.ndarray]], length: int) -> Iterator[dict]:
    """Cut documents, in order, into pieces that fill sequences of ``length`` ids.

    What is left at the end goes into sequences of falling powers of two, so none is padded.
    """
    pending: list[tuple[object, int, np.ndarray, int]] = []  # key, start, ids, ids of its document
    waiting = sequence = 0

    def fill(size: int) -> Iterator[dict]:
        nonlocal waiting, sequence
        offset = 0
        while offset < size:
            key, start, ids, total = pending.pop(0)
            piece, rest = ids[:size - offset], ids[size - offset:]
            if len(rest):
                pending.insert(0, (key, start + len(piece), rest, total))
            yield {"key": key, "start": start, "length": len(piece), "ids": piece.astype("<u4").tobytes(),
                   "doc_tokens": total, "sequence_id": sequence, "offset": offset}
            offset += len(piece)
        waiting -= size
        sequence += 1

    for key, ids in documents:
        pending.append((key, 0, ids, len(ids)))
        waiting += len(ids)
        while waiting >= length:
            yield from fill(length)
    while waiting:
        yield from fill(1 << waiting.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, key: str = "doc_id", text: str = "text",
                   length: int = 4096, end: int = 2) -> DataFrame:
    """All token ids of ``docs`` in sequences of at most ``length``, similar documents together.

    ``tokenizer_file`` defines a tokenizer whose tokens never span white space; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  A document is its ids and
    ``end``.  Returns a row for each piece of a document: ``key``, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end),
    ``sequence_id`` and ``offset`` (ids before it in the sequence).  Sequences have ``length`` ids,
    or a smaller power of two at the end of a partition.

    A null or empty text is just ``end``.  Repeated rows and null keys are packed like others.
    Ids are written to the shared folder once, so sampling for the sort reads only keys.
    """
    spark = docs.sparkSession
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(texts: list[bytes | None]) -> dict[str, list]:
        tokenizer = _tokenizer(definition.value)
        return {"__place": curve_keys(texts), "__ids": tokenizer.encode(texts, end),
                "__width": [tokenizer.kind.itemsize] * len(texts)}

    folder = scratch_path(spark, "token-ids")
    scan_texts(docs, text, (key,), {"__place": pa.int64(), "__ids": pa.binary(), "__width": pa.int32()},
               encode).write.mode("overwrite").parquet(folder)
    tokens = spark.read.parquet(folder)
    order = ["__place", F.xxhash64(key), key]  # equal documents may lie in several partitions
    kinds = {"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
             "sequence_id": pa.int64(), "offset": pa.int64()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33

        def documents() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                for own, ids, width in zip(*(column.to_pylist() for column in batch.columns)):
                    yield own, np.frombuffer(ids, dtype=f"<u{width}")

        def table(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r["key"] for r in rows], type=key_kind),
                                               *(pa.array([r[n] for r in rows], type=k) for n, k in kinds.items())],
                                              names=[key, *kinds])

        rows: list[dict] = []
        for row in cut_sequences(documents(), length):
            row["sequence_id"] += first
            rows.append(row)
            if len(rows) == 5000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    key_kind = to_arrow_type(tokens.schema[key].dataType)
    schema = (f"`{key}` {tokens.schema[key].dataType.simpleString()}, start long, length long, ids binary, "
              "doc_tokens long, sequence_id long, offset long")
    return (tokens.repartitionByRange(*order).sortWithinPartitions(*order).select(key, "__ids", "__width")
            .mapInArrow(pack, schema))
