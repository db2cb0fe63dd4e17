"""Benchmark passages inside training documents, found with suffix arrays of the documents.

Every Arrow batch of documents is a shard: its suffixes are sorted once, and every suffix of
every benchmark item is looked up by binary search, which yields its longest verbatim match
and all places where it stands.  Benchmark items travel to the workers in blocks of bounded
size; documents are neither shuffled nor collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.scan import scan_texts
from telemetron.llm.words import LETTERS_FOLDED, hash_words

CONTAMINATION_COLUMNS = {
    "n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "longest_match": pa.int64(),
    "matches": pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])),
}


@dataclass
class TestBlock:
    """Benchmark items as numbers: ``words`` holds all items, each followed by a 0."""

    vocabulary: np.ndarray
    words: np.ndarray
    item_ids: list[str | None]
    starts: np.ndarray  # of every suffix that can begin a window
    windows: np.ndarray  # words in that window
    items: np.ndarray
    longest: int


def make_block(item_ids: list[str | None], texts: list[str | None], window: int) -> TestBlock:
    """Number the words of some items and list their windows of ``window`` words.

    An item of fewer words is one window; an item without words has none.
    """
    hashes, bounds = hash_words([t.encode() if t is not None else None for t in texts], LETTERS_FOLDED)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)
    item_of_word = np.repeat(np.arange(len(sizes)), sizes)
    words = np.zeros(len(hashes) + len(sizes) + 1, dtype=np.int64)
    places = np.arange(len(hashes)) + item_of_word
    words[places] = numbers + 1
    left = bounds[1:][item_of_word] - np.arange(len(hashes))
    windows = np.minimum(window, sizes)[item_of_word]
    starts = left >= windows
    return TestBlock(vocabulary, words, item_ids, places[starts], windows[starts], item_of_word[starts],
                     int(sizes.max(initial=0)))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all non-zero ``words``, sorted by the up to ``depth`` words from there to the next 0.

    ``words`` ends with a 0.  The first sort takes as many words as fit into 64 bits; each
    further one doubles the sorted length and touches only suffixes that are still tied.
    """
    places = np.flatnonzero(words)
    if not len(places):
        return places
    zeros = np.flatnonzero(words == 0)
    left = zeros[np.searchsorted(zeros, places)] - places
    bits = int(words.max()).bit_length()
    done = max(1, 63 // bits)
    key = np.zeros(len(places), dtype=np.int64)
    for offset in range(done):
        key <<= bits
        inside = left > offset
        key[inside] |= words[places[inside] + offset]
    order = np.argsort(key, kind="stable")
    suffixes, key, left = places[order], key[order], left[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.zeros(len(words), dtype=np.int64)
    group = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    rank[suffixes] = group + 1
    while done < depth:
        alone = first & np.concatenate([first[1:], [True]])
        tied = np.flatnonzero(~alone & (left >= done))
        if not len(tied):
            break
        following = rank[suffixes[tied] + done]
        order = np.lexsort((following, group[tied]))
        suffixes[tied], left[tied] = suffixes[tied][order], left[tied][order]
        following, groups = following[order], group[tied]
        changed = np.concatenate([[True], (following[1:] != following[:-1]) | (groups[1:] != groups[:-1])])
        first[tied] = changed
        group = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        rank[suffixes[tied]] = group[tied] + 1
        done *= 2
    return suffixes


def _common_words(words: np.ndarray, places: np.ndarray, tests: np.ndarray, starts: np.ndarray,
                  most: np.ndarray) -> np.ndarray:
    """How many words agree from each of ``places`` and ``starts`` on, ``most`` at most."""
    length = np.zeros(len(places), dtype=np.int64)
    going = np.flatnonzero(most > 0)
    while len(going):
        a, b = words[places[going] + length[going]], tests[starts[going] + length[going]]
        going = going[(a == b) & (a != 0)]
        length[going] += 1
        going = going[length[going] < most[going]]
    return length


def _search(words: np.ndarray, suffixes: np.ndarray, tests: np.ndarray, starts: np.ndarray, most: np.ndarray,
            after: bool) -> np.ndarray:
    """Where the first ``most`` words from ``starts`` belong among the suffixes: before or after equal ones."""
    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(suffixes))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        places, begin, limit = suffixes[middle], starts[open_], most[open_]
        same = _common_words(words, places, tests, begin, limit)
        whole = same == limit
        step = np.where(whole, 0, same)
        less = np.where(whole, after, words[places + step] < tests[begin + step])
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


def find_places(words: np.ndarray, block: TestBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place in ``words`` where a window of the block stands: place, window number, match length."""
    suffixes = suffix_array(words, block.longest)
    none = np.empty(0, dtype=np.int64)
    if not len(suffixes) or not len(block.starts):
        return none, none, none
    whole = np.full(len(block.starts), block.longest)
    at = _search(words, suffixes, block.words, block.starts, whole, after=False)
    longest = np.maximum(*(
        _common_words(words, suffixes[np.clip(at - back, 0, len(suffixes) - 1)], block.words, block.starts, whole)
        for back in (0, 1)))
    found = np.flatnonzero(longest >= block.windows)
    first, end = (_search(words, suffixes, block.words, block.starts[found], block.windows[found], after)
                  for after in (False, True))
    counts = end - first
    window = np.repeat(found, counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = suffixes[np.repeat(first, counts) + offset]
    return places, window, _common_words(words, places, block.words, block.starts[window], whole[window])


def _number(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """1 + the place of each word in the sorted vocabulary, 0 for other words."""
    if not len(vocabulary):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def scan_shard(texts: list[bytes | None], blocks: Iterator[TestBlock]) -> dict[str, list]:
    """What CONTAMINATION_COLUMNS say of each text of one shard."""
    hashes, bounds = hash_words(texts, LETTERS_FOLDED)
    sizes = np.diff(bounds)
    text_starts = bounds[:-1] + np.arange(len(sizes))  # with a 0 after each text
    places = np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)
    covered = np.zeros(len(hashes) + len(sizes) + 1, dtype=bool)
    items: list[set[str]] = [set() for _ in texts]
    matches: list[list[tuple]] = [[] for _ in texts]
    for block in blocks:
        words = np.zeros(len(covered), dtype=np.int64)
        words[places] = _number(hashes, block.vocabulary)
        at, window, length = find_places(words, block)
        ends = at + block.windows[window]
        edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
        covered |= np.cumsum(edges)[:-1] > 0
        text = np.searchsorted(text_starts, at, side="right") - 1
        item = block.items[window]
        for t, i in np.unique(np.stack([text, item], axis=1), axis=0):
            if block.item_ids[i] is not None:
                items[t].add(block.item_ids[i])
        before, earlier = block.starts[window] - 1, at - 1
        goes_on = (before >= 0) & (earlier >= 0) & (words[earlier] == block.words[before]) & (words[earlier] > 0)
        for k in np.flatnonzero(~goes_on):
            matches[text[k]].append((block.item_ids[item[k]], int(at[k] - text_starts[text[k]]), int(length[k])))
    total = np.concatenate([[0], np.cumsum(covered)])
    return {
        "n_words": sizes.tolist(),
        "n_hit": (total[text_starts + sizes] - total[text_starts]).tolist(),
        "items": [sorted(i) for i in items],
        "longest_match": [max((m[2] for m in found), default=0) for found in matches],
        "matches": [[dict(zip(("item_id", "first_word", "n_words"), m)) for m in found] for found in matches],
    }


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int, chars: int) -> Iterator[TestBlock]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= chars:
            yield make_block(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield make_block(ids, texts, window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       keep: tuple[str, ...] = ("doc_id",), item_id: str = "item_id", item_text: str = "text",
                       window: int = 10, block_chars: int = 16_000_000) -> DataFrame:
    """What every row of ``docs`` holds of the benchmark.

    A window is ``window`` consecutive words of an item, or a whole shorter item.  Returns the
    ``keep`` columns, ``n_words``, ``n_hit`` (words inside windows that stand in the document),
    ``items`` (ids of the items they come from, sorted as strings), ``longest_match`` (words)
    and ``matches`` (each longest verbatim match: item, first word in the document, words).

    Null and empty texts hold nothing, on either side.  Items that share an id count as one;
    an item without an id still marks words but is not listed.  Repeated rows of ``docs`` stay.
    ``block_chars`` bounds how much of the benchmark is in memory at once.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in _blocks(benchmark, item_id, item_text, window, block_chars)]
    return scan_texts(docs, text, keep, CONTAMINATION_COLUMNS,
                      lambda texts: scan_shard(texts, (b.value for b in blocks)))
