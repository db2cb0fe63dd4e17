"""Near-duplicate groups against a brute-force comparison of all pairs, and graph components."""

import random
import re

import pytest

from telemetron.llm.components import connected_components
from telemetron.llm.near_duplicates import drop_near_duplicates, group_near_duplicates

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def roots(count, links):
    root = list(range(count))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    having = {}
    for i, own in enumerate(sets):
        for shingle in own:
            having.setdefault(shingle, []).append(i)
    links = []
    for i, own in enumerate(sets):
        for j in {j for shingle in own for j in having[shingle] if j < i}:
            common = len(own & sets[j])
            if 100 * common >= 75 * (len(own) + len(sets[j]) - common):
                links.append((i, j))
    root = roots(len(rows), links)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root[i]] = min(key, least.get(root[i], key))
    return sorted(((key, len(own), least.get(root[i])) for i, ((key, _), own) in enumerate(zip(rows, sets))), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def made_up():
    """Texts made up for the test: chains of edits, a large group, shared passages, short and odd texts."""
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, None, "", " \n", "One", "one", "a b c", "A  b\nC", "a b c d", "x " * 5000]
    base = fresh(200)
    texts += [edited(rng, base, rng.randrange(8)) for _ in range(300)]
    passage = fresh(60)
    texts += [" ".join(fresh(rng.randrange(20, 60)) + passage) for _ in range(200)]
    for _ in range(20):
        text = fresh(150)
        for _ in range(6):  # each text is near the one before, the last is far from the first
            texts.append(" ".join(text))
            text = edited(rng, text, 4).split()
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=5))
    return rows + rows[:7] + [(None, texts[0]), (None, "only here without a key at all"), (3, texts[-1])]


def test_groups_match_brute_force(spark, made_up):
    docs = spark.createDataFrame(made_up, "doc_id long, text string").selectExpr(
        "*", "1 as node", "'x' as component_id").repartition(5)
    found = group_near_duplicates(docs).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str) == brute_force(made_up)
    assert all(r["kept"] == (r["component_id"] in (None, r["doc_id"])) for r in found)


def test_groups_of_real_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = sorted((tuple(r)[:3] for r in group_near_duplicates(docs).collect()), key=str)
    assert found == brute_force([tuple(r) for r in docs.collect()])


def test_pairs_among_unlinked_texts_on_one_template(spark):
    """Texts made up for the test: 70% alike through a template, and 100 pairs among them 82% alike."""
    template = " ".join(f"form{i}" for i in range(169))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(i, f"{template} {own(i, 35)}") for i in range(3000)]
    rows += [(10_000 + i, f"{template} {own(f'pair{i // 2}', 15)} {own(f'one{i}', 20)}") for i in range(200)]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 if i >= 10_000 else i for i, _ in rows}


def test_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components(spark):
    """A long path, a star and random links."""
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(7, 7)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    root = roots(500, links)
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert {r["node"]: r["component"] for r in found} == {i: root[i] for i in linked} and len(found) == len(linked)


def test_copies_are_dropped_without_a_broadcast(spark):
    """Texts made up for the test: the second is a copy of the first, and a key comes back with another text."""
    texts = [(1, "a b c d e f g h"), (2, "a b c d e f g h"), (2, "i j k l m n o p"), (None, "a b c d e f g h")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = drop_near_duplicates(docs, max_broadcast=0).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, texts[3][1]), texts[0], texts[2]]
