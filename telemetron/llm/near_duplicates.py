"""Groups of near-duplicate texts: MinHash with tensored tables, confirmed on full shingle sets.

A table for candidate search needs a key that similar sets often share.  Here a text gets two
small collections of minima, and every pair with one value from each is the key of a table: 8 +
8 minima make 64 tables that would otherwise need 128.  Texts with equal sets are one node from
the start.  In every table the members of a bucket are compared with one of them, never all
with each other, and what is linked becomes one component.  These searches use long keys, made
of several minima: their buckets split texts that merely share a passage from real copies.

Texts on one template can fill a bucket without being linked, and a centre says little about the
others.  So the last search, by single minima, leaves none out: every text that still shares a
bucket with other components meets all those that have one of its rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.bloom import bloom_filter, may_contain
from telemetron.llm.components import checkpoint_narrow, connected_components
from telemetron.llm.scan import scan_texts
from telemetron.llm.words import SPACED_FOLDED, hash_ngrams, hash_words, mix
from telemetron.operators.joins import join_checked
from telemetron.session import checkpoint_dir, ensure_python_workers_import

#: Smallest shingles of a set that stand for it before whole sets are compared.
SKETCH = 128

#: Steps that lengthen the keys of the searches around a centre (see ``_tables``).
LONG_KEYS = ((1,), (1,))

#: Centres that a text meets in the first search.  Most copies are linked by then, and only the
#: rest goes on to meet all of its centres.
MEETINGS = 8

#: Shingles, about so many, of a sample of texts that tells common ones from rare ones.
SAMPLED = 1 << 21

_FACTORS = np.random.Generator(np.random.PCG64(977)).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of all words if there are fewer."""
    return np.unique(hash_ngrams(words, min(size, len(words)))) if len(words) else words


def _fingerprint(own: np.ndarray) -> int:
    """A hash of a whole set."""
    both = np.bitwise_xor.reduce(mix(own), keepdims=True) + own.sum(dtype=np.uint64, keepdims=True)
    return int(mix(both).view(np.int64)[0])


def sign_texts(texts: list[bytes | None], size: int, minima: int) -> dict[str, list]:
    """Set size, fingerprint and the two collections of minima of each text; nulls without words."""
    words, bounds = hash_words(texts, SPACED_FOLDED)
    out: dict[str, list] = {name: [] for name in ("n_shingles", "node", "left", "right")}
    places = np.arange(2 * minima, dtype=np.uint64)
    for start, end in zip(bounds, bounds[1:]):
        own = shingles(words[start:end], size)
        out["n_shingles"].append(len(own))
        if not len(own):
            for name in ("node", "left", "right"):
                out[name].append(None)
            continue
        least = np.fromiter(((own * factor).min() for factor in _FACTORS[:2 * minima]), dtype=np.uint64, count=2 * minima)
        tagged = mix(least + places).view(np.int64)
        out["node"].append(_fingerprint(own))
        out["left"].append(tagged[:minima])
        out["right"].append(tagged[minima:])
    return out


def _sets_of(docs: DataFrame, text: str, size: int, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``shingles`` for the given nodes.

    A second pass over the texts; a Bloom filter of bounded size keeps it from passing on the
    sets of other texts, and a join removes its false hits.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bloom_filter(nodes.select("node")))

    def pick(texts: list[bytes | None]) -> dict[str, list]:
        words, bounds = hash_words(texts, SPACED_FOLDED)
        found: dict[str, list] = {"node": [], "shingles": []}
        for start, end in zip(bounds, bounds[1:]):
            own = shingles(words[start:end], size)
            node = _fingerprint(own) if len(own) else None
            needed = node is not None and may_contain(wanted.value, np.array([node]).view(np.uint64))[0]
            found["node"].append(node if needed else None)
            found["shingles"].append((own >> np.uint64(1)).view(np.int64) if needed else None)  # keeps the order
        return found

    sets = scan_texts(docs, text, (), {"node": pa.int64(), "shingles": pa.list_(pa.int64())}, pick)
    return sets.where("node is not null").dropDuplicates(["node"]).join(nodes, "node", "left_semi")


def _may_be_similar(a: str, b: str, percent: int):
    """Column: whether two sets can have ``percent`` of their union in common, by their sketches.

    Up to the lower of both sketches' ends the sketches are complete, so they show a random
    part of the union, of SKETCH shingles or more.  Similar sets fall below the limit, 18 points
    less than asked for, about twice in a million times.
    """
    size_a, size_b, least_a, least_b = (F.col(f"{side}.{name}") for name in ("n", "least") for side in (a, b))
    ends = [F.when(size > SKETCH, F.element_at(least, -1)) for size, least in ((size_a, least_a), (size_b, least_b))]
    end = F.coalesce(F.least(*ends), F.lit((1 << 31) - 1))
    common = F.size(F.array_intersect(least_a, least_b))
    union = sum(F.size(F.filter(least, lambda x: x <= end)) for least in (least_a, least_b)) - common
    return 100 * common >= (percent - 18) * union


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` of their union in common."""
    sketch = F.struct(F.size("shingles").alias("n"), F.transform(
        F.slice("shingles", 1, SKETCH), lambda x: F.shiftright(x, 32).cast("int")).alias("least"))
    near = checkpoint_narrow(_join_nodes(pairs, sets.select("node", sketch.alias("sketch")))
                             .where(_may_be_similar("of_a", "of_b", percent)).select("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (_join_nodes(near, sets)
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def _join_nodes(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs with the values ``of_a`` and ``of_b`` of their nodes.

    ``values`` are already dealt out by node, so only pairs move to find those of ``a``.  Very
    many pairs may have the same ``b``: what they need is dealt out anew, by a key of its own,
    which lets Spark split such a node's partition.
    """
    name = values.columns[1]
    needed = values.join(pairs.select(F.col("b").alias("node")).distinct(), "node", "left_semi").select(
        F.bitwise_not("node").alias("key"), F.col(name).alias("of_b"))
    return (pairs.join(values.select(F.col("node").alias("a"), F.col(name).alias("of_a")), "a")
            .withColumn("key", F.bitwise_not("b")).join(needed, "key").drop("key"))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 75, minima: int = 8, keep: tuple[str, ...] = ()) -> DataFrame:
    """The group of every row of ``docs`` among texts that largely share their word sequences.

    Texts are linked if their sets of ``size``-word sequences (A-Z lower-cased; all words of a
    shorter text) have at least ``percent`` of their union in common.  Returns ``key``, the
    ``keep`` columns, ``n_shingles``, ``component_id`` (the smallest key reachable over links) and ``kept``, true
    for that row.  Links are always confirmed on whole sets.  A pair at exactly ``percent`` 75
    shares no table with a chance of 3 in 100,000, more similar ones far less often; of those that
    share one, sketches lose about 2 in a million.

    A null text or one without words has no sequences and stands alone.  Rows with a null key
    take part in links; a group without any key has a null ``component_id`` and all its rows
    are kept.  Repeated rows stay, all kept or none.
    """
    checkpoint_dir(docs.sparkSession)
    signed = scan_texts(docs, text, (key, *keep), {"n_shingles": pa.int64(), "node": pa.int64(), "left": pa.list_(pa.int64()),
                                             "right": pa.list_(pa.int64())},
                        lambda texts: sign_texts(texts, size, minima)).checkpoint()
    groups = _linked_groups(docs, text, size, percent, minima, signed)
    rows = signed.select(key, *keep, "n_shingles", "node")
    ids = (rows.where("node is not null").groupBy("node").agg(F.min(key).alias("__least"))
           .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = ids.groupBy("component").agg(F.min("__least").alias("component_id"))
    ids = ids.join(least, "component").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col(key)).otherwise(F.col("component_id"))
    return (rows.join(ids, "node", "left").withColumn("component_id", own)
            .select(key, *keep, "n_shingles", "component_id",
                    F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", max_broadcast: int = 200_000) -> DataFrame:
    """``docs`` with one document of each group; see ``group_near_duplicates`` for what a group is.

    Rows are told apart by key and text, so a key that another text shares removes nothing else.
    Rows without a key stay.  More than ``max_broadcast`` dropped rows are joined by a shuffle, so that
    the driver never holds a large table of them.
    """
    marked = docs.withColumn("__content", F.xxhash64(text))
    gone = (group_near_duplicates(marked, key, text, keep=("__content",)).where(~F.col("kept") & F.col(key).isNotNull())
            .select(key, "__content").distinct().checkpoint())
    return join_checked(marked, gone, [key, "__content"], "left_anti", max_broadcast).select(*docs.columns)


def _with_shared_values(nodes: DataFrame) -> DataFrame:
    """Nodes whose ``left`` and ``right`` both have values that other components have too, cut down to those.

    Texts meet in a table only if they share both values of its key, so most texts drop out
    before the tables are made.
    """
    values = nodes.select("node", "component", F.explode(F.concat("left", "right")).alias("value"))
    common = (values.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low != high").select("value"))
    shared = values.select("node", "value").join(common, "value").groupBy("node").agg(F.collect_set("value").alias("shared"))
    return (nodes.join(shared, "node")
            .withColumns({side: F.array_intersect(side, "shared") for side in ("left", "right")})
            .where("size(left) > 0 and size(right) > 0").drop("shared"))


def _tables(nodes: DataFrame, groups: DataFrame | None, steps: tuple[int, ...], minima: int) -> DataFrame:
    """The bucket of every node in every table where it can meet another component.

    A table's key is a value from each collection.  A value is a minimum together with those so
    many places further on: longer keys, and buckets that hold little but similar texts.
    """
    def values(side: str):
        return F.array(*(F.xxhash64(*(F.get(side, F.lit((i + step) % minima)) for step in (0, *steps)))
                         for i in range(minima)))

    component = F.col("node")
    if groups is not None:
        nodes, component = nodes.join(groups, "node", "left"), F.coalesce("component", "node")
    nodes = nodes.withColumn("component", component)
    if steps:
        nodes = nodes.withColumns({side: values(side) for side in ("left", "right")})
    return (_with_shared_values(nodes).checkpoint()
            .select("node", "n_shingles", "component", F.explode("left").alias("left"), "right")
            .select("node", "n_shingles", "component", "left", F.explode("right").alias("right"))
            .select("node", "n_shingles", "component", F.xxhash64("left", "right").alias("bucket")))


def _candidates(members: DataFrame, percent: int, first: bool) -> DataFrame:
    """Pairs (a, b) of a bucket's members and its centre, where they are not in one component yet.

    Every bucket has a centre of its own, which mostly is of its largest group.  Texts beside that
    group so meet one member in each bucket, many in all, and not the whole group.  In
    the first search a text meets MEETINGS of its centres.
    """
    order = F.xxhash64("node", "bucket", F.lit(first))
    centres = (members.groupBy("bucket")
               .agg(F.min_by(F.struct("node", "n_shingles", "component"), order).alias("centre"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("bucket", "centre"))
    own, other = F.col("n_shingles"), F.col("centre.n_shingles")
    near = members.join(centres, "bucket").where((F.col("centre.component") != F.col("component")) & (
        100 * F.least(own, other) >= percent * F.greatest(own, other)))
    if first:
        met = F.struct(F.xxhash64("node", "centre.node"), F.col("centre.node"))
        near = (near.groupBy("node").agg(F.slice(F.sort_array(F.collect_set(met)), 1, MEETINGS).alias("met"))
                .select("node", F.explode("met").alias("centre")))
    return near.select(F.least("node", "centre.node").alias("a"),
                       F.greatest("node", "centre.node").alias("b")).distinct()


def _unsettled(members: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the members of buckets that hold several components."""
    buckets = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("bucket"))
    return members.join(buckets, "bucket", "left_semi").select("node", "component").distinct().checkpoint()


def _common_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts of a sample have, sorted, and how many texts have each."""
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    sample = sets.where(F.pmod(F.xxhash64("node"), F.lit(total // SAMPLED + 1)) == 0)
    found = (sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").cast("int").alias("n")).where("n > 1").toPandas().sort_values("shingle"))
    return found["shingle"].to_numpy(dtype=np.int64), found["n"].to_numpy(dtype=np.int32)


def _rarest_shingles(sets: DataFrame, percent: int, common, wanted=None) -> DataFrame:
    """The rarest shingles of every set, as many as similar sets must have one of in common.

    ``rest`` is the number of the set's shingles from this one on, the most that it can share
    with a set whose first common shingle this is.  ``wanted``, a Bloom filter, leaves out others.
    ``before`` is the returned shingle ahead of this one, 0 for a set's first.
    """
    ensure_python_workers_import(sets.sparkSession)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for batch in batches:
            rows, found, rests, before = [], *([np.empty(0, dtype=np.int64)] for _ in range(3))
            for own in batch.column(2):
                own = own.values.to_numpy()
                frequency = np.zeros(len(own), dtype=np.int32)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    frequency = np.where(known[at] == own, counts[at], 0)
                first = np.lexsort((own, frequency))[:len(own) * (100 - percent) // 100 + 1]
                rest = len(own) - np.arange(len(first))
                if wanted is not None:
                    hit = may_contain(wanted.value, own[first].view(np.uint64))
                    first, rest = first[hit], rest[hit]
                rows.append(len(first))
                found.append(own[first])
                rests.append(rest)
                before.append(np.append(0, own[first[:-1]])[:len(first)])
            row = np.repeat(np.arange(len(rows)), rows)
            size = np.fromiter((len(own) for own in batch.column(2)), dtype=np.int64, count=len(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(size[row]), pa.array(np.concatenate(rests)), pa.array(np.concatenate(before))],
                names=["shingle", "node", "component", "n", "rest", "before"])

    return sets.select("node", "component", "shingles").mapInArrow(
        pick, "shingle long, node long, component long, n long, rest long, before long")


def _remaining_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of ``nodes`` in different components that can be similar.

    Shingles are in one order for all sets, rare ones first.  Then the first shingle that two
    similar sets share is near the start of both, and nearer in the smaller one, where texts on a
    template have shingles of their own.  The order only decides how many pairs come up, so a
    sample is enough for it.

    Sets that share a shingle and the one before it have met there already, so a pair comes up
    once for each run of common shingles and not for each of them.
    """
    context = sets.sparkSession.sparkContext
    sets = sets.join(nodes.select("node", "component"), "node")
    common = context.broadcast(_common_shingles(sets))
    shared = (_rarest_shingles(sets, percent, common).groupBy("shingle")
              .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high"))
    wanted = context.broadcast(bloom_filter(shared.select("shingle").checkpoint()))
    rows = _rarest_shingles(sets, percent, common, wanted).checkpoint()
    # Members of a shingle's largest component only meet others, never each other.
    largest = (rows.groupBy("shingle", "component").agg(F.count("*").alias("members"))
               .groupBy("shingle").agg(F.max_by("component", "members").alias("largest"), F.count("*").alias("components"))
               .where("components > 1").select("shingle", "largest"))
    rows = rows.join(largest, "shingle").withColumn("inside", F.col("component") == F.col("largest")).drop("largest")
    smaller = (rows.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n"))
               .withColumn("inside", F.explode(F.when(F.col("inside"), F.array(F.lit(False)))
                                               .otherwise(F.array(F.lit(False), F.lit(True))))))
    a, b = smaller.alias("a"), rows.alias("b")
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.inside") == F.col("b.inside"))
                   & (F.col("a.component") != F.col("b.component")) & (F.col("a.n") <= F.col("b.n"))
                   & ((F.col("a.before") != F.col("b.before")) | (F.col("a.before") == 0))
                   & ((100 + percent) * F.least("a.rest", "b.rest") >= percent * (F.col("a.n") + F.col("b.n"))))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def _linked_groups(docs: DataFrame, text: str, size: int, percent: int, minima: int, signed: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes that confirmed links connect, see ``connected_components``."""
    nodes = (signed.where("node is not null").select("node", "n_shingles", "left", "right").dropDuplicates(["node"]))
    meeting = _with_shared_values(nodes.withColumn("component", F.col("node"))).select("node")
    nodes = nodes.join(meeting, "node", "left_semi").checkpoint()
    sets = _sets_of(docs, text, size, nodes.select("node")).persist(StorageLevel.MEMORY_AND_DISK)
    groups = None
    for attempt, steps in enumerate((*LONG_KEYS, ())):
        members = _tables(nodes, groups, steps, minima)
        pairs = _candidates(members, percent, first=not attempt) if steps else _remaining_pairs(_unsettled(members), sets, percent)
        found = checkpoint_narrow(_confirm(pairs, sets, percent))
        if not found.isEmpty():
            known = found.limit(0) if groups is None else groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = checkpoint_narrow(connected_components(known.union(found)))
    sets.unpersist()
    return groups if groups is not None else nodes.select("node", F.col("node").alias("component")).limit(0)
