"""Credentials in texts, told apart by how many owners use the same value.

Patterns find candidates with their places.  The values are then counted over the whole
corpus: one that many owners have is a copied example, one that stays with an owner looks
live.  Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_dir


@dataclass(frozen=True)
class Pattern:
    """A kind of credential: ``group`` of ``regex`` is its value, of ``shortest`` characters or more."""

    kind: str
    regex: str
    group: int = 0
    shortest: int = 1


#: Kinds that depend on nothing but common habits of writing.
GENERIC = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}"),
)

#: Published formats of tokens and keys.
FORMATS = (
    Pattern("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Pattern("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Pattern("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Pattern("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


#: Matches whose places are added up together; each of them copies what the block has so far.
_BLOCK = 256


def _spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Places and hashed values of a pattern: what lies between matches tells where they start.

    Matches are walked in blocks, so that a text with very many does not copy all of them for each.
    """
    regex = F.lit(pattern.regex)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    between = F.split(text, pattern.regex, -1)
    pairs = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("between"))
    empty = F.array().cast("array<struct<start:long,rank:int,end:long,value:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        value = pair["found"] if not pattern.group else F.regexp_extract(pair["found"], pattern.regex, pattern.group)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def walk(state: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias("spans")), step,
                           lambda end: F.struct(end["at"].alias("at"), F.concat(state["blocks"], F.array(end["spans"])).alias("blocks")))

    def all_blocks(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / _BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda k: F.slice(pairs, k * _BLOCK + 1, _BLOCK))
        start = F.struct(F.lit(0).cast("long").alias("at"),
                         F.array().cast("array<array<struct<start:long,rank:int,end:long,value:string>>>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, start, walk)["blocks"])

    walked = F.get(F.transform(F.array(pairs), all_blocks), 0)  # one element, so that the pairs are found once
    enough = F.filter(walked, lambda s: F.length(s["value"]) >= pattern.shortest)
    return F.when(text.rlike(pattern.regex), enough).otherwise(empty)


def span_text(spans: Column, patterns: tuple[Pattern, ...] = GENERIC + FORMATS) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*(F.lit(p.kind) for p in patterns))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                 keep: tuple[str, ...] = ("doc_id",), patterns: tuple[Pattern, ...] = GENERIC + FORMATS,
                 example_owners: int = 3, example_repositories: int = 10) -> DataFrame:
    """Credential spans of every row of ``docs`` and how many of them look live.

    Returns the ``keep`` columns with ``found``, an array of spans (``start`` and ``end`` in
    characters, end exclusive; ``rank``, the place of its kind in ``patterns``; ``value``, a
    SHA-256), ordered by start and rank; ``n_examples``, spans whose value at least
    ``example_owners`` owners or ``example_repositories`` repositories have; and ``n_live``,
    the others.  Matches of a kind do not overlap and are taken from the left.

    Null and empty texts have no spans.  Null owners count as none, null repositories too.
    Repeated rows stay.  The narrow result of the text scan is checkpointed, so texts are read
    once and the counts always belong to the same rows.
    """
    checkpoint_dir(docs.sparkSession)
    content = F.coalesce(docs[text], F.lit(""))
    spans = F.array_sort(F.concat(*(_spans(content, p, k) for k, p in enumerate(patterns))))
    hashed = F.transform(spans, lambda s: s.withField("value", F.sha2(s["value"], 256)))
    scanned = docs.select(*keep, docs[owner].alias("__owner"), docs[repository].alias("__repository"),
                          hashed.alias("found")).withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    values = scanned.select("__row", "__owner", "__repository", F.explode("found.value").alias("value"))
    common = (values.groupBy("value").agg(F.countDistinct("__owner").alias("owners"),
                                          F.countDistinct("__repository").alias("repositories"))
              .where((F.col("owners") >= example_owners) | (F.col("repositories") >= example_repositories))
              .select("value"))
    examples = (values.select("__row", "value").join(common, "value")
                .groupBy("__row").agg(F.count("*").alias("n_examples")))
    return (scanned.join(examples, "__row", "left")
            .withColumn("n_examples", F.coalesce("n_examples", F.lit(0)))
            .withColumn("n_live", F.size("found") - F.col("n_examples"))
            .select(*keep, "found", "n_examples", "n_live"))
