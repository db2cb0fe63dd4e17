"""Repair the turn order of conversations with the fewest changes.

A whole conversation reads ``system`` (at most once, first), then ``user`` and ``assistant`` in
turn, ending with ``assistant``.  Turns may be kept, given another role, deleted or inserted, each
at a price.  What a turn allows depends only on its role and its fault, so a conversation is
known by its signature, a letter a turn, and equal signatures are repaired once.

Different signatures often end alike.  They form an automaton that shares suffixes: a node is
one suffix, and its cost to go and best next edit, for each state of the grammar, are worked out
once.  Spark sorts the signatures by their reversed text, so that neighbours share most nodes and
a task needs only the path to the signature at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from telemetron.session import checkpoint_dir, ensure_python_workers_import

WHITE_SPACE = " \t\n\x0b\x0c\r"

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # prices; keeping a turn is free

#: States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after the turn that the grammar wants next, other than ``system``.
_NEXT = (USER, USER, ASSISTANT, USER)
#: States in which a turn of this role can be kept, and the state after it.
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

#: A signature's letters by role (system, user, assistant, other) and fault (none, blank,
#: duplicate, truncated).  Blank and repeated turns must go, whatever their role.
_LETTERS = np.frombuffer(b"sxxSuxxUaxxAoxxO", dtype=np.uint8).reshape(4, 4)
_LEGAL = np.zeros((4, 4), dtype=bool)
_LEGAL[[0, 1, 2], [1, 2, 1]] = True

_BATCH = 5_000
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


@lru_cache(maxsize=None)
def _node(letter: str, after: tuple[int, ...]) -> tuple[str, tuple[int, ...]]:
    """Best first edit and cost to go in each state, for ``letter`` before a suffix of costs ``after``.

    Of edits that cost the same, the first in the alphabet wins.  Two insertions in a row
    lead back to the same state, so one look at the next state settles them.
    """
    options: list[list[tuple[int, str]]] = [[(after[state] + DELETE, "D")] for state in range(4)]
    if letter != "x":
        extra = TRUNCATED if letter.isupper() else 0
        for state in range(4):
            options[state].append((after[_NEXT[state]] + RETAG + extra, "R"))
        for state, then in _KEPT.get(letter.lower(), {}).items():
            options[state].append((after[then] + extra, "K"))
    best = [min(found) for found in options]
    for state in (USER, ASSISTANT):
        options[state].append((min(options[_NEXT[state]])[0] + INSERT, "I"))
    best[USER], best[ASSISTANT] = min(options[USER]), min(options[ASSISTANT])
    for state in (START, SYSTEM):
        best[state] = min(best[state], (best[USER][0] + INSERT, "I"))
    return "".join(edit for _, edit in best), tuple(cost for cost, _ in best)


#: The node of the empty suffix: what is missing after the last turn gets inserted.
_END = ("-II-", (0, 2 * INSERT, INSERT, 0))


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits (K, R, D, I in order) for each signature.

    Signatures that follow each other share the nodes of their common suffix.  Costs in a node
    are relative to its lowest one, which keeps the number of different nodes small.
    """
    path, lowest, previous = [_END], [0], ""
    for signature in signatures:
        common = 0
        while common < min(len(signature), len(previous)) and signature[-1 - common] == previous[-1 - common]:
            common += 1
        del path[common + 1:], lowest[common + 1:]
        for letter in reversed(signature[:len(signature) - common]):
            edits, costs = _node(letter, path[-1][1])
            least = min(costs)
            path.append((edits, tuple(cost - least for cost in costs)))
            lowest.append(lowest[-1] + least)
        previous, state, left, audit = signature, START, len(signature), []
        while (edit := path[left][0][state]) != "-":
            audit.append(edit)
            if edit in "IR":
                state = _NEXT[state]
            elif edit == "K":
                state = _KEPT[signature[len(signature) - left].lower()][state]
            left -= edit != "I"
        yield lowest[-1] + path[-1][1][START], "".join(audit)


def apply_edits(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of every turn that stands after the edits."""
    turns, last = iter(turns), ""
    for edit in audit:
        wanted = "assistant" if last == "u" else "user"
        role, text = (wanted, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = wanted if edit == "R" else role
        last = role[0]
        yield role, text, edit


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first column, cut so that no group is split, and where groups begin."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = batch.column(0).dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])
        if held and batch.column(0)[0].as_py() != held[-1].column(0)[-1].as_py():
            yield from _cut(held)
            held = []
        if len(starts) > 1:
            yield from _cut([*held, batch.slice(0, starts[-1])])
            held = []
        held.append(batch.slice(starts[-1]))
    if held:
        yield from _cut(held)


def _cut(parts: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    table = pa.Table.from_batches(parts).combine_chunks()
    codes = table.column(0).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    yield table, np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and signature of every conversation; takes its key and each turn's number, role and fault."""
    for table, starts in _groups(batches):
        turn, role, fault = table.column(1), table.column(2).to_numpy(), table.column(3).to_numpy()
        known = turn.is_valid().to_numpy()
        turn = turn.fill_null(0).to_numpy()
        ends = np.append(starts[1:], len(turn))
        first = np.zeros(len(turn), dtype=bool)
        first[starts] = True
        fresh = known & (first | ~np.roll(known, 1) | (turn != np.roll(turn, 1)))
        low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), starts)
        some = known[ends - 1]  # turns without a number come first
        counts = [np.where(some, turn[ends - 1] - np.where(some, low, 0) + 1 - np.add.reduceat(fresh.astype(np.int64), starts), 0)]
        counts += [np.add.reduceat((fault == kind).astype(np.int64), starts) for kind in (1, 2, 3)]
        counts.append(np.add.reduceat((~first & ~_LEGAL[np.roll(role, 1), role]).astype(np.int64), starts))
        letters = _LETTERS[role, fault].tobytes().decode()
        yield pa.RecordBatch.from_arrays(
            [table.column(0).combine_chunks().take(pa.array(starts)), *map(pa.array, counts),
             pa.array([letters[a:b] for a, b in zip(starts, ends)])], names=["key", *_COUNTS, "signature"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of sorted signatures; the automaton's path lives on from batch to batch."""
    read: list[str] = []

    def signatures() -> Iterator[str]:
        for batch in batches:
            for signature in batch.column(0).to_pylist():
                read.append(signature)
                yield signature

    for rows in _batched(cheapest_edits(signatures())):
        costs, audits = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(read[:len(rows)]), pa.array(costs, pa.int64()), pa.array(audits)],
                                         names=["signature", "cost", "audit"])
        del read[:len(rows)]


def _batched(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(found) == _BATCH or size > 1 << 24:
            yield found
            found, size = [], 0
    if found:
        yield found


def _digests(key, head: dict, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    """One row for a conversation: what was found, and a hash of the repaired text."""
    digest, gap = hashlib.sha256(), ""
    for role, text, _ in turns:
        digest.update(f"{gap}{role}:{text}".encode())
        gap = "\n"
    yield (key, *head.values(), digest.hexdigest())


def _turns(key, head: dict, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    """A row for every turn of the repaired conversation."""
    for place, turn in enumerate(turns):
        yield key, place, *turn


def _columns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under private names, with what orders turns of one number."""
    narrow = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                          F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return narrow.withColumns({"lead": F.concat("role", F.lit(" "), F.left("text", F.lit(32))), "content": F.xxhash64("role", "text")})


def _sorted(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one task, its turns in order; Spark sorts on disk where memory is short."""
    return rows.repartition("key").sortWithinPartitions("key", *first, F.asc_nulls_first("turn"), "lead", "content")


def _signed(rows: DataFrame) -> DataFrame:
    """Counts and signature of every conversation, from narrow rows without texts."""
    tail = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = Window.partitionBy("key", "content").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(F.col("blank"), 1).when(F.row_number().over(seen) > 1, 2).when(F.col("cut"), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    narrow = (rows.select("key", "turn", "lead", "content", (tail == "").alias("blank"), (~F.right(tail, F.lit(1)).isin(".", "!", "?")).alias("cut"),
                          F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("role"))
              .withColumn("fault", fault))
    key = StructType([rows.schema["key"]])
    return _sorted(narrow).select("key", "turn", "role", "fault").mapInArrow(
        _sign, _schema(key, "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"))


def _schema(start: StructType, rest: str) -> StructType:
    return StructType([*start.fields, *StructType.fromDDL(rest).fields])


def _repairs(signatures: DataFrame) -> DataFrame:
    """Cost and edits of every different signature.

    Tasks get ranges of reversed signatures.  Only their first letters are sampled for that, so
    very long conversations don't fill the driver; a hash splits those that end alike.
    """
    ending = F.reverse("signature")
    return (signatures.distinct()
            .repartitionByRange(F.left(ending, F.lit(64)), F.xxhash64("signature")).sortWithinPartitions(ending)
            .mapInArrow(_solve, "signature string, cost long, audit string"))


def _repaired(turns: DataFrame, columns: tuple[str, str, str, str], write: Callable, schema: str) -> DataFrame:
    """What ``write`` makes of every conversation's findings and repaired turns.

    A conversation's edits travel once, as a row ahead of its turns, and both are read as a
    stream: no task ever holds all texts of a long conversation.
    """
    checkpoint_dir(turns.sparkSession)
    ensure_python_workers_import(turns.sparkSession)
    rows = _columns(turns, *columns)
    signed = _signed(rows).checkpoint()
    heads = signed.join(_repairs(signed.select("signature")), "signature").select(
        "key", F.struct(*_COUNTS, "cost", "audit").alias("head"), F.lit(False).alias("body"))
    both = heads.unionByName(rows.withColumn("body", F.lit(True)), allowMissingColumns=True)
    out = _schema(StructType([rows.schema["key"]]), schema)
    kinds, names = [to_arrow_type(field.dataType) for field in out], out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        made = (row for key, found in groupby(stream, key=itemgetter(0))
                for head in [next(found)[1]]
                for row in write(key, head, apply_edits(head["audit"], (turn[2:] for turn in found))))
        for part in _batched(made):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*part), kinds)], names=names)

    return (_sorted(both, "body").select("key", "head", "role", "text").mapInArrow(run, out)
            .withColumnRenamed("key", columns[0]))


def audit_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a hash of the result.

    ``gaps`` are missing turn numbers; ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` (no mark at the end) turns count by their first fault; ``illegal`` counts
    neighbours whose roles can't follow each other.  ``audit`` has a letter for each edit (K keep,
    R new role, D delete, I insert), ``cost`` their price, and ``repaired_sha256`` is the hash of the
    ``role:text`` lines that are left.

    Roles count by their first letter.  Turns without a number come first; turns of one number are
    ordered by role and the text's first 32 characters, then by a hash of both, so copies are
    neighbours.  Null roles and texts are empty,
    rows without a key form one conversation.  The hash reads a conversation from its first
    turn to its last, so one task does that, in little memory.
    """
    return _repaired(turns, (key, turn, role, text), _digests,
                     "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The turns of every repaired conversation: ``key``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    Repairs are those of ``audit_conversations``.  Conversations that lose all turns have no rows.
    """
    return _repaired(turns, (key, turn, role, text), _turns, "place long, role string, text string, edit string")
