"""Repairs against an exhaustive search.  All chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

from telemetron.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations


def cheapest(turns):
    """Cost and edits by trying everything, at most two insertions in a row."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("gone" if not end or turn in seen else "cut" if end not in ".!?" else "")
        seen.add(turn)

    @lru_cache(None)
    def best(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        wanted = "a" if last == "u" else "u"
        ways = [("I", 2, i, wanted, inserted + 1)] if inserted < 2 else []
        if i < len(turns):
            ways.append(("D", 3, i + 1, last, 0))
            if faults[i] != "gone":
                extra, role = int(faults[i] == "cut"), turns[i][0][:1]
                ways.append(("R", 2 + extra, i + 1, wanted, 0))
                if role == wanted or (role, last) == ("s", ""):
                    ways.append(("K", extra, i + 1, role, 0))
        for edit, price, *then in ways:
            cost, rest = best(*then)
            found.append((cost + price, edit + rest))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_repairs_match_an_exhaustive_search(spark):
    rng = random.Random(3)
    rows = []
    for conversation in range(150):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conversation if conversation else None, turn or None, role, rng.choice(["ok.", "yes!", "cut off", " \n", None, "wait?  "]), 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, head int")
    found = {r["conv_id"]: r for r in audit_conversations(turns).collect()}
    mended = defaultdict(list)
    for row in sorted(repair_conversations(turns).collect(), key=lambda r: r["place"]):
        mended[row["conv_id"]].append(row)
    by_conversation = defaultdict(list)
    for conversation, _, role, text, _ in rows:
        by_conversation[conversation].append((role or "", text or ""))
    assert found.keys() == by_conversation.keys()
    for conversation, own in by_conversation.items():
        got = found[conversation]
        assert (got["cost"], got["audit"]) == cheapest(own), own
        lines = "\n".join(f"{r['role']}:{r['text']}" for r in mended[conversation])
        assert got["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        roles = "".join(r["role"][0] for r in mended[conversation]).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_counts_of_faults(spark):
    rows = [(1, 0, "user", "hi."), (1, 3, "user", "hi."), (1, 5, "assistant", ""), (1, 5, "assistant", "so"), (2, None, "user", "a.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: tuple(r)[1:6] for r in audit_conversations(turns).collect()}
    assert found == {1: (3, 1, 1, 1, 2), 2: (0, 0, 0, 0, 0)}
    assert audit_conversations(turns.limit(0)).collect() == []


def test_long_conversation_is_read_as_a_stream(spark):
    turns = spark.range(60_000).selectExpr("'one' AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('turn ', id, if(id = 9, '', '.')) AS text")
    row = audit_conversations(turns).first()
    assert (row["audit"], row["cost"], row["truncated"]) == ("K" * 60_000, 1, 1)


def test_signatures_in_any_order_give_the_same_repairs():
    signatures = ["", "ua", "uua", "xua", "Uaua", "saou", "ua", "aaaa", "sxuA"]
    assert list(cheapest_edits(signatures)) == [next(cheapest_edits([s])) for s in signatures]
