"""Filter interactions against filters that really run one after the other."""

import re
from itertools import permutations

from telemetron.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs):
    """Letters of the filters that each document fails."""
    first = {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    for key, text, part in docs:
        text = text or ""
        words = WORD.findall(text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": key is not None and key > first[text]}
        yield key, part or "", {letter for letter, failed in checks.items() if failed}


def test_orders_match_filters_that_run_in_turn(spark):
    many = " ".join(f"w{i}" for i in range(250))
    texts = [many, many, many + " #", many + " A" * 60, "few words", None, "", "same " * 300, "same " * 300, many.upper(), "\x0b% "]
    docs = [(i, text, ("en", "de", None, "")[i % 4]) for i, text in enumerate(texts * 3)] + [(None, many, "en"), (1, many, "de"), (0, many, "en")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 30, 2)] + [(3, None, 1), (3, 1, None), (None, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS mask", "2 AS quality")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(frame, marks).collect()}

    good, toxic = ({key for key, *marked in labels if marked[kind] == 1 and key is not None} for kind in (0, 1))
    judged, checked = list(failures(docs)), 0
    for part in {part for _, part, _ in judged}:
        own, total, rows = [(key, failed) for key, p, failed in judged if p == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                total[letter] += len(gone)
                rows.append(((part, "".join(order), step), letter, (
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(key in good for key, _ in gone), sum(key in toxic for key, _ in gone))))
        for place, letter, counts in rows:
            assert found[place] == (*counts, total[letter]), place
            checked += 1
    assert checked == len(found) == 3 * 120 * 5
    assert audit_filters(frame.limit(0), marks).collect() == []
    assert audit_filters(frame, marks.limit(0)).count() == len(found)
