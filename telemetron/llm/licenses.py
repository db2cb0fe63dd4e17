"""Licence texts inside documents, found with a suffix automaton of licence templates.

One generalised suffix automaton holds the words of every template.  A document streams
through it once; after each word the automaton knows the longest run of words ending there
that occurs in some template (the matching statistics).  Runs that cannot be extended and are
long enough are chained, template by template, into spans that cover a share of the template,
so a licence with changed names or missing words is still found.  Short fixed phrases are
templates too, and every place where one stands is reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from telemetron.llm.scan import scan_texts
from telemetron.llm.words import LETTERS_TABLE

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Operative wording of common licences, by label.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a
        copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version. This program is
        distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License.
        To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/""",
}

LICENSE_COLUMNS = {
    "n_words": pa.int64(), "n_phrases": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "phrase_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    "spans": pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                 ("coverage", pa.float64())])),
}


def license_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return (text or b"").translate(LETTERS_TABLE).split()


class TemplateAutomaton:
    """Generalised suffix automaton over the words of all templates and phrases."""

    def __init__(self, templates: Mapping[str, str], phrases: Mapping[str, str]) -> None:
        self.following: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.places: list[list[tuple[str, int]]] = [[]]
        self.template_words = {label: len(license_words(text.encode())) for label, text in templates.items()}
        for label, text in templates.items():
            self._add(license_words(text.encode()), label)
        wanted = {tuple(license_words(phrase.encode())): label for phrase, label in phrases.items()}
        for words in wanted:
            self._add(list(words), None)
        self.phrases = self._phrases_by_state(wanted)

    def _new(self, length: int, following: dict, link: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append([])
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the runs through ``state`` that ``target`` holds with longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.following[target]), self.link[target])
        self.places[copy] = list(self.places[target])
        self.link[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.following[last]:
            return self._split(last, word, self.following[last][word])
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.following[last]:
            self.following[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.following[last][word])
        return state

    def _add(self, words: list[bytes], label: str | None) -> None:
        state = 0
        for end, word in enumerate(words):
            state = self._extend(state, word)
            suffix = state
            while label is not None and suffix > 0:
                self.places[suffix].append((label, end))
                suffix = self.link[suffix]

    def _phrases_by_state(self, wanted: Mapping[tuple[bytes, ...], str]) -> list[tuple[tuple[int, str], ...]]:
        at: dict[int, list[tuple[int, str]]] = {}
        for words, label in wanted.items():
            state = 0
            for word in words:
                state = self.following[state][word]
            at.setdefault(state, []).append((len(words), label))
        out = []
        for state in range(len(self.length)):
            found, suffix = [], state
            while suffix > 0:
                found += at.get(suffix, [])
                suffix = self.link[suffix]
            out.append(tuple(found))
        return out

    def statistics(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """After each word that ends a run from a template: its position, state and run length."""
        following, link, length = self.following, self.link, self.length
        state = run = 0
        for position, word in enumerate(words):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                run = length[state]
                step = following[state].get(word)
            if step is not None:
                state = step
                run += 1
                yield position, state, run


def find_licenses(words: list[bytes], automaton: TemplateAutomaton, min_run: int, max_gap: int,
                  min_coverage: float) -> dict:
    """Phrases and covered template spans in one document's words."""
    phrase_starts: list[int] = []
    phrase_labels: set[str] = set()
    runs: list[tuple[int, int, int]] = []
    for position, state, run in automaton.statistics(words):
        for size, label in automaton.phrases[state]:
            if size <= run:
                phrase_starts.append(position - size + 1)
                phrase_labels.add(label)
        if run >= min_run:
            if runs and runs[-1][0] == position - 1 and runs[-1][2] == run - 1:
                runs.pop()  # the run before it goes on
            runs.append((position, state, run))
    spans, score = _chain(runs, automaton, max_gap, min_coverage)
    return {
        "n_words": len(words),
        "n_phrases": len(phrase_starts),
        "first_word": min(phrase_starts, default=None),
        "last_word": max(phrase_starts, default=None),
        "phrase_labels": ",".join(sorted(phrase_labels)),
        "labels": ",".join(sorted(phrase_labels | {s["label"] for s in spans})),
        "score": 1.0 if phrase_starts else score,
        "spans": spans,
    }


def _chain(runs: list[tuple[int, int, int]], automaton: TemplateAutomaton, max_gap: int,
           min_coverage: float) -> tuple[list[dict], float]:
    """Join runs that follow each other both in the document and in a template."""
    open_chains: dict[str, dict] = {}
    chains: list[dict] = []
    for end, state, run in runs:
        ends: dict[str, list[int]] = {}
        for label, place in automaton.places[state]:
            ends.setdefault(label, []).append(place)
        for label, places in ends.items():
            chain = open_chains.get(label)
            later = [p for p in places if chain and p > chain["place"]]
            if chain and later and end - run - chain["end"] <= max_gap:
                place = min(later)
                chain["covered"] += min(run, place - chain["place"])
                chain["end"], chain["place"] = end, place
            else:
                open_chains[label] = chain = {"label": label, "start": end - run + 1, "end": end,
                                              "place": min(places), "covered": run}
                chains.append(chain)
    score, spans = 0.0, []
    for chain in chains:
        coverage = min(1.0, chain["covered"] / automaton.template_words[chain["label"]])
        score = max(score, coverage)
        if coverage >= min_coverage:
            spans.append({"label": chain["label"], "first_word": chain["start"], "last_word": chain["end"],
                          "coverage": coverage})
    return spans, score


@lru_cache(maxsize=4)
def _automaton(templates: tuple, phrases: tuple) -> TemplateAutomaton:
    return TemplateAutomaton(dict(templates), dict(phrases))


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                  min_run: int = 6, max_gap: int = 20, min_coverage: float = 0.5) -> DataFrame:
    """Licence phrases and template spans of every row of ``docs``, in one pass without a shuffle.

    Returns the ``keep`` columns and LICENSE_COLUMNS: the phrases' number, first and last start
    (in words from 0) and labels; ``spans``, the template parts found with the share of the
    template's words they cover; ``labels``, those of phrases and spans; and ``score``, the
    largest share covered (1 where a phrase stands).  Runs of at least ``min_run`` words are
    chained over at most ``max_gap`` other words; spans cover at least ``min_coverage``.

    A null or empty text has no words, no labels and score 0.  Repeated rows and null keys are
    kept as they are; other columns of ``docs`` are ignored.
    """
    key = tuple(templates.items()), tuple(phrases.items())

    def scan(texts: list[bytes | None]) -> dict[str, list]:
        automaton = _automaton(*key)
        found = [find_licenses(license_words(t), automaton, min_run, max_gap, min_coverage) for t in texts]
        return {name: [f[name] for f in found] for name in LICENSE_COLUMNS}

    return scan_texts(docs, text, keep, LICENSE_COLUMNS, scan)
