"""Find licence texts in files with a suffix automaton of licence templates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtables.llm import words
from streamtables.llm.arrow import add_columns

#: Short statements that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Passages of well-known licences, of which a file may hold any large part.
TEMPLATES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "apache-2": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "bsd-3-clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "gpl": "This work is licensed under the GNU General Public License",
    "gpl-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"
    ),
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}
#: Templates that stand for the same licence.
SAME = {"gpl-notice": "gpl"}
#: Words that tell a template from the statements of other licences, which may share all the rest.
TELLING = {"gpl": "GNU General Public", "gpl-notice": "GNU General Public", "cc-by-nc": "NonCommercial"}


@dataclass
class Automaton:
    """Generalised suffix automaton over word codes.

    A state stands for some runs of template words; ``ends`` says at which word each
    template containing them first ends there.
    """

    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, int]] = field(default_factory=lambda: [{}])

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state of exactly the longest run of ``p`` with ``word`` after it."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    @classmethod
    def of(cls, templates: Iterable[list[int]]) -> Automaton:
        out = cls()
        templates = list(templates)
        for t in templates:
            last = 0
            for word in t:
                last = out._extend(last, word)
        for number, t in enumerate(templates):
            state = 0
            for end, word in enumerate(t, 1):
                state = up = out.next[state][word]
                while up > 0 and number not in out.ends[up]:
                    out.ends[up][number] = end
                    up = out.link[up]
        return out

    def statistics(self, text: list[int]) -> Iterable[tuple[int, int]]:
        """After each word: the state and length of the longest run of template words ending there."""
        state = length = 0
        for word in text:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


@dataclass
class Scanner:
    """Templates and phrases, ready to be sent to executors."""

    names: list[str]
    sizes: list[int]
    phrases: int
    codes: np.ndarray
    automaton: Automaton
    min_match: int
    #: First and last word, plus one, of the telling words in a template that has some.
    telling: dict[int, tuple[int, int]]

    @classmethod
    def of(cls, phrases: Mapping[str, str], templates: Mapping[str, str], same: Mapping[str, str], min_match: int, telling: Mapping[str, str]) -> Scanner:
        texts = [*phrases, *templates.values()]
        names = [*phrases.values(), *(same.get(n, n) for n in templates)]
        coded = lambda t: np.concatenate([b.codes for b in words.blocks(pa.array([t]), words.ALPHANUMERIC)])
        found = [coded(t) for t in texts]
        told = {}
        for number, name in enumerate(templates, len(phrases)):
            if name in telling:
                want, have = coded(telling[name]).tolist(), found[number].tolist()
                start = next((k for k in range(len(have)) if have[k : k + len(want)] == want), None)
                if start is None:
                    raise ValueError(f"template {name!r} does not hold its telling words {telling[name]!r}")
                told[number] = (start, start + len(want))
        codes = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
        return cls(names, [len(x) for x in found], len(phrases), codes, Automaton.of(np.searchsorted(codes, x).tolist() for x in found), min_match, told)

    def tells(self, number: int, matches: list[tuple[int, int]]) -> bool:
        """Whether a match holds the telling words of the template, if it has some."""
        first, last = self.telling.get(number, (0, 0))
        return first == last or any(start <= first and last <= end for start, end in matches)

    def shortest(self) -> int:
        return min([self.min_match, *self.sizes[: self.phrases]])

    def scan_run(self, text: list[int]) -> tuple[list[tuple[int, int]], dict[int, list[tuple[int, int]]]]:
        """Phrase places (phrase, start), and long matches (start in template, end) by template."""
        phrases, matches = [], {}
        steps = [*self.automaton.statistics(text), (0, 0)]
        for at, (state, length) in enumerate(steps[:-1], 1):
            up = state
            while up > 0 and self.automaton.length[up] >= self.shortest():
                for number, end in self.automaton.ends[up].items():
                    size = self.sizes[number]
                    # The whole phrase ends here if it reaches its last word in a run this long.
                    if number < self.phrases and end == size and length >= size and self.automaton.length[self.automaton.link[up]] < size <= self.automaton.length[up]:
                        phrases.append((number, at - size))
                up = self.automaton.link[up]
            if length >= self.min_match and steps[at][1] <= length:
                for number, end in self.automaton.ends[state].items():
                    if number >= self.phrases:
                        matches.setdefault(number, []).append((end - length, end))
        return phrases, matches


def _chained(matches: list[tuple[int, int]]) -> int:
    """Most template words covered by matches that follow one another in file and template."""
    best: dict[int, int] = {0: 0}  # words covered by the best chain up to each end in the template
    for start, end in matches:
        before = max(covered - max(0, stop - start) for stop, covered in best.items() if stop < end)
        best[end] = max(best.get(end, 0), before + end - start)
    return max(best.values())


def _scan(text: pa.Array, scanner: Scanner, min_cover: float) -> list[pa.Array]:
    rows = []
    for block in words.blocks(text, words.ALPHANUMERIC):
        place = np.minimum(np.searchsorted(scanner.codes, block.codes), len(scanner.codes) - 1)
        known = scanner.codes[place] == block.codes
        # Matches lie inside runs of template words of one text.
        row_of = block.rows_of_words()
        turns = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (row_of[1:] != row_of[:-1])])) if len(known) else np.empty(0, int)
        ends = np.append(turns[1:], len(known))
        runs = np.flatnonzero(known[turns] & (ends - turns >= scanner.shortest())) if len(known) else ()
        found: dict[int, tuple[list, dict]] = {}
        for r in runs:
            first = int(turns[r])
            row = int(row_of[first])
            phrases, matches = scanner.scan_run(place[first : ends[r]].tolist())
            if phrases or matches:
                held = found.setdefault(row, ([], {}))
                held[0].extend((number, start + first - int(block.bounds[row])) for number, start in phrases)
                for number, spans in matches.items():
                    held[1].setdefault(number, []).extend(spans)
        for row in range(block.n_rows):
            phrases, matches = found.get(row, ((), {}))
            covers = {n: min(1.0, _chained(m) / scanner.sizes[n]) for n, m in matches.items() if scanner.tells(n, m)}
            base = {scanner.names[n] for n, _ in phrases}
            places = [start for _, start in phrases]
            labels = base | {scanner.names[n] for n, c in covers.items() if c >= min_cover}
            rows.append((
                int(block.n_words[row]), len(places), min(places, default=None), max(places, default=None),
                sorted(base), sorted(labels), 1.0 if base else max(covers.values(), default=0.0),
            ))
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
    return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]


def find_licenses(
    docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
    same: Mapping[str, str] = SAME, min_match: int = 5, min_cover: float = 0.5, telling: Mapping[str, str] = TELLING,
) -> DataFrame:
    """Find licence statements and larger parts of licence texts in every document.

    One automaton of all templates and phrases is broadcast; its size is that of the
    arguments, not of the corpus.  Each text is streamed through it for the longest match
    ending at every word.  Whole phrases give ``phrase_labels``.  Matches of ``min_match``
    words or more are chained in template order, and a template covered to ``min_cover``
    gives its label too.  A template named in ``telling`` counts only if a match holds these
    words: "This work is licensed under the" opens the statements of many licences.

    Adds ``n_words``, ``n_phrases``, ``first_word`` and ``last_word`` (smallest and largest
    first word of a phrase, null without one), ``phrase_labels``, ``labels`` and ``score``
    (1 with a phrase, else the largest part of a template covered).  They replace columns of
    the same name.  Null and empty texts have no words and no labels.
    """
    at = docs.columns.index(text)
    sent = docs.sparkSession.sparkContext.broadcast(Scanner.of(phrases, templates, same, min_match, telling))
    schema = "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, labels array<string>, score double"
    return add_columns(docs, schema, lambda batch: _scan(batch.column(at), sent.value, min_cover))
