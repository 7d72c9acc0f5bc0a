"""Licence scan: matching statistics of files against a suffix automaton of licence texts.

All templates are in one generalised suffix automaton over words. Streaming a
file through it gives, at every word, the longest run that occurs in a template.
Long runs are chained: each next run must follow the one before it closely in the
file, and further on in the template. A licence is reported, with the words it
spans, when its best chain covers enough of the template, so fragments that are
scattered or out of order don't add up to one. Short phrases that name a licence
are found in the same pass, at every place.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.words import Words, slices, span_hashes

#: Words are runs of ASCII letters, digits and all bytes beyond ASCII, lower-cased.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that the licences ask to be kept in files.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software",
}
#: Shortest run of words that counts towards a template, and the share of it that must be covered.
MIN_RUN, MIN_COVER = 4, 0.5
#: Most words in a file between two runs of one chain.
MAX_GAP = 30


class LicenceAutomaton:
    """Generalised suffix automaton of the templates and phrases, with where each state's runs end in them."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[str, set[int]]] = [{}]
        self.labels = dict(phrases)
        self.sizes = {name: len(text.split()) for name, text in templates.items()}
        for name, text in [*((None, p) for p in phrases), *templates.items()]:
            last = 0
            for place, word in enumerate(text.split()):
                last = self._extend(last, word)
                if name:
                    self.ends[last].setdefault(name, set()).add(place)
        longest_first = sorted(range(1, len(self.next)), key=lambda v: -self.length[v])
        for v in longest_first:
            for name, places in self.ends[v].items():
                self.ends[self.link[v]].setdefault(name, set()).update(places)
        named = {}
        for phrase in phrases:
            state = 0
            for word in phrase.split():
                state = self.next[state][word]
            named.setdefault(state, []).append((len(phrase.split()), phrases[phrase]))
        self.named: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for v in reversed(longest_first):
            self.named[v] = self.named[self.link[v]] + named.get(v, [])
        self.vocabulary = sorted({w for moves in self.next for w in moves})

    def _state(self, length: int, moves: dict[str, int], link: int) -> int:
        self.next.append(dict(moves))
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state of the runs that end in `word` after `state`'s longest run, parted from longer ones if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, self.next[target], self.link[target])
        self.ends[own] = {name: set(places) for name, places in self.ends[target].items()}
        self.link[target] = own
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word) if last >= 0 else 0
        return new

    def scan(self, words: list[str], at: int, places: list, runs: list) -> None:
        """Stream words that begin at place `at`; add (place, label) of phrases and (last place, length, state) of longest runs."""
        state = length = 0
        for i, word in enumerate(words, at):
            if word not in self.next[state]:
                if length >= MIN_RUN:
                    runs.append((i - 1, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            for size, label in self.named[state]:
                if length >= size:
                    places.append((i - size + 1, label))
        if length >= MIN_RUN:
            runs.append((at + len(words) - 1, length, state))

    def chains(self, runs: list[tuple[int, int, int]]) -> dict[str, tuple[float, int, int]]:
        """Per template: share covered by its best chain of runs, and the chain's first and last word in the file."""
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for last, length, state in runs:
            for name, ends in self.ends[state].items():
                pieces.setdefault(name, []).extend((last, end, length) for end in ends)
        best = {}
        for name, own in pieces.items():
            own.sort()
            chains: list[tuple[int, int]] = []  # words covered up to each piece, and where its chain begins
            for i, (last, end, length) in enumerate(own):
                chain = (length, length - 1 - last)
                for k in range(i - 1, -1, -1):
                    before, end_before, _ = own[k]
                    if before < last - length - MAX_GAP:
                        break
                    # Runs may share words; only what goes beyond the earlier run counts.
                    new = min(length, last - before, end - end_before)
                    if new > 0:
                        chain = max(chain, (chains[k][0] + new, chains[k][1]))
                chains.append(chain)
            covered, first, last = max((covered, first, -own[i][0]) for i, (covered, first) in enumerate(chains))
            best[name] = (min(1.0, covered / self.sizes[name]), -first, -last)
        return best


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licences named or quoted in every row of (doc_id, text).

    n_base, first_word, last_word, base_labels: number, smallest and largest word
    place, and labels of the phrases. labels: those and the labels of templates
    covered by at least MIN_COVER. score: 1 with a phrase, else the best cover.
    spans: label, first and last word, and cover of each such template. A null or
    empty text has no words, no labels, no spans and null places.
    """
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases, templates)
        known = [w.encode() for w in automaton.vocabulary]
        ends = np.cumsum([len(w) for w in known])
        keys = span_hashes(np.frombuffer(b"".join(known), np.uint8), ends - [len(w) for w in known], ends)
        order = np.argsort(keys)
        keys, names = keys[order], np.array(automaton.vocabulary, object)[order]
        for piece in slices(batches, "text"):
            words = Words(piece["text"], SEPARATORS, lower=True)
            h = words.hashes()
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            inside = np.concatenate([[False], keys[at] == h, [False]])
            # Only runs of two or more words of the vocabulary can hold a phrase; a run ends with its document.
            row = np.searchsorted(words.first, np.arange(len(h)), side="right") - 1
            breaks = np.concatenate([[True], row[1:] != row[:-1], [True]]) if len(h) else np.ones(1, bool)
            begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
            stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
            places: dict[int, list] = {}
            runs: dict[int, list] = {}
            for a, b in zip(begins[stops - begins > 1].tolist(), stops[stops - begins > 1].tolist(), strict=True):
                r = int(row[a])
                automaton.scan(names[at[a:b]].tolist(), a - int(words.first[r]), places.setdefault(r, []), runs.setdefault(r, []))
            rows = []
            for r, (doc_id, n) in enumerate(zip(piece["doc_id"].to_pylist(), np.diff(words.first).tolist(), strict=True)):
                found, chains = places.get(r, []), automaton.chains(runs.get(r, ()))
                base = {label for _, label in found}
                spans = [{"label": name, "first_word": a, "last_word": b, "cover": share} for name, (share, a, b) in sorted(chains.items()) if share >= MIN_COVER]
                labels = base | {s["label"] for s in spans}
                first, last = (min(found)[0], max(found)[0]) if found else (None, None)
                rows.append((doc_id, n, len(found), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if found else max((c[0] for c in chains.values()), default=0.0), spans))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    result = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label string, first_word long, last_word long, cover double>>"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(scan, result)
