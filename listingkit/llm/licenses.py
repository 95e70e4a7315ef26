"""License notices in documents: phrases and covered passages of known license texts.

All templates, phrases included, share one suffix automaton over their words.
A document's words run through it once.  At each word it knows the longest
passage ending there that some template has too (the matching statistics).

* A phrase stands where it ends such a passage.
* Long passages of one template that follow each other as they do in the
  template are chained, so that a changed name or year doesn't hide a notice.
  The label counts if the chain covers enough of the template.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from listingkit.llm.common import add_text_columns, read_table

# Phrases whose every place counts, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Public notices of common licenses, with the labels they earn.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal"),
]
for _label, _name in (("gpl", "GNU"), ("lgpl", "GNU Lesser"), ("agpl", "GNU Affero")):
    NOTICES += [
        (_label, f"This work is licensed under the {_name} General Public License, version 3"),
        (
            _label,
            f"you can redistribute it and/or modify it under the terms of the {_name} General Public License as published "
            "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        ),
    ]
for _terms in ("", "-NC", "-SA", "-ND", "-NC-SA", "-NC-ND"):
    _name = "Attribution" + _terms.replace("NC", "NonCommercial").replace("SA", "ShareAlike").replace("ND", "NoDerivatives")
    NOTICES += [
        (f"cc-by{_terms.lower()}", f"Licensed under CC BY{_terms} 4.0"),
        (f"cc-by{_terms.lower()}", f"licensed under a Creative Commons {_name} 4.0 International License"),
    ]

# Words that a passage must share with a template to count in a chain.
LEAST_PASSAGE = 3
# Words that may lie between two passages of a chain, in the document and in the template.
MOST_GAP = 8
# Share of a template's words that a chain must cover to earn its label.
COVERED_FROM = 0.8

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_PLAIN = bytes(c if c in _LETTERS else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and anything beyond ASCII, with A-Z in lower case."""
    return text.translate(_PLAIN).split()


@dataclass
class _State:
    """Passages that end at the same places of the templates."""

    longest: int
    suffix: int = -1
    after: dict[int, int] = field(default_factory=dict)
    # (template, words up to the passage's end) of every place where the passage ends.
    ends: list[tuple[int, int]] = field(default_factory=list)
    phrases: list[tuple[int, int]] = field(default_factory=list)


class Templates:
    """The suffix automaton of phrases and notices."""

    def __init__(self, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES):
        self.phrases = [label for _, label in phrases]
        self.notices = [label for label, _ in notices]
        texts = [license_words(text.encode()) for _, text in notices]
        self.lengths = [len(words) for words in texts]
        self.numbers = {word: i for i, word in enumerate(sorted({w for t in texts for w in t} | self._words(phrases)))}
        self.states = [_State(0)]
        for template, words in enumerate(texts):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, self.numbers[word])
                self.states[last].ends.append((template, end))
        own = []
        for number, (phrase, _) in enumerate(phrases):
            last, words = 0, license_words(phrase.encode())
            for word in words:
                last = self._extend(last, self.numbers[word])
            own.append((last, number, len(words)))
        # What holds for a passage holds for every longer one that ends with it, and places the other way round.
        for state, number, length in own:
            self.states[state].phrases.append((number, length))
        by_length = sorted(self.states, key=lambda s: s.longest)
        for state in by_length[1:]:
            state.phrases = state.phrases + self.states[state.suffix].phrases
        for state in reversed(by_length[1:]):
            self.states[state.suffix].ends.extend(state.ends)

    @staticmethod
    def _words(phrases) -> set[bytes]:
        return {word for phrase, _ in phrases for word in license_words(phrase.encode())}

    def _split(self, at: int, word: int, to: int) -> int:
        """The state of the passages in ``to`` that are just one word longer than those in ``at``."""
        states = self.states
        if states[to].longest == states[at].longest + 1:
            return to
        states.append(_State(states[at].longest + 1, states[to].suffix, dict(states[to].after)))
        states[to].suffix = new = len(states) - 1
        while at >= 0 and states[at].after.get(word) == to:
            states[at].after[word] = new
            at = states[at].suffix
        return new

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the template that has come to state ``last``."""
        states = self.states
        if word in states[last].after:
            return self._split(last, word, states[last].after[word])
        states.append(_State(states[last].longest + 1))
        new = len(states) - 1
        while last >= 0 and word not in states[last].after:
            states[last].after[word] = new
            last = states[last].suffix
        states[new].suffix = 0 if last < 0 else self._split(last, word, states[last].after[word])
        return new

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) of the longest known passage that ends at each word; words without one are passed over."""
        states, at, length = self.states, 0, 0
        for place, word in enumerate(map(self.numbers.get, words)):
            if word is None:
                at = length = 0
                continue
            while at and word not in states[at].after:
                at = states[at].suffix
                length = states[at].longest
            at = states[at].after.get(word, 0)
            length = length + 1 if at else 0
            if at:
                yield place, at, length


@dataclass
class Scan:
    """What a document's words have in common with the templates."""

    n_words: int
    # (first word, label) of every phrase's places.
    places: list[tuple[int, str]]
    # (first word, last word, label, covered share) of every notice's best chains.
    spans: list[tuple[int, int, str, float]]


def _chains(passages: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(template, first word, last word, covered words) of chained passages.

    ``passages`` are (template, last word, words up to there in the template,
    length), in the document's order.  A passage joins a chain that it
    follows soon enough in both texts; otherwise it starts a new one.
    """
    done, going = [], {}
    for template, last, end, length in passages:
        best, joined, still = None, 0, []
        for chain in going.get(template, []):
            _, chain_last, chain_end, covered = chain
            skipped, passed = last - length - chain_last, end - length - chain_end
            if skipped > MOST_GAP:
                done.append((template, chain[0], chain_last, covered))
                continue
            still.append(chain)
            # Words that both passages have count once.
            more = length + min(skipped, passed, 0)
            if passed <= MOST_GAP and chain_end < end and more > 0 and covered + more > joined:
                best, joined = chain, covered + more
        if best:
            best[1:] = last, end, joined
        else:
            still.append([last - length + 1, last, end, length])
        going[template] = still
    return done + [(t, first, last, covered) for t, chains in going.items() for first, last, _, covered in chains]


def _most_covering(chains: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of chains that overlap in the document, the one that covers most words; similar notices share many."""
    kept: list[tuple[int, int, int, int]] = []
    for chain in sorted(chains, key=lambda c: (c[1], -c[3], c[0])):
        if kept and chain[1] <= kept[-1][2]:
            if chain[3] > kept[-1][3]:
                kept[-1] = chain
        else:
            kept.append(chain)
    return kept


def scan_text(templates: Templates, text: bytes) -> Scan:
    """The phrases' places and the notices' spans in a whole text."""
    words = license_words(text)
    places, passages = [], []
    before: tuple[int, int, int] | None = None

    def close() -> None:
        place, state, length = before
        if length >= LEAST_PASSAGE:
            passages.extend((template, place, end, length) for template, end in templates.states[state].ends)

    for found in templates.statistics(words):
        place, state, length = found
        for number, size in templates.states[state].phrases:
            if size <= length:
                places.append((place - size + 1, templates.phrases[number]))
        # A passage is as long as it gets where the next word doesn't lengthen it.
        if before and (place != before[0] + 1 or length != before[2] + 1):
            close()
        before = found
    if before:
        close()
    chains = _most_covering(_chains(passages))
    spans = [(first, last, templates.notices[t], covered / templates.lengths[t]) for t, first, last, covered in chains]
    return Scan(len(words), places, spans)


def scan_licenses(documents: DataFrame, covered_from: float = COVERED_FROM) -> DataFrame:
    """``documents`` with what license phrases and notices their whole texts hold.

    New columns: n_words, n_base (places of phrases), first_word and last_word
    (their smallest and largest start, NULL without any), base_labels (of
    phrases), labels (of notices too), score (largest covered share of a
    notice; 1 with a phrase) and spans, the notices' (first_word, last_word,
    label, covered).  Columns of these names are replaced.  NULL and empty
    texts have no words and score 0.  Repeated rows all stay.
    """

    span = T.StructType(
        [
            T.StructField("first_word", T.LongType()),
            T.StructField("last_word", T.LongType()),
            T.StructField("label", T.StringType()),
            T.StructField("covered", T.DoubleType()),
        ]
    )
    counts = [(name, T.LongType()) for name in ("n_words", "n_base", "first_word", "last_word")]
    labels = [("base_labels", T.StringType()), ("labels", T.StringType()), ("score", T.DoubleType())]
    fields = [*counts, *labels, ("spans", T.ArrayType(span))]

    def start() -> Callable[[list[bytes]], Sequence]:
        templates = Templates()

        def columns(texts: list[bytes]) -> Sequence:
            rows = []
            for text in texts:
                scan = scan_text(templates, text)
                starts = [place for place, _ in scan.places]
                base = {label for _, label in scan.places}
                spans = [s for s in scan.spans if s[3] >= covered_from]
                rows.append(
                    (
                        scan.n_words,
                        len(starts),
                        min(starts, default=None),
                        max(starts, default=None),
                        ",".join(sorted(base)),
                        ",".join(sorted(base | {label for _, _, label, _ in spans})),
                        1.0 if base else max((share for *_, share in scan.spans), default=0.0),
                        [dict(zip(span.names, s, strict=True)) for s in spans],
                    )
                )
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            return [pa.array(column, to_arrow_type(kind)) for column, (_, kind) in zip(columns, fields, strict=True)]

        return columns

    return add_text_columns(documents, start, fields)


def license_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(documents).drop("text", "spans")
