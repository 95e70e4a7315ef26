"""License scans against brute-force versions; the texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from listingkit.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_matching_statistics():
    rng = random.Random(1)
    made = [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(12)]
    templates = licenses.Templates([(t, t) for t in made[:4]], [(t, t) for t in made[4:]])
    known = {tuple(t.split()[a:b]) for t in made for a in range(9) for b in range(a + 1, 10)}
    for _ in range(200):
        words = [rng.choice("abcx") for _ in range(30)]
        found = {place: length for place, _, length in templates.statistics([w.encode() for w in words])}
        for end in range(30):
            longest = max((n for n in range(1, end + 2) if tuple(words[end + 1 - n : end + 1]) in known), default=0)
            assert found.get(end, 0) == longest
        scan = licenses.scan_text(templates, " ".join(words).encode())
        want = [(a, t) for t in made[:4] for a in range(30) if words[a : a + len(t.split())] == t.split()]
        assert sorted(scan.places) == sorted(want)


def test_notices_survive_small_changes():
    def labels(text):
        scan = licenses.scan_text(licenses.Templates(), text.encode())
        return {label for *_, label, covered in scan.spans if covered >= licenses.COVERED_FROM}

    assert labels("Text. Released under the MIT License. More text.") == {"mit"}
    assert labels("licensed under the  apache license -- version 2.0!") == {"apache-2.0"}
    assert labels("Released under the terms of nothing at all, with the license of the house.") == set()
    changed = licenses.NOTICES[2][1].replace("any person", "each living person").replace("this software", "the Acme program")
    assert labels(changed) == {"mit"}
    # Of notices that share most of their words, the one that covers more counts.
    assert labels("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License") == {"cc-by-sa"}
    assert labels("Licensed under CC BY-NC 4.0.") == {"cc-by-nc"} and labels("Licensed under CC BY 4.0.") == {"cc-by"}


def test_scans_of_documents(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    long = "filler words here. " * 120_000 + notice
    texts = [notice, None, "", "ALL rights\nReserved, all-rights-reserved", "été CC/BY cc by", "cc b y", long, notice]
    rows = [(i, text, "x", 7) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, labels string, n_words int")
    found = licenses.scan_licenses(documents).collect()
    assert len(found) == len(rows) + 1
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in found:
        words = _plain_words(r.text)
        places = [
            (a, label) for p, label in phrases.items() for a in range(len(words)) if words[a : a + len(p.split())] == p.split()
        ]
        starts = [a for a, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].score == by_id[2].score == 0 and by_id[0].score == pytest.approx(1)
    assert by_id[6].spans[0].first_word == 360_000
    assert licenses.scan_licenses(documents.limit(0)).count() == 0
