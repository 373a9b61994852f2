"""Licence scans: the automaton against brute force, and notices with edits made up for the test."""

import random

from tabprep.llm import licences as lic
from tabprep.llm.licence_texts import PHRASES, TEMPLATES


def test_runs_and_phrases_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        letters = "ab" if rng.random() < 0.5 else "abcd"
        made = lambda n: " ".join(rng.choices(letters, k=n))
        templates = [(str(i), made(rng.randint(1, 9))) for i in range(3)]
        phrases = {made(rng.randint(1, 3)): str(i) for i in range(3)}
        scanner = lic.LicenceScanner(templates, phrases)
        text = made(25).encode().split()
        named, _ = scanner.scan(text)
        want = [(i, label) for p, label in phrases.items() for i in range(len(text)) if text[i : i + len(p.split())] == p.encode().split()]
        assert sorted(named) == sorted(want)
        # Every state knows all places of its runs in each notice.
        runs = {tuple(t.encode().split()[i:j]) for _, t in templates for i in range(10) for j in range(i + 1, 11)}
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                at = 0
                for w in text[i:j]:
                    at = scanner.states[at].next.get(w, -1)
                    if at < 0:
                        break
                held = at >= 0 and bool(scanner.states[at].ends)
                assert held == (tuple(text[i:j]) in runs)
                if held:
                    for t, (_, notice) in enumerate(templates):
                        notice = notice.encode().split()
                        assert scanner.states[at].ends.get(t, set()) == {end for end in range(j - i, len(notice) + 1) if notice[end - (j - i) : end] == text[i:j]}


def test_edited_notice_is_one_covered_span():
    scanner = lic.LicenceScanner(TEMPLATES, PHRASES)
    notice = TEMPLATES[0][1].split()
    notice[40] = "changed"
    del notice[90:93]
    text = ["intro"] * 7 + notice + ["outro"] * 5
    _, covers = scanner.scan(lic.words(" ".join(text).encode()))
    best = max(covers, key=lambda c: c.share)
    assert scanner.templates[best.template][0] == "mit" and best.share > 0.9 and best.start == 7


def test_run_that_stands_twice_in_a_notice_continues_the_chain():
    scanner = lic.LicenceScanner(TEMPLATES, PHRASES)
    notice = " ".join(dict(TEMPLATES)["bsd"].split())
    notice = notice.replace("met: ", "met: 1. ").replace("disclaimer. ", "disclaimer. 2. ").replace("notice, this list of conditions and", "notice unmodified, this list of conditions, and", 1)
    text = lic.words(notice.encode())
    for copies in (1, 3):
        _, covers = scanner.scan(text * copies)
        found = [(c.start, c.end, c.share) for c in covers if scanner.templates[c.template][0] == "bsd"]
        assert found == [(i * len(text), (i + 1) * len(text), 1.0) for i in range(copies)]


def labels(scanner, text):
    _, covers = scanner.scan(lic.words(text.encode()))
    return {scanner.templates[c.template][0] for c in lic.told_apart(covers) if c.share >= lic.COVERED}


def test_notices_of_related_licences_keep_their_own_label():
    scanner = lic.LicenceScanner(TEMPLATES, PHRASES)
    for label, notice in TEMPLATES:
        assert labels(scanner, notice) == {label}, notice
        assert labels(scanner, f"some words before {notice} and after") == {label}, notice
    gpl = next(t for label, t in TEMPLATES if label == "gpl")
    assert labels(scanner, gpl.replace("This program", "This library")) == {"gpl"}
    both = "Licensed under the MIT License. " + "other words " * 9 + gpl
    assert labels(scanner, both) == {"mit", "gpl"}


def test_odd_rows(spark):
    rows = [(1, "Under the MIT license; mit-license!", "x"), (None, None, "x"), (3, "", None), (3, "", None), (4, "A CC BY text " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    got = {r.doc_id: r for r in lic.scan_licences(docs).collect()}
    assert [p.start for p in got[1].phrases] == [2, 4] and got[None].n_words == 0
    assert len(got[4].phrases) == 5000
    assert lic.scan_licences(docs.limit(0)).count() == 0
