"""Personal data: spans equal plain regular expressions plus validators, on made-up numbers."""

import random
import re

import pytest

from tabprep.llm import personal_data as pd_


def by_definition(text):
    """The always-kept kinds, each by one plain pattern."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 12 <= len(d) <= 19 and sum(sum(divmod(x * 2, 10)) if i % 2 else x for i, x in enumerate(d[::-1])) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return [(pd_.KINDS[k], s, e) for s, k, e in sorted(out)]


def test_spans_equal_the_definition_on_random_texts():
    rng = random.Random(5)
    pieces = ["a", "@", "b.c", ".", "1", "22", "255", "256", "1.2.3.4", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "+1 (377) 555-0100", "x@y.example", "0", "𝛼", "%"]
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        got = [(s.kind, s.start, s.end) for s in pd_.find_spans(text) if s.kind in pd_.ALWAYS_KEPT]
        assert got == by_definition(text), text


def test_long_runs_take_linear_time():
    for unit in ("1", "a", "1.", "+1 ", "a@", "1 ", "@a", "AB12", "A1"):
        pd_.find_spans(unit * 300_000)


def test_checksums_and_context():
    # A published sample account number and an id made up for this test.
    found = pd_.find_spans("Bank account GB82 WEST 1234 5698 7654 32, ssn 123-45-6789")
    assert {"iban", "national_id"} <= {s.kind for s in found}
    assert not [s for s in pd_.find_spans("GB83 WEST 1234 5698 7654 32") if s.kind == "iban"]
    assert not pd_.find_spans("part 123-45-6789")
    assert pd_.luhn("4111111111111111") and not pd_.luhn("4111111111111112")


def test_account_numbers_end_at_their_countrys_length():
    # Published sample account numbers.
    spanish, polish, norwegian = "ES91 2100 0418 4502 0005 1332", "PL61109010140000071219812874", "NO93 8601 1117 947"
    for text, want in (
        (f"to {spanish} EUR 20", [spanish]),
        (f"{polish} BIC AAAA", [polish]),
        (f"{norwegian} {polish}", [norwegian, polish]),
        (f"{polish}X", []),
        (spanish[:-1], []),
    ):
        assert [text[s.start : s.end] for s in pd_.find_spans(text) if s.kind == "iban"] == want


@pytest.fixture()
def docs(spark):
    rows = [(1, "call +1 (377) 555-0100 now", "a"), (2, None, "b"), (2, None, "b"), (None, "", None), (3, "é x@y.example", "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_odd_rows_and_clashing_columns(docs):
    got = sorted(((r.doc_id, [tuple(s)[:3] for s in r.spans], r.masked) for r in pd_.detect(docs).collect()), key=str)
    assert got == sorted([(1, [(5, 22, "phone")], "call <PHONE> now"), (2, [], ""), (2, [], ""), (None, [], ""), (3, [(2, 13, "email")], "é <EMAIL>")], key=str)
    assert pd_.detect(docs.limit(0)).count() == 0


def test_masking_keeps_rows_and_columns(docs):
    masked = pd_.mask_texts(docs)
    assert masked.columns == docs.columns and masked.count() == 5
    assert {r.text for r in masked.collect()} == {"call <PHONE> now", None, "", "é <EMAIL>"}
