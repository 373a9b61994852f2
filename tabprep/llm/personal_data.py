"""Find and mask personal data in texts.

Regular expressions propose spans, checksum and range validators confirm
them, and words near a span adjust its score.  Every kind is matched on its
own, leftmost first and without overlaps within the kind; a proposal that its
validator rejects is dropped and not tried again at another length.

E-mail addresses, IP addresses, payment cards and phone numbers are kept
whenever their validator accepts them.  Bank accounts (IBAN, checked modulo
97) and national ids, whose shape is weaker evidence, also need a score of at
least ``KEEP``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
ALWAYS_KEPT = KINDS[:4]
KEEP = 0.6
#: Characters on either side of a span in which context words count.
WINDOW = 60


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


# Domain part of an address; what stands before the @ is read backwards from it.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# The look-behind lets a match begin only where a run of digits begins, so long runs are read once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Length of account numbers (IBAN) by country, as the registry publishes them.
_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29
ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32
LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29
RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
"""
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in _LENGTHS.split()}
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Words that make a kind likelier when they stand near a span.
CONTEXT = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "credit", "visa", "mastercard", "payment", "expires"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer", "bic"),
    "national_id": ("ssn", "social", "security", "tax", "insurance"),
}
#: Words that make it less likely.
DOUBT = ("example", "version", "order", "isbn", "part", "serial", "invoice")
#: Score of a confirmed span with no word near it.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.4}
_WORDS = re.compile(r"[a-z]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's two check digits are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        start = at
        while start > last:  # read the local part backwards in pieces
            piece = _LOCAL.search(text[max(last, start - 64) : start])
            taken = len(piece[0])
            start -= taken
            if taken < 64:
                break
        if start < at:
            yield start, m.end()
            last = m.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, which end where their country's length says, whatever words follow."""
    at = 0
    while m := _IBAN.search(text, at):
        places = [i for i, c in enumerate(m[0], m.start()) if c != " "]
        size = IBAN_LENGTHS.get(m[0][:2], len(places))
        at = m.start() + 4
        if 15 <= size <= len(places):
            end = places[size - 1] + 1
            if not text[end : end + 1].isalnum() and mod97(text[m.start() : end].replace(" ", "")):
                yield m.start(), end
                at = end


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _NATIONAL.finditer(text):
        area, group, serial = m[0].split("-")
        if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000":
            yield "national_id", *m.span()


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = set(_WORDS.findall(text[max(0, start - WINDOW) : start].lower())) | set(_WORDS.findall(text[end : end + WINDOW].lower()))
    score = PRIOR[kind] + 0.3 * any(w in near for w in CONTEXT[kind]) - 0.2 * any(w in near for w in DOUBT)
    return min(1.0, max(0.0, score))


def find_spans(text: str) -> list[Span]:
    """All personal data in a text, by start and then by kind as in ``KINDS``.

    Offsets count code points; the end is exclusive.  Spans of different kinds
    may overlap.
    """
    found = []
    for kind, start, end in _proposals(text):
        score = _score(text, kind, start, end)
        if kind in ALWAYS_KEPT or score >= KEEP:
            found.append(Span(start, end, kind, score))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by ``<KIND>`` of its first span."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at : s.start], f"<{s.kind.upper()}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


SPANS = "array<struct<start:int,end:int,kind:string,score:double>>"


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``id_col``, ``spans``, ``masked``) for each row of ``docs``.

    Null texts count as empty: no spans, an empty masked text.  Repeated rows
    and null ids give a row each.  Other columns are not read.
    """

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            spans = [find_spans(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([[s._asdict() for s in found] for found in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))),
                    pa.array([mask(t, found) if found else t for t, found in zip(texts, spans)], pa.string()),
                ],
                ["id", "spans", "masked"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, spans {SPANS}, masked string").withColumnRenamed("id", id_col)


def mask_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; all other columns and rows stay."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = [t if t is None else mask(t, find_spans(t)) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch.schema.types[at]) if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def joined(spans, kinds=KINDS):
    """Spans of the given kinds as ``kind:start:end``, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark, folder: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    found = detect(spark.read.parquet(f"{folder}/documents.parquet")).drop("masked")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in ALWAYS_KEPT],
        F.sha2(joined("spans", ALWAYS_KEPT), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )
