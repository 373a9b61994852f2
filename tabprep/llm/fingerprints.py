"""Fingerprint documents with a hash tree, to test equality and find edits.

A text consists of sections (between blank lines), these of paragraphs (lines)
and these of pieces, the parts between punctuation marks.  Each piece has a
digest, and a paragraph's digest covers its pieces' digests, a section's its
paragraphs' and the root its sections'.  A fingerprint is this tree, written as
a string with shortened digests below the root:

    root  /section  :paragraph piece piece ...  :paragraph piece ...  /section ...

Equal texts have equal roots.  Where roots differ, only branches with different
digests need a look, and the pieces tell how much two texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION, PARAGRAPH = "\n\n", "\n"
#: A piece: up to 40 characters and the punctuation that follows them.
PIECE = r"[^.!?,;]{1,40}[.!?,;]*|[.!?,;]+"
#: Digits that a fingerprint keeps of each digest, and digits of a section's or paragraph's number.
ROOT_DIGITS, BRANCH_DIGITS, PIECE_DIGITS, PLACE_DIGITS = 32, 16, 6, 10


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _node(mark: str, children: Column) -> Column:
    """A node of the tree: its digest, and its own and its children's part of the fingerprint."""
    digest = F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256)
    below = F.array_join(F.transform(children, lambda c: c["written"]), "")
    return _once(digest, lambda d: F.struct(d.alias("digest"), F.concat(F.lit(mark), F.substring(d, 1, BRANCH_DIGITS), below).alias("written")))


def fingerprint(text: Column) -> Column:
    """A text's hash tree as a string.  Null counts as empty."""
    piece = lambda p: _once(F.sha2(p, 256), lambda d: F.struct(d.alias("digest"), F.substring(d, 1, PIECE_DIGITS).alias("written")))
    paragraph = lambda p: _once(F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), piece), lambda c: _node(":", c))
    section = lambda s: _once(F.transform(F.split(s, PARAGRAPH), paragraph), lambda c: _node("/", c))
    sections = F.transform(F.split(F.coalesce(text.cast("string"), F.lit("")), SECTION), section)
    root = lambda c: F.substring(F.sha2(F.array_join(F.transform(c, lambda s: s["digest"]), ""), 256), 1, ROOT_DIGITS)
    return _once(sections, lambda c: F.concat(root(c), F.array_join(F.transform(c, lambda s: s["written"]), "")))


def _root(fingerprint: Column) -> Column:
    return F.substring(fingerprint, 1, ROOT_DIGITS)


def _numbered_pieces(fingerprint: Column) -> Column:
    """A fingerprint's piece digests; those that stand there before have their number after them."""
    written = F.regexp_replace(F.substring(fingerprint, ROOT_DIGITS + 1, F.length(fingerprint)), f"[/:].{{{BRANCH_DIGITS}}}", "")
    pieces = F.regexp_extract_all(written, F.lit(f".{{{PIECE_DIGITS}}}"), F.lit(0))
    runs = F.regexp_extract_all(F.array_join(F.sort_array(pieces), ""), F.lit(f"(.{{{PIECE_DIGITS}}})\\1*"), F.lit(0))
    piece, times = lambda run: F.substring(run, 1, PIECE_DIGITS), lambda run: (F.length(run) / PIECE_DIGITS).cast("int")
    repeats = lambda runs: F.transform(
        F.filter(runs, lambda run: F.length(run) > PIECE_DIGITS),
        lambda run: F.transform(F.sequence(F.lit(2), times(run)), lambda i: F.concat(piece(run), i.cast("string"))),
    )
    return _once(runs, lambda runs: F.concat(F.transform(runs, piece), F.flatten(repeats(runs))))


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common, from 0 to 1; 1 for equal roots.

    A piece counts as often as both fingerprints hold it.
    """
    share = lambda p: F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(p["a"], p["b"])), F.size(p["a"]) + F.size(p["b"])), F.lit(0.0))
    pieces = F.struct(_numbered_pieces(a).alias("a"), _numbered_pieces(b).alias("b"))
    return F.when(_root(a) == _root(b), F.lit(1.0)).otherwise(_once(pieces, share))


def _place(i: Column) -> Column:
    return F.lpad(i.cast("string"), PLACE_DIGITS, "0")


def _lacking(known: Column, placed: Column, levels: int) -> Column:
    """Places of the digests in ``placed`` that ``known`` lacks, in order.

    ``placed`` has strings of a digest and its place.  Both are sorted into one
    list, where a known digest stands right before its places, so the time does
    not grow with the square of a text's lines.
    """
    width = levels * PLACE_DIGITS
    listed = F.concat(F.transform(F.array_distinct(known), lambda d: F.rpad(d, BRANCH_DIGITS + width, " ")), placed)
    rest = F.regexp_replace(F.array_join(F.sort_array(listed), ""), f"(.{{{BRANCH_DIGITS}}}) {{{width}}}(?:\\1[0-9]{{{width}}})*+", "")
    return F.sort_array(F.regexp_extract_all(rest, F.lit(f".{{{BRANCH_DIGITS}}}(.{{{width}}})"), F.lit(1)))


def _branches(fingerprint: Column) -> Column:
    """A fingerprint's sections: the digest of each and those of its paragraphs."""
    digest = lambda node: F.substring(node, 1, BRANCH_DIGITS)
    rest = lambda nodes: F.slice(nodes, F.lit(2), F.size(nodes))
    written = F.split(F.substring(fingerprint, ROOT_DIGITS + 1, F.length(fingerprint)), "/")
    return F.transform(_once(written, rest), lambda s: F.struct(digest(s).alias("digest"), F.transform(_once(F.split(s, ":"), rest), digest).alias("paragraphs")))


def _edited_places(old: Column, new: Column) -> Column:
    sections = _lacking(F.transform(old, lambda s: s["digest"]), F.transform(new, lambda s, i: F.concat(s["digest"], _place(i))), 1)
    paragraphs = F.transform(sections, lambda i: F.transform(new[i.cast("int")]["paragraphs"], lambda p, j: F.concat(p, i, _place(j))))
    found = _lacking(F.flatten(F.transform(old, lambda s: s["paragraphs"])), F.flatten(paragraphs), 2)
    number = lambda place, level: F.substring(place, level * PLACE_DIGITS + 1, PLACE_DIGITS).cast("int")
    return F.transform(found, lambda p: F.struct(number(p, 0).alias("section"), number(p, 1).alias("paragraph")))


def edits(old: Column, new: Column) -> Column:
    """Places (section and paragraph, from 0) in the new fingerprint's text that the old one's doesn't have.

    Branches whose digest the old fingerprint has are skipped whole.
    """
    trees = F.struct(_branches(old).alias("old"), _branches(new).alias("new"))
    nothing = F.array().cast("array<struct<section:int,paragraph:int>>")
    return F.when(_root(old) == _root(new), nothing).otherwise(_once(trees, lambda t: _edited_places(t["old"], t["new"])))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` for each row of ``docs``; other columns are not read."""
    return docs.select(id_col, fingerprint(F.col(text_col)).alias("fingerprint"))


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document, and of its neighbour, compared.

    ``pairs`` has ``doc_id``, ``text``, ``fingerprint``, ``edited`` (the other
    version's text) and ``next_fingerprint``.  ``edits`` has the places in the
    other version whose text the document lacks.
    """
    return pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "next_fingerprint",
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        edits(F.col("fingerprint"), F.col("edited_fingerprint")).alias("edits"),
    )
