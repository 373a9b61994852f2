"""Find licence notices in texts with a suffix automaton of licence words.

The automaton accepts every run of consecutive words of every notice.  A text
streams through it once and yields, for each word, the longest run ending
there that some notice contains.  Long runs that follow each other in the same
notice are chained into one covered span, so a notice with changed or missing
words is still found; its score is the covered share of the notice.  A run that
stands several times in a notice is tried at each of its places.  Short
phrases that name a licence are read off the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.licence_texts import PHRASES, TEMPLATES

#: Shortest run of words that counts towards a notice.
MIN_RUN = 3
#: Words of the text, and of the notice, that two chained runs may lie apart.
MAX_GAP = 12
#: Covered share of a notice from which its label is given.
COVERED = 0.75

# ASCII letters become lower case; all other ASCII characters but digits separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    #: For each notice that holds this state's runs: the positions after them.
    ends: dict[int, set[int]] = field(default_factory=dict)
    #: Phrases (label, number of words) that end wherever this state is reached.
    phrases: list[tuple[str, int]] = field(default_factory=list)


@dataclass(frozen=True, slots=True)
class Placed:
    """A run at one of its places in a notice, as the last one of the chain that covers most."""

    run: int
    length: int
    #: Positions after the run, in the text and in the notice.
    end: int
    to: int
    #: Where the chain starts in the text, its words of the notice, and the run before.
    start: int
    covered: int
    before: Placed | None


@dataclass(frozen=True)
class Cover:
    """A span of the text that follows a notice: words from ``start`` up to ``end``."""

    template: int
    start: int
    end: int
    share: float
    #: Words of the notice that the span holds, and words that only one of the two has.
    held: int
    missed: int


class LicenceScanner:
    """A generalised suffix automaton over the words of notices and phrases."""

    def __init__(self, templates: Iterable[tuple[str, str]], phrases: dict[str, str]):
        self.states = [State(0)]
        self.templates = []
        for label, text in templates:
            tokens = words(text.encode())
            self._add(tokens, len(self.templates))
            self.templates.append((label, len(tokens)))
        for phrase in phrases:
            self._add(words(phrase.encode()), None)
        for s in sorted(self.states[1:], key=lambda s: -s.length):  # a run's shorter endings occur where it does
            above = self.states[s.link].ends
            for t, ends in s.ends.items():
                above.setdefault(t, set()).update(ends)
        for phrase, label in phrases.items():
            tokens = words(phrase.encode())
            at = 0
            for w in tokens:
                at = self.states[at].next[w]
            self.states[at].phrases.append((label, len(tokens)))
        for s in sorted(self.states[1:], key=lambda s: s.length):
            s.phrases = s.phrases + self.states[s.link].phrases

    def _add(self, tokens: list[bytes], template: int | None) -> None:
        last = 0
        for i, w in enumerate(tokens):
            last = self._extend(last, w)
            if template is not None:
                self.states[last].ends.setdefault(template, set()).add(i + 1)

    def _extend(self, last: int, w: bytes) -> int:
        """The state of the run that ends with ``w`` after ``last``; makes it if needed."""
        states = self.states
        if w in states[last].next:
            to = states[last].next[w]
            return to if states[to].length == states[last].length + 1 else self._split(last, w, to)
        new = len(states)
        states.append(State(states[last].length + 1))
        p = last
        while p != -1 and w not in states[p].next:
            states[p].next[w] = new
            p = states[p].link
        if p == -1:
            states[new].link = 0
        else:
            to = states[p].next[w]
            states[new].link = to if states[to].length == states[p].length + 1 else self._split(p, w, to)
        return new

    def _split(self, p: int, w: bytes, to: int) -> int:
        """A copy of ``to`` for its runs that are as short as one word after ``p``."""
        states = self.states
        copy = len(states)
        states.append(State(states[p].length + 1, states[to].link, dict(states[to].next)))
        states[to].link = copy
        while p != -1 and states[p].next.get(w) == to:
            states[p].next[w] = copy
            p = states[p].link
        return copy

    def scan(self, tokens: list[bytes]) -> tuple[list[tuple[int, str]], list[Cover]]:
        """Phrases (start, label) and covered notice spans of a text, in text order."""
        states, known = self.states, self.states[0].next
        named: list[tuple[int, str]] = []
        runs: list[tuple[int, int, int]] = []  # position after the run, its words, state
        at = length = 0
        for i, w in enumerate(tokens):
            if not at and w not in known:
                continue
            before, was = at, length
            while at and w not in states[at].next:
                at = states[at].link
                length = states[at].length
            if w in states[at].next:
                at = states[at].next[w]
                length += 1
            if before and length <= was and was >= MIN_RUN:  # the earlier run could not grow
                runs.append((i, was, before))
            if states[at].phrases:
                named += [(i + 1 - n, label) for label, n in states[at].phrases if n <= length]
        if length >= MIN_RUN:
            runs.append((len(tokens), length, at))
        return named, self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[Cover]:
        """Joins runs that follow each other in a notice; every run counts in one span for each notice."""
        placed: dict[int, list[Placed]] = {}  # by notice, in text order
        done = []
        for run, (end, length, state) in enumerate(runs):
            start = end - length
            for t, ends in self.states[state].ends.items():
                earlier = placed.setdefault(t, [])
                near = list(takewhile(lambda p: start - p.end <= MAX_GAP, reversed(earlier)))
                if not near:
                    done += self._covers(t, earlier)
                    earlier.clear()
                for to in ends:
                    covered, begins, before = length, start, None
                    for p in near:
                        # Runs may share words; the shared ones count once.
                        shared = max(0, p.end - start, p.to - to + length)
                        if shared < length and to - length - p.to <= MAX_GAP and to > p.to and (p.covered + length - shared, p.start) > (covered, begins):
                            covered, begins, before = p.covered + length - shared, p.start, p
                    earlier.append(Placed(run, length, end, to, begins, covered, before))
        for t, earlier in placed.items():
            done += self._covers(t, earlier)
        return sorted(done, key=lambda c: (c.start, c.template))

    def _covers(self, t: int, placed: list[Placed]) -> Iterator[Cover]:
        """The chains that cover most of notice ``t``, each without runs of those before it."""
        used = set()
        for last in sorted(placed, key=lambda p: (-p.covered, -p.start)):
            if last.run in used:
                continue
            first, covered = last, 0
            used.add(last.run)
            while first.before and first.before.run not in used:
                covered += first.covered - first.before.covered
                first = first.before
                used.add(first.run)
            start, size = first.end - first.length, self.templates[t][1]
            held = min(size, covered + first.length)
            yield Cover(t, start, last.end, held / size, held, max(0, last.end - start - held) + size - held)


def told_apart(covers: list[Cover]) -> list[Cover]:
    """``covers`` without notices that another one explains better at the same place.

    Notices of related licences differ in a word or two, so a text that quotes one
    covers most of the others.  Of those that are covered well enough for a label
    and share half of the shorter one's words, only the one stays that has the most
    words in common with its span, less those that only one of the two has.
    """
    kept: list[Cover] = []
    for c in sorted(covers, key=lambda c: (c.missed - c.held, c.start, c.template)):
        same = (k for k in kept if 2 * (min(c.end, k.end) - max(c.start, k.start)) > min(c.end - c.start, k.end - k.start))
        if c.share < COVERED or not any(k.share >= COVERED for k in same):
            kept.append(c)
    return sorted(kept, key=lambda c: (c.start, c.template))


PHRASE = pa.struct([("start", pa.int32()), ("label", pa.string())])
NOTICE = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=None, phrases=None) -> DataFrame:
    """One row for each row of ``docs``: ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists every place (first word) of a naming phrase; ``notices``
    lists, for each notice that the text covers in part, its label, the span of
    words and the covered share; of notices that differ in few words, only the one
    that fits a place best.  Null texts count as empty and give empty
    lists.  Other columns are not read.
    """
    templates, phrases = templates or TEMPLATES, phrases or PHRASES

    def run(batches):
        scanner = LicenceScanner(templates, phrases)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                tokens = words(text.as_py() or b"")
                named, covers = scanner.scan(tokens)
                covers = told_apart(covers)
                rows.append((len(tokens), [{"start": s, "label": n} for s, n in named], [{"label": scanner.templates[c.template][0], "start": c.start, "end": c.end, "share": c.share} for c in covers]))
            n, named, notices = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(named, pa.list_(PHRASE)), pa.array(notices, pa.list_(NOTICE))], ["id", "n_words", "phrases", "notices"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {kind}, n_words long, phrases array<struct<start:int,label:string>>, notices array<struct<label:string,start:int,end:int,share:double>>")
    return found.withColumnRenamed("id", id_col)


def licence_report(spark, folder: str) -> DataFrame:
    """The licences that each text of ``documents`` names or quotes."""
    found = scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    named = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    quoted = F.transform(F.filter("notices", lambda n: n["share"] >= COVERED), lambda n: n["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["start"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
