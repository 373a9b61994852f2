"""Score texts for toxicity with weakly supervised labels and a linear classifier.

Many voters look at a text: lists of insulting words, patterns of shouting,
and terms (words and word beginnings) that labelled rows show to be telling.
A voter fires or stays silent.  A generative label model estimates from the
votes how often each voter fires on toxic and on clean texts and how far
voters repeat each other, and gives each text a probability of being toxic.  A
logistic regression on the texts' term rates then learns these probabilities,
and scores texts on which no single voter is sure.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.storage import save

#: Most labelled rows that the voters and the classifier are fitted on, chosen by a hash of the id.
SAMPLE_ROWS = 20_000
#: Most terms that labelled rows may add as voters.
TERMS = 400
#: Lengths of word beginnings that may become terms; whole words end in a space.
BEGINNINGS = range(4, 9)
#: Share of a text's words that must belong to a voter's list before it fires.
FIRES = 0.005
#: Accuracy that the label model first gives a voter on words, and one on patterns, which clean texts show too.
WORD_TRUST, PATTERN_TRUST = 0.9, 0.3

LEXICONS = {
    "insult": "idiot moron loser clown fool jerk imbecile dimwit scumbag creep dumbass bastard",
    "contempt": "pathetic worthless disgusting stupid useless trash scum garbage filth vermin repulsive",
    "threat": "kill hurt destroy murder beat strangle",
    "hate": "hate despise loathe detest",
}
_WORD = re.compile(r"[^\W\d_]+")
#: Patterns over whole texts, from 0 to 1.
PATTERNS = {
    "shouting": lambda text: float(text.isupper() and len(text) > 20),
    "many exclamation marks": lambda text: min(1.0, text.count("!!") / 3),
    "told to go": lambda text: float(bool(re.search(r"\b(?:shut up|get lost|go away|drop dead)\b", text, re.I))),
}


def terms_of(word: str) -> list[str]:
    """The terms that a word counts for: its beginnings, and itself with a space."""
    return [word[:n] for n in BEGINNINGS if n <= len(word)] + [word + " "]


@dataclass
class Voters:
    """Word lists and patterns; a feature is the share of a text's words on a list, or a pattern's value."""

    terms: list[str]

    def __post_init__(self):
        self.numbers = defaultdict(list)
        for i, name in enumerate(LEXICONS):
            for w in LEXICONS[name].split():
                self.numbers[w + " "].append(i)
        for i, t in enumerate(self.terms):
            self.numbers[t].append(len(LEXICONS) + len(PATTERNS) + i)
        self.numbers = dict(self.numbers)
        self.heads = {t[:3] for t in self.numbers}
        self.count = len(LEXICONS) + len(PATTERNS) + len(self.terms)

    def features(self, text: str) -> dict[int, float]:
        """Non-zero features of a text by number."""
        words, heads, found = _WORD.findall(text.lower()), self.heads, Counter()
        for w in [w for w in words if w[:3] in heads]:
            for t in terms_of(w):
                found.update(self.numbers.get(t, ()))
        out = {i: n / len(words) for i, n in found.items()}
        for i, pattern in enumerate(PATTERNS.values()):
            if value := pattern(text):
                out[len(LEXICONS) + i] = value * FIRES
        return out


def telling_terms(sample: DataFrame, most: int = TERMS) -> list[str]:
    """Terms that fire on toxic texts (``label`` 1) far more often than on others, best first."""

    def run(batches):
        fired = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _WORD.findall((text or "").lower())
                found = Counter(t for w in words for t in terms_of(w))
                for t, n in found.items():
                    if n >= FIRES * len(words):
                        fired[t][label] += 1
        names = [*fired]
        for at in range(0, len(names), 10_000):
            part = names[at : at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([fired[t][0] for t in part], pa.int64()), pa.array([fired[t][1] for t in part], pa.int64())], ["term", "clean", "toxic"])

    total, toxic = sample.select(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == total:
        return []
    share = toxic / total
    fired = F.col("clean") + F.col("toxic")
    surprise = (F.col("toxic") - fired * share) / F.sqrt(fired * share * (1 - share))
    found = (
        sample.select("text", "label")
        .mapInArrow(run, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean")))
        .withColumn("surprise", surprise)
        .where("surprise > 5")
        .orderBy(F.desc("surprise"), "term")
        .limit(most)
        .collect()
    )
    # A longer term that fires on as many texts as its beginning adds nothing.
    fires = {r.term: (r.clean, r.toxic) for r in found}
    return [t for t in fires if not any(fires.get(t[:n]) == fires[t] for n in range(1, len(t)))]


def label_model(votes: np.ndarray, trust: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each text is toxic, from the votes (texts by voters, true where one fires).

    Alternates between these probabilities and each voter's accuracy, the share
    of its votes that fall on toxic texts.  A voter starts with accuracy
    ``trust`` (one number for each), which counts as much as its own votes; else a group of voters that
    often agree would take the class for itself.  A silent voter abstains; a
    text on which all are silent has one vote for clean.  Voters that still go
    together within the classes share one vote: each counts by one over the sum
    of its correlations.
    """
    votes = votes.astype(np.float64)
    fired, silent = votes.sum(0) + 1e-9, ~votes.any(1)
    chance = np.where(silent, 0.02, (votes * trust).max(1, initial=0))
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 1e-3, 0.5)
        accuracy = np.clip((chance @ votes + trust * fired) / (2 * fired), 0.01, 0.99)
        missed = np.clip(chance[silent].mean() if silent.any() else 0.01, 1e-3, 0.02)
        rates = [fired * accuracy / chance.sum(), fired * (1 - accuracy) / (1 - chance).sum()]
        rest = votes - chance[:, None] * rates[0] - (1 - chance)[:, None] * rates[1]
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        together = np.abs(rest.T @ rest) / np.outer(spread, spread)
        np.fill_diagonal(together, 1.0)
        weight = 1 / np.where(together > 0.5, together, 0).sum(0)
        base = np.log(prior / (1 - prior))
        logit = base + votes @ (weight * (np.log(accuracy / (1 - accuracy)) - base))
        new = np.where(silent, missed, 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        done = np.abs(new - chance).max() < 1e-4
        chance = new
        if done:
            break
    return chance


def logistic(features: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights, the last one the constant, of a logistic regression on probabilities; Newton's method."""
    x = np.c_[features, np.ones(len(features))]
    w, keep = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    keep[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(keep), x.T @ (p - target) + keep * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def scaled(rate):
    """A feature's value for the classifier: full at four times the rate at which a voter fires."""
    return np.minimum(np.asarray(rate) / (4 * FIRES), 1.0) * 4


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float]

    def scorer(self):
        """A function from a text to its score."""
        voters, weights, constant = Voters(self.terms), self.weights[:-1], self.weights[-1]

        def score(text: str) -> float:
            z = constant + sum(weights[i] * min(v / FIRES, 4.0) for i, v in voters.features(text).items())
            return float(1 / (1 + np.exp(-min(30.0, max(-30.0, z)))))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits voters, label model and classifier on at most ``most_rows`` labelled rows of ``docs``.

    Rows without a label or id are not used.  With no labelled rows only the
    given word lists and patterns vote.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = save(texts.join(F.broadcast(chosen), "id").select("text", "label"), "toxicity-sample")  # at most most_rows ids are sent
    voters = Voters(telling_terms(sample))

    def run(batches):
        for batch in batches:
            found = [voters.features(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([[*f] for f in found], pa.list_(pa.int32())), pa.array([[*f.values()] for f in found], pa.list_(pa.float64()))], ["which", "rate"])

    rows = sample.select("text").mapInArrow(run, "which array<int>, rate array<double>").collect()
    rates = np.zeros((len(rows) + 1, voters.count))  # a text without any vote is always among them
    for i, r in enumerate(rows):
        rates[i, r.which] = r.rate
    trust = np.full(voters.count, WORD_TRUST)
    trust[len(LEXICONS) : len(LEXICONS) + len(PATTERNS)] = PATTERN_TRUST
    chance = label_model(rates >= FIRES, trust)
    return ToxicityModel(voters.terms, logistic(scaled(rates), chance).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with each text's probability of being toxic as ``score_col``.

    Null texts count as empty.  All rows and other columns stay; a column that
    is already called ``score_col`` is replaced.
    """
    kept = docs.drop(score_col)
    at = kept.columns.index(text_col)

    def run(batches):
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(t or "") for t in batch.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return kept.mapInArrow(run, kept.withColumn(score_col, F.lit(0.0)).schema)


def held_out(id_col: str = "doc_id", parts: int = 5):
    """Whether a row is one of every ``parts`` that are kept from learning, by a checksum of its id; null ids aren't."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 0, F.lit(False))


def toxicity_report(spark, folder: str) -> DataFrame:
    """A score and a decision for each of ``documents``, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
