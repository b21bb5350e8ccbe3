"""Toxicity by weak supervision.

Many voters look at a text: words of a general lexicon, and words and word beginnings
found to be typical of toxic texts in a labelled sample. A generative label model
estimates each voter's accuracy and how far voters repeat each other, and gives every
sampled text a posterior label. A linear classifier trained on those posteriors scores
texts; it knows nothing but which voters spoke up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled rows that the voters and the classifier are fitted on, chosen by hash.
FIT_ROWS = 20_000
#: Largest number of voters found in the sample.
FOUND_VOTERS = 256
#: Insults that vote whatever the sample holds. Those in the sample get their weight from it.
INSULTS = ("asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "fool", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
#: Lengths of the word beginnings that can become voters. One asterisk after a beginning
#: stands for a word that starts so, two for several different ones.
PREFIXES = range(3, 9)
WORD = re.compile(r"[^\W\d_]+")


def terms(words: set[str], lengths: Iterable[int] = PREFIXES) -> set[str]:
    """Distinct words and what they begin with."""
    starts: set[str] = set()
    again: set[str] = set()
    for n in lengths:
        for word in words:
            if len(word) >= n:
                (again if word[:n] in starts else starts).add(word[:n])
    return words | {p + "*" for p in starts} | {p + "**" for p in again}


def words_of(text: str) -> set[str]:
    """A text's distinct words, lower-cased."""
    return set(WORD.findall(text.lower()))


def votes_on(words: set[str], voters: dict[str, int], lengths: list[int]) -> list[int]:
    """The voters that speak up on a text with these words."""
    return sorted(voters[t] for t in terms(words, lengths) & voters.keys())


def prefix_lengths(voters: dict[str, int]) -> list[int]:
    """The lengths of beginnings that any voter looks at."""
    return sorted({len(v.rstrip("*")) for v in voters if v.endswith("*")})


@dataclass(frozen=True)
class ToxicityModel:
    """Voters by term, and the linear classifier over them."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def scorer(self):
        lengths = prefix_lengths(self.voters)

        def score(text: str) -> float:
            votes = votes_on(words_of(text), self.voters, lengths)
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[v] for v in votes), -30, 30))))

        return score


def choose_voters(counts: dict[str, tuple[int, int]], toxic: int) -> list[str]:
    """Terms that speak for toxicity, without those that a related term makes redundant.

    ``counts`` has the number of toxic and of other texts by term. A term qualifies if it
    is in several toxic texts and at least nine in ten texts with it are toxic. Of a word
    and its beginnings, the longest that is in as many toxic texts as the shorter ones stays.
    """
    least = max(3, toxic // 200)
    good = {t for t, (bad, fine) in counts.items() if bad >= least and bad >= 9 * fine}
    redundant = set()
    for term in good:
        stem = term.rstrip("*")
        wider = {stem[:n] + mark for n in range(PREFIXES[0], len(stem) + 1) for mark in ("*", "**")[:1 + term.endswith("**")]}
        wider = (wider - {term}) & good
        if any(counts[w][0] > counts[term][0] for w in wider):
            redundant.add(term)
        else:
            redundant |= wider
    return sorted(good - redundant, key=lambda t: (-counts[t][0], t))[:FOUND_VOTERS]


def useful(votes: np.ndarray, labels: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which voters to keep: those on a twentieth of the toxic texts, and those that find others.

    ``texts`` says how many texts each row of votes and labels stands for.
    A word that is typical only of one much-copied toxic text finds nothing new.
    """
    toxic, texts = votes[labels == 1], texts[labels == 1]
    support = texts @ toxic
    keep = support >= max(3, 0.05 * texts.sum())
    missed = ~toxic[:, keep].any(1)
    for j in np.argsort(-support, kind="stable"):
        if not keep[j] and texts[toxic[:, j].astype(bool) & missed].sum() >= max(3, texts.sum() // 200):
            keep[j] = True
            missed &= toxic[:, j] == 0
    return keep


def label_model(votes: np.ndarray, labels: np.ndarray, texts: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability that a text is toxic, from its votes alone.

    ``votes`` is a 0/1 matrix of vote patterns by voters; its last column is the voter that
    speaks up when no other does. ``texts`` counts the texts of each row. Accuracies start
    from the labels and are re-estimated from the posteriors; the labels stay as prior counts,
    but have no say on their own texts. Where several voters speak up, their evidence
    counts for less the more they correlate within the toxic texts.
    """
    posterior = labels.astype(float)
    for _ in range(rounds):
        belief = 0.5 * (posterior + labels)
        bad, fine = texts * belief, texts * (1 - belief)
        share = np.clip(bad.sum() / texts.sum(), 1e-6, 1 - 1e-6)
        hit = (votes.T @ bad + 0.5) / (bad.sum() + 1)
        alarm = (votes.T @ fine + 0.05) / (fine.sum() + 1)
        spread = np.sqrt(np.clip(hit * (1 - hit), 1e-9, None))
        together = (votes * bad[:, None]).T @ votes / max(bad.sum(), 1e-9) - np.outer(hit, hit)
        correlation = np.clip(together / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 0)
        repeated = ((votes @ correlation) * votes).sum(1) / np.clip(votes.sum(1), 1, None)
        evidence = votes @ np.log(hit / alarm) / (1 + repeated)
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, texts: np.ndarray, rounds: int = 25,
               penalty: float = 0.002) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, each row weighted by its texts, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.diag([penalty] * votes.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (texts * (p - target)) + ridge @ w
        w -= np.clip(np.linalg.solve((x * (texts * (p * (1 - p) + 1e-6))[:, None]).T @ x + ridge, slope), -4, 4)
    return w[:-1], float(w[-1])


def unseen_weight(usual: float, bias: float) -> float:
    """The weight of an insult that the sample lacks: the usual one, but never enough to call a text toxic alone."""
    return max(0.0, min(usual, -0.9 * bias))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit the voters, the label model and the classifier.

    About ``fit_rows`` labelled rows are used, chosen by the hash of their text; rows
    without a label are left out and null texts count as empty. Without a toxic row only
    the general lexicon votes.
    """
    rows = labelled.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                           F.col(label_col).cast("int").alias("label")).where("label is not null")
    total = max(1, rows.count())
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < int(1e6 * min(1, fit_rows / total))
    sample = rows.where(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found[label == 1].update(terms(words_of(text)))
        names = list(found[0].keys() | found[1].keys())
        for i in range(0, len(names), 100_000):
            own = names[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([found[1][t] for t in own], pa.int64()),
                                              pa.array([found[0][t] for t in own], pa.int64())], names=["term", "bad", "fine"])

    toxic = sample.where("label = 1").count()
    counted = (sample.mapInArrow(count, "term string, bad long, fine long").groupBy("term")
               .agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
               .where((F.col("bad") >= max(3, toxic // 200)) & (F.col("bad") >= 9 * F.col("fine"))))
    # At most a few thousand terms: each is in 0.5 % of the sampled toxic texts.
    found = choose_voters({r["term"]: (r["bad"], r["fine"]) for r in counted.toLocalIterator()}, toxic)
    voters = {t: i for i, t in enumerate(dict.fromkeys([*found, *INSULTS]))}
    lengths = prefix_lengths(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [votes_on(words_of(t), voters, lengths) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32())), batch.column(1)], names=["votes", "label"])

    # Texts with equal votes and labels are one row, so copies of a text take no memory.
    patterns = sample.mapInArrow(vote, "votes array<int>, label int").groupBy(
        "votes", (F.col("label") == 1).alias("toxic")).count().collect()
    if not patterns:
        return ToxicityModel(voters, np.full(len(voters), unseen_weight(4.0, -2.0)), -2.0)
    patterns.sort()
    matrix = np.zeros((len(patterns), len(voters)))
    for row, p in zip(matrix, patterns, strict=True):
        row[p["votes"]] = 1
    labels, texts = np.array([[p["toxic"], p["count"]] for p in patterns], float).T
    keep = useful(matrix, labels, texts) | (np.isin(list(voters), INSULTS) & matrix.any(0))
    matrix = matrix[:, keep]
    silent = 1 - matrix.any(1, keepdims=True)
    weights, bias = fit_linear(matrix, label_model(np.hstack([matrix, silent]), labels, texts), texts)
    usual = float(np.median(weights)) if len(weights) else 4.0
    names = [v for v, k in zip(voters, keep, strict=True) if k]
    unseen = [v for v in INSULTS if v not in names]
    return ToxicityModel({v: i for i, v in enumerate([*names, *unseen])},
                         np.append(weights, [unseen_weight(usual, bias)] * len(unseen)), bias)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability from 0 to 1 that each whole text is toxic.

    Null texts count as empty and score as texts on which no voter speaks up. Rows are
    kept one for one; other columns are left out.
    """
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for batch in batches:
            scores = [rate(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""
    schema = StructType([StructField("row", docs.select(F.struct("*").alias("row")).schema[0].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                keep = [rate(text.as_py()) < threshold for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(keep, pa.bool_()))], names=["row"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), text.alias("text")).mapInArrow(run, schema).select("row.*")
