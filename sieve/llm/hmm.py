"""A hidden Markov language model over whole corpora.

Frequent words are symbols of their own; every other word belongs to a symbol that it
shares with words of the same ending. A text's probability is that of its symbols, by the
scaled forward recursion, times each word's probability within its symbol. Word counts
cover the whole training text. Training is Baum-Welch: each task adds up expected counts
over its texts, Spark sums them, and only the sums, a few numbers for each state and
symbol, reach the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sieve.session import cut_lineage

STATES = 8
#: Words that are symbols of their own, and symbols for the endings of all others.
OWN_SYMBOLS, SHARED_SYMBOLS = 2000, 64
#: Words whose counts every task holds; the counts of all others are joined. Words over the length are never held.
HELD_WORDS, HELD_LENGTH = 32_768, 64
ROUNDS = 4
#: Tokens that one step of the recursions holds in memory.
BATCH_TOKENS = 300_000
#: Stands for the end of a text. White space is in no word.
END = "\n"


def tokens(text: bytes) -> list[bytes]:
    """A text's words, A-Z lower-cased, and the end."""
    return [*text.lower().split(), END.encode()]


def ending(word: bytes) -> int:
    """The shared symbol of a word, by its last two bytes."""
    return zlib.crc32(word[-2:]) % SHARED_SYMBOLS


@dataclass
class States:
    """Start, transition and emission probabilities; emissions are symbols by states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_states(frequencies: np.ndarray, seed: int = 7) -> States:
    """States that mostly last and emit the symbols' frequencies, each bent its own way."""
    noise = np.exp(np.random.default_rng(seed).normal(0, 1, (len(frequencies), STATES)))
    emit = frequencies[:, None] * noise
    move = np.full((STATES, STATES), 0.05 / (STATES - 1))
    np.fill_diagonal(move, 0.95)
    return States(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))


def groups(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length together, their symbols ordered by position.

    Gives the texts' numbers, the symbols (all first ones, then all second ones ...), how
    many texts reach each position, and to which text each symbol belongs.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    sizes = np.cumsum(lengths[order])
    first = 0
    while first < len(order):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + BATCH_TOKENS, "right")))
        own = order[first:last]
        n = lengths[own]
        position = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        by_position = np.argsort(position, kind="stable")
        yield (own, np.concatenate([texts[i] for i in own])[by_position], np.bincount(position),
               np.repeat(np.arange(len(own)), n)[by_position])
        first = last


def forward(states: States, symbols: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward recursion: emissions, state beliefs and scale of every symbol."""
    emit = states.emit[symbols]
    belief, scale = np.empty_like(emit), np.empty(len(emit))
    at, before = 0, None
    for n in active.tolist():
        own = emit[at:at + n] * (states.start if before is None else before[:n] @ states.move)
        total = own.sum(1)
        own /= total[:, None]
        belief[at:at + n], scale[at:at + n] = own, total
        before, at = own, at + n
    return emit, belief, scale


def expected_counts(states: States, symbols: np.ndarray, active: np.ndarray) -> States:
    """Baum-Welch counts of a group of texts."""
    emit, belief, scale = forward(states, symbols, active)
    emit /= scale[:, None]
    move, at, ahead = np.zeros_like(states.move), len(symbols), None
    for n in reversed(active.tolist()):
        at -= n
        later = np.ones((n, STATES))  # how well each state explains what follows
        if ahead is not None:
            move += belief[at:at + len(ahead)].T @ ahead
            later[:len(ahead)] = ahead @ states.move.T
        ahead = emit[at:at + n] * later
        belief[at:at + n] *= later
    return States(belief[:active[0]].sum(0), move * states.move,
                  np.stack([np.bincount(symbols, belief[:, k], len(states.emit)) for k in range(STATES)], 1))


def _count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every distinct token of the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                found.update(tokens(text.as_buffer().to_pybytes()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()),
                                              pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``training`` holds and score every row.

    Returns one row per input row: the id column, ``training``, ``n_tokens`` (words and
    the end), ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score`` (log10
    probability by the hidden Markov model). A null text counts as empty and a null
    condition as false. Without training texts every frequency is zero, and scores follow
    from the smoothing alone. Other columns are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = cut_lineage(spark, _count_words(rows.where("training")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held = cut_lineage(spark, counts.where(F.length("word") <= HELD_LENGTH).orderBy(F.desc("n"), "word").limit(HELD_WORDS),
                       "frequent-words").orderBy(F.desc("n"), "word").collect()
    known = {r["word"].encode(): r["n"] for r in held}
    known.setdefault(END.encode(), 0)
    own = list(dict.fromkeys([END.encode(), *known]))[:OWN_SYMBOLS]
    symbol = {w: i for i, w in enumerate(own)}
    shared = _shared_totals(counts, symbol)
    frequencies = np.array([known[w] for w in own] + [0] * (OWN_SYMBOLS - len(own)) + [n for n, _ in shared], float) + 0.5
    frequencies /= frequencies.sum()
    # The probability of a word within its symbol is (count + 1) / (all counts + distinct words + 1).
    within = np.log10([n + v + 1 for n, v in shared])
    log_count = {w: float(np.log10(n + 1)) for w, n in known.items()}

    key = F.xxhash64("id", "text", "training")
    schema = StructType([StructField("key", LongType()), StructField("id", docs.schema[id_col].dataType)])
    schema = schema.add("training", "boolean").add("n_tokens", "long").add("n_held", "long").add("held_log", "double") \
        .add("within_log", "double").add("symbols", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = dict(symbol)
        for batch in batches:
            found = []
            for text in batch.column(3):
                words = tokens(text.as_buffer().to_pybytes())
                for w in set(words).difference(codes):
                    codes[w] = OWN_SYMBOLS + ending(w)
                ids = np.fromiter(map(codes.__getitem__, words), np.uint16, len(words))
                logs = [log_count[w] for w in words if w in log_count]
                own_logs = sum(log_count[w] for w in words if codes[w] < OWN_SYMBOLS)
                spread = float(within[ids[ids >= OWN_SYMBOLS] - OWN_SYMBOLS].sum())
                found.append((len(words), sum(1 for w in words if known.get(w)), sum(logs), -own_logs - spread, ids.tobytes()))
            if len(codes) > 1_000_000:
                codes = dict(symbol)
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()),
                                                  strict=True))], names=schema.names)

    coded = cut_lineage(spark, rows.select(key.alias("key"), "id", "training", "text").mapInArrow(encode, schema), "symbols")
    states = train(coded.where("training").select("symbols"), frequencies)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column(batch.num_columns - 1)]
            logs = np.zeros(len(texts))
            for numbers, symbols, active, text in groups(texts):
                logs[numbers] = np.bincount(text, np.log10(forward(states, symbols, active)[2]), len(numbers))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(logs)], names=[*batch.schema.names[:-1], "hmm_log"])

    hidden = StructType([*schema.fields[:-1]]).add("hmm_log", "double")
    rest = _other_words(rows.select(key.alias("key"), "text"), counts, frozenset(known))
    base = float(np.log10(total + distinct + 1))
    logs = F.col("held_log") + F.col("rest_log")
    return coded.mapInArrow(likelihood, hidden).join(rest, "key").select(
        F.col("id").alias(id_col), "training", "n_tokens", (F.col("n_held") + F.col("n_rest")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("hmm_log") + F.col("within_log") + logs).alias("score"))


def _shared_totals(counts: DataFrame, symbol: dict[bytes, int]) -> list[tuple[int, int]]:
    """For each shared symbol, the count of all its words and how many distinct ones there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, distinct = np.zeros(SHARED_SYMBOLS, np.int64), np.zeros(SHARED_SYMBOLS, np.int64)
        for batch in batches:
            for word, count in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if word not in symbol:
                    n[k := ending(word)] += count
                    distinct[k] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(SHARED_SYMBOLS), pa.int32()), pa.array(n), pa.array(distinct)],
                                         names=["symbol", "n", "words"])

    sums = counts.select("word", "n").mapInArrow(run, "symbol int, n long, words long").groupBy("symbol").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words"))
    found = {r["symbol"]: (r["n"], r["words"]) for r in sums.collect()}
    return [found.get(k, (0, 0)) for k in range(SHARED_SYMBOLS)]


def _other_words(texts: DataFrame, counts: DataFrame, known: frozenset[bytes]) -> DataFrame:
    """For each text ``key``, what its words outside ``known`` add: ``n_rest`` and ``rest_log``.

    Every text also has a row without a word, by which sums over repeated rows are divided.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words, times = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = Counter(w for w in tokens(text.as_buffer().to_pybytes()) if w not in known)
                keys += [key] * (len(own) + 1)
                words += [None, *own]
                times += [1, *own.values()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(words, pa.binary()).cast(pa.string()),
                                              pa.array(times, pa.int32())], names=["key", "word", "times"])

    occurrences = texts.mapInArrow(run, "key long, word string, times int")
    markers = F.col("word").isNull()
    joined = occurrences.join(counts.where(F.col("word").isNotNull()), "word", "left")
    copies = F.sum(F.when(markers, 1).otherwise(0))
    return joined.groupBy("key").agg(
        (F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)) / copies).cast("long").alias("n_rest"),
        (F.sum(F.when(markers, 0.0).otherwise(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))) / copies)
        .alias("rest_log"))


def train(texts: DataFrame, frequencies: np.ndarray, rounds: int = ROUNDS) -> States:
    """Baum-Welch over all texts (packed 16-bit symbols in the first column)."""
    states = first_states(frequencies)
    size = len(frequencies)
    for _ in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], states: States = states) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + STATES + 1, STATES))
            for batch in batches:
                for _, symbols, active, _ in groups([np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column(0)]):
                    found = expected_counts(states, symbols, active)
                    total += np.vstack([found.emit, found.move, found.start])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T.copy())],
                                             names=["row", *(f"s{k}" for k in range(STATES))])

        columns = [f"s{k}" for k in range(STATES)]
        sums = texts.mapInArrow(run, "row int, " + ", ".join(f"{c} double" for c in columns)).groupBy("row").agg(
            *(F.sum(c).alias(c) for c in columns)).collect()
        total = np.zeros((size + STATES + 1, STATES))
        for r in sums:
            total[r["row"]] = r[1:]
        emit = total[:size] + frequencies[:, None]  # one token's worth of the overall frequencies
        move, start = total[size:-1] + 0.01, total[-1] + 0.01
        states = States(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return states
