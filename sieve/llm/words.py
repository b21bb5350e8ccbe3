"""Splitting texts into words that a tokenizer can encode one at a time.

Tokenizers cut a text into pieces before they merge characters, and never merge
across those cuts. A cut at the border between a visible character and the white
space after it is always one of them, so a text's ids are the ids of its words,
one after the other. Encoding each distinct word once is then enough.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Before white space that follows a visible character. Characters that regular expression
#: engines disagree on (separators, the Mongolian vowel separator) never start a cut.
WORD_START = r"(?U)(?<=[^\s\x1c-\x1f᠎​﻿])(?=[ \t\n\r])"

#: Word occurrences expanded to ids at once, which bounds a task's memory.
SLICE_WORDS = 1_000_000

#: Between words of tokenizers that drop white space.
BETWEEN = r"[\x20\x09-\x0D]+"

#: Gives all ids of a list of words, and where in them each word's ids start and how many there are.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def words_of(text: Column) -> Column:
    """The words of a text, each with the white space before it; null counts as empty."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), WORD_START)


def bare_words_of(text: Column) -> Column:
    """The words of a text without white space, for tokenizers that drop it."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN)


def encoded_documents(words: pa.ListArray, encode: Encoder) -> Iterator[np.ndarray]:
    """The ids of each document of a batch.

    The batch's distinct words form a table that is encoded once; ids come back to
    each occurrence by the word's position in that table.
    """
    bounds = words.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    coded = words.flatten().dictionary_encode()
    table, starts, lengths = encode(coded.dictionary.to_pylist())
    at = coded.indices.to_numpy()
    first = 0
    while first < len(words):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_WORDS, "right")) - 1)
        own = at[bounds[first]:bounds[last]]
        n = lengths[own]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        ids = table[np.repeat(starts[own] - (ends - n), n) + np.arange(total)]
        cuts = np.concatenate(([0], ends))[bounds[first:last + 1] - bounds[first]]
        for a, b in itertools.pairwise(cuts):
            yield ids[a:b]
        first = last
