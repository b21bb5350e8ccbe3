"""Licence notices inside documents.

Texts are read in overlapping windows as long as the templates. MinHash bands of a window
look up templates; a window without any shingle of a template can share no MinHash value
with it and is passed over. A template found so counts as present only if the words around
the window really contain most of its shingles. Statements such as "licensed under the MIT
License" are told by the name of the licence in them, and very short notices match exactly.
"""

from __future__ import annotations

import pkgutil
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

#: Short public licence notices by SPDX identifier, as authors paste them into texts.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "All-rights-reserved": ("All rights reserved.",),
}
#: Licences whose full text is in the folder license_texts.
FULL_TEXTS = ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")


#: What is between a licence's name and its version.
VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)?[ -]?"


def gnu(words: str, short: str, version: str) -> str:
    """Pattern of a GNU licence's name with its version."""
    return rf"(?:{words} licen[cs]e(?: {short})?|{short}){VERSION}{version}"


def commons(words: str, short: str) -> str:
    """Pattern of the name of a Creative Commons licence, version 4.0."""
    return rf"(?:creative commons {words}(?: international)?(?: public)?(?: licen[cs]e)?(?: version)?|cc[ -]{short})[ -]4.0"


GPL, LGPL = r"(?<!lesser )(?<!library )(?<!affero )general public", "lesser general public"
#: How statements name licences, in lower case and with single spaces for punctuation.
NAMES = {
    "Apache-2.0": r"apache(?: software)?(?: licen[cs]e)?(?: version| v)?[ -]v?2(?:\.0)?",
    "MIT": r"(?:mit|expat)(?: licen[cs]e|-licen[cs]e)|(?<=licensed under )mit|(?<=identifier )mit",
    "ISC": r"isc licen[cs]e|(?<=identifier )isc",
    "BSD": r"bsd(?:-[0-4]-clause)?",
    "MPL-2.0": r"(?:mozilla public licen[cs]e|mpl)(?: version| v)?[ -]?v?2(?:\.0)?",
    "GPL-2.0": gnu(GPL, "gpl", r"v?2(?:\.0)?"),
    "GPL-3.0": gnu(GPL, "gpl", r"v?3(?:\.0)?"),
    "GPL": rf"(?:{GPL} licen[cs]e|gpl)(?! gpl|{VERSION}v?[1-3])",
    "LGPL-2.1": gnu(LGPL, "lgpl", r"v?2\.1"),
    "LGPL-3.0": gnu(LGPL, "lgpl", r"v?3(?:\.0)?"),
    "LGPL": rf"(?:{LGPL} licen[cs]e|lgpl)(?! lgpl|{VERSION}v?[1-3])",
    "CC0-1.0": r"cc0(?:[ -]1\.0)?|creative commons zero",
    "CC-BY-4.0": commons("attribution", "by"),
    "CC-BY-SA-4.0": commons("attribution[ -]share-?alike", "by-sa"),
    "CC-BY-NC-4.0": commons("attribution[ -]non-?commercial", "by-nc"),
}
STATEMENTS = {name: re.compile(rf"\b(?:under|spdx-license-identifier) (?:[^ ]+ ){{0,6}}?(?:{pattern})(?![^ ])")
              for name, pattern in NAMES.items()}
#: What is put under a licence; other things run, build or suffer under what only sounds like one.
GRANTED = re.compile(r"(?:licen[cs]ed|sublicen[cs]ed|relicen[cs]ed|released|distributed|redistributed|available|published|shared|provided|"
                     r"offered|covered|used|issued|contributed|open-sourced)(?: [^ ]+){0,2} $")
#: Words that deny the statement after them.
DENIED = re.compile(r"\b(?:not|never|no longer|neither|nor|cannot|(?:is|are|was|were|has|have)n t)(?: [^ ]+){0,3} $")
SHINGLE_WORDS, CONTAINMENT = 5, 0.8
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: A window is a whole template long and starts at most an eighth of that from it. With four
#: fifths of the template in it, the Jaccard similarity is at least (0.8 - 1/8) / (2 - 0.8 + 1/8).
STRIDES = 8
LEAST_SIMILARITY = (CONTAINMENT - 1 / STRIDES) / (2 - CONTAINMENT + 1 / STRIDES)
ROWS = 2
#: Enough bands that such a window misses its template less than once in a hundred thousand times.
BANDS = int(np.ceil(np.log(1e-5) / np.log(1 - LEAST_SIMILARITY ** ROWS)))

Shingle = tuple[str, ...]


def words_of(text: str) -> list[str]:
    """The words of a text, lower-cased and without punctuation."""
    return WORD.findall(text.lower())


def shingles(words: list[str]) -> list[Shingle]:
    """The word shingles of a text."""
    return list(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))


def known_notices() -> dict[str, tuple[str, ...]]:
    """The short notices and the full licence texts."""
    full = {name: pkgutil.get_data("sieve.llm", f"license_texts/{name}.txt").decode() for name in FULL_TEXTS}
    return {name: NOTICES.get(name, ()) + ((full[name],) if name in full else ()) for name in NOTICES | full}


@lru_cache(maxsize=2)
def templates_of(notices: tuple[tuple[str, tuple[str, ...]], ...]) -> Templates:
    """The index over some notices, made once in each process."""
    return Templates(dict(notices))


class Templates:
    """MinHash index over the notices."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]]):
        from xxhash import xxh64_intdigest

        texts = [(name, words_of(text)) for name, own in notices.items() for text in own]
        if any(not words for _, words in texts):
            raise ValueError("notices need at least one word")
        self.short = [(name, f" {' '.join(words)} ") for name, words in texts if len(words) < SHINGLE_WORDS]
        self.templates = [(name, list(dict.fromkeys(own))) for name, words in texts if (own := shingles(words))]
        self.users: dict[Shingle, list[int]] = {}
        for i, (_, own) in enumerate(self.templates):
            for s in own:
                self.users.setdefault(s, []).append(i)
        self.known = {s for _, own in self.templates for s in own}
        self.hash = lambda s: np.array([xxh64_intdigest(" ".join(s), seed) for seed in range(BANDS * ROWS)], np.uint64)
        self.hashes = {s: self.hash(s) for s in self.known}
        self.bands: dict[tuple[int, bytes], set[int]] = {}
        for i, (_, own) in enumerate(self.templates):
            for key in self.keys(own):
                self.bands.setdefault(key, set()).add(i)

    def keys(self, window: list[Shingle]) -> list[tuple[int, bytes]]:
        low = np.min([self.hashes[s] if s in self.hashes else self.hash(s) for s in window], axis=0)
        return [(b, part.tobytes()) for b, part in enumerate(low.reshape(BANDS, ROWS))]

    def find(self, text: str) -> dict[str, tuple[float, int]]:
        """The notices in a text, each with its containment and the number of its first word."""
        words = words_of(text)
        own = shingles(words)
        found: dict[str, tuple[float, int]] = {}
        plain = f" {' '.join(words)} "
        for name, notice in self.short:
            if (at := plain.find(notice)) >= 0:
                found[name] = (1.0, plain.count(" ", 0, at))
        # Only a template that has enough of its shingles anywhere in the text can be in a window.
        shared = Counter(i for s in self.users.keys() & set(own) for i in self.users[s])
        likely = {i for i, n in shared.items() if n >= CONTAINMENT * len(self.templates[i][1])}
        for length in sorted({len(self.templates[i][1]) for i in likely}):
            hits = [at for at, s in enumerate(own) if any(i in likely for i in self.users.get(s, ()))]
            step = max(1, length // STRIDES)
            starts = {s for i in hits for s in range(max(0, -(-(i - length + 1) // step) * step), i + 1, step)}
            for start in sorted(starts):
                near = set(own[max(0, start - step):start + length + step])
                for i in set().union(*(self.bands.get(k, ()) for k in self.keys(own[start:start + length]))):
                    name, template = self.templates[i]
                    share = len(near.intersection(template)) / len(template)
                    if share >= CONTAINMENT and share > found.get(name, (0.0, 0))[0]:
                        found[name] = (share, start)
        return found


def statements(text: str) -> dict[str, tuple[float, int]]:
    """The licences that a text says it is under, each with 1.0 and the number of the statement's first word."""
    if "under" not in (lower := text.lower()) and "spdx" not in lower:
        return {}
    plain = " ".join(WORD.findall(lower))
    found = {}
    for name, pattern in STATEMENTS.items():
        for m in pattern.finditer(plain):
            before = plain[max(0, m.start() - 80):m.start()]
            if not DENIED.search(before) and ("licen" in m[0] or GRANTED.search(before)):
                found[name] = (1.0, plain.count(" ", 0, m.start()))
                break
    return found


def find_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row for each document and licence whose notice is in its text.

    Without ``notices``, the known short notices, full licence texts and statements are looked for.
    Returns the id column, ``license``, ``containment`` (the share of the notice's
    shingles found, at least 0.8) and ``word``, the number of the first word of the window
    where it is best. Null and empty texts have no licence; repeated rows give repeated
    results; other columns are left out.
    """
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("license", StringType()),
                         StructField("containment", DoubleType()), StructField("word", IntegerType())])

    wanted = tuple((name, tuple(texts)) for name, texts in (known_notices() if notices is None else notices).items())

    def find(text: str) -> dict[str, tuple[float, int]]:
        found = templates_of(wanted).find(text)
        if notices is None:
            found = statements(text) | found
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, name, *at) for row, text in enumerate(batch.column(1))
                     for name, at in sorted(find(text.as_py() or "").items())]
            rows, names, shares, words = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                                              pa.array(shares, pa.float64()), pa.array(words, pa.int32())], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
