"""Encoding distinct words with a tokenizer that lower-cases and drops white space."""

from __future__ import annotations

import itertools
import os

import numpy as np

from sieve.llm.bpe import byte_symbols


#: Punctuation that forms one piece after a word and is no part of a contraction or a special token.
MARKS = ".,;:!?*#$%&()-/\""


def word_encoder(tokenizer_json: str):
    """Encodes lists of words without white space, as the tokenizer encodes a text of them.

    ASCII and precomposed Latin-1 letters pass the normaliser and the pre-tokenizer as one
    lower-cased piece, and punctuation after them as another, so such words go to the
    merges directly, each distinct piece once. All others take the tokenizer's whole way.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge = tokenizer.model.tokenize
    symbol = {b: s for s, b in byte_symbols().items()}
    letters = [chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100))]
    plain = {ord(c): "".join(symbol[b] for b in c.encode()) for c in letters}
    plain |= {ord(c.upper()): plain[ord(c)] for c in letters if len(c.upper()) == 1 and ord(c.upper()) < 0x100}
    known = set(map(chr, plain))

    merged: dict[str, list[int]] = {}

    def piece(text: str) -> list[int]:
        if text not in merged:
            merged[text] = [t.id for t in merge(text)]
        return merged[text]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        merged.clear()
        ids: list[list[int] | None] = []
        for word in words:
            stem = word.rstrip(MARKS)
            if known.issuperset(stem):
                own = piece(stem.translate(plain)) if stem else []
                ids.append(own + piece(word[len(stem):]) if len(stem) < len(word) else own)
            else:
                ids.append(None)
        others = [i for i, own in enumerate(ids) if own is None]
        for i, found in zip(others, tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False),
                            strict=True):
            ids[i] = found.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        return flat, np.cumsum(lengths) - lengths, lengths

    return encode

