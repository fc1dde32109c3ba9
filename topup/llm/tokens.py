"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library.

This is for tokenizers of lower-case words that drop white space: they give every
blank-separated piece of a text the same ids wherever it stands, so each worker encodes a
piece once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np

# Read in the task, so that every machine resolves its own folder.
WORD_TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"

# Distinct pieces a worker remembers before it starts afresh (about 200 MB).
REMEMBERED_PIECES = 800_000

# Characters encoded at a time, which bounds the worker's memory.
SLICE_CHARS = 4_000_000


# A comma or full stop that ends a word is a token of its own.
WORD_END = re.compile(r"(?<=[a-z])([,.])(?=[ \n])")


def pieces_of(text: str) -> list[str]:
    """Parts of a text that can be encoded one by one, as few different ones as possible."""
    if text.isascii() and "<|" not in text:  # special tokens are told from text by their case
        text = text.lower()
    return WORD_END.sub(r" \1", text).replace("\n", " ").split(" ")


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(os.path.expandvars(tokenizer_file))
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._pool = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        # Plain lower-case words pass normalisation and splitting unchanged, so the model
        # alone gives their ids.
        plain = [p.isascii() and p.isalpha() and p.islower() for p in pieces]
        other = iter(self._tokenizer.encode_batch(
            [p for p, x in zip(pieces, plain) if not x], add_special_tokens=False))
        tokenize = self._tokenizer.model.tokenize
        found = [[t.id for t in tokenize(p)] if x else next(other).ids
                 for p, x in zip(pieces, plain)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        starts = len(self._pool) + np.cumsum(lengths) - lengths
        self._rows.update(zip(pieces, range(len(self._rows), len(self._rows) + len(pieces))))
        self._pool = np.concatenate([self._pool, ids])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each text.

        A null text is an empty one.
        """
        if len(self._rows) > self._remembered:
            self._forget()
        pieces: list[str] = []
        ends = np.empty(len(texts) + 1, np.int64)
        ends[0] = 0
        for i, text in enumerate(texts):
            if text:
                pieces += pieces_of(text)
            ends[i + 1] = len(pieces)
        rows = np.fromiter(map(self._rows.get, pieces, repeat(-1)), np.int64, len(pieces))
        unseen = np.flatnonzero(rows < 0)
        if len(unseen):
            missing = [pieces[i] for i in unseen]
            self._learn(list(dict.fromkeys(missing)))
            rows[unseen] = [self._rows[p] for p in missing]
        lengths = self._lengths[rows]
        placed = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(self._starts[rows] - placed[:-1], lengths)
        take += np.arange(len(take))
        return self._pool[take], np.diff(placed[ends])


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(tokenizer_file)


def slices(texts, most_chars: int = SLICE_CHARS):
    """(start, list of texts) of an Arrow string column, each of about ``most_chars``."""
    import pyarrow.compute as pc

    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    group = np.cumsum(sizes, dtype=np.int64) // most_chars
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield a, texts.slice(a, b - a).to_pylist()
