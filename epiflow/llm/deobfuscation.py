"""Noisy-channel restoration of disguised words.

A disguised word is read as a lattice: a digit or sign may stand for letters it resembles, a
letter written three times or more for one or two of it, and a gap between single characters set
apart for nothing or for the end of a word. Viterbi decoding picks the most likely path under a
character trigram model of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import text_or_empty

#: Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}

#: Letters of the model: a to z, then the Latin-1 letters; everything else is a word boundary.
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
_CODE = {c: i + 1 for i, c in enumerate(_LETTERS)}
_TABLE = bytes(_CODE.get(chr(b).lower(), 0) for b in range(256))
_SIZE = 64
_SMOOTH = 0.1
#: Words whose reading a worker process remembers.
KEPT_WORDS = 200_000

SPACED = re.compile(r"(?<![^\s(\"'])(?:[^\s][ .*_-]){3,}[^\s](?![^\s.,;:?!)\"'])")
_EDGES = ".,;:?\"'()[]{}<>*_-…«»“”"


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter trigram occurs in the whole corpus.

    Every task sums up its own counts first; a table of at most 64**3 sums reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                text = " ".join(["", *batch.column(0).slice(lo, 200).to_pylist(), ""])
                c = np.frombuffer(text.encode("latin-1", "replace").translate(_TABLE), np.uint8).astype(np.int32)
                total += np.bincount((c[:-2] * _SIZE + c[1:-1]) * _SIZE + c[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "n"])

    parts = docs.select(text_or_empty().alias("text")).mapInArrow(run, "trigram long, n long")
    counts = np.zeros(_SIZE**3)
    for row in parts.groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    return counts.reshape(_SIZE, _SIZE, _SIZE)


def trigram_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probabilities of the third letter after the first two."""
    return np.log(counts.sum(2, keepdims=True) + _SMOOTH * _SIZE) - np.log(counts + _SMOOTH)


def readings(word: str, spaced: bool = False) -> Iterator[tuple[str, ...]]:
    """What each part of a disguised word may stand for; in a ``spaced`` one, words may end anywhere."""
    for place, (char, run) in enumerate(groupby(word)):
        n = len(list(run))
        if spaced and place:
            yield "", " "
        if char in LOOKALIKES:
            letters = tuple(LOOKALIKES[char])
            yield from [letters] * n if n < 3 else [letters + tuple(2 * c for c in letters)]
        elif char not in _CODE:
            yield ("",)
        elif n > 2:
            yield char, 2 * char
        else:
            yield (2 * char, f"{char} {char}") if spaced and n == 2 else (n * char,)


def decode(word: str, costs: np.ndarray, spaced: bool = False) -> str:
    """The most likely reading of a disguised lower-case word of any length.

    ``spaced`` says that the characters stood apart; the reading can then be several words.
    """
    paths: dict = {(0, 0): (0.0, None)}
    for options in readings(word, spaced):
        best: dict = {}
        for start, (cost, path) in paths.items():
            for option in options:
                state, total = start, cost
                for letter in option:
                    c = _CODE.get(letter, 0)
                    total += costs[state[0], state[1], c]
                    state = (state[1], c)
                if state not in best or total < best[state][0]:
                    best[state] = (total, (path, option))
        paths = best
    _, last = min((cost + costs[state[0], state[1], 0], state) for state, (cost, _) in paths.items())
    path, parts = paths[last][1], []
    while path:
        path, part = path
        parts.append(part)
    return "".join(reversed(parts))


def disguised(word: str) -> bool:
    """Whether a word mixes letters with lookalikes, or has a letter three times in a row."""
    letters = sum(c in _CODE for c in word)
    if letters and letters < len(word):
        return any(c in LOOKALIKES for c in word)
    return any(a == b == c for a, b, c in zip(word, word[1:], word[2:]))


class Restorer(dict):
    """Maps a word as written in lower case to its restored form, without marks at its edges."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs

    def __missing__(self, written: str) -> str:
        word = written.rstrip("!").strip(_EDGES)
        if disguised(word):
            word = decode(word, self._costs)
        if len(self) > KEPT_WORDS:
            self.clear()
        self[written] = word
        return word

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a whole text; spaced characters count as one word, too."""
        text = text.lower()
        found = set(map(self.__getitem__, set(text.split())))
        for run in SPACED.findall(text):
            word = "".join(c for c in run if c not in " .*_-")
            found.add(self[word])
            if any(c in _CODE for c in word):
                found.update(decode(word, self._costs, spaced=True).split())
        return found
