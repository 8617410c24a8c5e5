"""Fast exact encoding with a ``tokenizers`` vocabulary file.

Neither a byte-level nor a word-level vocabulary merges across the start of a run of white
space, or between a letter and a punctuation mark, so a text can be cut there and each distinct
piece encoded once. Words repeat, which makes this several times faster than encoding every text
anew, with the same ids.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

#: Characters with the Unicode property White_Space.
WHITE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Digits and letters that every Unicode version since 4.0 has as such.
_PLAIN = "0-9A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u02af"
#: A run of plain letters and digits before white space or ASCII punctuation, or else all up to white space.
_PIECE = f"(?:[{_PLAIN}]++(?=[!-/:-@\\[-`{{-~{WHITE}]|\\Z)|[^{WHITE}]+)"
WITH_SPACE = re.compile(f"[{WHITE}]*{_PIECE}|[{WHITE}]+")
WORDS_ONLY = re.compile(_PIECE)

#: Pieces kept between texts, and the longest piece worth keeping.
KEPT_PIECES, KEPT_LENGTH = 600_000, 48


class PieceEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; as a dict, it holds known pieces.

    ``definition`` is the content of a ``tokenizers`` JSON file. ``keeps_space`` says whether
    white space becomes part of the ids. Special tokens are treated as ordinary text.
    """

    def __init__(self, definition: str, keeps_space: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._split = (WITH_SPACE if keeps_space else WORDS_ONLY).findall
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= KEPT_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self._split(text)))


@functools.lru_cache(maxsize=2)
def piece_encoder(definition: str, keeps_space: bool) -> PieceEncoder:
    """One encoder for each vocabulary and worker process."""
    return PieceEncoder(definition, keeps_space)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
