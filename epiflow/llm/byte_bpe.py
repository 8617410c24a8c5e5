"""Byte-level BPE encoding and decoding with the ``tiktoken`` library and a local rank file.

Long texts are encoded in parts. A part ends where a run of white space begins: no match of the
split pattern that started before that point reaches over it, so the ids are those of the whole
text, while the memory of one call stays bounded. Decoding joins raw bytes, so an id that ends in
the middle of a character is no problem.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import text_or_empty
from epiflow.llm.tokens import WHITE

#: Splits a text before byte pairs are merged; matches are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PART_CHARS = 20_000
_SAFE = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")

DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


@functools.lru_cache(maxsize=2)
def encoding(rank_file: bytes):
    """The encoding of a rank file's content: base64 of a token and its rank on each line."""
    import tiktoken

    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe boundaries into parts of ``size`` characters or a little more."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(enc, text: str) -> np.ndarray:
    """The ids of a whole text, as unsigned 32-bit integers."""
    ids = [np.array(enc.encode_ordinary(p), "<u4") for p in parts(text)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def decode(enc, ids: np.ndarray) -> bytes:
    """The bytes that ``ids`` stand for."""
    return enc.decode_bytes(ids.tolist())


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every row gives one row,
    repeated ids and null ids too; a null text counts as empty and has no ids.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks.value)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                ids = encode(enc, text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_bytes.append(hashlib.sha256(decode(enc, ids)).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, DIGEST_SCHEMA)
