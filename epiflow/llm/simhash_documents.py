"""Near-duplicate documents: SimHash over word shingles with covering locality-sensitive hashing.

Every pair of fingerprints within the radius shares at least one masked key, so no link is lost.
Copies are compared once: buckets hold distinct fingerprints, and give links that connect each
cluster rather than all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.fingerprints import covering_masks, linked, majority_bits, near_groups
from epiflow.llm.storage import Scratch, free_name, text_or_empty

SEED = 42
#: Shingles hashed before their bits are counted.
_BLOCK = 200_000


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, lower-cased in A-Z and joined by single spaces.

    Words are separated by space and the control characters 9 to 13. A text with fewer words has
    one shingle, a text without words none.
    """
    found = text.encode().lower().split()
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(found), SEED)] if found else []
    line = b" ".join(found)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces[words - 1 :].tolist(), len(line)]
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], SEED) for a, b in zip(starts, ends)]


def simhashes(texts: Iterator[str], words: int) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words."""
    result, hashes, counts, waiting = [], [], [], 0
    for text in texts:
        own = shingle_hashes(text, words)
        hashes.append(np.array(own, np.uint64))
        counts.append(len(own))
        waiting += len(own)
        if waiting > _BLOCK:
            result.append(majority_bits(np.concatenate(hashes), np.array(counts)))
            hashes, counts, waiting = [], [], 0
    if counts:
        result.append(majority_bits(np.concatenate(hashes), np.array(counts)))
    return np.concatenate(result) if result else np.empty(0, np.uint64)


def row_key() -> Column:
    """Tells rows apart by id and text, also where an id repeats."""
    return F.xxhash64("doc_id", "text")


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``row`` (its key) and the fingerprint ``fp`` (as a signed long) of every row.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = simhashes((t.as_py() for t in batch.column(2)), shingle_words)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fps.view(np.int64))], ["doc_id", "row", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, row long, fp long")


def _clustered(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id``, ``row`` and ``fp`` of every row, and the ``first`` row of its cluster.

    The first row has the smallest id; rows without id come last.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.save(fingerprint_documents(docs, shingle_words), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    distinct = scratch.save(rows.groupBy("fp").agg(F.min(place).alias("first")), "distinct")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column(0):
                members = group.values.to_numpy()
                for i, j in linked(members.view(np.uint64), radius):
                    a.append(members[i])
                    b.append(members[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    groups = near_groups(distinct.select("fp"), covering_masks(radius), radius, scratch)
    clusters = connected_components(groups.mapInArrow(links, "a long, b long"), scratch)
    named = distinct.join(clusters.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("cluster")
    )
    firsts = named.groupBy("cluster").agg(F.min("first").alias("first"))
    return rows.join(named.select("fp", "cluster").join(firsts, "cluster").select("fp", "first"), "fp")


def near_duplicate_documents(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The near-duplicate cluster of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents link when their
    fingerprints differ in at most ``radius`` bits. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest id reachable over
    links. Texts without words have fingerprint zero and link like any other. A row without id
    takes part, but gives no cluster its name; a cluster without any id has a null name.
    """
    found = _clustered(docs, shingle_words, radius)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Keep one document of each cluster: the one with the smallest id.

    All columns stay as they are. Where an id repeats, each of its texts is judged by itself. Rows
    that are equal in id and text count as one document and stay or go together. A row without id
    stays if its cluster has no row with an id.
    """
    own = free_name(docs, "own_key")
    gone = _clustered(docs, shingle_words, radius).where(F.col("row") != F.col("first.row"))
    gone = gone.select(F.col("row").alias(own)).distinct()
    return docs.withColumn(own, row_key()).join(gone, own, "left_anti").select(docs.columns)
