"""Remove passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the last 32 characters decides at which word starts a text is cut, so
cuts depend on nearby content alone: text inserted somewhere shifts later chunks, but doesn't
change them. Chunks are compared by digest. Neighbouring repeats form a passage, and a passage that
is long enough goes, except where it occurs first.

Each task first compares the chunks it has at hand. Only the first of equal ones must meet those of
other tasks, so a chunk that most documents share is no burden for the task that numbers it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.llm.storage import free_name, text_or_empty

#: Word starts in a row of which one or more is a cut, and the least characters of a passage (some
#: 25 words).
WORDS_PER_CUT = 9
LEAST_CHARS = 150
#: Chunks that a task compares at once.
_AT_HAND = 500_000

_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 1 << 12, np.uint32)


def gear_hash(characters: np.ndarray) -> np.ndarray:
    """The rolling hash at every position: ``h[i] = 2 * h[i - 1] + gear[c[i]]`` modulo 2**32.

    Older characters shift out, so the sum over the last 32 is built in five doublings.
    """
    h = _GEAR[characters & 0xFFF]
    for k in range(5):
        step = 1 << k
        earlier = h[:-step] << np.uint32(step)
        h[step:] += earlier
    return h


def chunk_edges(text: str, words_per_cut: int = WORDS_PER_CUT) -> np.ndarray:
    """Where the chunks of a text begin, followed by its length.

    Of every ``words_per_cut`` word starts in a row, the one with the lowest hash of the characters
    before it begins a chunk, as does the first word of every line. No chunk is longer, so a shared
    passage loses at most that many words at either end, and those that its first hash looks back on.
    """
    if not text:
        return np.zeros(1, np.int64)
    c = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    white = c <= 32
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    cut = c[starts - 1] == 10
    if len(starts) >= words_per_cut:
        ranked = gear_hash(c)[starts - 1].astype(np.uint64) << np.uint64(32) | np.arange(len(starts), dtype=np.uint64)
        runs = len(starts) - words_per_cut + 1
        lowest = reduce(np.minimum, (ranked[k : k + runs] for k in range(words_per_cut)))
        cut[(lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    return np.concatenate([[0], starts[cut], [len(c)]])


def mark_repeats(doc: np.ndarray, digest: np.ndarray, place: np.ndarray) -> np.ndarray:
    """An even number for the first of equal chunks, made from the digest, and odd ones for the others.

    The first has the lowest ``doc``, then the lowest ``place``. Odd numbers differ from each other,
    so that they spread over all tasks.
    """
    order = np.lexsort((place, doc, digest))
    fresh = np.diff(digest[order], prepend=~digest[order[:1]]) != 0
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    later = (doc[order] != doc[first]) | (place[order] != place[first])
    mark = np.empty_like(digest)
    mark[order] = np.where(later, (doc ^ place)[order] | 1, digest[order])
    return mark


def _chunks(docs: DataFrame, words_per_cut: int) -> DataFrame:
    """``doc``, ``mark`` and ``place`` (first character times 2**32, plus the end) of every chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        held, waiting = [], 0

        def compared() -> pa.RecordBatch:
            doc, digests, place = (np.concatenate(c) for c in zip(*held))
            columns = [pa.array(doc), pa.array(mark_repeats(doc, digests, place)), pa.array(place)]
            return pa.RecordBatch.from_arrays(columns, ["doc", "mark", "place"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                edges = chunk_edges(text, words_per_cut)
                at = edges.tolist()
                digests = [digest(text[a:b].rstrip().encode("utf-8", "replace")) for a, b in zip(at, at[1:])]
                digests = np.array(digests, np.uint64).view(np.int64) & ~1
                held.append((np.full(len(digests), doc), digests, (edges[:-1] << 32) + edges[1:]))
                waiting += len(digests)
                if waiting >= _AT_HAND:
                    yield compared()
                    held, waiting = [], 0
        if held:
            yield compared()

    return docs.mapInArrow(run, "doc long, mark long, place long")


def drop_repeated_passages(docs: DataFrame, least_chars: int = LEAST_CHARS, words_per_cut: int = WORDS_PER_CUT) -> DataFrame:
    """Cut passages out of every document that occur in another place, too, and stay there.

    ``docs`` needs ``doc_id`` and ``text``. Every row comes back with all its columns; only ``text``
    loses passages of at least ``least_chars`` characters. A document that consists of repeats
    becomes empty; null and empty texts stay. Rows that are equal in id and text count as one
    document and stay equal.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    keyed = docs.where("text <> ''").select(key.alias("doc"), text_or_empty().alias("text"))
    occurrence = F.rank().over(Window.partitionBy("mark").orderBy("doc", "place"))
    repeats = _chunks(keyed, words_per_cut).withColumn("n", occurrence).where("n > 1 or mark % 2 <> 0")

    start, end = F.shiftright("place", 32).cast("int"), F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    in_doc = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_doc.rowsBetween(Window.unboundedPreceding, -1)
    chunks = repeats.select("doc", start.alias("start"), end.alias("end"))
    fresh = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    passages = (
        chunks.withColumn("fresh", fresh)
        .withColumn("passage", F.sum("fresh").over(in_doc))
        .groupBy("doc", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.col("end") - F.col("start") >= least_chars)
    )
    own, drop = free_name(docs, "own_key"), free_name(docs, "drop_passages")
    spans = passages.groupBy(F.col("doc").alias(own)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(drop))

    def between(i):
        spans = F.col(drop)
        a = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
        b = F.when(i == F.size(spans), F.length("text")).otherwise(F.get(spans, i)["start"])
        return F.substring(F.col("text"), a + 1, b - a)

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size(drop)), between), "")
    text = F.when(F.col(drop).isNull(), F.col("text")).otherwise(rest)
    joined = docs.withColumn(own, key).join(spans, own, "left").withColumn("text", text)
    return joined.select(docs.columns)
