"""Exact top-k search by inner product over a bit-sliced index.

The index keeps, per block of rows, one bitmap for every bit of every quantised component. A
query's weighted sum is computed for all rows of a block at once with bitmap adders; the top rows
are then found from the most significant slice of the sum downward. Quantisation shifts a score by
at most a known bound, so the rows near the boundary are scored exactly and none can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that one task holds at once. Large parts of queries keep the repeated rows few.
ROWS_PER_BLOCK, QUERIES_PER_PART = 16_384, 8192
#: Low bits left out of the slices, and of a query's weights.
DROPPED_BITS = 2


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows that have an id and only finite components."""
    v = F.col(vector_column).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("vector"))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad)


def _dealt(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``id``, ``vector`` and ``asked`` of all rows and queries, so that each block of rows meets each part of the queries.

    A pair is told by ``dims``, ``block`` and ``part``. Rows are repeated once for each part, queries once for each block.
    """
    blocks, parts = (max(1, -(-df.count() // n)) for df, n in ((vectors, ROWS_PER_BLOCK), (queries, QUERIES_PER_PART)))

    def side(df: DataFrame, own: str, own_n: int, other: str, other_n: int, asked: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("id", "vector"), F.lit(own_n)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other)
        rows = df.distinct().select("id", "vector", F.lit(asked).alias("asked"), F.size("vector").alias("dims"), place, every)
        return rows.select("dims", "block", "part", "asked", "id", "vector")

    dealt = side(vectors, "block", blocks, "part", parts, False).union(side(queries, "part", parts, "block", blocks, True))
    return dealt.repartition(2 * blocks * parts, "dims", "block", "part")


class BitSlices:
    """The bitmaps of a block of integer vectors."""

    def __init__(self, values: np.ndarray) -> None:
        self.low = int(values.min())
        self.high_bit = max(1, (int(values.max()) - self.low >> DROPPED_BITS).bit_length())
        levels = (values - self.low) >> DROPPED_BITS
        rounded = self.low + (levels << DROPPED_BITS) + ((1 << DROPPED_BITS) - 1) / 2
        self.longest = float(np.sqrt((values.astype(float) ** 2).sum(1).max()))
        self.error = float(np.sqrt(((values - rounded) ** 2).sum(1).max()))
        padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
        padded[:, : len(values)] = levels.T
        bits = np.stack([(padded >> b & 1).astype(np.uint8) for b in range(self.high_bit)], 1)
        self.slices = np.packbits(bits, axis=2, bitorder="little").view("<u8")
        valid = np.arange(padded.shape[1]) < len(values)
        self.valid = np.packbits(valid, bitorder="little").view("<u8")

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum of components times ``weights``, least significant first.

        Components with a negative weight are complemented, which adds a constant to every row.
        Within one significance, three bitmaps become a sum and a carry until one is left.
        """
        flip = np.where(weights < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
        slices, size = self.slices ^ flip[:, None, None], np.abs(weights)
        columns: list[list[np.ndarray]] = []
        for a in range(int(size.max()).bit_length()):
            rows = slices[(size >> a & 1) == 1]
            for b in range(self.high_bit if len(rows) else 0):
                while len(columns) <= a + b:
                    columns.append([])
                columns[a + b].append(rows[:, b])
        total, c = [], 0
        while c < len(columns):
            x = np.concatenate(columns[c]) if columns[c] else np.zeros((1, self.slices.shape[2]), np.uint64)
            carries = []
            while len(x) > 1:
                n = len(x) // 3
                if n:
                    p, q, r = x[:n], x[n : 2 * n], x[2 * n : 3 * n]
                    pq = p ^ q
                    carries.append(p & q | pq & r)
                    x = np.concatenate([pq ^ r, x[3 * n :]])
                else:
                    carries.append(x[:1] & x[1:])
                    x = x[:1] ^ x[1:]
            total.append(x[0])
            if carries:
                if c + 1 == len(columns):
                    columns.append([])
                columns[c + 1] += carries
            c += 1
        return total

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all rows that can be among the ``k`` highest inner products."""
        weights = np.round(query / (1 << DROPPED_BITS)).astype(np.int64)
        if not weights.any():
            return np.flatnonzero(np.unpackbits(self.valid.view(np.uint8), bitorder="little"))
        total = self.weighted_sum(weights)
        sure, tied, boundary = np.zeros_like(self.valid), self.valid, 0
        for i in reversed(range(len(total))):
            high = tied & total[i]
            if int(np.bitwise_count(sure | high).sum()) >= k:
                tied, boundary = high, boundary | 1 << i
            else:
                sure, tied = sure | high, tied & ~total[i]
        scaled = weights * (1 << DROPPED_BITS)
        error = float(np.linalg.norm(query - scaled)) * self.longest + float(np.linalg.norm(scaled)) * self.error
        least = max(0, int(boundary - 2 * error / (1 << 2 * DROPPED_BITS)) - 1)
        above, equal = np.zeros_like(self.valid), self.valid
        for i in reversed(range(len(total))):
            if least >> i & 1:
                equal = equal & total[i]
            else:
                above, equal = above | equal & total[i], equal & ~total[i]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    Both tables hold ``id`` and ``vector`` with integer components; vectors of another length than
    the query's don't count, nor does a row with the query's own id. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Rows that are equal in id and
    vector count once.
    """

    def search(pair: pa.Table) -> pa.Table:
        d = pair["dims"][0].as_py()
        asked = pair["asked"].to_numpy()
        ids = pair["id"].to_numpy()
        values = pair["vector"].combine_chunks().flatten().to_numpy().reshape(-1, d)
        query_ids, ids, rows = ids[asked], ids[~asked], values[~asked]
        found = [(np.empty(0, np.int64),) * 3]
        if len(rows) and len(query_ids):
            slices = BitSlices(rows)
            for query_id, query in zip(query_ids, values[asked]):
                at = slices.candidates(query, k + int((ids == query_id).sum()))
                at = at[ids[at] != query_id]
                scores = rows[at] @ query
                best = _best(scores, ids[at], k)
                found.append((np.full(len(best), query_id), ids[at][best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    local = _dealt(vectors, queries).groupBy("dims", "block", "part").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` with every component x as ``floor(scale * x)``."""
    return usable(vectors).select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
