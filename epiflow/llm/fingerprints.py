"""64-bit similarity fingerprints: majority bits of hashes, and groups that hold all near pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import Scratch

#: Most fingerprints of one group; larger groups are divided exactly.
MOST_IN_GROUP = 4096
_FREE_BITS = 4

_LANES = (
    ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.uint8).view("<u8").ravel()
)
_BLOCK = 100_000


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each item, the bits that are set in over half of its hashes.

    ``hashes`` holds unsigned 64-bit hashes item after item, ``counts`` how many each item has.
    An item without hashes gets zero. Counters of 8 bits are summed eight at a time, over runs of
    at most 255 hashes.
    """
    result = np.zeros(len(counts), np.uint64)
    filled = np.nonzero(counts)[0]
    if not len(filled):
        return result
    n = counts[filled]
    runs = -(-n // 255)
    of_item = np.repeat(np.arange(len(n)), runs)
    first_run = np.cumsum(runs) - runs
    starts = (np.cumsum(n) - n)[of_item] + 255 * (np.arange(len(of_item)) - first_run[of_item])
    octets = hashes.view(np.uint8).reshape(-1, 8)
    sums, lo = [], 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + _BLOCK)))
        end = starts[hi] if hi < len(starts) else len(hashes)
        sums.append(np.add.reduceat(_LANES[octets[starts[lo] : end]], starts[lo:hi] - starts[lo], axis=0))
        lo = hi
    ones = np.concatenate(sums).view(np.uint8)
    ones = np.add.reduceat(ones.astype(np.uint32), first_run, axis=0)
    result[filled] = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return result


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one covers no differing bit of any pair within ``radius``.

    Every bit position gets a non-zero vector of ``radius + 1`` bits, every mask another one; a
    mask keeps the positions whose vector has an odd product with its own. At most ``radius``
    vectors leave a direction free, and the mask of that direction misses all of them. Each
    mask keeps about half of the 64 bits.
    """
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & v).bit_count() & 1)
        for v in range(1, vectors + 1)
    ]


def pigeonhole_masks(radius: int, blocks: int) -> list[int]:
    """Masks that keep all but ``radius`` of ``blocks`` equal blocks, in every combination."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(block, blocks - radius)]


def _finer(mask: int, radius: int) -> list[int]:
    free = [bit for bit in range(64) if not mask >> bit & 1]
    parts = [sum(1 << b for b in free[i : i + _FREE_BITS]) for i in range(0, len(free), _FREE_BITS)]
    full = (1 << 64) - 1
    return [full & ~sum(dropped) for dropped in combinations(parts, min(radius, len(parts)))]


def near_groups(fingerprints: DataFrame, masks: list[int], radius: int, scratch: Scratch) -> DataFrame:
    """Groups of distinct fingerprints such that every pair within ``radius`` shares a group.

    ``fingerprints``, a written table, has one column ``fp`` of distinct longs; ``masks`` must cover
    the radius. Returns ``members``, an array of 2 to 4096 fingerprints. Keys are first counted in
    coarse cells, which combine before the shuffle. Those of a cell that could hold a larger group
    are divided by the bits that their mask leaves free: a near pair differs in at most ``radius`` of
    their small parts, so for every choice of parts to ignore there is a finer group, and none can
    exceed the limit.
    """
    spark = fingerprints.sparkSession
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("key")) for i, m in enumerate(masks)]
    cells = max(1024, fingerprints.count() // 64)
    keyed = fingerprints.select("fp", F.explode(F.array(*keys)).alias("k")).select("k.mask", "k.key", "fp")
    keyed = keyed.withColumn("cell", F.pmod(F.xxhash64("mask", "key"), F.lit(cells)))
    crowded = keyed.groupBy("cell").count().where(F.col("count") > MOST_IN_GROUP).select("cell")
    crowded = scratch.save(crowded, "crowded")
    finer = [(i, len(masks) + j, signed(f)) for i, m in enumerate(masks) for j, f in enumerate(_finer(m, radius))]
    finer = spark.createDataFrame(finer, "mask int, part int, bits long")
    divided = (
        keyed.join(crowded, "cell", "left_semi")
        .join(F.broadcast(finer), "mask")
        .select((F.col("mask") * 100_000 + F.col("part")).alias("mask"), F.col("fp").bitwiseAND(F.col("bits")).alias("key"), "fp")
    )
    small = keyed.join(crowded, "cell", "left_anti").select("mask", "key", "fp")
    groups = small.union(divided).groupBy("mask", "key").agg(F.collect_list("fp").alias("members"))
    return groups.where(F.size("members") > 1).select("members")


def linked(members: np.ndarray, radius: int, similar=None) -> Iterator[tuple[int, int]]:
    """Index pairs that connect all members reachable from each other over near pairs.

    A pair is near within ``radius`` differing bits; ``similar(i, j)``, if given, must confirm it.
    Each found member is linked to one already found, so there are fewer pairs than members.
    """
    rest = np.arange(len(members))
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = np.bitwise_count(members[rest] ^ members[i]) <= radius
            if similar and near.any():
                near[near] = [similar(i, int(j)) for j in rest[near]]
            if near.any():
                found = rest[near].tolist()
                yield from ((i, j) for j in found)
                queue += found
                rest = rest[~near]
