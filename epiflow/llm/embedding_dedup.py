"""Near-duplicate embeddings by NN-descent.

A neighbour of a neighbour is likely a neighbour. Starting from rough lists, every vector
introduces the members of its neighbourhood to each other, round after round, and each keeps the
closest it has met. Lists can fill up with near duplicates of one cluster, so vectors with such a
list search again for neighbours in other clusters, until no list is full of links. A brute-force audit measures recall;
while it is too low, the search goes on with longer lists, and at last compares all vectors. Links
are counted by comparing each cluster completely, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.storage import Scratch
from epiflow.llm.top_k import usable

NEIGHBOURS, MOST_NEIGHBOURS = 10, 40
#: Rows compared with each other at once, in the first lists and in a cluster.
WINDOW, BLOCK = 256, 1024
STARTS, MOST_ROUNDS = 6, 8
#: Similarities of rounded vectors that lie this close to the threshold are computed again.
DOUBT = 1e-6
#: Vectors with links that the audit checks by brute force, and the recall it asks for.
AUDITED, LEAST_RECALL = 200, 0.99
#: Vectors that the audit draws at once, and altogether where few have links, so that its cost grows only as fast as the table.
DRAWN_AT_ONCE, MOST_DRAWN = 4096, 65_536

_PAIRS = "id long, near struct<sim:float,id:long>"


def _unit(column: pa.Array) -> np.ndarray:
    """The rows of an array column of one length, as unit vectors."""
    rows = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pairs(ids, sims, others) -> pa.RecordBatch:
    near = pa.StructArray.from_arrays([pa.array(sims, pa.float32()), pa.array(others, pa.int64())], ["sim", "id"])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), near], ["id", "near"])


def _first_lists(points: DataFrame, dims: int, k: int, seed: int) -> DataFrame:
    """Closest rows of other clusters among those next to each other in orders by random directions."""
    rounds = []
    n = max(2, points.count())
    for start in range(seed, seed + STARTS):
        directions = np.random.default_rng(start).normal(size=(dims, min(20, max(1, (n // WINDOW).bit_length())) + 1))

        def code(batches: Iterator[pa.RecordBatch], directions=directions) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = _unit(batch.column(1)) @ directions
                side = (at[:, 1:] > 0) @ (1 << np.arange(at.shape[1] - 1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side + (np.tanh(at[:, 0]) + 1) / 2)], ["id", "vector", "cluster", "place"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo in range(0, batch.num_rows, WINDOW):
                    ids = batch.column(0).slice(lo, WINDOW).to_numpy()
                    unit = _unit(batch.column(1).slice(lo, WINDOW))
                    cluster = batch.column(2).slice(lo, WINDOW).to_numpy()
                    sims = np.where(cluster[:, None] == cluster, -2, unit @ unit.T)
                    best = np.argsort(-sims, axis=1)[:, :k]
                    sims = np.take_along_axis(sims, best, 1)
                    apart = sims > -2
                    yield _pairs(np.repeat(ids, apart.sum(1)), sims[apart], ids[best][apart])

        placed = points.select("id", "vector", "cluster").mapInArrow(code, "id long, vector array<float>, cluster long, place double")
        tasks = max(1, n // 8192)
        rounds.append(placed.repartitionByRange(tasks, "place").sortWithinPartitions("place", "id").mapInArrow(compare, _PAIRS))
    return reduce(DataFrame.union, rounds)


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    """``id`` and its ``k`` closest as ``near``, and the similarity that a better one must beat."""
    lists = pairs.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("near"), False), 1, k).alias("near"))
    return lists.withColumn("least", F.when(F.size("near") == k, F.col("near")[k - 1]["sim"]).otherwise(-2.0).cast("float"))


def _introduce(lists: DataFrame, points: DataFrame, known: DataFrame, turn: int) -> DataFrame:
    """Pairs of different clusters that share a neighbour and are closer than what their lists end with.

    ``known`` has links found earlier, as ``a`` and ``b``; they lead on like those of the lists.
    Members of a neighbourhood, in both directions, are compared in sets of up to ``WINDOW``, which
    are mixed anew every turn. The sets of a crowded neighbourhood are dealt to several tasks.
    """
    links = lists.select("id", F.explode("near.id").alias("other")).union(known.select("a", "b"))
    members = links.select(F.col("other").alias("hub"), "id").union(links.select(F.col("id").alias("hub"), "other")).distinct()
    least = F.coalesce("least", F.lit(-2.0).cast("float")).alias("least")
    rows = points.select("id", "vector", "cluster").join(lists.select("id", "least"), "id", "left")
    crowds = members.groupBy("hub").agg(F.ceil(F.count("*") / (4 * WINDOW)).alias("parts")).where("parts > 1")
    place = F.xxhash64("id", F.lit(turn))
    members = members.join(crowds, "hub", "left").withColumn("place", place)
    members = members.withColumn("part", F.pmod("place", F.coalesce("parts", F.lit(1))))
    rows = members.join(rows, "id").select("hub", "id", least, "vector", "cluster", "part", "place")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hub, ids, least = (batch.column(c).to_numpy() for c in range(3))
            unit, cluster = _unit(batch.column(3)).astype(np.float32), batch.column(4).to_numpy()
            new = (np.diff(hub, prepend=0) != 0) | (np.diff(batch.column(5).to_numpy(), prepend=-1) != 0)
            edges = np.append(np.flatnonzero(new), len(hub)) if len(hub) else []
            a, sims, b = [], [], []
            for lo, end in zip(edges, edges[1:]):
                for at in range(lo, end, WINDOW):
                    part = slice(at, min(end, at + WINDOW))
                    sim = unit[part] @ unit[part].T
                    x, y = np.nonzero((sim > least[part, None]) & (cluster[part, None] != cluster[part]))
                    a.append(ids[part][x])
                    b.append(ids[part][y])
                    sims.append(sim[x, y])
            if a:
                found = np.unique(np.rec.fromarrays([np.concatenate(a), np.concatenate(b), np.concatenate(sims)]))
                yield _pairs(found.f0, found.f2, found.f1)

    return rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "place").mapInArrow(compare, _PAIRS)


def _links_between(points: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all clusters with near members, found by comparing every two vectors.

    Every two blocks meet in a task of their own, which returns one link for two clusters.
    """
    blocks = -(-points.count() // (8 * BLOCK))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = points.select("id", "cluster", "vector", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "cluster", "vector")

    def compare(table: pa.Table) -> pa.Table:
        unit = _unit(table["vector"].combine_chunks())
        ids, cluster = table["id"].to_numpy(), table["cluster"].to_numpy()
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for lo in range(0, len(ids), WINDOW):
            part = slice(lo, lo + WINDOW)
            x, y = np.nonzero((unit[part] @ unit.T >= threshold) & (cluster[part, None] < cluster))
            _, first = np.unique(np.stack([cluster[part][x], cluster[y]]), axis=1, return_index=True)
            for i, j in zip(x[first] + lo, y[first]):
                found[cluster[i], cluster[j]] = ids[i], ids[j]
        a, b = zip(*found.values()) if found else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("low", "high").applyInArrow(compare, "a long, b long")


def _clusters(points: DataFrame, dims: int, threshold: float, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` of all vectors that are linked, the smallest of each aside."""
    spark = points.sparkSession
    # The optimizer drops these while they are empty; a table made on the driver would add an empty task per core to every search.
    links, clusters = (points.selectExpr(f"id as {x}", f"id as {y}").limit(0) for x, y in (("a", "b"), ("node", "component")))
    k, turn, search, asked = NEIGHBOURS, 0, 0, points
    while True:
        named = _named(asked, clusters, scratch, f"named-{dims}-{search}")
        lists = scratch.save(_closest(_first_lists(named, dims, k, STARTS * search), k), f"lists-{dims}-{turn}")
        search += 1
        before = 0.0
        for _ in range(MOST_ROUNDS):
            turn += 1
            pairs = lists.select("id", F.explode("near").alias("near")).union(_introduce(lists, named, links, turn))
            lists = scratch.save(_closest(pairs, k), f"lists-{dims}-{turn}")
            scratch.drop(f"lists-{dims}-{turn - 1}")
            after = lists.agg(F.sum(F.aggregate("near.sim", F.lit(0.0), lambda s, x: s + x))).first()[0] or 0.0
            if after - before < 0.002 * abs(after):
                break
            before = after
        near = lists.select(F.col("id").alias("a"), F.explode("near").alias("near")).select("a", F.col("near.id").alias("b"), "near.sim")
        fresh = scratch.save(_surely_linked(near, points, threshold), f"links-{dims}-{search}")
        turn += 1
        if not fresh.isEmpty():
            links = links.union(fresh)
            clusters = connected_components(links, Scratch(spark, "nn-links"))
            full = lists.where(F.col("least") >= threshold - DOUBT)
            if not full.isEmpty():
                asked = points.join(full.select("id"), "id", "left_semi")
                continue
        if _recall(points, clusters, threshold) >= LEAST_RECALL:
            return clusters
        if k >= MOST_NEIGHBOURS:
            links = links.union(_links_between(_named(points, clusters, scratch, f"named-{dims}-{search}"), threshold))
            return connected_components(links, Scratch(spark, "nn-links"))
        k, asked = 2 * k, points


def _named(points: DataFrame, clusters: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The points with the ``cluster`` that each belongs to so far."""
    named = points.select("id", "vector").join(clusters.withColumnRenamed("node", "id"), "id", "left")
    return scratch.save(named.select("id", "vector", F.coalesce("component", "id").alias("cluster")), name)


def _surely_linked(near: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a`` and ``b`` with a cosine of at least ``threshold`` in double precision.

    ``sim`` comes from rounded vectors; only where it is too close to the threshold are the vectors fetched.
    """

    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda v, w: v.cast("double") * w.cast("double")), F.lit(0.0), lambda s, v: s + v)

    unsure = F.abs(F.col("sim") - threshold) <= DOUBT
    for end in "ab":
        vectors = points.select(F.col("id").alias(end), F.col("vector").alias(f"of_{end}"))
        pairs = (near.where(unsure) if end == "a" else pairs).join(vectors, end)
    checked = pairs.where(dot("of_a", "of_b") / F.sqrt(dot("of_a", "of_a") * dot("of_b", "of_b")) >= threshold)
    return near.where(~unsure & (F.col("sim") >= threshold)).select("a", "b").union(checked.select("a", "b"))


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and how many others of its cluster are at least as similar as ``threshold``.

    ``members`` has ``cluster``, ``id``, ``copies`` and ``vector``. A large cluster is dealt into
    blocks, and every two blocks meet in a task of their own; counts leave it, not pairs.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "cluster").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("cluster", "own", other.alias("other"), "id", "copies", "vector")
    dealt = dealt.select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "vector")

    def count(table: pa.Table) -> pa.Table:
        unit = _unit(table["vector"].combine_chunks())
        own, copies = table["own"].to_numpy(), table["copies"].to_numpy()
        between = table["low"][0].as_py() != table["high"][0].as_py()
        total = np.zeros(len(own), np.int64)
        for lo in range(0, len(own), BLOCK):
            near = unit[lo : lo + BLOCK] @ unit.T >= threshold
            near[np.arange(len(near)), lo + np.arange(len(near))] = False
            if between:
                near &= own[lo : lo + BLOCK, None] != own
            total[lo : lo + BLOCK] = near @ copies
        return pa.table({"id": table["id"], "links": total})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _recall(points: DataFrame, clusters: DataFrame, threshold: float) -> float:
    """The average share of a vector's links, found by brute force, that lie within clusters.

    Vectors are drawn until ``AUDITED`` of them have links, or ``MOST_DRAWN`` are compared with all
    others; where those have no link at all, nothing was seen to be missed.
    """
    named = points.select("id", "vector").join(clusters.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("id", "vector", F.coalesce("component", "id").alias("cluster"), (F.shiftrightunsigned(F.xxhash64("id"), 1) / 2.0**63).alias("draw"))
    n, drawn, share, linked, total = max(1, points.count()), 0.0, AUDITED, 0, 0.0
    while drawn < min(1, MOST_DRAWN / n) and linked < AUDITED:
        end = drawn + share / n
        asked = named.where((F.col("draw") >= drawn) & ((F.col("draw") < end) | F.lit(end >= 1))).collect()
        drawn, share = end, min(4 * share, DRAWN_AT_ONCE)
        if not asked:
            continue
        ids, own = (np.array([r[c] for r in asked], np.int64) for c in ("id", "cluster"))
        queries = np.array([r["vector"] for r in asked], float)
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, own=own, queries=queries) -> Iterator[pa.RecordBatch]:
            links, within = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            for batch in batches:
                for lo in range(0, batch.num_rows, BLOCK):
                    others, vectors, clusters = (batch.column(c).slice(lo, BLOCK) for c in range(3))
                    near = (queries @ _unit(vectors).T >= threshold) & (ids[:, None] != others.to_numpy())
                    links += near.sum(1)
                    within += (near & (own[:, None] == clusters.to_numpy())).sum(1)
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(links[at]), pa.array(within[at])], ["id", "links", "within"])

        found = named.select("id", "vector", "cluster").mapInArrow(search, "id long, links long, within long")
        found = found.groupBy("id").agg((F.sum("within") / F.sum("links")).alias("recall")).agg(F.count("*"), F.sum("recall")).first()
        linked, total = linked + found[0], total + (found[1] or 0.0)
    return total / linked if linked else 1.0


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and find their clusters.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Returns one row per
    input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is its own). Equal vectors are searched as one and count as linked copies.
    Vectors that are null, zero or not finite throughout link with nothing, nor do vectors of
    different lengths; a row without id is returned without component.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nn-descent")
    rows = usable(vectors).where(F.exists("vector", lambda x: x != 0)).select("id", F.col("vector").cast("array<float>").alias("vector"))
    same = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    same = scratch.save(same, "points")
    results = []
    for dims in [r[0] for r in same.select(F.size("vector")).distinct().collect()]:
        points = same.where(F.size("vector") == dims)
        clusters = _clusters(points, dims, threshold, scratch)
        named = points.join(clusters.withColumnRenamed("node", "id"), "id", "left").withColumn("cluster", F.coalesce("component", "id"))
        shared = clusters.select(F.col("component").alias("cluster")).distinct()
        counts = _link_counts(named.join(shared, "cluster").select("cluster", "id", "copies", "vector"), threshold)
        results.append(named.join(counts, "id", "left").select("vector", "cluster", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    found = rows.select("id").limit(0).selectExpr("id", "id as cluster", "id as links")
    # A hash as the first key orders the rows for the join; Spark would otherwise normalise both vectors again in every comparison.
    code = F.xxhash64("vector")
    for result in results:
        joined = rows.withColumn("code", code).join(result.withColumn("code", code), ["code", "vector"])
        found = found.union(joined.select("id", "cluster", "links"))
    found = found.groupBy("id").agg(F.min("cluster").alias("cluster"), F.max("links").alias("links"))
    joined = vectors.select(F.col("vec_id").cast("long").alias("id")).join(found, "id", "left")
    component = F.coalesce("cluster", "id")
    return joined.select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")
    )
