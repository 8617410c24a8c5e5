"""Vector operators against brute force, with copies, ties and unusable rows."""

import numpy as np
import pytest

from epiflow.llm import top_k
from epiflow.llm.embedding_dedup import _links_between, _recall, near_duplicate_embeddings
from epiflow.llm.storage import Scratch
from epiflow.llm.top_k import quantised, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, id string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(40, 16))
    near = centers[rng.integers(0, 10, 200)] + 0.03 * rng.normal(size=(200, 16))
    rows = np.concatenate([centers, near, near[:15], rng.normal(size=(300, 16))])
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def table(spark, vectors, more=()):
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + list(more), SCHEMA)


UNUSABLE = [(900, None, "x"), (901, [float("nan")] * 16, "x"), (902, [None] * 16, "x"), (None, [0.1] * 16, "x"), (903, [], "x")]


def test_top_inner_products_are_exact(spark, vectors):
    rows = quantised(table(spark, vectors, UNUSABLE))
    found = top_inner_products(rows, rows.where("id % 7 = 0"), 5).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    expected = set()
    for q in range(0, len(whole), 7):
        order = [i for i in np.lexsort((np.arange(len(whole)), -(whole @ whole[q]))) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(whole[i] @ whole[q])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected


def test_blocks_of_rows_meet_large_parts_of_queries(spark, vectors, monkeypatch):
    rows = quantised(table(spark, vectors))
    queries = rows.where("id % 7 = 0")
    whole = {tuple(r) for r in top_inner_products(rows, queries, 5).collect()}
    monkeypatch.setattr(top_k, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(top_k, "QUERIES_PER_PART", 50)
    assert {tuple(r) for r in top_inner_products(rows, queries, 5).collect()} == whole
    dealt = top_k._dealt(rows, queries)
    n, asked = rows.count(), queries.count()
    assert dealt.count() == n * -(-asked // 50) + asked * -(-n // 100)
    assert dealt.where("size(vector) <> 16").count() == 0


def test_fewer_rows_than_asked_for(spark, vectors):
    rows = quantised(table(spark, vectors[:3]))
    assert top_inner_products(rows, rows, 5).count() == 6
    assert top_inner_products(rows.limit(0), rows.limit(0), 5).count() == 0


def test_embedding_clusters_against_all_pairs(spark, vectors):
    found = {r.vec_id: r for r in near_duplicate_embeddings(table(spark, vectors, UNUSABLE + [(904, [0.0] * 16, "x")])).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    group = np.arange(len(links))
    while not np.array_equal(new := np.minimum(group, np.where(links, group, len(links)).min(1)), group):
        group = new
    assert [found[i].n_links for i in range(len(links))] == links.sum(1).tolist()
    assert [found[i].component_id for i in range(len(links))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 904))
    assert near_duplicate_embeddings(table(spark, vectors).limit(0)).count() == 0


def test_copies_with_signed_zeros_and_repeated_ids(spark):
    rows = [(i, [0.0, 1.0, 2.0], "x") for i in range(5)] + [(5, [-0.0, 1.0, 2.0], "x"), (6, [3.0, -1.0, 0.0], "x"), (2, [0.0, 1.0, 2.0], "x")]
    frame = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in frame.collect()) == [(0, 6, 0, True), *[(i, 6, 0, False) for i in (1, 2, 2, 3, 4, 5)], (6, 0, 6, True)]
    assert "Join [code" in frame._jdf.queryExecution().executedPlan().toString()


def test_searches_scan_only_saved_tables(spark, vectors, monkeypatch):
    plans, save = [], Scratch.save

    def noted(scratch, frame, name):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return save(scratch, frame, name)

    monkeypatch.setattr(Scratch, "save", noted)
    near_duplicate_embeddings(table(spark, vectors))
    assert len(plans) > 5
    assert not [p for p in plans[1:] if "LogicalRDD" in p]


def test_audit_sees_rare_links_and_weighs_vectors_alike(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(1000, 32))
    rows[:30] = rows[0] + 0.01 * rng.normal(size=(30, 32))
    rows[31:50:2] = rows[30:50:2]
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, vector array<float>")
    none = spark.createDataFrame([], "node long, component long")
    group = spark.createDataFrame([(i, 0) for i in range(1, 30)], none.schema)
    assert _recall(points.where("id >= 30"), none, 0.95) == 0.0
    assert _recall(points, group, 0.95) == pytest.approx(30 / 50)
    assert _recall(points.where("id >= 50"), none, 0.95) == 1.0


def test_full_lists_do_not_hide_other_clusters(spark):
    rng = np.random.default_rng(8)
    a, b, *_ = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    sets = [a, 0.96 * a + np.sqrt(1 - 0.96**2) * b]
    rows = np.concatenate([c + 0.002 * rng.normal(size=(60, 64)) for c in sets] + [rng.normal(size=(300, 64))])
    found = {r.vec_id: r for r in near_duplicate_embeddings(table(spark, rows)).collect()}
    assert {(found[i].component_id, found[i].n_links) for i in range(120)} == {(0, 119)}
    assert all(found[i].n_links == 0 for i in range(120, 420))
    apart = spark.createDataFrame([(i, rows[i].tolist(), i // 60 * 60) for i in range(120)], "id long, vector array<float>, cluster long")
    assert [(r.a // 60, r.b // 60) for r in _links_between(apart, 0.95).collect()] == [(0, 1)]


def test_pairs_next_to_the_threshold(spark):
    def pair(cosine, axis):
        vectors = np.zeros((2, 8))
        vectors[:, axis] = 1, cosine
        vectors[1, axis + 1] = np.sqrt(1 - cosine**2)
        return vectors

    rows = np.concatenate([pair(0.95 - 3e-7, 0), pair(0.95 + 3e-7, 2), pair(0.95 - 1e-3, 4), pair(0.95 + 1e-3, 6)]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    assert [bool(unit[i] @ unit[i + 1] >= 0.95) for i in (0, 2, 4, 6)] == [False, True, False, True]
    found = {r.vec_id: (r.component_id, r.n_links) for r in near_duplicate_embeddings(table(spark, rows)).collect()}
    assert found == {0: (0, 0), 1: (1, 0), 2: (2, 1), 3: (2, 1), 4: (4, 0), 5: (5, 0), 6: (6, 1), 7: (6, 1)}
