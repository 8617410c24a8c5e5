"""Text operators against brute force, exact round trips and odd rows. All texts are made up."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiflow.llm import byte_bpe, fingerprints, language_id, packing, records, toxicity
from epiflow.llm.deobfuscation import Restorer, decode, readings, trigram_costs, trigram_counts
from epiflow.llm.passage_dedup import chunk_edges, drop_repeated_passages, mark_repeats
from epiflow.llm.simhash_documents import drop_near_duplicates, near_duplicate_documents, simhashes
from epiflow.llm.storage import Scratch
from epiflow.llm.tokens import piece_encoder, read_definition, tokenizer_file

ODD = ["it's a_b  x  \n y", "éa! á", "m²3 ½", "..!._a", "\x1c a\x1cb", "  ", "日本 語", "<|endoftext|>x", "", "a" * 3000]


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, own_key int, doc string")


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD)] + [(3, None, None, None), (None, "no id", 1, "x"), (4, ODD[4], 1, "x")]
    return docs_of(spark, rows)


@pytest.mark.parametrize("name, keeps_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_encode_like_whole_texts(name, keeps_space):
    encoder = piece_encoder(read_definition(tokenizer_file(name)), keeps_space)
    texts = ODD + [words(i, 50).replace("a ", "a, ") for i in range(20)]
    whole = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [encoder.encode(t) for t in texts] == [np.array(w.ids, "<u4").tobytes() for w in whole]


def test_masked_checksum_of_known_message():
    crc = 0xE3069283
    assert records.masked_crc32c([b"", b"123456789", b"x" * 999])[1] == ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_records_round_trip(spark, odd_docs, tmp_path):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    shards = Scratch(spark, "test").save(records.write_records(odd_docs, str(tmp_path), vocabulary, 2), "shards")
    found = records.read_records(spark, shards).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: (i is not None, i))
    starts = np.cumsum([0] + [r.n_tokens for r in found])
    assert [r.start for r in found] == starts[:-1].tolist()
    path = next(p for p in tmp_path.iterdir() if p.suffix == ".records")
    path.write_bytes(path.read_bytes()[:-5] + b"wrong")
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(spark, shards).collect()


def test_byte_pairs_of_long_texts_and_decoding(spark, odd_docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        enc = byte_bpe.encoding(f.read())
    text = " \n".join(ODD[:-1] + [words(1, 200)]) * 30
    assert len(list(byte_bpe.parts(text, 500))) > 20
    assert [i for p in byte_bpe.parts(text, 500) for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)
    assert byte_bpe.decode(enc, byte_bpe.encode(enc, text)) == text.encode()
    assert byte_bpe.round_trip_digests(odd_docs, path).count() == odd_docs.count()


def test_packing_is_gapless_and_nearly_full(spark):
    docs = docs_of(spark, [(i, words(i, 10 + 37 * i % 900), 1, "x") for i in range(150)] + [(None, None, 1, "x")])
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True).collect()
    by = {}
    for r in rows:
        assert len(r.ids) == r.length <= 2048
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(n for _, n in places) <= 2048
    assert len(by) <= -(-sum(r.length for r in rows) // 2048) + 2


def test_passages_survive_insertions_and_one_occurrence_stays(spark, odd_docs):
    shared = words(99, 120)
    docs = docs_of(spark, [(i, f"{words(i, 60 + i)} {shared} {words(50 + i, 40)}", i, "x") for i in range(8)] + [(9, words(9, 300), 9, "x")])
    found = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    middle = " ".join(shared.split()[40:80])
    assert sum(middle in t for t in found.values()) == 1
    assert found[9] == words(9, 300) and all(found[i].startswith(words(i, 60 + i)[:200]) for i in range(8))
    assert set(chunk_edges("inserted words " + shared) - 15) >= set(chunk_edges(shared)[8:])
    assert drop_repeated_passages(odd_docs).count() == odd_docs.count()


def test_near_duplicates_are_judged_by_text_where_ids_repeat(spark):
    copied, other = words(1, 90), words(2, 90)
    rows = [(1, copied), (5, copied), (5, other), (5, other), (None, copied), (None, words(3, 90))]
    kept = drop_near_duplicates(docs_of(spark, [(*r, 1, "x") for r in rows])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, copied), (5, other), (5, other), (0, words(3, 90))])


def test_every_passage_of_over_fifty_words_is_found(spark):
    rows = []
    for i in range(100):
        shared = words(1000 + i, 51)
        rows += [(2 * i + k, f"{words(2000 + 2 * i + k, 60 + k)} {shared} {words(3000 + 2 * i + k, 60)}", 1, "x") for k in (0, 1)]
    before = {r[0]: r[1] for r in rows}
    after = {r.doc_id: r.text for r in drop_repeated_passages(docs_of(spark, rows).repartition(8)).collect()}
    assert all(sum(after[k] != before[k] for k in (2 * i, 2 * i + 1)) == 1 for i in range(100))


def test_passages_of_repeated_rows_stay(spark):
    own, shared = words(1, 100), words(2, 100)
    docs = docs_of(spark, [(1, own, 1, "x")] * 3 + [(2, shared, 1, "x")] * 2 + [(3, shared, 1, "x")] * 2)
    found = sorted((r.doc_id, r.text) for r in drop_repeated_passages(docs.repartition(4)).collect())
    assert found[:3] == [(1, own)] * 3
    assert found[3:] in ([(2, shared)] * 2 + [(3, "")] * 2, [(2, "")] * 2 + [(3, shared)] * 2)


def test_chunks_at_hand_leave_one_first_occurrence():
    r = np.random.default_rng(4)
    doc, digest, place = r.integers(-5, 5, 2000), r.integers(-30, 30, 2000) & ~1, r.integers(0, 40, 2000)
    mark = mark_repeats(doc, digest, place)
    first = {}
    for d, *at in zip(digest.tolist(), doc.tolist(), place.tolist()):
        first[d] = min(first.get(d, at), at)
    for m, d, *at in zip(mark.tolist(), digest.tolist(), doc.tolist(), place.tolist()):
        assert m == d if at == first[d] else m % 2 == 1


def test_document_clusters_against_all_pairs(spark, odd_docs):
    base = [words(i, 120) for i in range(6)]
    texts = [b.replace(b.split()[k], "new") if k else b for b in base for k in range(12)]
    rows = near_duplicate_documents(docs_of(spark, [(i, t, 1, "x") for i, t in enumerate(texts)])).collect()
    fps, group = simhashes(iter(texts), 3), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if int(fps[i] ^ fps[j]).bit_count() <= 3:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert near_duplicate_documents(odd_docs).count() == odd_docs.count()
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_crowded_groups_are_divided_without_losing_a_pair(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "MOST_IN_GROUP", 4)
    r = random.Random(3)
    center = r.getrandbits(64)
    values = {center ^ sum({1 << r.randrange(64) for _ in range(r.randint(0, 3))}) for _ in range(60)}
    scratch = Scratch(spark, "test")
    table = scratch.save(spark.createDataFrame([(fingerprints.signed(v),) for v in values], "fp long"), "fp")
    for masks in (fingerprints.covering_masks(3), fingerprints.pigeonhole_masks(3, 5)):
        groups = fingerprints.near_groups(table, masks, 3, Scratch(spark, "test")).collect()
        met = {(a & (1 << 64) - 1, b & (1 << 64) - 1) for g in groups for a in g.members for b in g.members}
        assert all((a, b) in met for a in values for b in values if a != b and (a ^ b).bit_count() <= 3)


def test_toxicity_of_plain_and_disguised_words(spark, odd_docs):
    rows = [(i, words(i, 30) + (" idiot stupid" if i % 4 == 0 else ""), 1, "x") for i in range(400)]
    docs = docs_of(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    right = toxicity.score_toxicity(docs, model).where(toxicity.is_held_out(F.col("doc_id"))).join(labels, "doc_id")
    assert right.where("predicted <> toxic").count() == 0
    disguised = docs_of(spark, [(1, "you 1d10t", 1, "x"), (2, "how s t u p i d of you", 1, "x"), (3, "call 911 or R2D2", 1, "x"), (4, None, 1, "x")])
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(disguised, model).collect()} == {1: 1, 2: 1, 3: 0, 4: 0}
    assert {r.doc_id for r in toxicity.drop_toxic(disguised, model).collect()} == {3, 4}
    assert decode("stuuuup1d", trigram_costs(trigram_counts(docs))) == "stupid"
    empty = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(odd_docs, empty).count() == odd_docs.count()


def test_disguised_words_of_any_length_and_spaced_sentences(spark):
    # Made-up insults for the test.
    docs = docs_of(spark, [(i, "you are a stupid person and this is a house on the street, you are an idiot", 1, "x") for i in range(20)])
    restore = Restorer(trigram_costs(trigram_counts(docs)))
    for n in (3, 30, 40, 5000):
        assert restore[f"st{'u' * n}pid"] == "stupid" and restore[f"1d{'1' * n}0t"] == "idiot"
    assert {"you", "are", "stupid"} <= restore.words("y o u a r e s t u p i d")
    assert {"a", "stupid", "person"} <= restore.words("a s t u p i d person")
    assert restore.words("1 2 3 4 5") == {"1", "2", "3", "4", "5", "12345"}


@pytest.mark.parametrize("spaced", [False, True])
def test_decoding_finds_the_cheapest_of_all_readings(spaced):
    costs = np.random.default_rng(5).random((64, 64, 64))
    code = {c: i + 1 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")}

    def cost(text):
        c = [0, 0, *(code.get(letter, 0) for letter in text), 0]
        return sum(costs[x, y, z] for x, y, z in zip(c, c[1:], c[2:]))

    for word in ("1d10t", "stuuup1d", "a11b", "|111x", "ab#c", "hotte4"):
        every = ["".join(parts) for parts in itertools.product(*readings(word, spaced))]
        assert cost(decode(word, costs, spaced)) == pytest.approx(min(map(cost, every)))


def test_languages_of_held_out_texts(spark, odd_docs):
    def text(i):
        r = random.Random(i)
        stems = [["ka", "lo", "mi", "tu"], ["sch", "ung", "ber", "ver"]][i % 2]
        return " ".join("".join(r.choice(stems) for _ in range(3)) for _ in range(40))

    docs = spark.createDataFrame([(i, text(i), ["aa", "bb"][i % 2]) for i in range(120)], "doc_id long, text string, lang string")
    dictionaries = language_id.fit_dictionaries(docs)
    found = language_id.identify_languages(docs, dictionaries).join(docs, "doc_id").where(language_id.is_held_out(F.col("doc_id")))
    assert found.count() > 20 and found.where("lang_pred <> lang or not reliable").count() == 0
    odd = language_id.identify_languages(odd_docs, dictionaries).collect()
    assert len(odd) == odd_docs.count() and {r.lang_pred for r in odd if r.doc_id in (5, 8)} == {"und"}


def test_dictionaries_are_full_despite_copies_and_long_texts(spark):
    rows = [(i, words(1, 60), "copied") for i in range(2000)] + [(i, words(i, 20), "copied") for i in range(2000, 2100)]
    rows += [(i, words(i, 900), "long") for i in range(3000, 3010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.fit_dictionaries(docs, 4000)
    assert {lang: len(text) for lang, text in found.items()} == {"copied": 4000, "long": 4000}
    assert found["copied"].count(words(1, 60).encode()) <= 1


def test_empty_tables(spark, tmp_path):
    import corpus_pipeline

    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
