"""Phrases against counts of all phrases in plain Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from epiflow.llm import phrases
from epiflow.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows, longest, least, covered_percent, most):
    f, n, best = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]", piece) if w]
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in f.items() if a >= least and len(k) > 2}
    covered = set()
    for (lang, *words), a in candidates.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                part = (lang, *words[i:j])
                if j - i < len(words) and 100 * a >= covered_percent * f[part]:
                    covered.add(part)
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in covered:
            cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
            l, r = min(cuts, key=lambda c: 1_000_000 * a * a // (c[0] * c[1]))
            best[lang].append((-(1_000_000 * a * a // (l * r)), -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, found in best.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])}


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(3)
    rows = [(None, None, "en"), (1, "", None), (2, "Ab, ab\x1cc é\tÉ", None), (3, "of the " * 5000, "xx")]
    for i in range(400):
        text = "".join(r.choice(["of the ", "new york ", "New York city ", "été ", "a ", "b ", "of ", "end. ", "x\n"]) for _ in range(r.randint(0, 60)))
        rows.append((i % 390, text, r.choice(["en", "fr", None])))
    rows += rows[-3:] * 4
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, lang string, size int, key string")


@pytest.mark.parametrize("longest, most", [(3, 2000), (4, 12)])
def test_phrases_equal_plain_counts(docs, longest, most):
    want = plain_counts([(r.lang, r.text) for r in docs.collect()], longest, 10, 50, most)
    assert {tuple(r) for r in collocations(docs, longest=longest, most=most).collect()} == want and len(want) > 20


def test_phrases_with_one_fingerprint_keep_their_counts():
    r = random.Random(1)
    words = phrases._Words()
    texts = [words.numbers(" ".join(r.choice("abcdefgh.") for _ in range(200)).encode()) for _ in range(20)]
    for i in range(len(words.hashes)):
        words.hashes[i] &= 1
    x = np.concatenate([np.append(t, 0) for t in texts])
    for size in (1, 2, 3):
        spans = [tuple(x[i : i + size].tolist()) for i in range(len(x) - size + 1)]
        found = Counter()
        fp, check, at, counts = phrases._count(phrases._Phrases(x, words), size)
        for place, n in zip(at.tolist(), counts.tolist()):
            found[spans[place]] += n
        assert found == Counter(s for s in spans if all(s)) and len(set(fp.tolist())) < len(found)
        assert len(set(zip(fp.tolist(), check.tolist()))) == len(found)


def test_no_texts(docs):
    assert collocations(docs.limit(0)).count() == 0
