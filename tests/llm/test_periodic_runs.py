"""Runs against a plain search of every period, and odd rows. All texts are made up."""

import random

import numpy as np

from epiflow.llm.periodic_runs import LEAST_PERIODS, LEAST_WORDS, collapse_runs, describe_runs, find_runs


def plain_search(words):
    found = {}
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((first, last, period) for (first, last), period in found.items())


def repeating_text(r):
    text = []
    while r.random() < 0.8:
        part = [r.randint(1, r.choice([1, 2, 9])) for _ in range(r.choice([1, 2, 3, 5, 7, 10, 30]))]
        text += (part * r.randint(1, 7))[: r.randint(1, 150)]
    return text


def test_runs_of_neighbouring_texts_equal_a_plain_search():
    r = random.Random(5)
    for _ in range(300):
        texts = [repeating_text(r) for _ in range(r.randint(1, 5))]
        texts += texts[:1] * r.randint(0, 2)
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        x = np.zeros(bounds[-1] + 1, np.uint64)
        for lo, text in zip(bounds, texts):
            x[lo + 1 : lo + 1 + len(text)] = text
        want = [(lo + 1 + a, lo + 1 + b, p) for lo, text in zip(bounds.tolist(), texts) for a, b, p in plain_search(text)]
        assert find_runs(x, bounds) == want


def test_long_period_in_a_very_long_text():
    r = random.Random(1)
    period, before = 30_011, [r.randint(1, 50) for _ in range(777)]
    tail = [r.randint(1, 50) for _ in range(period)] * 4 + [51]
    text = np.array([0, *before, *tail, 0], np.uint64)
    runs = [run for run in find_runs(text, np.array([0, len(text) - 1])) if run[2] > 9]
    assert [(last - first >= 4 * period, last, p) for first, last, p in runs] == [(True, len(text) - 2, period)]


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(1, "so  a b c\na b c a b c a b\tc a end", 1, "x"), (1, "no no no no no no!", 1, "x"), (2, None, 1, "x"), (None, "", None, None), (3, "é " * 9000, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    found = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    assert found == {
        (1, 15): ([(1, 13, 3)], "so a b c end"),
        (1, 6): ([], "no no no no no no!"),
        (2, 0): ([], ""),
        (None, 0): ([], ""),
        (3, 9000): ([(0, 9000, 1)], "é"),
    }
    assert collapse_runs(docs.limit(0)).count() == 0


def test_description_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a a b c b c b c b c"), (2, "x")], "doc_id long, text string")
    one, two = describe_runs(collapse_runs(docs)).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 7, 8, 2, 4000) and two[:6] == (2, 0, None, None, None, None)
    assert two.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
