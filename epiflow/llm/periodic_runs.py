"""Find stretches of a text that repeat the same few words over and over, and collapse them.

Texts are read as sequences of words. A run is a maximal stretch with a smallest period ``q`` (words
``q`` apart are identical) that is at least four periods and six words long.

Runs are sought scale by scale. At block length ``B``, a run whose period lies between about 2/3 and
4/3 of ``B`` contains a whole aligned block and its copy one period later. A block matches a later
place where the sum of squared differences of word numbers is zero, and that sum is the block's and
the window's sum of squares less twice their correlation, which a number-theoretic transform gives
for all distances at once, in exact integers modulo a prime. Each match is compared word by word and
then extended as far as it holds on both sides.

Before the transform, blocks are left out that hold a word without an equal one at any distance of
the scale: they can't match. In ordinary text few blocks remain.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import text_or_empty

LEAST_PERIODS, LEAST_WORDS = 4, 6

#: A prime that has roots of unity for transforms of up to 2**27 words, and a generator of its group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31

#: Words searched together, words of a block tested beforehand, and numbers in one transform.
GROUP_WORDS, TESTED_WORDS, TRANSFORM_SIZE = 250_000, 64, 1 << 19

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


@functools.lru_cache(maxsize=128)
def _roots(n: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of an n-th root of unity."""
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    powers = np.ones(1, np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(powers) < n // 2:
        powers = np.concatenate([powers, _mod(powers * np.uint64(pow(step, len(powers), PRIME)))])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row (a power of two long), in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1]
        rows = np.stack([_mod(low + high), _mod((low + np.uint64(PRIME) - high) * _roots(2 * half, False))], 1)
        half //= 2
    return rows.reshape(shape)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], _mod(pairs[:, 1] * _roots(2 * half, True))
        rows = np.stack([_mod(low + high), _mod(low + np.uint64(PRIME) - high)], 1)
        half *= 2
    return _mod(rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)))


def _matches(x: np.ndarray, starts: np.ndarray, block: int, least: int, most: int) -> Iterator[tuple[int, int]]:
    """Pairs ``(distance, start)`` where the block at ``start`` may occur again ``least`` to ``most`` words later."""
    squares = np.concatenate([[0], np.cumsum(_mod(x * x))]).astype(np.uint64)
    size, wide = 2 * block, block + most - least
    for lo in range(0, len(starts), max(1, TRANSFORM_SIZE // size)):
        s = starts[lo : lo + max(1, TRANSFORM_SIZE // size)]
        blocks, windows = np.zeros((2, len(s), size), np.uint64)
        blocks[:, :block] = sliding_window_view(x, block)[s][:, ::-1]
        windows[:, :wide] = sliding_window_view(x, wide)[s + least]
        product = _transform_back(_mod(_transform(blocks) * _transform(windows)))[:, block - 1 : wide]
        later = s[:, None] + np.arange(least, most + 1)
        own = squares[s + block] - squares[s]
        total = _mod(own[:, None] + squares[later + block] - squares[later])
        row, distance = np.nonzero(total == _mod(product + product))
        yield from zip((distance + least).tolist(), s[row].tolist())


def _end(x: np.ndarray, at: int, period: int) -> int:
    """The first place from ``at`` on whose word differs from the one a period later."""
    size = 32
    while True:
        later = x[at + period : at + period + size]
        differ = np.flatnonzero(x[at : at + len(later)] != later)
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size


def find_runs(x: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` of the texts in ``x``, sorted.

    Text ``i`` is ``x[bounds[i] + 1 : bounds[i + 1]]``: word numbers from 1, and a zero before each
    text and after the last.
    """
    room = int(np.diff(bounds).max(initial=0))
    x = np.concatenate([x, np.zeros(2 * room + 4, x.dtype)])
    backwards = x[::-1]
    found: dict[tuple[int, int], int] = {}
    covered = np.zeros(len(x), np.int64)
    block = 2
    while max(LEAST_WORDS, LEAST_PERIODS * (least := (2 * block + 1) // 3)) < room:
        most = (4 * block + 1) // 3 - 1
        starts = np.arange(0, bounds[-1], block)
        text = np.searchsorted(bounds, starts, "right")
        end = bounds[np.minimum(text, len(bounds) - 1)]
        enough = (end - bounds[text - 1] > max(LEAST_WORDS, LEAST_PERIODS * least)) & (starts + block + least <= end)
        starts = starts[enough & (x[starts] > 0) & (covered[starts] < starts + block + most)]
        for t in range(0, block, max(1, block // TESTED_WORDS)):
            if len(starts):
                later = sliding_window_view(x, most - least + 1)[starts + t + least]
                starts = starts[(later == x[starts + t][:, None]).any(1)]
        fresh, known = [], (0, 0)
        for period, s in sorted(_matches(x, starts, block, least, most)) if len(starts) else ():
            stop = s + block + period
            if covered[s] >= stop or known[0] == period and known[1] >= stop or not x[s:stop].all():
                continue
            if not np.array_equal(x[s : s + block], x[s + period : stop]):
                continue
            last = _end(x, s + block, period) + period
            first = len(x) - _end(backwards, len(x) - s - period, period) - period
            known = period, last
            if last - first >= max(LEAST_WORDS, LEAST_PERIODS * period) and (first, last) not in found:
                found[first, last] = period
                fresh.append((first, last))
        for first, last in fresh:
            np.maximum(covered[first:last], last, out=covered[first:last])
        block *= 2
    return sorted((first, last, period) for (first, last), period in found.items())


class _WordNumbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self) + 1
        return n


def _collapse(texts: list[list[bytes]], numbers: _WordNumbers) -> Iterator[tuple[list[dict], bytes]]:
    """For each text, given as words, its runs and what is left when each keeps its first period."""
    if len(numbers) > 1_000_000:
        numbers.clear()
    bounds = np.cumsum([0] + [len(words) + 1 for words in texts])
    x = np.zeros(bounds[-1] + 1, np.uint64)
    for lo, words in zip(bounds.tolist(), texts):
        x[lo + 1 : lo + 1 + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    runs = find_runs(x, bounds)
    at = 0
    for lo, hi, words in zip(bounds.tolist(), bounds[1:].tolist(), texts):
        own = []
        keep = None
        while at < len(runs) and runs[at][0] < hi:
            first, last, period = runs[at]
            first, last, at = first - lo - 1, last - lo - 1, at + 1
            own.append({"start": first, "length": last - first, "period": period})
            keep = np.ones(len(words), bool) if keep is None else keep
            keep[first + period : last] = False
        yield own, b" ".join(words if keep is None else [words[i] for i in np.flatnonzero(keep)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every row gives one row with
    ``n_words``, ``runs`` (start and length in words, from 0, and period; by start, then period)
    and ``collapsed``: the words joined by single spaces, without those that lie in a run after its
    first period. Words are separated by ASCII white space. A null text counts as empty: no words,
    no runs, nothing left. Whole texts are searched, however long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _WordNumbers()
        for batch in batches:
            ids, texts, total = [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids.append(i)
                texts.append(text.as_buffer().to_pybytes().split())
                total += len(texts[-1])
                if total >= GROUP_WORDS or i == batch.num_rows - 1:
                    runs, left = zip(*_collapse(texts, numbers))
                    columns = [
                        batch.column(0).take(pa.array(ids)),
                        pa.array([len(words) for words in texts], pa.int64()),
                        pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                        pa.array(left, pa.binary()).cast(pa.string()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])
                    ids, texts, total = [], [], 0

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, RUNS_SCHEMA)


def describe_runs(found: DataFrame) -> DataFrame:
    """One line about each text of ``collapse_runs``: its longest run, and digests of all runs and of what is left.

    Of equally long runs the first counts, then the one with the shortest period; without any run
    ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in the run, in thousandths) are null.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter")))
    )
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
