"""Find the phrases of each language whose words occur together far more often than apart.

Every phrase of up to three words gets a fingerprint: the difference of two prefix sums of a polynomial
over the words' hashes (Rabin-Karp), for all places of a text at once. Each task counts its
fingerprints and keeps a pointer to one text that holds the phrase; only these numbers are shuffled.
Where a fingerprint is frequent over all tasks, its pointer is followed, and the phrase is read from the
text. No text of a rare phrase is ever built.

Phrases that share a fingerprint don't share a count: within a task their words are compared, and between
tasks 16 bits of a second polynomial tell them apart. The text must yield both.
"""

from __future__ import annotations

import functools
import itertools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import Scratch, text_or_empty

LONGEST, LEAST, COVERED_PERCENT, MOST = 3, 10, 50, 2000

#: Multiplier of the polynomial, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Words counted together in a task, and bytes of text whose fingerprints share a group after the shuffle.
WORDS_AT_ONCE, BYTES_PER_BUCKET = 2_000_000, 16 << 20

#: Ends a piece of text; as a byte that UTF-8 never uses, it is no word.
_BREAK = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)

_COUNTED = pa.schema(
    [("lang", pa.string()), ("size", pa.int32()), ("bucket", pa.int64())]
    + [(name, pa.binary()) for name in ("fingerprints", "checks", "keys", "counts")]
)


def split_words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a break mark between pieces."""
    return text.lower().translate(_PIECES).replace(_BREAK, b" \xff ").split()


class _Words(dict):
    """Numbers words from 1 and keeps two hashes of each; breaks are 0."""

    def __init__(self) -> None:
        super().__init__({_BREAK: 0})
        self.hashes, self.checks = array("Q", [0]), array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.hashes)
        digest = xxhash.xxh3_128_intdigest(word)
        self.hashes.append(digest & (1 << 64) - 1)
        self.checks.append(digest >> 64)
        return n

    def numbers(self, text: bytes) -> np.ndarray:
        found = split_words(text)
        return np.fromiter(map(self.__getitem__, found), np.int32, len(found))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    both = np.full((2, n), [[BASE], [BASE_INVERSE]], np.uint64)
    both[:, 0] = 1
    return tuple(np.cumprod(both, axis=1))


class _Phrases:
    """The words ``x`` with prefix sums, from which the fingerprints of all phrases of any size follow."""

    def __init__(self, x: np.ndarray, words: _Words) -> None:
        self.x = x
        powers, self.back = (p[: len(x)] for p in _powers(max(1 << 16, 1 << len(x).bit_length())))
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum(np.frombuffer(h, np.uint64)[x] * powers)]) for h in (words.hashes, words.checks)]

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of all phrases of ``size`` words, with fingerprint and check value."""
        count = max(0, len(self.x) - size + 1)
        inside = np.ones(count, bool)
        for i in range(size):
            inside &= self.x[i : i + count] > 0
        at = np.flatnonzero(inside)
        fp, check = ((s[at + size] - s[at]) * self.back[at] for s in self.sums)
        return at, fp ^ fp >> np.uint64(32), (check >> np.uint64(48)).astype(np.uint16)


def _by_significance(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then the next ones: small numbers compress well so."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _count(phrases: _Phrases, size: int) -> tuple[np.ndarray, ...]:
    """Fingerprint, check value, first place and count of every phrase of ``size`` words.

    Places whose words differ from those at the first place with the same fingerprint count for themselves.
    """
    at, fp, check = phrases.of_size(size)
    if not len(at):
        return fp, check, at, at
    order = np.argsort(fp)
    fp, check, at = fp[order], check[order], at[order]
    starts = np.flatnonzero(np.concatenate([[True], fp[1:] != fp[:-1]]))
    counts = np.diff(starts, append=len(fp))
    first = starts
    repeated = np.flatnonzero(np.repeat(counts > 1, counts))
    group = np.repeat(np.arange(len(starts)), counts)[repeated]
    other = np.zeros(len(repeated), bool)
    for i in range(size):
        other |= phrases.x[at[repeated] + i] != phrases.x[at[starts[group]] + i]
    if other.any():
        counts = np.append(counts - np.bincount(group[other], minlength=len(counts)), np.ones(other.sum(), int))
        first = np.append(first, repeated[other])
    return fp[first], check[first], at[first], counts


def _count_texts(lang: str, texts: list[np.ndarray], keys: list[int], words: _Words, longest: int, buckets: int) -> Iterator[dict]:
    """The phrases of some texts of a language, one row for each size and bucket that has any."""
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    x = np.zeros(begins[-1], np.int32)
    for begin, text in zip(begins.tolist(), texts):
        x[begin : begin + len(text)] = text
    phrases, all_keys = _Phrases(x, words), np.array(keys, np.int64)
    for size in range(1, longest + 1):
        fp, check, at, counts = _count(phrases, size)
        bucket = (fp % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket << 40 | at)
        fp, check, at, counts, bucket = (c[order] for c in (fp, check, at, counts, bucket))
        key = all_keys[np.searchsorted(begins, at, "right") - 1]
        edges = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
        for lo, hi in zip(edges, edges[1:]):
            packed = fp[lo:hi].tobytes(), check[lo:hi].tobytes(), key[lo:hi].tobytes(), _by_significance(counts[lo:hi])
            yield dict(zip(_COUNTED.names, (lang, size, int(bucket[lo]), *packed)))


def _counted(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Counts and pointers of each task's phrases. ``docs`` has ``lang``, ``key`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, total = _Words(), {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, (texts, keys) in held.items():
                rows = _count_texts(lang, texts, keys, words, longest, buckets)
                while some := list(itertools.islice(rows, 200)):
                    yield pa.RecordBatch.from_pylist(some, _COUNTED)

        for batch in batches:
            for lang, key, text in zip(*batch.columns):
                texts, keys = held.setdefault(lang.as_py(), ([], []))
                texts.append(words.numbers(text.as_buffer().to_pybytes()))
                keys.append(key.as_py())
                total += len(texts[-1])
                if total > WORDS_AT_ONCE:
                    yield from counted()
                    words, held, total = _Words(), {}, 0
        yield from counted()

    return docs.select("lang", "key", "text").mapInArrow(
        run, "lang string, size int, bucket long, fingerprints binary, checks binary, keys binary, counts binary"
    )


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    """All frequent fingerprints with their counts and one pointer, and as size 0 the words in each group."""

    def run(table: pa.Table) -> pa.Table:
        def joined(name, read):
            return np.concatenate([read(v.as_buffer()) for v in table[name]])

        lang, size = table["lang"][0].as_py(), table["size"][0].as_py()
        fp = joined("fingerprints", lambda b: np.frombuffer(b, np.uint64))
        check = joined("checks", lambda b: np.frombuffer(b, np.uint16))
        keys = joined("keys", lambda b: np.frombuffer(b, np.int64))
        counts = joined("counts", _numbers).astype(np.int64)
        words = counts.sum()
        order = np.argsort(fp)
        new, differs = np.diff(fp[order]) != 0, np.diff(check[order]) != 0
        if (differs & ~new).any():
            order = np.lexsort((check, fp))
            new = (np.diff(fp[order]) != 0) | (np.diff(check[order]) != 0)
        starts = np.flatnonzero(np.append(True, new))
        counts = np.add.reduceat(counts[order], starts)
        enough = counts >= least
        # The smallest key of each: so fewer texts have to be read.
        found = [fp[order[starts]].view(np.int64), check[order[starts]].astype(np.int32), np.minimum.reduceat(keys[order], starts), counts]
        found, sizes = [c[enough] for c in found], np.full(enough.sum(), size, np.int32)
        if size == 1:
            found, sizes = [np.append(c, c.dtype.type(v)) for c, v in zip(found, (0, 0, 0, words))], np.append(sizes, np.int32(0))
        return pa.table([pa.array([lang] * len(sizes), pa.string()), *map(pa.array, (sizes, *found))], ["lang", "size", "fp", "check", "key", "n"])

    return counted.groupBy("lang", "size", "bucket").applyInArrow(run, "lang string, size int, fp long, check int, key long, n long")


def _read_phrases(texts: DataFrame) -> DataFrame:
    """The phrases of each text whose fingerprints are ``wanted``, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                rows = []
                for lang, text, wanted in zip(*[column.slice(lo, 200) for column in batch.columns]):
                    text = text.as_buffer().to_pybytes()
                    words, phrases, places = split_words(text), _Phrases(known.numbers(text), known), {}
                    for w in wanted.as_py():
                        size = w["size"]
                        if size not in places:
                            at, fp, check = phrases.of_size(size)
                            places[size] = dict(zip(zip(fp.view(np.int64).tolist(), check.tolist()), at.tolist()))
                        at = places[size].get((w["fp"], w["check"]))
                        if at is not None:
                            rows.append((lang.as_py(), size, b" ".join(words[at : at + size]).decode(), w["n"]))
                if len(known) > 1_000_000:
                    known = _Words()
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))], ["lang", "size", "phrase", "a"])

    return texts.select("lang", "text", "wanted").mapInArrow(run, "lang string, size int, phrase string, a long")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered_percent: int = COVERED_PERCENT, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of each language, with their counts and score.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``; other columns are ignored. Null texts count as empty,
    a null language as ``und``; repeated rows count as often as they occur. Punctuation and line breaks
    end a piece of text, and phrases lie within pieces.

    Candidates are phrases of two to ``longest`` words that occur at least ``least`` times. ``a`` is how
    often. Of all ways to cut one in two, with ``l`` and ``r`` the counts of the parts, the lowest
    ``floor(1000000 * a * a / (l * r))`` is its score. A candidate is dropped where a longer one that contains it
    occurs at least ``covered_percent`` in a hundred times as often. ``n`` is the number of words in the language.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    keyed = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.xxhash64("doc_id", "lang", "text").alias("key"),
        text_or_empty().alias("text"),
    )
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = scratch.save(_frequent(_counted(keyed, longest, 1 + size // BYTES_PER_BUCKET), least), "found")

    wanted = found.where("size > 0").groupBy("lang", "key").agg(F.collect_list(F.struct("size", "fp", "check", "n")).alias("wanted"))
    phrases = scratch.save(_read_phrases(keyed.join(wanted, ["lang", "key"])).distinct(), "phrases")

    words = F.split("phrase", " ")
    cuts = phrases.where("size > 1").select("lang", "size", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.array_join(F.slice("words", 1, F.col("k")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ")).drop("words")

    def counts(part: str, name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))

    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000) * exact["a"] * exact["a"], exact["l"] * exact["r"])
    scored = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase inside a longer candidate is also inside one that is a single word longer and at least as frequent.
    inner = F.explode(F.array(F.when(F.col("k") == 1, F.col("right")), F.when(F.col("k") == F.col("size") - 1, F.col("left"))))
    longer = cuts.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("a"), F.lit(False))
    own = best.join(longer, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    totals = found.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = own.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank").where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
