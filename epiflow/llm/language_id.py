"""Language identification by compression.

Each language has a dictionary of raw text. A document is compressed with zstandard once per
dictionary, and the language whose text helps most wins. A narrow margin makes the answer
unreliable, which the result tells.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import text_or_empty

UNKNOWN = "und"
#: Bytes of a language's dictionary, and the length above which a document goes into one last.
DICTIONARY_BYTES, SAMPLE_CHARS = 131_072, 4_000
#: Tasks that merge the texts found by all others.
MERGING_TASKS = 8
LEVEL = 9
#: A margin in bytes, and as a share of the smallest size, below which an answer is unreliable.
MARGIN_BYTES, MARGIN_SHARE = 3, 0.01


def is_held_out(doc_id: Column) -> Column:
    """Rows kept out of all learning: a third, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


class _FirstTexts:
    """The distinct texts of each language that come first and fill a dictionary of ``size`` bytes."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.texts: dict[str, dict[tuple[bool, int], bytes]] = {}
        self._bytes: dict[str, int] = {}
        self._last: dict[str, tuple[bool, int]] = {}

    def add(self, batch: pa.RecordBatch) -> None:
        langs, longs, hashes = (batch.column(c).to_pylist() for c in range(3))
        for i, (lang, place) in enumerate(zip(langs, zip(longs, hashes))):
            kept = self.texts.setdefault(lang, {})
            if place not in kept and place < self._last.get(lang, (True, 1 << 63)):
                kept[place] = batch.column(3)[i].as_py()
                self._bytes[lang] = self._bytes.get(lang, 0) + len(kept[place])
                if self._bytes[lang] > 2 * self.size:
                    self._cut(lang)

    def _cut(self, lang: str) -> None:
        kept, total = {}, 0
        for place, text in sorted(self.texts[lang].items()):
            kept[place] = text
            total += len(text)
            if total >= self.size:
                self._last[lang] = place
                break
        self.texts[lang], self._bytes[lang] = kept, total

    def batches(self) -> Iterator[pa.RecordBatch]:
        for lang in self.texts:
            self._cut(lang)
            places, texts = list(self.texts[lang]), list(self.texts[lang].values())
            columns = [pa.array([lang] * len(texts)), pa.array([p[0] for p in places]), pa.array([p[1] for p in places]), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "long", "hash", "text"])


def fit_dictionaries(docs: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary for every language: its distinct labelled texts in hash order, until it is full.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Held-out rows and rows without language don't
    count. Long texts follow after all others. Each task passes on only what can fill a dictionary.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.col("text") != "") & ~is_held_out(F.col("doc_id")))
    start = F.substring("text", 1, dictionary_bytes).cast("binary").alias("text")
    usable = usable.select(F.col("lang").cast("string").alias("lang"), (F.length("text") > SAMPLE_CHARS).alias("long"), F.xxhash64("text").alias("hash"), start)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _FirstTexts(dictionary_bytes)
        for batch in batches:
            found.add(batch)
        yield from found.batches()

    schema = "lang string, long boolean, hash long, text binary"
    merged = usable.mapInArrow(first, schema).repartition(MERGING_TASKS).mapInArrow(first, schema)
    texts: dict[str, dict[tuple[bool, int], bytes]] = {}
    for row in merged.collect():
        texts.setdefault(row["lang"], {})[row["long"], row["hash"]] = bytes(row["text"])
    return {lang: b"\n".join(t for _, t in sorted(found.items()))[:dictionary_bytes] for lang, found in texts.items()}


@functools.lru_cache(maxsize=1)
def _compressors(packed: bytes) -> tuple[list[str], list]:
    import zstandard as zstd

    dictionaries = pickle.loads(packed)
    options = zstd.ZstdCompressionParameters.from_level(LEVEL, write_content_size=0, write_dict_id=0)
    result = []
    for text in dictionaries.values():
        data = zstd.ZstdCompressionDict(text, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=options)
        result.append(zstd.ZstdCompressor(dict_data=data, compression_params=options))
    return list(dictionaries), result


def classify(text: str, languages: list[str], compressors: list) -> tuple[str, float, bool]:
    """Language, score and whether the margin is wide enough.

    The score is the winner's share when every byte saved doubles a language's weight.
    """
    if not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    data = text.encode("utf-8", "replace")
    sizes = np.array([len(c.compress(data)) for c in compressors])
    best = int(sizes.argmin())
    others = np.delete(sizes, best) - sizes[best]
    margin = int(others.min(initial=len(data)))
    score = 1 / (1 + np.exp2(-others.astype(float)).sum())
    return languages[best], float(score), margin >= max(MARGIN_BYTES, MARGIN_SHARE * sizes[best])


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``reliable`` for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text that is null or has no
    letters is ``und`` with score 0. Equal sizes go to the language first in the alphabet.
    """
    ordered = {lang: dictionaries[lang] for lang in sorted(dictionaries)}
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(ordered))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, compressors = _compressors(packed.value)
        for batch in batches:
            found = [classify(t.as_py(), languages, compressors) for t in batch.column(1)]
            types = [pa.string(), pa.float64(), pa.bool_()]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "reliable"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, reliable boolean")
