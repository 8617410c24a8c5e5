"""Token ids as length-delimited binary records with an offset index.

A shard holds one record per document, framed as in the TFRecord format: the payload's length
(unsigned 64 bits), the masked CRC-32C of those eight bytes, the payload, and its masked
CRC-32C, all little-endian. Beside each shard lies an index file with a fixed-size entry per
record (document id, byte offset, number of ids), so that a training job can read records in
any order without scanning the shard.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.storage import text_or_empty
from epiflow.llm.tokens import piece_encoder, read_definition

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("n_ids", "<u4")])
SHARD_SCHEMA = "shard int, path string, width int, n_docs long, n_ids long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

_STRIPE_WORDS = 64


@functools.cache
def _shift(k: int) -> np.ndarray:
    """Tables by byte position that move a CRC-32C state over 2**k zero bytes."""
    if k == 0:
        byte = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte = (byte >> 1) ^ (np.uint32(0x82F63B78) * (byte & 1))
        one = [byte] + [np.arange(256, dtype=np.uint32) << np.uint32(8 * i - 8) for i in (1, 2, 3)]
        return np.stack(one)
    return _move(_shift(k - 1), k - 1)


def _move(state: np.ndarray, k: int) -> np.ndarray:
    t = _shift(k)
    return t[0][state & 255] ^ t[1][(state >> 8) & 255] ^ t[2][(state >> 16) & 255] ^ t[3][state >> 24]


def _move_by(state: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    state = state.copy()
    for k in range(int(n_bytes.max(initial=0)).bit_length()):
        at = np.nonzero((n_bytes >> k) & 1)[0]
        state[at] = _move(state[at], k)
    return state


def masked_crc32c(payloads: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of every payload, computed for all of them together.

    A CRC is linear: zeros before a message don't change a state of zero, and the state of two
    parts is that of the first, moved over the second's length, combined with the second's.
    """
    if not payloads:
        return np.empty(0, np.uint32)
    size = np.array([len(p) for p in payloads])
    stripe = 4 * _STRIPE_WORDS
    stripes = np.maximum(1, -(-size // stripe))
    padded = b"".join(x for p, n in zip(payloads, stripes) for x in (bytes(int(n) * stripe - len(p)), p))
    words = _move(np.frombuffer(padded, "<u4").reshape(-1, _STRIPE_WORDS), 2)
    k = 2
    while words.shape[1] > 1:
        words = _move(words[:, 0::2], k) ^ words[:, 1::2]
        k += 1
    ends = np.cumsum(stripes)
    behind = np.repeat(ends, stripes) - np.arange(1, ends[-1] + 1)
    raw = np.bitwise_xor.reduceat(_move_by(words[:, 0], behind * stripe), ends - stripes)
    crc = ~(raw ^ _move_by(np.full(len(size), 0xFFFFFFFF, np.uint32), size))
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def _frame(payloads: list[bytes]) -> list[bytes]:
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    return [
        n + a.tobytes() + p + b.tobytes()
        for n, a, p, b in zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads))
    ]


def _open(path: str, mode: str):
    """A stream on shared storage: a plain path, or any URI that Arrow's file systems know."""
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(path)
    if mode == "r":
        return system.open_input_file(inner)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner)


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, keeps_space: bool = False
) -> DataFrame:
    """Encode every document, append ``end_id`` and write the ids as shards under ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents lie in
    ascending order of id across the shards (rows without id first, repeated ids side by side).
    A null text counts as empty and gives a record with the end id alone; an empty table gives
    no shard. Returns one row per shard. A task that is run again writes a file of a new name,
    and only files named in the result count, so lost executors do no harm.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = piece_encoder(definition.value, keeps_space)
        width = 2 if encoder.vocabulary_size <= 1 << 16 > end_id else 4
        shard = TaskContext.get().partitionId()
        path = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex}"
        out, offset, n_ids, entries = None, 0, 0, []
        for batch in batches:
            if out is None and batch.num_rows:
                out = _open(f"{path}.records", "w")
            keys = batch.column(0)
            for lo in range(0, batch.num_rows, 256):
                texts = batch.column(1).slice(lo, 256).to_pylist()
                ids = [np.frombuffer(encoder.encode(t) + end, "<u4") for t in texts]
                frames = _frame([x.astype(f"<u{width}").tobytes() for x in ids])
                entry = np.zeros(len(ids), INDEX_ENTRY)
                entry["n_ids"] = [len(x) for x in ids]
                own = keys.slice(lo, 256)
                entry["has_id"] = own.is_valid().to_numpy(zero_copy_only=False)
                entry["doc_id"] = own.fill_null(0).to_numpy(zero_copy_only=False)
                sizes = np.array([len(f) for f in frames])
                entry["offset"] = offset + np.cumsum(sizes) - sizes
                out.write(b"".join(frames))
                offset += int(sizes.sum())
                n_ids += int(entry["n_ids"].sum())
                entries.append(entry)
        if out is not None:
            out.close()
            entries = np.concatenate(entries)
            with _open(f"{path}.index", "w") as index:
                index.write(entries.tobytes())
            row = {"shard": [shard], "path": [path], "width": [width], "n_docs": [len(entries)], "n_ids": [n_ids]}
            types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], list(row))

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return ordered.mapInArrow(write, SHARD_SCHEMA)


def read_payloads(stream, entries: np.ndarray, width: int) -> list[np.ndarray]:
    """The ids of the records that ``entries`` of an index name, in their order.

    Both checksums of every record are verified; a damaged record raises ValueError.
    """
    frames = []
    for entry in entries:
        stream.seek(int(entry["offset"]))
        frames.append(stream.read(16 + int(entry["n_ids"]) * width))
    lengths, payloads = [f[:8] for f in frames], [f[12:-4] for f in frames]
    found = [(f[8:12], f[-4:]) for f in frames]
    told = zip(masked_crc32c(lengths), masked_crc32c(payloads))
    for (a, b), (x, y), n, p in zip(found, told, lengths, payloads):
        if (a, b) != (x.tobytes(), y.tobytes()) or int.from_bytes(n, "little") != len(p):
            raise ValueError("damaged record")
    return [np.frombuffer(p, f"<u{width}") for p in payloads]


def read_records(spark: SparkSession, shards: DataFrame) -> DataFrame:
    """Read shards back: per record its document, place in the stream of all ids, and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the plain CRC-32 of the
    ids as little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("shard", "path", "width", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                with _open(f"{shard['path']}.index", "r") as f:
                    index = np.frombuffer(f.read(), INDEX_ENTRY)
                starts = shard["before"] + np.cumsum(index["n_ids"], dtype=np.int64) - index["n_ids"]
                with _open(f"{shard['path']}.records", "r") as f:
                    for lo in range(0, len(index), 512):
                        part = index[lo : lo + 512]
                        crc = [zlib.crc32(x.astype("<u4")) for x in read_payloads(f, part, shard["width"])]
                        columns = [
                            pa.array(part["doc_id"], mask=part["has_id"] == 0),
                            pa.array(starts[lo : lo + 512]),
                            pa.array(part["n_ids"].astype(np.int64)),
                            pa.array(crc, pa.int64()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, shards.count())
    return placed.repartitionByRange(n, "shard").mapInArrow(read, READ_SCHEMA)
