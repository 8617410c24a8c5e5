"""Pack tokenised documents into training sequences of a fixed length.

Each piece goes where the sum of squared counts of open sequences per remaining gap becomes
smallest (sum-of-squares packing). That keeps gaps of all sizes available, so that almost every
sequence ends full. The shortest pieces come last, longest first, and fill what is left open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import Scratch, text_or_empty
from epiflow.llm.tokens import piece_encoder, read_definition

#: Pieces that one task packs by itself; each such set leaves a sequence or two not full.
PIECES_PER_TASK = 50_000
#: Shares of the pieces, the shortest, that may come last; the best of these packings counts.
HELD_BACK = (0.1, 0.2, 1.0)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode every document, append ``end_id`` and cut what exceeds ``capacity`` ids.

    Only the first piece of a cut document may be shorter than ``capacity``. Columns: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit integers) and, if asked for, the ``ids``. A null text
    counts as empty and gives a piece with the end id alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value, True)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows, ids = [], []
                for doc_id, text in zip(batch.column(0).slice(lo, 500).to_pylist(), batch.column(1).slice(lo, 500)):
                    own = encoder.encode(text.as_py()) + end
                    n = len(own) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = own[4 * a : 4 * b]
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(part)))
                        ids.append(part)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                if with_ids:
                    ends = np.cumsum([0, *columns[3].to_pylist()])
                    flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of the packings that hold back different shares of short pieces."""
    packings = [sum_of_squares_packing(lengths, capacity, share) for share in HELD_BACK]
    return min(packings, key=lambda p: p[0].max(initial=-1))


def sum_of_squares_packing(lengths: np.ndarray, capacity: int, held_back: float) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it for each length from 1 to ``capacity``.

    Placing a piece moves a sequence from one gap to a smaller one; the change of the sum of
    squares follows from the two counts. Ties go to the smaller gap, and to an open sequence
    before a new one.
    """
    order = np.random.default_rng(0).permutation(len(lengths))
    short = lengths[order] <= np.quantile(lengths, held_back) if len(lengths) else order > 0
    late = order[short]
    order = np.concatenate([order[~short], late[np.argsort(-lengths[late], kind="stable")]])
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequences = 0
    for i in order.tolist():
        size = int(lengths[i])
        gaps = count[size:capacity]
        change = 2 * (count[: capacity - size] - gaps) + 2
        change[:1] -= 1 + 2 * count[0]
        change[gaps == 0] = np.iinfo(np.int64).max
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= 2 * count[capacity - size] + 1:
            gap = size + best
            which = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, which = capacity, sequences
            sequences += 1
        sequence[i], offset[i] = which, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_at[gap - size].append(which)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; its other columns stay.

    ``pieces`` needs ``length``, between 1 and ``capacity``, and should be a written table, so that
    a task that is run again sees the same rows. Pieces are dealt out evenly, whatever documents
    they come from. Sequences have no gaps between pieces.
    """
    schema = pieces.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows)
            sequence, offset = fewest_sequences(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))
            yield from table.to_batches(max_chunksize=10_000)

    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    return pieces.repartition(tasks).mapInArrow(run, schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack all documents into sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per piece
    with the columns of ``token_pieces``, ``sequence_id`` and ``offset``.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.save(token_pieces(docs, tokenizer_path, end_id, capacity, with_ids), "pieces")
    return pack_pieces(pieces, capacity)
