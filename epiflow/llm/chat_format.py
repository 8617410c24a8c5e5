"""Conversations as training text: turns between control marks, and a mask of what the model learns.

A turn is rendered as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Every rendered turn is parsed again and compared with its source. Where a role or text holds control
marks of its own, or would read differently for another reason, it is rendered with them escaped, and
parsed and compared again. So no text can end its turn or open another, and parsing the output always
gives back the original turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.storage import text_or_empty

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in an escaped role.
ROLE_BREAK = "<|/|>"
#: The role whose texts are learned.
LEARNED = "assistant"

_MARK = re.compile(r"<\|\w+\|>")
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

#: A conversation longer than this is written in several parts.
PART_CHARS = 1_000_000

FORMATTED_SCHEMA = "conv_id long, part long, whole boolean, text string, loss array<struct<start: long, end: long>>"
DIGEST_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    role: str
    text: str
    #: Where the text lies in the formatted conversation.
    start: int
    end: int


def hide(text: str) -> str:
    """Break every ``<|`` with a backslash, and give one more to those that have some."""
    return _OPEN.sub(r"<\\\1|", text)


def reveal(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(formatted: str) -> Iterator[Turn]:
    """The turns of a formatted conversation; anything else than complete turns is an error."""
    at = 0
    while at < len(formatted):
        role = at + len(START)
        line = formatted.find("\n", role)
        mark = _MARK.search(formatted, role)
        if not formatted.startswith(START, at) or not mark or mark[0] != END or not role <= line < mark.start():
            raise ValueError(f"no complete turn at character {at}")
        if not formatted.startswith("\n", mark.end()):
            raise ValueError(f"text after the end of a turn at character {mark.end()}")
        yield Turn(reveal(formatted[role:line].replace(ROLE_BREAK, "\n")), reveal(formatted[line + 1 : mark.start()]), line + 1, mark.start())
        at = mark.end() + 1


def _reads_as(formatted: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """A formatted turn that parses to exactly this role and text."""
    for shown_role, shown_text in ((role, text), (role, hide(text)), (hide(role).replace("\n", ROLE_BREAK), hide(text))):
        formatted = f"{START}{shown_role}\n{shown_text}{END}\n"
        if _reads_as(formatted, role, text):
            return formatted
    raise ValueError("a turn that can't be told from control marks even when escaped")


def _parts(turns: Iterable[tuple[int, str, str]], part_chars: int) -> Iterator[tuple]:
    """Join the sorted turns of one task to conversations: id, whether that is all of it, text and loss spans."""
    conversation, more, pieces, size, loss = None, True, [], 0, []
    for conv_id, role, text in turns:
        if pieces and (conv_id != conversation or size > part_chars):
            goes_on = conv_id == conversation
            yield conversation, not more and not goes_on, "".join(pieces), loss
            more, pieces, size, loss = goes_on, [], 0, []
        conversation = conv_id
        piece = render(role, text)
        if role == LEARNED:
            head = len(START) + len(role) + 1
            loss.append({"start": size + head, "end": size + len(piece) - len(END) - 1})
        pieces.append(piece)
        size += len(piece)
    if pieces:
        yield conversation, False, "".join(pieces), loss


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            yield from zip(*[column.slice(lo, 500).to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches whose texts have about ``chars`` characters each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if size > chars or len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("text", pa.string()), ("loss", _LOSS)])
_DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
    + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def format_conversations(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Each conversation as text, with the spans of it that the model learns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    put in order of ``turn`` (null first), equal ones by role and text; repeated rows stay. Null roles
    and texts count as empty, and turns with a null ``conv_id`` make one conversation. ``loss`` holds
    the start and end, in characters of ``text``, of every assistant text.

    Turns are dealt out by ranges, so one huge conversation is spread over many tasks and comes back in
    several rows, in order of ``part``, as does one of over ``part_chars`` characters. ``whole`` is true where a row surely holds all of its conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        parts = enumerate(_parts(_rows(batches), part_chars), first)
        yield from _batches(((conv_id, part, *rest) for part, (conv_id, *rest) in parts), _FORMATTED)

    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED_SCHEMA)


class _Digest:
    """What a conversation says, gathered from its formatted parts in order."""

    def __init__(self) -> None:
        self.turns, self.loss = sha256(), sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, loss: list[dict]) -> None:
        for turn in parse(text):
            self.turns.update(f"{turn.role}\n{turn.text}\n".encode())
            self.n_turns += 1
        for span in loss:
            learned = reveal(text[span["start"] : span["end"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.chars += len(text)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations, and return counts and digests of their turns and learned texts.

    One row for each conversation. ``turns_sha256`` is of role, line break, text and line break of every
    turn, ``loss_sha256`` of all text under the loss mask; both as it was before it was escaped.
    Conversations in one part are read where they lie; only the parts of the others are shuffled.
    """
    both = pa.schema([*_DIGESTS, ("part", pa.int64()), ("text", pa.string()), ("loss", _LOSS)])

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(conv_id, part, whole, text, loss):
            if not whole:
                return conv_id, *[None] * 5, part, text, loss
            digest = _Digest()
            digest.add(text, loss)
            return conv_id, *digest.row(), None, None, None

        yield from _batches((read(*row) for row in _rows(batches)), both)

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read():
            conversation, digest = None, None
            for conv_id, *known, _, text, loss in _rows(batches):
                if digest and (text is None or conv_id != conversation):
                    yield conversation, *digest.row()
                    digest = None
                if text is None:
                    yield conv_id, *known
                else:
                    conversation, digest = conv_id, digest or _Digest()
                    digest.add(text, loss)
            if digest:
                yield conversation, *digest.row()

        yield from _batches(read(), _DIGESTS)

    read = formatted.mapInArrow(complete, f"{DIGEST_COLUMNS}, part long, text string, loss array<struct<start: long, end: long>>")
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(divided, DIGEST_COLUMNS)
