"""Turn conversations into training examples, one for each reply.

Prefix-target expansion: every assistant turn becomes an example of its own. All
turns before it are its context, and only the reply itself is trained on.

Every example holds its context written out, so it can be trained on alone. The
text of a conversation is therefore stored once for each later reply; its rows
stay in one task and are not shuffled again.

A turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a line
break. Where a text itself holds ``<|``, a backslash goes between the two
characters, and one more where backslashes stand there already, so that reading
back gives the same text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import reads

END = "<|end|>\n"
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
# Characters after which the turns that no reply follows go on in another row.
CONTEXT_CHARS = 1 << 20
# Characters that leave a worker at once.
BATCH_CHARS = 1 << 23
EXAMPLES = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
    ("loss_start", pa.int64()), ("loss_end", pa.int64())])
EXAMPLES_DDL = "conv_id long, part long, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """``text`` without the characters that open a mark."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def opening(role: str) -> str:
    """The mark before a turn; a role cannot close it early."""
    return f"<|{re.sub(r'\|(\\*)>', r'|\1\\>', escape(role))}|>\n"


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in formatted text."""
    for role, content in TURN.findall(text):
        yield unescape(re.sub(r"\|(\\*)\\>", r"|\1>", role)), unescape(content)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row) + 50
        if size > BATCH_CHARS:
            yield _batch(held, schema)
            held, size = [], 0
    yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000)))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per reply: the whole conversation up to it.

    ``part`` numbers a conversation's rows from 0. An example's context is its
    ``text`` up to ``loss_start``: every turn before the reply. From there to
    ``loss_end`` is the reply, still escaped, all that is trained on. Turns that
    no reply follows are context of nothing; they come last, without these two
    numbers and without the turns before them, about ``CONTEXT_CHARS`` to a row.

    Turns are read in order, so a conversation stays in one task, and its rows
    come one after another. Turns go by ``turn``, missing ones first, then by
    role and text; repeated rows are turns like any other. A null role or
    text is empty, and turns without a ``conv_id`` are one conversation. Other
    columns are ignored, and an empty table gives no rows.
    """

    def unanswered(conv_id: int | None, part: int, turns: list[str]) -> Iterator[tuple]:
        held, size = [], 0
        for turn in turns:
            held.append(turn)
            size += len(turn)
            if size > CONTEXT_CHARS:
                yield conv_id, part, "".join(held), None, None
                held, size, part = [], 0, part + 1
        if held:
            yield conv_id, part, "".join(held), None, None

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, context, held, part = (), "", [], 0
        for conv_id, role, text in _rows(batches):
            if (conv_id,) != current:
                if held:
                    yield from unanswered(*current, part, held)
                current, context, held, part = (conv_id,), "", [], 0
            mark, content = opening(role), escape(text)
            held.append(f"{mark}{content}{END}")
            if role == "assistant":
                context = "".join([context, *held])
                end = len(context) - len(END)
                yield conv_id, part, context, end - len(content), end
                held, part = [], part + 1
        if held:
            yield from unanswered(*current, part, held)

    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.select("conv_id", "role", "text").mapInArrow(
        lambda batches: _batches(parts(batches), EXAMPLES, lambda row: len(row[2])), EXAMPLES_DDL)


def whole_examples(examples: DataFrame) -> DataFrame:
    """(conv_id, part, context, reply) of the rows of ``reply_examples``, for trainers that read the two apart."""
    return examples.where(F.col("loss_start").isNotNull()).select(
        "conv_id", "part", F.substring("text", F.lit(1), F.col("loss_start").cast("int")).alias("context"),
        F.substring("text", (F.col("loss_start") + 1).cast("int"),
                    (F.col("loss_end") - F.col("loss_start")).cast("int")).alias("reply"))


@reads("conversations")
def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from their text.

    ``turns_sha256`` is a digest of all roles and texts, each followed by a line
    break; ``loss_chars`` and ``loss_sha256`` the length and digest of the text
    that is trained on. ``formatted_chars`` is the length of the conversation with
    its marks. Turns are read from the last example, which holds all before it.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def summary() -> tuple:
            turns, n_turns = hashlib.sha256(), 0
            for role, content in chain.from_iterable(map(read_turns, stored)):
                turns.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            return *current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), sum(map(len, stored))

        current = ()
        for conv_id, part, text, start, end in _rows(batches):
            if part == 0:
                if current:
                    yield summary()
                current, stored, loss, loss_chars = (conv_id,), [], hashlib.sha256(), 0
            if start is None:
                stored.append(text)
            else:
                stored, reply = [text], unescape(text[start:end])
                loss.update(reply.encode())
                loss_chars += len(reply)
        if current:
            yield summary()

    return reply_examples(conversations).mapInArrow(
        lambda batches: _batches(read_back(batches), schema, lambda row: 200),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
