"""Training examples from conversations: one for every assistant turn, trained on that reply only.

Each example holds the conversation up to and including one assistant reply,
and the place of the reply in it, which is its only trainable part.  Turns
are marked by control strings; where a text holds such a string itself, it is
escaped so that it can't be read as a mark, and restored when read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
EXAMPLES = "conv_id long, example int, text string, loss_start long, loss_end long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|`` (and one more into ``<\|``), so that no mark remains."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _turn(role: str, text: str) -> tuple[str, str]:
    """A turn's opening mark with its role, and its escaped text with the closing mark."""
    return f"{START}{escape(role).replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n')}\n", escape(text) + END


def _read_role(line: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = [t.split("\n", 1) for t in formatted.split(START)[1:]]
    return [(_read_role(role), unescape(text[:-len(END)])) for role, text in turns]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_chars: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches that hold about ``most_chars`` characters at most, but one row at least."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 64 + sum(len(x) for x in row if isinstance(x, str))
        if chars > most_chars:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def training_examples(turns: DataFrame) -> DataFrame:
    """One row for every assistant turn of ``(conv_id, turn, role, text)``, in the template's form.

    ``text[loss_start:loss_end]``, in code points, is the reply to train on.
    A conversation that ends in another role's turn gets one more row without
    a trainable part, so that the output holds every turn.  Turns are taken
    in the order of ``turn``, equal ones by role and text; nulls come first
    and count as empty text, and repeated rows are repeated turns.  Rows
    stream through a task sorted, so only the conversation in hand is held.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    names = ("conv_id", "example", "text", "loss_start", "loss_end")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()))))

        def examples() -> Iterator[tuple]:
            for conv, group in groupby(_rows(batches), key=lambda r: r[0]):
                before, count, role = "", 0, "assistant"
                for _, role, text in group:
                    head, body = _turn(role, text)
                    start = len(before) + len(head)
                    before += head + body
                    if role == "assistant":
                        yield conv, count, before, start, len(before) - len(END)
                        count += 1
                if role != "assistant":
                    yield conv, count, before, len(before), len(before)

        yield from _batches(examples(), schema)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(expand, EXAMPLES))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its formatted examples say.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` cover all trainable text, unescaped and
    joined in order; ``formatted_chars`` adds up the examples' lengths.
    """
    names = [c.split()[0] for c in DIGESTS.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long, text = pa.int64(), pa.string()
        schema = pa.schema(list(zip(names, (long, long, text, long, text, long))))

        def conversations() -> Iterator[tuple]:
            for conv, group in groupby(_rows(batches), key=lambda r: r[0]):
                loss, loss_chars, chars, formatted = hashlib.sha256(), 0, 0, ""
                for _, formatted, start, end in group:
                    reply = unescape(formatted[start:end])
                    loss.update(reply.encode())
                    loss_chars += len(reply)
                    chars += len(formatted)
                said, whole = read_turns(formatted), hashlib.sha256()
                for role, words in said:
                    whole.update(f"{role}\n{words}\n".encode())
                yield conv, len(said), whole.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _batches(conversations(), schema)

    return (examples.repartition("conv_id").sortWithinPartitions("conv_id", "example")
            .select("conv_id", "text", "loss_start", "loss_end").mapInArrow(digest, DIGESTS))
