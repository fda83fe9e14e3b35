"""Chat logs as training text: events folded into final messages, rendered with a template, with a loss mask.

A log holds events in sequence: a ``message`` begins a turn, a ``delta`` adds
streamed text to it, an ``edit`` replaces its text and a ``regenerate`` clears
it for what is streamed next.  Each final turn is rendered as a piece of its
own, so a conversation of any length is a run of rows and never one value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"([<\[])({})(/?(?:INST\]|s>|role>))"
"""A control string of the template, with backslashes after its first letter where a text holds it."""

USER, ASSISTANT, OTHER = ("[INST] ", " [/INST]"), ("<s>", "</s>"), ("<role>", "</role>", "</s>")
"""What stands around a user's and an assistant's text, and around any other role's name and text."""


def final_messages(events: DataFrame) -> DataFrame:
    """``[conv_id, position, role, text]`` from ``[conv_id, seq, event, turn, role, text]``.

    ``turn`` names the turn, from 0, that an edit or regeneration concerns;
    null means the one begun last.  Events of equal ``seq`` go by event name (messages
    first), role and text; repeated rows are events of their own.  A null role or text is empty.
    Events before the first message have no turn and are left out.
    """
    begins = F.col("event") == "message"
    order = Window.partitionBy("conv_id").orderBy("seq", F.desc(begins), "event", "role", "text")
    number = F.sum(begins.cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1
    placed = events.select(
        "conv_id", F.row_number().over(order).alias("at"), "event", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.when(begins, number).otherwise(F.coalesce("turn", number)).alias("position"))
    steps = F.array_sort(F.collect_list(F.struct("at", (F.col("event") != "delta").alias("whole"), "text")))
    folded = placed.where("position >= 0").groupBy("conv_id", "position").agg(
        F.max(F.when(F.col("event") == "message", F.coalesce("role", F.lit("")))).alias("role"), steps.alias("steps"))
    since = F.array_max(F.transform("steps", lambda s: F.when(s.whole, s["at"])))
    text = F.array_join(F.transform(F.filter("steps", lambda s: s["at"] >= since), lambda s: s.text), "")
    return folded.where("role is not null").select("conv_id", "position", "role", text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Each message as a piece of formatted text: ``[conv_id, position, piece, loss_start, loss_length]``.

    Pieces of a conversation in order of ``position`` are its formatted text.
    The loss mask covers the assistant's texts, in characters of the piece.
    Control strings inside a text get a backslash after their first letter,
    one more if they have some already, so every text can be read back.
    """
    def escaped(name: str):
        return F.regexp_replace(name, CONTROL.format(r"\\*"), r"$1\\$2$3")

    user, assistant = F.col("role") == "user", F.col("role") == "assistant"
    head = F.when(user, USER[0]).when(assistant, ASSISTANT[0]).otherwise(F.concat(F.lit(OTHER[0]), escaped("role"), F.lit(OTHER[1])))
    tail = F.when(user, USER[1]).when(assistant, ASSISTANT[1]).otherwise(OTHER[2])
    return messages.select("conv_id", "position", head.alias("head"), escaped("text").alias("body"), tail.alias("tail"), assistant.alias("loss")).select(
        "conv_id", "position", F.concat("head", "body", "tail").alias("piece"),
        F.length("head").alias("loss_start"), F.when(F.col("loss"), F.length("body")).otherwise(0).alias("loss_length"))


def unescape(text: str) -> str:
    return re.sub(CONTROL.format(r"\\+"), lambda m: m[1] + m[2][1:] + m[3], text)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of a rendered piece."""
    if piece.startswith(USER[0]):
        return "user", unescape(piece[len(USER[0]):-len(USER[1])])
    if piece.startswith(ASSISTANT[0]):
        return "assistant", unescape(piece[len(ASSISTANT[0]):-len(ASSISTANT[1])])
    role, text = piece[len(OTHER[0]):-len(OTHER[2])].split(OTHER[1], 1)
    return unescape(role), unescape(text)


def digests(pieces: DataFrame) -> DataFrame:
    """What a reader of the formatted text gets back, per conversation.

    ``[conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars]``:
    digests of role and text of all turns, each followed by a line end, and of
    the text under the loss mask.  Pieces stream by in order, one at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begun = None, False
        turns = loss_chars = chars = 0
        all_text = loss_text = hashlib.sha256()
        rows: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            for conv, piece, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_length"))):
                if not begun or conv != current:
                    if begun:
                        rows.append((current, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars))
                    current, begun, turns, loss_chars, chars = conv, True, 0, 0, 0
                    all_text, loss_text = hashlib.sha256(), hashlib.sha256()
                role, text = read_turn(piece)
                all_text.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                masked = unescape(piece[start:start + length])
                loss_text.update(masked.encode("utf-8", "replace"))
                turns, loss_chars, chars = turns + 1, loss_chars + len(masked), chars + len(piece)
            if rows:
                yield batch_of()
                rows.clear()
        if begun:
            rows.append((current, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars))
            yield batch_of()

    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """Finished turns ``[conv_id, turn, role, text]`` as a log in which each turn is one message."""
    return conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").alias("seq"), F.lit("message").alias("event"),
        F.lit(None).cast("bigint").alias("turn"), "role", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format finished conversations and return what their formatted text holds."""
    return digests(render(final_messages(turns_as_events(conversations))))
