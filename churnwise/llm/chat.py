"""Rebuilding conversations from event logs and formatting them for training.

A chat service logs events, not messages: streamed pieces of an answer, edits
and regenerated answers. Each event names its conversation, its message and its
place in the log. The last ``edit`` or ``regenerate`` of a message makes all its
earlier text void; the ``delta`` texts after it follow one another.

Messages are formatted one by one, so that a conversation of any length is
spread over tasks; its formatted text is the message parts in turn order:

    <s>[ROLE] role [/ROLE]text</s>        the loss covers the text of the assistant

A backslash is put into control strings inside texts and roles, and before every
backslash, which ``unescape`` takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.batches import slices

#: Strings that chat models read as control tokens: <s>, </s>, <<SYS>>, <|...|>, [INST], [/INST], [ROLE], [/ROLE].
_CONTROL = r"(\\|<(?=/?s>|/?<|\||/?SYS)|\[(?=/?(INST|ROLE)\]))"
_TURN = re.compile(r"<s>\[ROLE\] (.*?) \[/ROLE\](.*?)</s>", re.DOTALL)
RESETS = ("edit", "regenerate")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, message, role, text) of an event log.

    ``events`` has conv_id, turn, message (unique id of a message), seq, kind
    (``delta``, ``edit`` or ``regenerate``), role and text. A null text adds
    nothing; a null kind is a delta; a null seq comes first; events of equal seq
    follow by text; the role is that of the last event that names one, even if its text
    is void. An event delivered twice counts once; an empty log gives no messages.
    Other columns are ignored.
    """
    of_message = Window.partitionBy("conv_id", "message")
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(-2 ** 63))
    log = events.select("conv_id", "turn", "message", seq.alias("seq"), "kind", "role", "text")
    latest = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).over(of_message)
    named = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(of_message)
    live = log.withColumns({"reset": latest, "role": named, "turn": F.min("turn").over(of_message)}) \
        .where("reset IS NULL OR seq >= reset")
    ordered = F.sort_array(F.collect_set(F.struct(
        "seq", (~F.coalesce(F.col("kind").isin(*RESETS), F.lit(False))).alias("later"),
        F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "message").agg(
        F.min("turn").alias("turn"), F.max("role").alias("role"),
        F.array_join(F.transform(ordered, lambda e: e["text"]), "").alias("text"))


def escape(text):
    """A column's text with a backslash inside every control string and before every backslash."""
    # the inserted backslash follows '<' and '[' but doubles an existing one, which looks the same from behind
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_messages(messages: DataFrame) -> DataFrame:
    """Each message as its part of the formatted conversation, with the loss span inside it.

    ``loss_start`` and ``loss_end`` are code points in ``formatted`` and equal
    where nothing is learned. A null role or text counts as empty.
    """
    head = F.concat(F.lit("<s>[ROLE] "), escape(F.coalesce("role", F.lit(""))), F.lit(" [/ROLE]"))
    body = escape(F.coalesce("text", F.lit("")))
    learned = F.when(F.col("role") == "assistant", F.length("body")).otherwise(0)
    return messages.withColumns({"head": head, "body": body}).select(
        "conv_id", "turn", "message", F.concat("head", "body", F.lit("</s>")).alias("formatted"),
        F.length("head").alias("loss_start"), (F.length("head") + learned).alias("loss_end"))


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each conversation while its parts stream by in order; no conversation is held whole."""
    conv, rows, state = None, [], None

    def closed():
        turns, learned, n, chars, loss = state
        return conv, n, turns.hexdigest(), loss, learned.hexdigest(), chars

    for batch in slices(batches):
        for key, text, start, end in zip(*(batch[c].to_pylist() for c in
                                           ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if state is None or key != conv:
                if state is not None:
                    rows.append(closed())
                conv, state = key, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
            for turn in _TURN.finditer(text):
                state[0].update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                state[2] += 1
            learned = unescape(text[start:end])
            state[1].update(learned.encode())
            state[3] += len(text)
            state[4] += len(learned)
        if len(rows) >= 1000:
            yield _digests(rows)
            rows = []
    if state is not None:
        yield _digests([*rows, closed()])


DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds, strict=True)],
                                      names=[field.split()[0] for field in DIGEST_SCHEMA.split(", ")])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, parsed back from its parts in turn order.

    Messages of one turn follow by their ``message`` id.
    """
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message") \
        .select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(_read_back, DIGEST_SCHEMA)
