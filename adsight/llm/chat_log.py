"""Rebuild conversations from event logs and format them for training.

A chat service logs events, not messages: text arrives in pieces, users edit
what they sent, answers are generated anew.  ``fold`` turns the log into final
messages, ``render`` writes them in a template, and ``read_back`` recovers roles
and texts from the formatted output.

A formatted conversation is the concatenation of its rows' ``formatted`` in the
order of ``message``.  It stays in rows, so a conversation of any length can be
written, and its messages are folded in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Event kinds: ``delta`` appends its text, ``edit`` replaces all text so far, ``regenerate`` starts the message anew.
RESETS = ("edit", "regenerate")
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning to; inside texts they are broken up by a backslash.
CONTROL = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"


def fold(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, role, text)`` of a log ``(conv_id, message, seq, kind, role, text)``.

    Events apply in the order of ``seq``; one that was delivered more than once
    counts once.  Null texts are empty; unknown kinds count as ``delta``.  The
    role is that of the first event that names one.
    """
    whole = Window.partitionBy("conv_id", "message")
    last = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).over(whole)
    once = events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    live = once.withColumn("last", last).withColumn("live", F.col("last").isNull() | (F.col("seq") >= F.col("last")))
    pieces = F.sort_array(F.collect_list(F.when(F.col("live"), F.struct("seq", "text"))))
    return live.groupBy("conv_id", "message").agg(
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` undoes it exactly."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL:
        out = F.replace(out, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return out


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, message, formatted, loss_start, loss_stop)``: each message in the template.

    The loss mask covers the text of assistant messages, in code points of
    ``formatted``; for other roles it is empty.  A null role is written as none.
    """
    head = F.concat(F.lit(OPEN), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    return messages.select("conv_id", "message", head.alias("head"), body.alias("body"), trained.alias("trained")).select(
        "conv_id", "message", F.concat("head", "body", F.lit(f"{CLOSE}\n")).alias("formatted"), F.length("head").alias("loss_start"),
        (F.length("head") + F.when(F.col("trained"), F.length("body")).otherwise(0)).alias("loss_stop"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text, loss_text, chars)`` from the output of ``render``."""
    part = lambda i: F.regexp_extract("formatted", r"(?s)^<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n$", i)
    masked = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start"))
    return formatted.select("conv_id", "message", F.url_decode(part(1)).alias("role"), unescaped(part(2)).alias("text"),
                            unescaped(masked).alias("loss_text"), F.length("formatted").alias("chars"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of conversations whose messages arrive in order; holds one conversation's counts at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state = None, None

    def ended() -> tuple:
        n, turns, loss_chars, loss, chars = state
        return current[0], n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    kind = None
    for batch in batches:
        kind, out = batch.schema.field("conv_id").type, []
        for conv, role, text, loss, chars in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "loss_text", "chars")], strict=True):
            if current != (conv,):
                if current:
                    out.append(ended())
                current, state = (conv,), [0, sha256(), 0, sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(loss)
            state[3].update(loss.encode())
            state[4] += chars
        yield _table(out, names, kind)
    if current:
        yield _table([ended()], names, kind)


def _table(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)


def summaries(events: DataFrame) -> DataFrame:
    """Per conversation of an event log: what its formatted form holds, read back from that form.

    ``n_turns``, a digest of all roles and texts, characters and digest of the
    text under the loss mask, and the length of the formatted conversation.
    """
    turns = read_back(render(fold(events)))
    kind = events.schema["conv_id"].dataType.simpleString()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.mapInArrow(_digests, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
