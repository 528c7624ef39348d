"""Chat examples: each assistant turn, with everything before it as its context.

A conversation is formatted once, turn after turn.  The example for an
assistant turn is the formatted text up to that turn's end, of which only the
reply itself is trained on.  All examples of a conversation are prefixes of one
text: ``prefix_examples`` gives them as positions in it, ``example_texts`` as
whole strings, each with its own copy of the context.

Control strings inside texts are escaped: a ``<``, any number of backslashes and
a ``|`` get one backslash more, which reading back takes away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_SEGMENT = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.DOTALL)


def escaped(text: Column) -> Column:
    """Text in which no control string can be read."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    """The text before escaping."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escaped_role(role: Column) -> Column:
    """A role on one line: backslashes doubled and line breaks written as \\n."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def format_turns(conversations: DataFrame) -> DataFrame:
    """The formatted text of every conversation, one row for each turn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; gives ``conv_id``,
    ``position`` (from 0), ``role``, ``segment`` (the turn with its marks),
    ``starts_at`` (the segment's place in the conversation's text) and
    ``reply_from`` and ``reply_to`` (what is trained on; null unless the role is
    assistant).  Null texts and roles count as empty.  Turns with equal numbers
    stand in the order of role and text, turns without a number first; repeated
    rows are repeated turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.concat(F.lit(START), _escaped_role(role), F.lit("\n")).alias("head"), escaped(text).alias("body")
    )
    turns = turns.withColumn("segment", F.concat("head", "body", F.lit(END)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts_at = F.sum(F.length("segment").cast("long")).over(before) - F.length("segment")
    placed = turns.select("*", (F.row_number().over(in_order) - 1).alias("position"), starts_at.alias("starts_at"))
    trained = F.col("role") == TRAINED_ROLE
    reply_from = F.col("starts_at") + F.length("head")
    return placed.select(
        "conv_id", "position", "role", "segment", "starts_at",
        F.when(trained, reply_from).alias("reply_from"),
        F.when(trained, reply_from + F.length("body")).alias("reply_to"),
    )


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``format_turns``: the example is characters 0 to ``reply_to`` of its conversation.

    The context ends and the trained part begins at ``reply_from``.
    """
    return turns.where("reply_from IS NOT NULL").select("conv_id", "position", "reply_from", "reply_to")


def example_texts(turns: DataFrame, prompts: bool = False) -> DataFrame:
    """The examples of ``format_turns`` as strings: ``conv_id``, ``position``, ``context`` and ``reply``.

    Each assistant turn is the target of its own example, and the context is
    all formatted text before it.  With ``prompts``, a conversation that does not
    end in a reply gives one row more for its last turn: the whole text as context
    and no reply.  The output grows with the square of a conversation's length.
    """
    conversation = Window.partitionBy("conv_id").orderBy("position")
    until = F.array_join(F.collect_list("segment").over(conversation.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "")
    last = F.lead("position").over(conversation).isNull()
    texts = turns.select("conv_id", "position", "starts_at", "reply_from", "reply_to", until.alias("text"), last.alias("last"))
    wanted = F.col("reply_from").isNotNull()
    # Without a reply, the context is the whole text.
    context = F.when(wanted, F.substring("text", F.lit(1), F.col("reply_from").cast("int"))).otherwise(F.col("text"))
    reply = F.substring("text", (F.col("reply_from") + 1).cast("int"), (F.col("reply_to") - F.col("reply_from")).cast("int"))
    return texts.where(wanted | F.col("last") if prompts else wanted).select(
        "conv_id", "position", context.alias("context"), F.when(wanted, reply).alias("reply")
    )


class _Digest:
    """What one conversation's examples say, read one after another."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.n_examples, self.example_chars = 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, row: dict) -> None:
        added = row["added"]
        if row["reply"] is not None:
            added += row["reply"] + END
            reply = unescaped(row["reply"])
            self.loss.update(reply.encode())
            self.loss_chars += len(reply)
            self.n_examples += 1
            self.example_chars += row["chars"]
        for role, text in _SEGMENT.findall(added):
            self.turns.update(f"{_unescaped_role(role)}\n{unescaped(text)}\n".encode())
            self.n_turns += 1
        self.formatted_chars += len(added)

    def values(self) -> tuple:
        return (
            self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars,
            self.n_examples, self.example_chars,
        )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read the examples of ``format_turns`` back and digest them, to compare with the input.

    Gives ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text
    and line break for each turn), ``loss_chars`` and ``loss_sha256`` (of what is
    trained on), ``formatted_chars``, ``n_examples`` and ``example_chars`` (of all
    contexts and replies).  Each turn is read from the first example that shows it.
    """
    conversation = Window.partitionBy("conv_id").orderBy("position")
    examples = example_texts(turns, prompts=True)
    chars = F.length("context") + F.coalesce(F.length("reply"), F.lit(0))
    shown = F.coalesce(F.lag(chars + len(END)).over(conversation), F.lit(0))
    added = F.substring("context", shown + 1, F.length("context"))
    read_once = examples.select("conv_id", "position", added.alias("added"), "reply", chars.cast("long").alias("chars"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    done += [current.values()] if current else []
                    current = _Digest(row["conv_id"])
                current.read(row)
            yield _digest_rows(done)
        yield _digest_rows([current.values()] if current else [])

    return read_once.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long, example_chars long",
    )


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
    columns = zip(*rows) if rows else ((),) * len(types)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples", "example_chars"]
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names)
