"""Convert chat event logs to training text with a loss mask, and parse that text back into turns.

A log has one row per event, with a ``conv_id``, the ``turn`` and ``message_id`` of its message, a
per-message sequence number ``seq``, a ``kind``, a ``role`` and a ``text``.

To avoid skew, conversations are split into parts with a bounded number of messages, so that a very
long one spreads over many tasks. A part covers a range of turn numbers, and message resolution and
rendering share one shuffle. A range that is oversized because of duplicate or null turns is split
further by message rank.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.operators.ordered import add_running_totals
from yieldloom.sources.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "retract")
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]
_LAST_SEGMENT = 2**63 - 1


def resolve_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    A message's events are applied in ``seq`` order. ``message``, ``edit`` and ``regenerate``
    replace its text, ``delta`` appends to it, and ``retract`` deletes the message until its text is
    replaced again. The latest non-null role is used.

    A ``part`` holds at most ``turns_per_part`` messages. It is a struct of ``stretch`` (the turn
    range) and ``piece`` (the split within that range), and sorts in conversation order.

    Events are deduplicated. A null ``seq`` sorts first, and ties are ordered with deltas last, then
    by kind, role and text. Unknown event kinds and extra columns are ignored. A null text or role
    becomes an empty string. Null keys are grouped like any other value, and messages with a null
    turn sort last.
    """
    segment = F.coalesce(F.expr(f"turn div {turns_per_part}"), F.lit(_LAST_SEGMENT))
    part = F.struct(segment.alias("stretch"), F.lit(0).cast("long").alias("piece"))
    events = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        part.alias("part"),
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        "text",
    )
    part_sizes = events.select(*_MESSAGE_KEY).distinct().groupBy(*_PART_KEY).count()
    skewed_keys = stage(
        part_sizes.filter(F.col("count") > turns_per_part).select(_null_safe_part_key())
    )
    if skewed_keys.isEmpty():
        return _fold(events.repartition(*_PART_KEY))
    events = events.select("*", _null_safe_part_key())
    regular, skewed = (
        events.join(skewed_keys, "crowd", how) for how in ("left_anti", "left_semi")
    )
    return _fold(regular.repartition(*_PART_KEY)).unionByName(
        _split_by_rank(_fold(skewed), turns_per_part)
    )


def _null_safe_part_key() -> Column:
    """Combine ``conv_id`` and ``part`` into a single null-safe join key."""
    return F.struct(*_PART_KEY).alias("crowd")


def _split_by_rank(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Split each turn range by rank, with a unique tiebreaker so identical messages split too."""
    keyed = messages.select(
        "*",
        _null_safe_part_key(),
        F.monotonically_increasing_id().alias("copy"),
        F.lit(1).alias("messages"),
    )
    order_cols = ["turn", "role", "text", "copy"]
    ranked = add_running_totals(stage(keyed), ["crowd"], order_cols, ["messages"])
    part = F.col("part").withField(
        "piece", F.expr(f"messages_before div {turns_per_part}")
    )
    return ranked.withColumn("part", part).select(messages.columns)


def _fold(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*_MESSAGE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(seq, kind = 'delta', kind, role, text))) AS log"
            )
        )
        .selectExpr(
            "*",
            "array_max(transform(log, (e, i) -> IF(e.kind = 'delta', 0, i))) AS fresh",
        )
        .filter("log[fresh].kind != 'retract'")
        .selectExpr(
            *_PART_KEY,
            "turn",
            "coalesce(try_element_at(array_compact(log.role), -1), '') AS role",
            "array_join(slice(log.text, fresh + 1, size(log)), '') AS text",
        )
    )


def render_conversations(
    messages: DataFrame, learn_turn_end: bool = False
) -> DataFrame:
    """Render one row per conversation part, with its ``formatted`` text and ``loss_spans``.

    Ties on turn are broken by role and text. A span is the ``start`` and ``length``, in code
    points, of an assistant's escaped text; ``learn_turn_end`` extends it to include the end marker.
    Concatenating the parts in order gives the full conversation text.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = messages.withColumns(
        {"header": header, "body": escape_markers(F.col("text"))}
    ).withColumn("block", F.concat("header", "body", F.lit(f"{TURN_END}\n")))
    preceding_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        (F.col("offset") + F.length("header")).cast("int").alias("start"),
        (F.length("body") + (len(TURN_END) if learn_turn_end else 0)).alias("length"),
    )
    blocks = F.sort_array(F.collect_list(F.struct("offset", "block")))["block"]
    spans = F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span)))
    return (
        turns.withColumn(
            "offset",
            F.coalesce(F.sum(F.length("block")).over(preceding_window), F.lit(0)),
        )
        .groupBy(*_PART_KEY)
        .agg(F.array_join(blocks, "").alias("formatted"), spans.alias("loss_spans"))
    )


def format_chats(
    events: DataFrame, turns_per_part: int = 256, learn_turn_end: bool = False
) -> DataFrame:
    """Run :func:`resolve_messages`, then :func:`render_conversations`.

    An empty log produces no rows.
    """
    return render_conversations(
        resolve_messages(events, turns_per_part), learn_turn_end
    )


def escape_markers(text: Column) -> Column:
    """Add a backslash between ``<`` and ``|`` so that text cannot be parsed as a turn marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    """Reverse :func:`escape_markers`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn."""

    def parse_turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(F.substring_index(block, TURN_END, 1), F.length(role) + 2)
        return F.struct(
            F.url_decode(role).alias("role"), unescape_markers(body).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape_markers(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute sizes and digests of each conversation's turns and loss text by parsing ``parts``.

    A digest needs its entire input, so unlike in formatting, each conversation must fit in one row.
    """
    formatted = F.col("formatted")
    parsed = parts.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.expr(
            r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS whole"
        ),
        F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).alias("chars"),
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum(F.length("loss")).alias("loss_chars"),
            F.sum("chars").alias("formatted_chars"),
            F.sort_array(F.collect_list(F.struct("part", "whole", "loss"))).alias(
                "parts"
            ),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(parts.whole, ''), 256) AS turns_sha256",
            "loss_chars",
            "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
            "formatted_chars",
        )
    )
