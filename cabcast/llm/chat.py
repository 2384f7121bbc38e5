r"""Rebuild conversations from event logs and render them for training, using only Spark expressions.

A turn is rendered as ``<|role|>\ntext</s>\n``. Control strings in a role or text are escaped by
inserting a backslash after their first character, in addition to any already there. Other text is
unchanged. This prevents turn injection, and removing one backslash restores the original.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.operators.parallel import task_count

# Markers used by this chat template and by other common templates with the same end marker.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
# To limit skew, conversations with more than BUSY_EVENTS events are replayed in ranges of _TURNS_PER_TASK turns.
BUSY_EVENTS, _TURNS_PER_TASK = 2048, 256
_ROLE_START = "<|"
_ROLE_END = "|>\n"
_END_MARKER = "</s>"
_SEPARATOR = "\n"
_OVERWRITE_EVENT_KINDS = ("message", "edit", "regenerate", "delete")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row."""
    return turns.selectExpr(
        "conv_id", "turn", "bigint(NULL) AS seq", "'message' AS kind", "role", "text"
    )


def format_conversations(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    learn_to_stop: bool = False,
) -> DataFrame:
    """Replay and render an event log as one row of ``conv_id``, ``formatted`` and ``loss_spans`` per conversation.

    See ``replay_events`` and ``render`` for event semantics, spans and edge cases. To limit skew, the largest
    conversations are processed in parts and only concatenated in a single task. This does not affect the result.
    """
    key = F.xxhash64("conv_id")
    counts = events.groupBy(key).count().filter(F.col("count") > BUSY_EVENTS)
    hot_keys = [
        conv_hash
        for conv_hash, _ in counts.orderBy(F.desc("count")).take(
            task_count(events.sparkSession)
        )
    ]
    non_skewed = render(
        replay_events(events.filter(~key.isin(hot_keys))), loss_roles, learn_to_stop
    ).drop("part")
    if not hot_keys:
        return non_skewed
    skewed_parts = render(
        replay_events(events.filter(key.isin(hot_keys)), _TURNS_PER_TASK),
        loss_roles,
        learn_to_stop,
    )
    return non_skewed.union(concat_parts(skewed_parts))


def replay_events(events: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """Replay a log of ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text`` into its final messages.

    Events within a turn are applied in ``seq`` order. A ``message`` starts a new message, a ``delta``
    appends to the latest one, an ``edit`` or ``regenerate`` overwrites its text, and a ``delete`` removes it
    until it is overwritten. The result has ``conv_id``, ``part``, ``turn``, ``message`` (its index within the
    turn), ``role`` and ``text``. The log is shuffled once, by conversation and part. ``part`` is 0 unless
    ``turns_per_part`` is set, which splits conversations too long for one row into turn ranges of that size.

    Events with the same ``seq`` in a turn are deduplicated, keeping the first by kind, role and text.
    Events with a null ``seq`` are all kept, sort first, and use the same tiebreakers. A message takes the
    last non-null role of its events. A missing role or text becomes an empty string, and a null ID or turn
    is a valid grouping key. Events with a null or unknown kind are ignored, as are extra columns.
    """
    columns = [F.col(name).cast("string") for name in ("kind", "role")]
    part = F.expr(
        f"coalesce(turn div {turns_per_part}, 0)" if turns_per_part else "0L"
    ).alias("part")
    log = events.select(
        "conv_id",
        part,
        "turn",
        "seq",
        *columns,
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_keys = ("conv_id", "part", "turn")
    turn_window = Window.partitionBy(*turn_keys).orderBy("seq", "kind", "role", "text")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    replayed = (
        log.filter(F.col("kind").isin("delta", *_OVERWRITE_EVENT_KINDS))
        .repartition(*(("conv_id", "part") if turns_per_part else ("conv_id",)))
        .withColumn("is_redelivery", F.col("seq") == F.lag("seq").over(turn_window))
        .filter("is_redelivery IS NOT TRUE")
        .select(
            "*",
            F.count_if(F.col("kind") == "message")
            .over(running_window)
            .alias("message"),
            F.count_if(F.col("kind") != "delta").over(running_window).alias("revision"),
            F.row_number().over(turn_window).alias("step"),
        )
    )
    is_final = F.col("revision") == F.max("revision").over(
        Window.partitionBy(*turn_keys, "message")
    )
    fragments = F.sort_array(
        F.collect_list(F.when(F.col("is_final"), F.struct("step", "text")))
    )
    messages = (
        replayed.withColumn("is_final", is_final)
        .groupBy(*turn_keys, "message")
        .agg(
            F.expr("coalesce(max_by(role, if(role IS NULL, NULL, step)), '')").alias(
                "role"
            ),
            F.array_join(fragments["text"], "").alias("text"),
            F.expr("bool_or(is_final AND kind = 'delete')").alias("is_deleted"),
        )
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def render(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    learn_to_stop: bool = False,
) -> DataFrame:
    """Render the output of ``replay_events`` as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Loss spans give the ``start`` and ``length``, in UTF-8 bytes, of each message text from ``loss_roles``,
    including its end marker if ``learn_to_stop`` is set. Concatenating a conversation's parts in order gives
    its full text; null turns come first in part 0. Empty conversations and empty input produce no rows.
    """
    header = F.concat(F.lit(_ROLE_START), escape(F.col("role")), F.lit(_ROLE_END))
    turns = messages.select(
        "conv_id",
        "part",
        "turn",
        "message",
        F.col("role").isin(*loss_roles).alias("has_loss"),
        F.octet_length(header).alias("header_bytes"),
        F.concat(header, escape(F.col("text")), F.lit(_END_MARKER + _SEPARATOR)).alias(
            "rendered"
        ),
    )
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    num_bytes = F.octet_length("rendered").cast("bigint")
    with_offsets = turns.withColumn("offset", F.sum(num_bytes).over(window) - num_bytes)
    masked_suffix_bytes = len(_SEPARATOR) + (0 if learn_to_stop else len(_END_MARKER))
    span = F.struct(
        (F.col("offset") + F.col("header_bytes")).alias("start"),
        (num_bytes - F.col("header_bytes") - masked_suffix_bytes).alias("length"),
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("offset", "rendered")))["rendered"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("has_loss"), span))).alias(
            "loss_spans"
        ),
    )


def concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the rendered parts of each conversation, shifting loss spans by each part's byte offset."""
    window_sql = "PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_offsets = parts.selectExpr(
        "*", f"coalesce(sum(octet_length(formatted)) OVER ({window_sql}), 0) AS offset"
    )
    shifted_spans = F.expr(
        "transform(loss_spans, span -> struct(span.start + offset AS start, span.length AS length))"
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("part", "formatted", shifted_spans.alias("spans")))
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(ordered["formatted"], "").alias("formatted"),
        F.flatten(ordered["spans"]).alias("loss_spans"),
    )


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each rendered conversation's parsed turns and loss text.

    A loader can use them to verify that no turn was dropped or injected and that the loss spans are correct.
    """
    formatted = F.col("formatted")
    loss_text = F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "")
    return conversations.select(
        "*", parse(formatted).alias("turns"), loss_text.alias("learned")
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def parse(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of turns with unescaped ``role`` and ``text``."""

    def parse_turn(rendered: Column) -> Column:
        parts = F.split(
            F.substr(rendered, F.lit(len(_ROLE_START) + 1)), re.escape(_ROLE_END), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = F.split(formatted, re.escape(_END_MARKER + _SEPARATOR))
    return F.transform(F.filter(turns, lambda rendered: rendered != ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span in a rendered conversation."""

    def extract_spans(encoded: Column) -> Column:
        segments = F.transform(
            loss_spans,
            lambda span: F.substring(encoded, span["start"] + 1, span["length"]),
        )
        return F.transform(segments, lambda segment: unescape(segment.cast("string")))

    # Bind the conversation to a lambda argument so it is encoded once rather than once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def escape(text: Column) -> Column:
    """Reversibly escape every control string in ``text``."""
    return F.regexp_replace(text, _control_start_pattern(backslashes="*"), r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _control_start_pattern(backslashes="+") + r"\\", "$1")


def _control_start_pattern(backslashes: str) -> str:
    """Build a regex capturing a control string's first character; ``backslashes`` quantifies the escapes after it."""
    patterns = (
        rf"{re.escape(marker[0])}(?=\\{backslashes}{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return f"({'|'.join(patterns)})"
