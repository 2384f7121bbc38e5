"""Remove spans from documents. Shared by the text deduplication operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.batches import map_values, text_or_empty

Span = tuple[int, int]
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def get_versioned_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``text`` for rows with a non-null ID.

    The version is a hash of the text. It prevents spans from being applied to a different text with the same ID.
    """
    columns = (
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("version"),
        text_or_empty().alias("text"),
    )
    return documents.filter(F.col("doc_id").isNotNull()).select(*columns)


def remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    to_char_spans: Callable[[str, list[Span]], list[Span]],
) -> DataFrame:
    """Remove ``spans`` (doc_id, version, start, end) from the texts, and add ``removed_spans`` and ``removed_chars``.

    Spans may overlap and use any unit: ``to_char_spans`` converts a text's merged spans to code point
    offsets. The texts are shuffled once, and only those with spans to remove are sent to Python.
    """

    def apply_edit(edit: dict | None) -> tuple | None:
        if edit is None:
            return None
        text = edit["text"]
        removed = to_char_spans(
            text, merge_spans((span["start"], span["end"]) for span in edit["spans"])
        )
        bounds = [0, *(bound for span in removed for bound in span), len(text)]
        return (
            "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
            removed,
        )

    spans_by_doc = spans.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    join_keys = (F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"))
    keyed_docs = documents.drop("removed_spans", "removed_chars").select(
        *join_keys, F.struct("*").alias("row")
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined = keyed_docs.join(
        spans_by_doc.hint("shuffle_hash"), ["doc_id", "version"], "left"
    )
    edits = F.when(
        F.col("spans").isNotNull(),
        F.struct(text_or_empty("row.text").alias("text"), "spans"),
    )
    result = map_values(
        edits,
        lambda batch: [apply_edit(edit) for edit in batch],
        f"text string, removed {_SPANS_TYPE}",
    )
    edited = joined.select(
        F.col("row")
        .withField("text", F.coalesce(result["text"], "row.text"))
        .alias("row"),
        F.coalesce(result["removed"], F.array().cast(_SPANS_TYPE)).alias(
            "removed_spans"
        ),
    )
    return edited.select(
        "row.*", "removed_spans", _total_length("removed_spans").alias("removed_chars")
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort half-open spans and merge overlapping or adjacent ones."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
