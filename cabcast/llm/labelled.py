"""Size-limited training samples and holdout splits of labelled documents for classifiers."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.batches import text_or_empty
from cabcast.sources.literals import literal_table
from cabcast.sources.workspace import materialize

_DOCUMENTS_PER_TASK = 250


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_class: int,
    class_chars: int,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified training sample of full texts as ``doc_id``, ``text``, ``label`` and ``weight``.

    Each class (0 and 1) in ``label_col`` contributes at most ``per_class`` documents totalling at most
    ``class_chars`` characters, sampled by a hash of their ids. The weight is the number of labelled documents
    each sampled row represents. Other labels, null ids and ids without a document are dropped.
    Ids are deduplicated by taking the maximum label and maximum text. Null text is treated as empty.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    matched_labels = materialize(
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    neg, pos = (
        matched_labels.filter(F.col("label") == label).orderBy(id_hash).limit(per_class)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(neg.union(pos)), "doc_id"
    )
    candidates = materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    class_counts = dict(matched_labels.groupBy("label").count().collect())
    remaining_chars = dict.fromkeys(class_counts, class_chars)
    selected = []
    for _, doc_id, label, length in sorted(
        candidates.select(id_hash, "doc_id", "label", F.length("text")).collect()
    ):
        if length <= remaining_chars[label]:
            remaining_chars[label] -= length
            selected.append((doc_id, label))
    sample_counts = Counter(label for _, label in selected)
    weights = [
        {"doc_id": doc_id, "weight": class_counts[label] / sample_counts[label]}
        for doc_id, label in selected
    ]
    spark = documents.sparkSession
    sample = candidates.join(
        F.broadcast(literal_table(spark, weights, "doc_id bigint, weight double")),
        "doc_id",
    )
    return sample.repartition(
        min(
            spark.sparkContext.defaultParallelism,
            len(selected) // _DOCUMENTS_PER_TASK + 1,
        )
    )
