"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of column names. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm.jobs import (
    END_OF_DOCUMENT,
    TOXICITY_HOLDOUT,
    read_table,
    resolve_tokenizer_file,
)
from cabcast.llm.labelled import is_held_out
from cabcast.llm.line_dedup import remove_aligned_lines
from cabcast.llm.mixing import (
    BLOCK_DOCUMENTS,
    build_mixed_stream,
    compute_tempered_weights,
)
from cabcast.llm.packing import pack_documents
from cabcast.llm.simhash import drop_near_duplicates
from cabcast.llm.toxicity import fit_toxicity, score_toxicity
from cabcast.sources.workspace import materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Scores depend only on the text, so duplicate rows get the same result and null ids are not special-cased.
    Null and empty texts are kept. If no document is labelled toxic, all rows are kept.
    """
    model = fit_toxicity(
        docs,
        read_table(spark, sf_dir, "labels").filter(~is_held_out(*TOXICITY_HOLDOUT)),
    )
    return (
        score_toxicity(_select_inputs_with_row_struct(docs, "text"), model)
        .filter("score < 0.5")
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines that align with an earlier document, and recompute ``n_chars``.

    No rows are dropped; an exact duplicate ends up with empty text. Null texts and rows with a null id
    are unchanged, and rows that share an id are not deduplicated against each other.
    """
    deduped = remove_aligned_lines(
        _select_inputs_with_row_struct(docs, "doc_id", "text")
    )
    updated = deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return updated.withColumns(
        {
            name: F.length("text").cast(data_type)
            for name, data_type in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each SimHash cluster.

    Texts with no words, such as nulls and duplicates emptied by line deduplication, form one cluster. All
    rows with the smallest id are kept, including duplicates, as are rows with a null id.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, dropping documents beyond each source's quota.

    Rows are returned and written in schedule order. Null is treated as its own source, a null or empty
    text counts as one character, and duplicate rows and rows with a null id are scheduled individually.
    """
    return build_mixed_stream(
        docs, compute_tempered_weights(docs, block_documents=BLOCK_DOCUMENTS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into sequences of 2,048 token ids, each with a list of its document segments.

    Sequence ids follow document write order. A null or empty text yields only the end-of-document token,
    long texts are split into full sequences, and duplicate rows and null ids are not special-cased.
    """
    return pack_documents(docs, resolve_tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _select_inputs_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a struct, so an operator's output columns cannot overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("row"))
