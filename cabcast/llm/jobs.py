"""Jobs that run each operator with its production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm.chat import format_conversations, turns_to_events
from cabcast.llm.divergence import audit_sources
from cabcast.llm.embedding_dedup import find_near_duplicate_vectors
from cabcast.llm.fingerprints import fingerprint_texts
from cabcast.llm.labelled import is_held_out
from cabcast.llm.line_dedup import remove_aligned_lines
from cabcast.llm.mixing import BLOCK_DOCUMENTS, mix_sources, compute_tempered_weights
from cabcast.llm.packing import pack_documents, build_piece_index
from cabcast.llm.prefix_trie import build_prefix_trie, with_end_digests
from cabcast.llm.quality import fit_quality, score_quality
from cabcast.llm.secret_scan import (
    PATTERNS,
    TAGGED_KIND,
    fit_tagger,
    redact_secrets,
    scan_secrets,
    generate_training_examples,
)
from cabcast.llm.simhash import find_near_duplicate_groups
from cabcast.llm.suffix_dedup import remove_repeated_passages
from cabcast.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# (number of folds, fold held out from classifier training)
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning it across all cores if it has too few partitions."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism // 2:
        return df
    return df.repartition(parallelism, df.columns[0]).sortWithinPartitions(
        df.columns[0]
    )


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that align with an earlier document, and report what was removed per document."""
    return remove_aligned_lines(_read_texts(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 50 words, and report what was removed per document."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster those within Hamming distance 2."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.98, returning link counts and components."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    texts = _read_texts(spark, data_dir)
    held_out = is_held_out(*QUALITY_HOLDOUT)
    model = fit_quality(texts, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_quality(texts, model).withColumn("held_out", held_out),
        "n_passages",
        "key_passage",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a fifth of the labels held out, then score every document."""
    texts = _read_texts(spark, data_dir)
    held_out = is_held_out(*TOXICITY_HOLDOUT)
    model = fit_toxicity(texts, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_toxicity(texts, model).withColumn("held_out", held_out), "worst_window"
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, if sampled, in a stream that downweights large sources and has no repeats."""
    documents = read_table(spark, data_dir, "documents")
    weights = compute_tempered_weights(documents, block_documents=BLOCK_DOCUMENTS)
    return mix_sources(documents.select("doc_id", "source"), weights)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each document piece."""
    return build_piece_index(
        pack_documents(
            _read_texts(spark, data_dir),
            resolve_tokenizer_file(tokenizer_dir),
            END_OF_DOCUMENT,
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's polynomial fingerprint. Identical texts have the same fingerprint."""
    return fingerprint_texts(_read_texts(spark, data_dir)).drop("text")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(
        turns_to_events(read_table(spark, data_dir, "conversations"))
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, the conversations sharing it, and the savings from caching it."""
    return with_end_digests(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the full pattern matches."""
    spans_template = "array_join(transform({}, secret -> concat_ws(':', secret.kind, secret.start, secret.end)), ',')"
    pattern_matches = f"filter(secrets, secret -> secret.kind != '{TAGGED_KIND}')"
    return _scan_documents(spark, data_dir, whole_matches=True).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, secret -> secret.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({spans_template.format(pattern_matches)}, 256) AS base_sha256",
        f"{spans_template.format('secrets')} AS spans",
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the secrets in each document and report their offsets in the original text."""
    return redact_secrets(_scan_documents(spark, data_dir))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to the other sources in its language and its 50 most overrepresented terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


JOBS = (
    toxicity_scores,
    quality_scores,
    deduplicated_lines,
    deduplicated_passages,
    simhash_groups,
    embedding_groups,
    document_fingerprints,
    mixing_schedule,
    packed_pieces,
    formatted_conversations,
    conversation_trie,
    secret_report,
    redacted_documents,
    source_divergence,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _scan_documents(
    spark: SparkSession, data_dir: str, whole_matches: bool = False
) -> DataFrame:
    texts = _read_texts(spark, data_dir)
    return scan_secrets(
        texts, fit_tagger(generate_training_examples(texts)), whole_matches
    )


def _select_predictions(scored: DataFrame, *extra_cols: str) -> DataFrame:
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", *extra_cols
    )
