"""How often each source uses each frequent term of its language, as exact sparse vectors.

Each language gets a ``CountVectorizer`` that keeps all its terms with enough documents. The documents'
vectors are summed per source as ``Summarizer`` does, within tasks and then across them, but sparsely.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.batches import text_or_empty
from cabcast.operators.lookup import BROADCAST_ROWS
from cabcast.sources.literals import literal_table
from cabcast.sources.workspace import materialize, scratch_tables

MIN_DOCUMENTS = 30
# A vectorizer collects and broadcasts its vocabulary, and takes jobs of its own. Languages beyond these
# bounds are counted together by one shuffle instead, with the same result.
VECTORIZED_TERMS = BROADCAST_ROWS
VECTORIZED_LANGUAGES = 32
TERMS_PER_BLOCK = 2048
GROUP = ("lang", "source")

_UNLIMITED_VOCABULARY = 2**31 - 1
_TERM_SAMPLE_MODULUS = 64
_LANGUAGE_BUCKETS = 127
# What a task sends on grows with its distinct terms, and far slower than its text, so large tasks are cheaper.
_SPLITS_PER_TASK = 8
_ROWS_AT_ONCE, _REMEMBERED_TERMS = 2000, 1_000_000
# ASCII letters are lower-cased, other ASCII characters part terms, and the bytes of all other characters stay.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


class TermVectors(NamedTuple):
    """The ``vocabulary`` gives each ``term`` of a ``lang`` an ``index``.

    The ``sums`` have, per ``lang``, ``source`` and ``block`` of indices, the used ``indices`` and their ``values``.
    """

    vocabulary: DataFrame
    sums: DataFrame


def source_vectors(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> TermVectors:
    """Count in each whole ``text`` the terms that ``min_documents`` of its language hold. Nulls are empty.

    A term is a run of ASCII letters and characters beyond ASCII, in which A to Z are lower-cased.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")

    def split_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ballots = defaultdict(lambda: _CappedTermEmitter(min_documents))
        for part in (
            batch.slice(at, _ROWS_AT_ONCE)
            for batch in batches
            for at in range(0, len(batch), _ROWS_AT_ONCE)
        ):
            if (
                sum(len(ballot.votes) for ballot in ballots.values())
                > _REMEMBERED_TERMS
            ):
                ballots.clear()
            for lang in part["lang"].unique():
                own = part.filter(pc.equal(part["lang"], lang))
                spaced = [
                    text.translate(_TERM_BYTES).strip() or None
                    for text in own["text"].to_pylist()
                ]
                terms = pc.ascii_split_whitespace(
                    pa.array(spaced, pa.binary()).view(pa.string())
                )
                columns = [
                    own["lang"],
                    own["source"],
                    pc.binary_join(terms, " "),
                    ballots[lang].cast(terms),
                ]
                yield pa.record_batch(columns, [*GROUP, "terms", "votes"])

    texts = documents.select(
        *map(text_or_empty, GROUP), text_or_empty().cast("binary")
    ).toDF(*GROUP, "text")
    tasks = max(
        texts.rdd.getNumPartitions() // _SPLITS_PER_TASK,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    with scratch_tables(documents.sparkSession) as store:
        rows = texts.coalesce(tasks).mapInArrow(
            split_terms, "lang string, source string, terms string, votes string"
        )
        rows = store(
            rows.withColumn("folder", _language_bucket(F.col("lang"))), "folder"
        )
        rows = rows.withColumns(
            {
                name: F.coalesce(F.split(name, " "), F.array())
                for name in ("terms", "votes")
            }
        )
        sizes = store(_estimate_vocabulary_sizes(rows, min_documents))
        fitting = sizes.filter(F.col("terms") <= VECTORIZED_TERMS).orderBy(
            F.desc("terms"), "lang"
        )
        vectorized = [row.lang for row in fitting.take(VECTORIZED_LANGUAGES)]
        parts = [
            _build_with_vectorizer(rows, lang, min_documents) for lang in vectorized
        ]
        if not parts or sizes.count() > len(parts):
            parts.append(
                _build_with_shuffle(
                    rows.filter(~F.col("lang").isin(vectorized)), min_documents
                )
            )
    return TermVectors(
        *(reduce(DataFrame.unionByName, tables) for tables in zip(*parts))
    )


class _CappedTermEmitter:
    """A document votes for each of its terms, unless one task alone has already cast enough votes for it.

    A vectorizer keeps the same terms of the votes as of the whole documents, and has far less to read.
    """

    def __init__(self, min_documents: int):
        self.votes = Counter()
        self._elected = []
        self._enough = min_documents

    def cast(self, terms: pa.ListArray) -> pa.Array:
        """The votes of some documents, each one's joined by spaces."""
        is_elected = pc.is_in(terms.values, pa.array(self._elected, pa.string()))
        places = np.flatnonzero(~is_elected.to_numpy(zero_copy_only=False))
        undecided = pa.ListArray.from_arrays(
            np.searchsorted(places, terms.offsets), terms.values.take(places)
        )
        cast = []
        for spaced in pc.binary_join(undecided, " ").view(pa.binary()).to_pylist():
            self.votes.update(voted := set(spaced.split()))
            self._elected += [
                term for term in voted if self.votes[term] == self._enough
            ]
            cast.append(b" ".join(voted) or None)
        return pa.array(cast, pa.string())


def _language_bucket(lang: Column) -> Column:
    return F.pmod(F.hash(lang), F.lit(_LANGUAGE_BUCKETS))


def _estimate_vocabulary_sizes(rows: DataFrame, min_documents: int) -> DataFrame:
    """For each language with enough documents, about how many ``terms`` it keeps, from the votes for one in 64."""
    probed = rows.selectExpr("lang", "explode_outer(votes) AS term").filter(
        f"hash(term) % {_TERM_SAMPLE_MODULUS} = 0"
    )
    frequent = (
        probed.groupBy("lang", "term")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("lang")
    )
    large_enough = (
        rows.groupBy("lang")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("lang")
    )
    return (
        frequent.union(large_enough)
        .groupBy("lang")
        .agg((F.count("*") * _TERM_SAMPLE_MODULUS).alias("terms"))
    )


def _build_with_vectorizer(
    rows: DataFrame, lang: str, min_documents: int
) -> TermVectors:
    rows = rows.filter(
        (F.col("folder") == _language_bucket(F.lit(lang))) & (F.col("lang") == lang)
    )
    vectorizer = CountVectorizer(
        minDF=min_documents, vocabSize=_UNLIMITED_VOCABULARY, inputCol="votes"
    )
    model = vectorizer.fit(rows).setInputCol("terms").setOutputCol("vector")
    listed = (
        {"lang": lang, "index": index, "term": term}
        for index, term in enumerate(model.vocabulary)
    )
    vocabulary = literal_table(
        rows.sparkSession, listed, "lang string, index bigint, term string"
    )
    schema = "source string, block bigint, indices array<bigint>, values array<bigint>"
    sums = (
        model.transform(rows)
        .select("source", F.unwrap_udt("vector").alias("sparse"))
        .select("source", "sparse.indices", "sparse.values")
        .mapInArrow(_sum_vectors_per_batch, schema)
        .groupBy("source", "block")
        .applyInArrow(_merge_partial_sums, schema)
    )
    return TermVectors(
        materialize(vocabulary), materialize(sums.withColumn("lang", F.lit(lang)))
    )


def _sum_vectors_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each batch's sparse vectors per source, and cut the sums into blocks. Doubles count exactly up to 2**53."""
    for batch in batches:
        for source in batch["source"].unique():
            own = batch.filter(pc.equal(batch["source"], source))
            sums = np.bincount(
                *(own[name].flatten().to_numpy() for name in ("indices", "values"))
            ).astype(np.int64)
            indices = np.flatnonzero(sums)
            blocks, starts = np.unique(indices // TERMS_PER_BLOCK, return_index=True)
            lists = (
                pa.ListArray.from_arrays([*starts, len(indices)], values)
                for values in (indices, sums[indices])
            )
            columns = [pa.repeat(source, len(blocks)), blocks, *lists]
            yield pa.record_batch(columns, ["source", "block", "indices", "values"])


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of one source's vectors in one block, however many batches they come in."""
    total = []
    for batch in batches:
        total = list(
            _sum_vectors_per_batch(
                [
                    pa.concat_batches(
                        [batch, *(part.cast(batch.schema) for part in total)]
                    )
                ]
            )
        )
    yield from total


def _build_with_shuffle(rows: DataFrame, min_documents: int) -> TermVectors:
    both = rows.selectExpr(
        *GROUP,
        "stack(2, false, terms, true, array_distinct(terms)) AS (is_first, listed)",
    )
    occurrences = both.withColumn("term", F.explode("listed")).groupBy(*GROUP, "term")
    counts = materialize(
        occurrences.agg(
            F.expr("count_if(NOT is_first) AS n"), F.count_if("is_first").alias("texts")
        )
    )
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= min_documents)
    )
    vocabulary = materialize(
        kept.select("lang", F.monotonically_increasing_id().alias("index"), "term")
    )
    entries = F.sort_array(F.collect_list(F.struct("index", "n")))
    blocks = counts.join(vocabulary, ["lang", "term"]).groupBy(
        *GROUP, F.expr(f"index div {TERMS_PER_BLOCK} AS block")
    )
    sums = blocks.agg(entries["index"].alias("indices"), entries["n"].alias("values"))
    return TermVectors(vocabulary, materialize(sums))
