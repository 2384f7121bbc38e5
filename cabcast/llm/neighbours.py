"""Pair each document with the next one without using an unpartitioned window."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.operators.parallel import task_count
from cabcast.sources.literals import array_literal


def with_next_text(documents: DataFrame, output_col: str = "next") -> DataFrame:
    """Add the next row's ``text`` as ``output_col``, ordering by ``doc_id`` and then by text.

    The last row wraps around to the first. Ids are assigned to quantile buckets by binary search, and each
    bucket is sorted independently. Rows with a bucket's lowest id are also copied to the end of the previous
    bucket (flagged by ``guest``), so texts are shuffled only once.

    Rows with a null id have no next row and are never another row's next row. Duplicate rows are adjacent,
    other columns pass through, and empty input returns an empty DataFrame.
    """
    n_buckets = task_count(documents.sparkSession)
    id_cols = (
        F.col("doc_id").cast("bigint"),
        F.expr("nvl(double(doc_id), 0) AS point"),
    )
    rows = documents.select(*id_cols, F.struct("*").alias("row"))
    quantiles = rows.approxQuantile(
        "point", [i / n_buckets for i in range(1, n_buckets)], 0.05 / n_buckets
    )
    splits = sorted({-math.inf, *(quantiles or [0.0]), math.inf})
    bucketed = Bucketizer(splits=splits, inputCol="point", outputCol="own").transform(
        rows
    )
    bucketed = bucketed.withColumn("own", F.col("own").cast("int"))

    min_ids = dict(bucketed.groupBy("own").agg(F.min("doc_id")).dropna().collect())
    nonempty_buckets = sorted(min_ids)
    prev_buckets = dict(
        zip(nonempty_buckets, nonempty_buckets[-1:] + nonempty_buckets[:-1])
    )
    lookups = (
        array_literal(map(by_bucket.get, range(len(splits))), "bigint")
        for by_bucket in (min_ids, prev_buckets)
    )
    min_id, prev_bucket = (lookup[F.col("own")] for lookup in lookups)
    window_spec = "PARTITION BY range, doc_id IS NULL ORDER BY guest, doc_id, row.text"
    return (
        bucketed.withColumn(
            "guest",
            F.explode(
                F.sequence(F.lit(0), F.when(F.col("doc_id") == min_id, 1).otherwise(0))
            ),
        )
        .withColumn(
            "range",
            F.when(F.col("guest") == 1, prev_bucket)
            .otherwise(F.col("own"))
            .cast("int"),
        )
        .repartitionById(n_buckets, "range")
        .withColumn(
            "next",
            F.expr(f"if(doc_id IS NULL, NULL, lead(row.text) OVER ({window_spec}))"),
        )
        .filter("guest = 0")
        .select(F.col("row").withField(f"`{output_col}`", F.col("next")).alias("row"))
        .select("row.*")
    )
