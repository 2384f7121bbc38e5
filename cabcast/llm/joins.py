"""A many-to-one join that salts hot keys to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.operators.parallel import task_count
from cabcast.sources.literals import literal_table

_SKEW_SAMPLE_FRACTION = 0.02
# A hot key gets roughly one salt per 500 input rows, capped at the task count.
_SAMPLED_ROWS_PER_SALT = 10


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` with salting, for inner or left joins with few ``right`` rows per key.

    Hot keys are detected by sampling ``left``, so it should be cheap to read again. Their rows in ``left``
    are salted by a hash of ``salt_by``, and their rows in ``right`` are replicated for every salt. Sampling
    affects only partitioning, never the result. The number of hot keys is capped at the task count, which
    bounds the broadcast size and leaves no other key with more than one task's share of the rows.
    """
    spark = left.sparkSession
    n_tasks = task_count(spark)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        left.select(key_hash.alias("_key"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") >= 2 * _SAMPLED_ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .take(n_tasks)
    )
    if not hot_keys:
        return left.join(right, list(keys), how)

    salt_counts = [
        {"_key": key, "_salts": min(n_tasks, count // _SAMPLED_ROWS_PER_SALT)}
        for key, count in hot_keys
    ]
    salt_lookup = F.broadcast(
        literal_table(spark, salt_counts, "_key bigint, _salts bigint")
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_lookup, key_hash == F.col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    salted_left = add_salt(left, F.pmod(F.xxhash64(salt_by), n_salts))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")
