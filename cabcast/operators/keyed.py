"""Skew-tolerant deduplication, semi joins and anti joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.operators.lookup import fits_broadcast
from cabcast.operators.parallel import task_count
from cabcast.sources.workspace import materialize

# Keys with at least this fraction of a table's rows are salted to spread the join across tasks.
_HOT_KEY_FRACTION = 0.001
# Maximum number of 64-bit words in the key bitmap, capped so it can always be broadcast.
BITMAP_WORDS = 1_000_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so each task shuffles one row per key and records with
    many versions stay cheap. It can be applied to overlapping batches in any order.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns)
    )


def with_keys(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``listed``, a materialized or cached table, using a null-safe semi join."""
    return _join_on_key_list(rows, listed, keys, "left_semi")


def without_keys(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is in ``listed``, a materialized or cached table, using a null-safe anti join."""
    return _join_on_key_list(rows, listed, keys, "left_anti")


def _join_on_key_list(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join if ``listed`` is small. Otherwise prefilter with a key bitmap and shuffle only candidate rows."""
    if fits_broadcast(listed):
        return rows.join(
            F.broadcast(listed.select(*_aliased_keys(keys))),
            _null_safe_join_condition(keys),
            how,
        )

    # Cast to a common type, since equal keys only have equal hashes if their types match.
    key_schema = rows.select(*keys).union(listed.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    index_cols = {
        "_word": F.shiftrightunsigned(key_hash, 6) % BITMAP_WORDS,
        "_bit": key_hash.bitwiseAND(63).cast("int"),
    }
    bitmap = (
        listed.withColumns(index_cols)
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    )
    probed = rows.withColumns(index_cols).join(
        F.broadcast(materialize(bitmap)), "_word", "left"
    )
    might_match = F.expr("getbit(_bits, _bit) <=> 1")
    candidates, unmatched = (
        probed.filter(cond).drop(*index_cols, "_bits")
        for cond in (might_match, ~might_match)
    )
    joined = _salted_join(candidates, listed, keys, key_hash, how)
    # Few candidates are false positives, and materializing them avoids repeating the join on every later scan.
    return unmatched.union(materialize(joined)) if how == "left_anti" else joined


def _salted_join(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], key_hash: Column, how: str
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows``."""
    (hot_hashes,) = (
        rows.select(key_hash.alias("key")).freqItems(["key"], _HOT_KEY_FRACTION).first()
    )
    num_salts = F.when(
        key_hash.isin(hot_hashes or [0]), task_count(rows.sparkSession)
    ).otherwise(1)
    # A retried task keeps its partition id, so the salt is deterministic across retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = listed.select(
        *_aliased_keys(keys),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_listed_salt"),
    )
    return salted.join(
        replicated,
        _null_safe_join_condition(keys) & F.expr("_salt = _listed_salt"),
        how,
    ).drop("_salt")


def _aliased_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).alias(f"_listed_{key}") for key in keys]


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{key} <=> _listed_{key}" for key in keys))
