"""Exact-size sampling and splitting for tables without a primary key.

Each row gets a random key, a hash of the seed and its values, and the rows with the smallest keys are
selected, so the result depends only on the values. The cutoff key is found from histograms, without
sorting the table. Duplicate rows are numbered so they can be sampled independently, which needs a shuffle:
sampling numbers only the candidate rows, and splitting numbers every row with a duplicated fingerprint.
Splitting builds its histograms from the fingerprint counts to avoid extra table scans.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.hashing import fingerprint, uniform
from cabcast.operators import lookup
from cabcast.operators.keyed import with_keys, without_keys
from cabcast.operators.parallel import task_count
from cabcast.sources.workspace import cached, materialize

# To avoid skew, rows with more copies than this are split into bounded chunks and repartitioned before exploding.
MANY_COPIES = 100
COPIES_PER_RUN = 200_000
# Up to this sampling fraction, an extra scan is worthwhile so that only prefiltered rows are shuffled.
SHORTLIST_SHARE = 0.05
# Up to this fraction of duplicated fingerprints, extra scans are worthwhile so that a split shuffles only their rows.
_REPEATED_SHARE = 0.1
# With this expected number of sampled copies, the probability of seeing fewer than a quarter is 10 ** -24.
_EXPECTED_VOTES = 128

_TICKET = "xxhash64(_fingerprint, _copy)"
_MIN_RANDOM_KEY = -(2**63)
# The first histogram has 2 ** 12 bins, and each later pass splits the cutoff bin into 2 ** 16.
_BIN_WIDTH_BITS = (52, 36, 20, 4, 0)


def exact_sample(
    rows: DataFrame,
    size: int,
    seed: int,
    columns: Sequence[str] | None = None,
    total: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement.

    Returns all rows if ``size`` is 0 or at least the row count.
    ``columns`` limits which columns are returned and shuffled, without affecting which rows are sampled.
    Pass the ``total`` row count, if known, to save a scan.
    """
    if size < 0:
        raise ValueError(f"sample size must not be negative: {size}")
    columns = list(columns or rows.columns)
    if size and total is None:
        total = rows.count()
    if not size or total <= size:
        return rows.selectExpr(*columns)

    # Preselect candidates by Bernoulli sampling. With a margin of ten standard deviations, the
    # probability of getting too few is 10 ** -20.
    expected_candidates = size + 10 * math.isqrt(size) + 100
    hashed_df = rows.select(
        *columns, fingerprint(rows.columns, "sample", seed).alias("_fingerprint")
    )
    if expected_candidates >= total:
        keyed_df = _assign_random_keys(hashed_df)
    else:
        fraction = expected_candidates / total
        if fraction <= SHORTLIST_SHARE:
            hashed_df = with_keys(
                hashed_df,
                materialize(_find_candidate_fingerprints(hashed_df, fraction)),
                ["_fingerprint"],
            )
        keyed_df = _assign_random_keys(hashed_df).filter(_is_candidate(fraction))
    return (
        _mark_sampled_rows(keyed_df, keyed_df, F.lit(True), lambda _: {True: size})
        .filter("_drawn")
        .selectExpr(*columns)
    )


def stratified_split(
    rows: DataFrame, label: str, test_fraction: Fraction, seed: int
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') with exact split sizes, preserving class proportions.

    ``label`` is a non-null class column. Raises if a class has exactly one row. Duplicate rows are
    assigned independently, regardless of their number or the size of the table.
    """
    hashed_df = rows.withColumn(
        "_fingerprint", fingerprint(rows.columns, "split", seed)
    )
    counts_df = hashed_df.groupBy("_fingerprint").agg(
        F.count("*").alias("_copies"), F.min(label).alias(label)
    )
    with cached(counts_df) as cached_counts_df:
        keyed_df, keys_df = _assign_keys_with_partial_shuffle(
            hashed_df, cached_counts_df, label
        )
        marked_df = _mark_sampled_rows(
            keyed_df,
            keys_df,
            F.col(label),
            lambda sizes: allocate_train_counts(sizes, test_fraction),
        )
    return marked_df.selectExpr(*rows.columns, "if(_drawn, 'train', 'test') AS split")


def allocate_train_counts(
    class_sizes: Mapping[Hashable, int], test_fraction: Fraction
) -> dict[Hashable, int]:
    """Allocate training rows to classes by the largest remainder method, breaking ties by the smaller label."""
    if not 0 < test_fraction < 1:
        raise ValueError(f"the test share must lie between 0 and 1: {test_fraction}")
    if 1 in class_sizes.values():
        raise ValueError(
            "a class with exactly one row cannot be on both sides of a split"
        )
    total = sum(class_sizes.values())
    train_size = total - math.ceil(total * test_fraction)
    quotas = {
        label: Fraction(train_size * size, total) for label, size in class_sizes.items()
    }
    train_counts = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (train_counts[label] - quotas[label], label)
    )
    for label in by_remainder[: train_size - sum(train_counts.values())]:
        train_counts[label] += 1
    return train_counts


def with_random_keys(rows: DataFrame, salt: str, seed: int) -> DataFrame:
    """Add ``_ticket``, a reproducible random bigint key that is independent across rows, including duplicates."""
    hashed_df = rows.withColumn("_fingerprint", fingerprint(rows.columns, salt, seed))
    return _assign_random_keys(hashed_df).drop("_fingerprint", "_copy")


def _assign_keys_with_partial_shuffle(
    hashed_df: DataFrame, counts_df: DataFrame, label: str
) -> tuple[DataFrame, DataFrame]:
    """Assign the same keys as ``_assign_random_keys``, shuffling only rows with duplicated fingerprints.

    Returns the keyed rows and a DataFrame with their labels and keys for building histograms.
    If there are too many duplicated fingerprints to broadcast, a bitmap filter keeps most other rows out of
    the shuffle. If they are also a large fraction of all fingerprints, one full shuffle is cheaper.
    Every strategy produces the same keys.
    """
    duplicate_hashes_df = counts_df.filter("_copies > 1").select("_fingerprint")
    if not (count := duplicate_hashes_df.count()):
        return _assign_keys_to_unique_rows(hashed_df), _assign_keys_to_unique_rows(
            counts_df
        )
    if count <= lookup.BROADCAST_ROWS:
        lookup_df = F.broadcast(materialize(duplicate_hashes_df))
        duplicates_df, unique_df = (
            hashed_df.join(lookup_df, "_fingerprint", how) for how in ("semi", "anti")
        )
    elif count <= _REPEATED_SHARE * counts_df.count():
        lookup_df = materialize(duplicate_hashes_df)
        duplicates_df, unique_df = (
            filter_fn(hashed_df, lookup_df, ["_fingerprint"])
            for filter_fn in (with_keys, without_keys)
        )
    else:
        keyed_df = _assign_random_keys(hashed_df)
        return keyed_df, keyed_df
    keyed_duplicates_df = _assign_random_keys(duplicates_df)
    keyed_df = _assign_keys_to_unique_rows(unique_df).unionByName(keyed_duplicates_df)
    unique_keys_df = _assign_keys_to_unique_rows(counts_df.filter("_copies = 1"))
    return keyed_df, unique_keys_df.select(label, "_ticket").union(
        keyed_duplicates_df.select(label, "_ticket")
    )


def _assign_keys_to_unique_rows(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.selectExpr("*", "1L AS _copy").selectExpr(
        "*", f"{_TICKET} AS _ticket"
    )


def _assign_random_keys(hashed_df: DataFrame) -> DataFrame:
    """Materialize distinct rows with counts, then explode them, adding a ``_copy`` index and a ``_ticket`` key."""
    counts_df = materialize(
        hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("_copies"))
    )
    chunks_df = counts_df.filter(f"_copies <= {MANY_COPIES}").selectExpr(
        "*", "1L AS _first"
    )
    if not (skewed_df := counts_df.filter(f"_copies > {MANY_COPIES}")).isEmpty():
        skewed_chunks_df = skewed_df.selectExpr(
            "*", f"explode(sequence(1L, _copies, {COPIES_PER_RUN}L)) AS _first"
        )
        chunks_df = chunks_df.union(
            skewed_chunks_df.repartition(
                task_count(hashed_df.sparkSession), "_fingerprint", "_first"
            )
        )
    exploded_df = chunks_df.selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {COPIES_PER_RUN - 1}, _copies))) AS _copy",
    )
    return exploded_df.selectExpr(*hashed_df.columns, "_copy", f"{_TICKET} AS _ticket")


def _first_candidate_copy(fraction: float) -> Column:
    """Return the geometrically distributed index of a row's first candidate copy, which may exceed its copy count."""
    return 1 + F.floor(F.ln(uniform("_fingerprint")) / math.log1p(-fraction))


def _is_candidate(fraction: float) -> Column:
    """Return a predicate that selects each copy independently with probability ``fraction``."""
    copy_index = F.col("_copy")
    first_index = _first_candidate_copy(fraction)
    return (copy_index == first_index) | (
        (copy_index > first_index) & (uniform("_fingerprint", -copy_index) < fraction)
    )


def _find_candidate_fingerprints(hashed_df: DataFrame, fraction: float) -> DataFrame:
    """Return the fingerprints of all rows with enough copies to include a candidate, plus a few false positives.

    Exact duplicate counts would shuffle one hash per row. However, a row that requires a million copies
    can be ruled out by counting a few in ten thousand. Each copy is therefore sampled at a rate inversely
    proportional to the required count, so the shuffle grows only logarithmically with the table size.
    Which copies are counted does not affect the final sample.
    """
    required_copies = _first_candidate_copy(fraction)
    return (
        hashed_df.select("_fingerprint", F.rand(0).alias("luck"))
        .filter(F.col("luck") < _EXPECTED_VOTES / required_copies)
        .groupBy("_fingerprint")
        .count()
        .filter(F.col("count") >= F.least(required_copies, F.lit(_EXPECTED_VOTES // 4)))
        .select("_fingerprint")
    )


def _mark_sampled_rows(
    keyed_df: DataFrame,
    keys_df: DataFrame,
    stratum: Column,
    quota_fn: Callable[[dict], dict],
) -> DataFrame:
    """Add a ``_drawn`` flag that is true for the rows with the smallest random keys in each stratum.

    ``quota_fn`` maps stratum sizes to sample sizes. Cutoffs are computed from ``keys_df``, which holds each
    row's stratum and ``_ticket`` and may be cheaper to scan than ``keyed_df``.
    """
    cutoff_keys: dict[Hashable, int] = {}
    in_cutoff_bin, remaining = F.lit(True), None
    for bits in _BIN_WIDTH_BITS:
        histograms = _histograms(keys_df.filter(in_cutoff_bin), stratum, bits)
        remaining = remaining or quota_fn(
            {value: bins.total() for value, bins in histograms.items()}
        )
        cutoff_bins: dict[Hashable, int] = {}
        for value, bins in histograms.items():
            bin_id, remaining[value] = _find_cutoff_bin(bins, remaining[value])
            if 0 < remaining[value] < bins[bin_id]:
                cutoff_bins[value] = bin_id
            if (
                upper_bound := (bin_id + (remaining[value] == bins[bin_id])) << bits
            ) > _MIN_RANDOM_KEY:
                cutoff_keys[value] = upper_bound - 1
        is_sampled = F.coalesce(
            F.col("_ticket") <= _lookup_by_stratum(stratum, cutoff_keys), F.lit(False)
        )
        if not cutoff_bins:
            return keyed_df.withColumn("_drawn", is_sampled)
        in_cutoff_bin = F.shiftright("_ticket", bits).eqNullSafe(
            _lookup_by_stratum(stratum, cutoff_bins)
        )

    tie_rank = F.row_number().over(
        Window.partitionBy(stratum, "_ticket").orderBy(*keyed_df.columns)
    )
    ties_df = keyed_df.filter(in_cutoff_bin).withColumn(
        "_drawn", tie_rank <= _lookup_by_stratum(stratum, remaining)
    )
    return (
        keyed_df.filter(~in_cutoff_bin).withColumn("_drawn", is_sampled).union(ties_df)
    )


def _histograms(
    keys_df: DataFrame, stratum: Column, bits: int
) -> dict[Hashable, Counter]:
    histograms: dict[Hashable, Counter] = defaultdict(Counter)
    counts = keys_df.groupBy(stratum, F.shiftright("_ticket", bits)).count().toArrow()
    for value, bin_id, row_count in zip(
        *(column.to_pylist() for column in counts.columns), strict=True
    ):
        histograms[value][bin_id] = row_count
    return histograms


def _find_cutoff_bin(bins: Counter, remaining: int) -> tuple[int, int]:
    """Return the bin containing the last of the ``remaining`` smallest keys, and how many to take from it."""
    for bin_id, row_count in sorted(bins.items()):
        if remaining <= row_count:
            return bin_id, remaining
        remaining -= row_count
    raise RuntimeError("the table lost rows while it was being sampled")


def _lookup_by_stratum(stratum: Column, mapping: Mapping[Hashable, int]) -> Column:
    """Look up each row's stratum in ``mapping``, returning null if it is absent.

    Comparing a random key with the result hashes the row once rather than once per stratum.
    """
    cases = (F.when(stratum == key, value) for key, value in mapping.items())
    return F.coalesce(*cases, F.lit(None).cast("bigint"))
