"""Filter a DataFrame with ordered, named validation rules and audit every rejected row."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cabcast.functions.numbers import ratio_or_zero, round_half_up
from cabcast.sources.literals import array_literal, literal_table


@dataclass(frozen=True)
class AuditStep:
    """One step of an audit. With a ``condition`` it is a validation rule; without one it removes no rows.

    The condition is a Spark SQL predicate. A null result counts as a failure.
    """

    name: str
    description: str
    condition: str | None = None


def passes_all(steps: Sequence[AuditStep]) -> Column:
    """Return a predicate for rows that pass every rule. It is a plain conjunction, to allow predicate pushdown."""
    return F.expr(
        " AND ".join(f"({rule.condition})" for rule in _rules(steps)) or "true"
    )


def first_failure(steps: Sequence[AuditStep]) -> Column:
    """Return the name of the first rule that a row fails, or null."""
    return F.get(
        array_literal((step.name for step in steps), "string"), _steps_passed(steps)
    )


def rejected(df: DataFrame, steps: Sequence[AuditStep]) -> DataFrame:
    """Return invalid rows, with the first failed rule in ``failed_step`` and the failure count in ``rules_failed``."""
    failure_count = " + ".join(f"int({_fails(rule)})" for rule in _rules(steps)) or "0"
    invalid_df = df.filter(~passes_all(steps).eqNullSafe(True))
    return invalid_df.withColumns(
        {"failed_step": first_failure(steps), "rules_failed": F.expr(failure_count)}
    )


def count_remaining_rows(
    df: DataFrame, steps: Sequence[AuditStep], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``survivors`` array per group: the input row count, then the count remaining after each step.

    Validates each row once in a single pass. Also supports streaming DataFrames.
    """
    evaluated = df.select(*keys, _steps_passed(steps).alias("_steps_passed"))
    return evaluated.groupBy(*keys).agg(_remaining_row_counts(steps))


def write_valid_rows(
    df: DataFrame, steps: Sequence[AuditStep], write: Callable[[DataFrame], object]
) -> DataFrame:
    """Call ``write`` on the rows that pass every rule, and return ``count_remaining_rows`` from the same scan.

    This ensures the audit matches what was written. The first action in ``write`` must consume all rows
    without a shuffle; Spark then counts each task once, regardless of retries.
    """
    observation = Observation()
    evaluated = df.withColumn("_steps_passed", _steps_passed(steps)).observe(
        observation, _remaining_row_counts(steps)
    )
    write(evaluated.filter(F.col("_steps_passed") == len(steps)).drop("_steps_passed"))
    return literal_table(df.sparkSession, [observation.get], "survivors array<bigint>")


def build_audit(counts: DataFrame, steps: Sequence[AuditStep]) -> DataFrame:
    """Explode the ``survivors`` array into one audit row per step, preserving the other columns."""
    keys = [name for name in counts.columns if name != "survivors"]
    exploded = counts.select(
        "*",
        F.posexplode(F.slice("survivors", 2, len(steps))).alias("place", "rows_after"),
    )
    before = F.get("survivors", "place")
    after = F.col("rows_after")
    return exploded.select(
        *keys,
        F.get(array_literal((step.name for step in steps), "string"), "place").alias(
            "step"
        ),
        F.get(
            array_literal((step.description for step in steps), "string"), "place"
        ).alias("description"),
        before.alias("rows_before"),
        after,
        (before - after).alias("rows_removed"),
        _percentage(before - after, before).alias("step_removed_pct"),
        _percentage(after, F.get("survivors", 0)).alias("retained_pct_of_raw"),
    )


def audit(
    df: DataFrame, steps: Sequence[AuditStep], keys: Sequence[str] = ()
) -> DataFrame:
    """Report how many rows each step removes from those that passed all previous steps."""
    return build_audit(count_remaining_rows(df, steps, keys), steps)


def failure_overlap(df: DataFrame, steps: Sequence[AuditStep]) -> DataFrame:
    """For each pair of rules, count the rows that fail both, and how many of those fail no other rule.

    Rows are first aggregated by a bitmask of their failed rules, so the pairwise counts are
    computed over at most ``2 ** len(rules)`` rows.
    """
    rules = _rules(steps)
    failure_mask = " + ".join(
        f"if({_fails(rule)}, {1 << i}L, 0L)" for i, rule in enumerate(rules)
    )
    mask_counts = df.groupBy(F.expr(f"{failure_mask} AS failed")).count()
    pairs = [
        {"step_a": rule_a.name, "step_b": rule_b.name, "pair": 1 << i | 1 << j}
        for (i, rule_a), (j, rule_b) in combinations_with_replacement(
            enumerate(rules), 2
        )
    ]
    pair_masks = ", ".join(f"{pair['pair']}L" for pair in pairs)
    pair_counts = (
        mask_counts.selectExpr(
            "*",
            f"explode(filter(array({pair_masks}), pair -> failed & pair = pair)) AS pair",
        )
        .groupBy("pair")
        .agg(
            F.expr("sum(count) AS failing_both"),
            F.expr("sum(if(failed = pair, count, 0)) AS failing_only"),
        )
    )
    pairs_df = literal_table(
        df.sparkSession, pairs, "step_a string, step_b string, pair bigint"
    )
    return pairs_df.join(pair_counts, "pair", "left").drop("pair").fillna(0)


def _rules(steps: Sequence[AuditStep]) -> list[AuditStep]:
    return [step for step in steps if step.condition]


def _fails(rule: AuditStep) -> str:
    return f"({rule.condition}) IS NOT TRUE"


def _steps_passed(steps: Sequence[AuditStep]) -> Column:
    when_clauses = " ".join(
        f"WHEN {_fails(step)} THEN {i}"
        for i, step in enumerate(steps)
        if step.condition
    )
    return (
        F.expr(f"CASE {when_clauses} ELSE {len(steps)} END")
        if when_clauses
        else F.lit(len(steps))
    )


def _remaining_row_counts(steps: Sequence[AuditStep]) -> Column:
    counts = ", ".join(
        f"count_if(_steps_passed >= {num_passed})"
        for num_passed in range(len(steps) + 1)
    )
    return F.expr(f"array({counts}) AS survivors")


def _percentage(count: Column, total: Column) -> Column:
    return round_half_up(ratio_or_zero(count * 100, total), 4)
