"""DuckDB SQL equivalents of the ``training`` queries that do not fit a model."""

from cabcast.plans.cleaning_sql import (
    AUDIT_NUMBERS,
    CLEANING_STEP_COUNTS,
    STEP_DESCRIPTION,
)


def _run_audit(sample_size: int) -> str:
    return f"""
        WITH counts AS ({CLEANING_STEP_COUNTS})
        SELECT step, {STEP_DESCRIPTION}, {AUDIT_NUMBERS}
        FROM (SELECT * FROM counts
              UNION ALL
              SELECT * REPLACE ('13_model_sample' AS step, {sample_size} AS rows_after) FROM counts
              WHERE step = '12_feature_engineering' AND rows_before > {sample_size})"""


AUDIT_MILESTONES = f"""
    SELECT *, CASE step[:2] WHEN '01' THEN 'raw' WHEN '12' THEN 'clean' WHEN '13' THEN 'sample' END AS milestone
    FROM ({_run_audit(30_000)})"""

FORMATTED_AUDIT = f"""
    SELECT step, description, format('{{:,}}', rows_removed) AS rows_removed, format('{{:,}}', rows_after) AS rows_after
    FROM ({_run_audit(120_000)}) WHERE step[:2] IN ('03', '04', '05', '06', '07', '09', '12', '13')"""

TOP_COEFFICIENTS = """
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY abs(coefficient) DESC, name)::INT AS rank,
           name AS feature, coefficient, abs(coefficient) AS absolute_coefficient,
           if(coefficient >= 0, 'Higher long-trip risk', 'Lower long-trip risk') AS direction
    FROM (SELECT *, feature || coalesce('_' || category, '') AS name FROM model_terms)
    WHERE NOT pooled AND NOT isnan(coefficient) AND feature != 'intercept'
    QUALIFY rank <= 15"""
