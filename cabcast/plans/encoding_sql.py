"""DuckDB reference queries for the ``encoding`` jobs."""

from cabcast.plans.inputs_sql import (
    CLEAN_TRIPS,
    ID_FEATURES,
    NUMERIC_FEATURES,
    READABLE_REQUESTS,
)

_STATS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, median({name}::DOUBLE) AS fill_value, avg({name}) AS center,
           if(min({name}) = max({name}), 1, stddev_pop({name})) AS spread
    FROM clean""" for name in NUMERIC_FEATURES)
_IDS = " UNION ALL ".join(
    f"SELECT {index} AS block, '{name}' AS feature, {name} AS category FROM clean"
    for index, name in enumerate(ID_FEATURES)
)
_ENCODING_CTES = f"""
    WITH clean AS MATERIALIZED ({CLEAN_TRIPS}), stats AS ({_STATS}), ids AS ({_IDS}),
    modes AS (
        SELECT feature, category AS commonest FROM ids WHERE category IS NOT NULL GROUP BY feature, category
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1),
    levels AS (
        SELECT * EXCLUDE (block),
               (5 + dense_rank() OVER (ORDER BY block, level = 'infrequent', level))::INT AS position
        FROM (SELECT block, feature, filled AS category, count(*) AS train_rows, filled = commonest AS is_mode,
                     if(count(*) >= 50, filled, 'infrequent') AS level
              FROM (SELECT *, coalesce(category, commonest) AS filled FROM ids JOIN modes USING (feature))
              GROUP BY block, feature, filled, commonest))"""


def _standardized(name: str) -> str:
    median, mean, stddev = (
        f"(SELECT {statistic} FROM stats WHERE feature = '{name}')"
        for statistic in ("fill_value", "center", "spread")
    )
    return f"(coalesce({name}, {median}) - {mean}) / {stddev}"


def _level_join_clause(name: str) -> str:
    imputed_expr = (
        f"coalesce({name}, (SELECT commonest FROM modes WHERE feature = '{name}'))"
    )
    return f"levels AS of_{name} ON of_{name}.feature = '{name}' AND of_{name}.category = {imputed_expr}"


NUMERIC_FEATURE_STATS = f"{_ENCODING_CTES} SELECT * FROM stats"

CATEGORY_LEVELS = f"{_ENCODING_CTES} SELECT * FROM levels"

TRAINING_MATRIX = f"""
    {_ENCODING_CTES}
    SELECT tpep_pickup_datetime, long_trip, count(*) OVER () / (2 * count(*) OVER (PARTITION BY long_trip)) AS weight,
           {", ".join(f"{_standardized(name)} AS z_{name}" for name in NUMERIC_FEATURES)},
           {", ".join(f"of_{name}.position AS {name}_position" for name in ID_FEATURES)},
           (SELECT max(position) + 1 FROM levels) AS width
    FROM clean {" ".join(f"LEFT JOIN {_level_join_clause(name)}" for name in ID_FEATURES)}"""

_REQUEST_NUMBERS = [
    f"SELECT message_id, {position} AS position, '{name}' AS input_name, {_standardized(name)} AS input_value FROM asked"
    for position, name in enumerate(NUMERIC_FEATURES)
]
_REQUEST_LEVELS = [
    f"SELECT message_id, position, '{name}_' || level, 1 FROM asked JOIN {_level_join_clause(name)}"
    for name in ID_FEATURES
]
ENCODED_REQUESTS = f"""
    {_ENCODING_CTES}, asked AS MATERIALIZED ({READABLE_REQUESTS})
    {" UNION ALL ".join(_REQUEST_NUMBERS + _REQUEST_LEVELS)}"""
