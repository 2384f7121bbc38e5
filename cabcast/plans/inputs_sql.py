"""DuckDB reference queries for the views shared across jobs. Input tables must be registered under their own names.

The queries deliberately duplicate every threshold and favor simplicity over performance, so that
they do not share bugs with the Spark implementation.
"""

NUMERIC_FEATURES = (
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "pickup_dayofweek",
    "is_weekend",
    "airport_trip",
)
ID_FEATURES = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
FEATURE_LIST = ", ".join(NUMERIC_FEATURES + ID_FEATURES)
MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

RULES = {
    "03_filter_pickup_month": "strftime(tpep_pickup_datetime, '%Y-%m') = file_month",
    "04_filter_duration": "trip_duration_min BETWEEN 1 AND 180",
    "05_filter_distance": "trip_distance BETWEEN 0.1::DOUBLE AND 60",
    "06_filter_passengers": "passenger_count BETWEEN 1 AND 6",
    "07_filter_positive_fare": "fare_amount > 0",
    "08_filter_positive_total": "total_amount > 0",
    "09_filter_standard_ratecode": "ratecodeid BETWEEN 1 AND 6 AND ratecodeid = floor(ratecodeid)",
    "10_filter_pickup_zone": "pulocationid BETWEEN 1 AND 265",
    "11_filter_dropoff_zone": "dolocationid BETWEEN 1 AND 265",
}


def number(column: str) -> str:
    """Build an expression that casts a column to double and converts NaN to null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def minutes(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 6e7)"


def half_up(value: str, decimals: int = 4) -> str:
    return f"round(({value})::DECIMAL(30, 12), {decimals})::DOUBLE"


def share(numerator: str, denominator: str, default: str = "NULL") -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), {default})"


def parse_timestamp(column: str) -> str:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"
    trimmed = f"trim({column}, ' ')"
    return f"""
        CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
             THEN try_cast({trimmed} || if(length({trimmed}) = 16, ':00', '') AS TIMESTAMP) END"""


def raw(source: str, *extra_cols: str) -> str:
    """Build a query that selects the trip columns, with NaN converted to null, followed by ``extra_cols``."""
    return f"""
        SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
               {", ".join(f"{number(name)} AS {name}" for name in ("passenger_count", "trip_distance", "ratecodeid"))},
               pulocationid, dolocationid, payment_type,
               {", ".join([*(f"{number(name)} AS {name}" for name in MONEY_COLUMNS), *extra_cols])}
        FROM {source}"""


def with_failed_rules(raw_trips_sql: str) -> str:
    """Build a query that adds each raw trip's duration and a ``failed`` column listing the rules it violates."""
    rule_checks = ", ".join(
        f"CASE WHEN {condition} THEN NULL ELSE '{name}' END"
        for name, condition in RULES.items()
    )
    return f"""
        SELECT *, list_filter([{rule_checks}], lambda name: name IS NOT NULL) AS failed
        FROM (SELECT *, {minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")} AS trip_duration_min
              FROM ({raw_trips_sql}))"""


def pickup_features(pickup_time: str, pickup_zone: str, dropoff_zone: str) -> str:
    return f"""
        hour({pickup_time})::INT AS pickup_hour, (isodow({pickup_time}) - 1)::INT AS pickup_dayofweek,
        (isodow({pickup_time}) >= 6)::INT AS is_weekend,
        coalesce({pickup_zone} IN (1, 132, 138) OR {dropoff_zone} IN (1, 132, 138), false)::INT AS airport_trip"""


def cleaned(raw_trips_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (failed) REPLACE ({", ".join(f"{name}::BIGINT::TEXT AS {name}" for name in ID_FEATURES)}),
               {pickup_features("tpep_pickup_datetime", "pulocationid", "dolocationid")},
               (trip_duration_min >= 30)::INT AS long_trip
        FROM ({with_failed_rules(raw_trips_sql)}) WHERE len(failed) = 0"""


def with_terms(
    features_sql: str, models_sql: str = "SELECT 'current' AS model_name"
) -> str:
    """Build a query that repeats each row per model, adding its ``intercept`` and a ``<feature>_term`` per feature."""

    def build_join(alias: str, feature: str, category_predicate: str) -> str:
        return f"""
            LEFT JOIN model_terms AS {alias} ON {alias}.model_name = r.model_name
                AND {alias}.feature = '{feature}' AND {alias}.category {category_predicate}"""

    joins = [
        build_join(f"own_{name}", name, "IS NULL")
        for name in ("intercept", *NUMERIC_FEATURES, *ID_FEATURES)
    ]
    terms = {"intercept": "own_intercept.coefficient"}
    for name in NUMERIC_FEATURES:
        table = f"own_{name}"
        scaled = f"(coalesce(r.{name}, {table}.fill_value) - {table}.center) / if({table}.spread = 0, 1, {table}.spread)"
        terms[f"{name}_term"] = f"({table}.coefficient * {scaled})"
    for name in ID_FEATURES:
        imputed = f"coalesce(r.{name}, try_cast(own_{name}.fill_value AS BIGINT)::TEXT)"
        joins += [
            build_join(f"id_{name}", name, f"= {imputed}"),
            build_join(f"rare_{name}", name, "= 'infrequent'"),
        ]
        terms[f"{name}_term"] = (
            f"if(id_{name}.pooled, rare_{name}.coefficient, id_{name}.coefficient)"
        )
    return f"""
        SELECT r.*, {", ".join(f"coalesce({number(term)}, 0) AS {name}" for name, term in terms.items())}
        FROM (SELECT *, unnest((SELECT list(model_name) FROM ({models_sql}))) AS model_name FROM ({features_sql})) AS r
        {"".join(joins)}"""


def scored(terms_sql: str) -> str:
    return f"""
        SELECT *, intercept + {" + ".join(f"{name}_term" for name in NUMERIC_FEATURES + ID_FEATURES)} AS margin,
               1 / (1 + exp(-margin)) AS score, (score > 0.5)::INT AS prediction
        FROM ({terms_sql})"""


def with_borough(trips_sql: str) -> str:
    return f"""
        SELECT t.*, coalesce(z.borough, 'Unknown') AS borough
        FROM ({trips_sql}) AS t LEFT JOIN zones AS z ON z.location_id = t.pulocationid::INT"""


def with_weather(trips_sql: str) -> str:
    is_fresh = "t.tpep_pickup_datetime <= w.observed_at + INTERVAL 3 HOUR"
    weather_cols = ("temperature_c", "precipitation_mm", "wind_kmh")
    return f"""
        SELECT t.*, if({is_fresh}, w.observed_at, NULL) AS observed_at,
               {", ".join(f"if({is_fresh}, {number(name)}, NULL) AS {name}" for name in weather_cols)}
        FROM ({trips_sql}) AS t ASOF LEFT JOIN weather_readings AS w ON t.tpep_pickup_datetime >= w.observed_at"""


RAW_TRIPS = raw("trips", "'2024-01' AS file_month")
RAW_LATER_TRIPS = raw("later_trips", "file_month")
ALL_RAW_TRIPS = f"{RAW_TRIPS} UNION ALL {RAW_LATER_TRIPS}"

CLEAN_TRIPS = f"SELECT * EXCLUDE (file_month) FROM ({cleaned(RAW_TRIPS)})"
CLEAN_LATER_TRIPS = (
    f"SELECT * EXCLUDE (file_month), file_month FROM ({cleaned(RAW_LATER_TRIPS)})"
)
ALL_CLEAN_TRIPS = cleaned(ALL_RAW_TRIPS)
SCORED_LATER_TRIPS = scored(with_terms(CLEAN_LATER_TRIPS))

READABLE_REQUESTS = f"""
    SELECT message_id, request_id, batch_id, sent_at, pu_location_id, pickup_at,
           if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
           if(isfinite(passenger_count), trunc(passenger_count), NULL) AS passenger_count,
           {pickup_features("pickup_at", "pu_location_id", "do_location_id")},
           vendor_id::TEXT AS vendorid, ratecode_id::TEXT AS ratecodeid,
           pu_location_id::TEXT AS pulocationid, do_location_id::TEXT AS dolocationid
    FROM (SELECT *, {parse_timestamp("pickup_datetime")} AS pickup_at FROM trip_requests)
    WHERE pickup_at IS NOT NULL"""
SCORED_REQUESTS = scored(with_terms(READABLE_REQUESTS))
CURRENT_REQUESTS = f"""
    SELECT * FROM ({SCORED_REQUESTS})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at DESC, message_id DESC) = 1"""
CURRENT_REPORTS = f"""
    SELECT request_id, reported_at, {minutes("pickup_at", "dropoff_at")} AS trip_duration_min FROM request_outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY reported_at DESC, trip_duration_min DESC NULLS LAST) = 1"""
