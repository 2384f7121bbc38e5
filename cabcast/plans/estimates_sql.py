"""DuckDB reference queries for the exact values that the ``estimates`` jobs approximate."""

from cabcast.plans.evaluation_sql import CONFUSION_COUNTS, ROC_AUC, with_midranks
from cabcast.plans.inputs_sql import ALL_CLEAN_TRIPS, SCORED_LATER_TRIPS
from cabcast.plans.operations_sql import ROUTE_AS_NUMBERS

_BY_MONTH_AND_OVERALL = f"SELECT * REPLACE (unnest([file_month, NULL]) AS file_month) FROM ({SCORED_LATER_TRIPS})"
MONTHLY_ROC_AUC = f"""
    SELECT file_month, tp + fp + fn + tn AS trips, tp + fn AS long_trips, roc_auc
    FROM (SELECT file_month, {CONFUSION_COUNTS}, {ROC_AUC} AS roc_auc
          FROM ({with_midranks(_BY_MONTH_AND_OVERALL, "file_month")}) GROUP BY file_month)"""

ROUTE_COVERAGE = f"""
    SELECT pickup_date, count(*) AS trips, count(DISTINCT situation) AS day_situations,
           sum(count(DISTINCT situation) FILTER (pickup_date = first_seen)) OVER (ORDER BY pickup_date)::BIGINT
               AS total_situations
    FROM (SELECT tpep_pickup_datetime::DATE AS pickup_date,
                 concat_ws(' ', pulocationid, dolocationid, pickup_dayofweek, pickup_hour) AS situation,
                 min(pickup_date) OVER (PARTITION BY situation) AS first_seen
          FROM ({ALL_CLEAN_TRIPS}))
    GROUP BY pickup_date"""

LONG_TRIP_ROUTES = f"""
    SELECT *, sum(long_trips) OVER ()::BIGINT AS all_long_trips
    FROM (SELECT {ROUTE_AS_NUMBERS}, count(*) AS long_trips FROM ({ALL_CLEAN_TRIPS}) WHERE long_trip = 1 GROUP BY ALL)
    QUALIFY 200 * long_trips >= all_long_trips"""
