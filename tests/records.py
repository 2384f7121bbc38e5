"""Builders of input rows and files. Everything they produce is made up for the tests."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabcast.sources.tables import SCHEMAS

NAN = float("nan")
INF = float("inf")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text):
    return text and datetime.fromisoformat(text)


def make_trip(pickup="2024-01-15 10:00", seconds=600, **overrides):
    """Build a trip record. The defaults describe a valid, short trip."""
    pickup_at = at(pickup)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_at,
        "tpep_dropoff_datetime": (
            None
            if pickup_at is None or seconds is None
            else pickup_at + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 100,
        "dolocationid": 101,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        **overrides,
    }


def make_later_trip(pickup="2024-02-15 10:00", seconds=600, **overrides):
    return {
        "file_month": pickup and pickup[:7],
        **make_trip(pickup, seconds, **overrides),
    }


def make_upload(
    upload_id,
    received="2024-02-05 09:00",
    pickup="2024-01-15 10:00",
    dropoff="2024-01-15 10:10",
    **overrides,
):
    timestamps = {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff}
    return {
        "upload_id": upload_id,
        "received_at": at(received),
        **make_trip(**overrides),
        **timestamps,
    }


def request(
    message_id,
    request_id=None,
    sent="2024-02-01 08:00",
    pickup="2024-02-02 17:30",
    **overrides,
):
    return {
        "message_id": message_id,
        "request_id": message_id if request_id is None else request_id,
        "batch_id": 1,
        "sent_at": at(sent),
        "pickup_datetime": pickup,
        "trip_distance": 2.0,
        "passenger_count": 1.0,
        "vendor_id": 1,
        "ratecode_id": 1,
        "pu_location_id": 100,
        "do_location_id": 101,
        **overrides,
    }


def make_outcome(request_id, reported="2024-02-03 08:00", seconds=600):
    pickup_at = at("2024-02-02 17:30")
    dropoff_at = None if seconds is None else pickup_at + timedelta(seconds=seconds)
    return {
        "request_id": request_id,
        "reported_at": at(reported),
        "pickup_at": pickup_at,
        "dropoff_at": dropoff_at,
    }


def term(
    feature,
    category=None,
    coefficient=None,
    model_name="current",
    pooled=False,
    **scaling,
):
    key_fields = {"model_name": model_name, "feature": feature, "category": category}
    return {**key_fields, "pooled": pooled, "coefficient": coefficient, **scaling}


def append_input_file(folder, table_name, rows):
    """Atomically append a Parquet file to an input table, so a running stream never reads a partial file."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)
