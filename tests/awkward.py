"""Small edge-case input tables covering boundary values, ties, duplicates and invalid values.

All data is synthetic, including the malformed timestamp strings.
"""

import random
from datetime import timedelta

from tests.records import (
    INF,
    NAN,
    at,
    make_later_trip,
    make_outcome,
    request,
    term,
    make_trip,
    make_upload,
)

VALID_TIMESTAMPS = {
    "2024-01-15 10:00": "2024-01-15 10:00:00",
    "2024-01-15T10:00": "2024-01-15 10:00:00",
    "  2024-01-15 10:00:59 ": "2024-01-15 10:00:59",
    "2024-01-15 10:00:00.5": "2024-01-15 10:00:00.500000",
    "2024-01-15T23:59:59.999999": "2024-01-15 23:59:59.999999",
    "2024-02-29 00:00": "2024-02-29 00:00:00",
    "2024-03-10 02:30:00": "2024-03-10 02:30:00",
    "1582-10-10 12:00": "1582-10-10 12:00:00",
    "0001-01-01 00:00": "0001-01-01 00:00:00",
    "9999-12-31 23:59:59": "9999-12-31 23:59:59",
}
INVALID_TIMESTAMPS = (
    *(
        "",
        " ",
        "now",
        "epoch",
        "2024-01-15",
        "10:00",
        "2024-01-15 10",
        "2024-1-15 10:00",
        "2024-01-15  10:00",
    ),
    *(
        "2023-02-29 10:00",
        "2024-13-01 10:00",
        "2024-04-31 10:00",
        "0000-01-01 00:00",
        "12024-01-15 10:00",
    ),
    *(
        "2024-01-15 24:00",
        "2024-01-15 10:60",
        "2024-01-15 10:00:60",
        "2024-01-15 10:00.5",
        "2024-01-15t10:00",
    ),
    *(
        "2024-01-15 10:00:00.",
        "2024-01-15 10:00:00.1234567",
        "2024-01-15 10:00Z",
        "2024-01-15 10:00:00+01:00",
    ),
    *(
        "2024-01-15 10:00\n",
        "\t2024-01-15 10:00",
        " 2024-01-15 10:00",
        "２０２４-01-15 10:00",
    ),
    "2024-01-15 10:00 " + "pasted " * 2000,
)

_ZONES = (1, 2, 10, 100, 100, 100, 101, 132, 138, 264, 265)
_EDGE_CASE_VALUES = {
    "seconds": (
        59.999999,
        60,
        1799.999999,
        1800,
        10800,
        10800.000001,
        0,
        -600,
        None,
        86400 * 400,
    ),
    "trip_distance": (0.09, 0.1, 60.0, 60.01, -0.0, None, NAN, INF, -INF),
    "passenger_count": (0, 1, 6, 7, None),
    "fare_amount": (0.0, -5.0, 0.01, None, NAN, INF),
    "total_amount": (0.0, -5.0, 0.01, None, NAN),
    "ratecodeid": (0, 6, 7, 99, None),
    "pulocationid": (0, 266, -1, None),
    "dolocationid": (0, 266, None),
    "vendorid": (None, 6, -3),
    "tip_amount": (NAN, -0.0, INF),
}


def make_edge_case_tables():
    """Return the rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "trips": _make_trips(rng),
        "later_trips": _make_later_trips(rng),
        "trip_uploads": _uploads(rng),
        "trip_requests": _make_requests(rng),
        "request_outcomes": _make_outcomes(rng),
        "model_terms": model_terms(),
        "zones": _make_zones(),
        "weather_readings": _make_weather_readings(rng),
        "city_events": _make_events(rng),
    }


def make_clean_trips(rng, month, count):
    """Generate clean trips over a few days at five-minute granularity, with duration loosely correlated with distance."""
    rows = []
    for _ in range(count):
        miles = rng.choice((0.5, 1.0, 1.0, 2.57, 2.58, 4.0, 7.5, 12.0, 20.0))
        fields = {
            "trip_distance": miles,
            "passenger_count": rng.choice((1, 1, 2, 5)),
            "vendorid": rng.choice((1, 2, 2, 10, None)),
            "ratecodeid": rng.choice((1,) * 9 + (2, 5)),
            "pulocationid": rng.choice(_ZONES),
            "dolocationid": rng.choice(_ZONES),
        }
        seconds = 300 * max(1, round(miles * rng.uniform(0.2, 1.0) + rng.uniform(0, 4)))
        rows.append(
            make_later_trip(
                _random_timestamp(rng, month, 5).isoformat(), seconds, **fields
            )
        )
    return rows


def model_terms():
    """Return terms for a current model with all kinds of missing values, plus a second, minimal model."""
    return [
        term("intercept", coefficient=-1.0),
        term("trip_distance", coefficient=1.5, fill_value=2.0, center=3.0, spread=4.0),
        term(
            "passenger_count", coefficient=0.25, fill_value=None, center=1.0, spread=0.0
        ),
        term("pickup_hour", coefficient=NAN, fill_value=12.0, center=12.0, spread=6.0),
        term(
            "pickup_dayofweek", coefficient=0.0, fill_value=3.0, center=3.0, spread=2.0
        ),
        term("is_weekend", coefficient=-0.5, fill_value=0.0, center=None, spread=1.0),
        term("vendorid", fill_value=2.0),
        term("vendorid", "1", 0.25),
        term("vendorid", "2", -0.25),
        term("vendorid", "010", 9.0),
        term("vendorid", "6", pooled=True),
        term("vendorid", "5000000000", 0.5),
        term("ratecodeid", fill_value=NAN),
        term("ratecodeid", "1", None),
        term("ratecodeid", "2", -1.0),
        term("pulocationid", fill_value=10.0),
        term("pulocationid", "100", 1.0),
        term("pulocationid", "10", 7.0, pooled=True),
        term("pulocationid", "2", pooled=True),
        term("pulocationid", "infrequent", -0.75),
        term("dolocationid", "132", NAN),
        term("dolocationid", "138", 0.3),
        term("intercept", coefficient=0.1, model_name="it's new"),
        term(
            "airport_trip",
            coefficient=-1.0,
            model_name="it's new",
            fill_value=0.0,
            center=0.0,
            spread=1.0,
        ),
    ]


def _random_timestamp(rng, month, step_minutes):
    return at(f"{month}-08") + timedelta(
        minutes=step_minutes * rng.randrange(6 * 1440 // step_minutes)
    )


def _make_edge_case_trips(pickup):
    return [
        make_later_trip(pickup, **{name: value})
        for name, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]


def _make_trips(rng):
    boundary_pickups = (
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        None,
    )
    return [
        *make_clean_trips(rng, "2024-01", 600),
        *[make_trip(pulocationid=132, dolocationid=132)] * 300,
        *_make_edge_case_trips("2024-01-09 10:00"),
        *(make_trip(pickup) for pickup in boundary_pickups),
        *(make_trip(ratecodeid=code) for code in (1.5, NAN, -0.0)),
        *(make_trip(passenger_count=count) for count in (1.5, NAN)),
        make_trip(trip_distance=0.0, fare_amount=-5.0),
        make_trip(vendorid=None),
        *(
            make_trip(fare_amount=-10.0, total_amount=total, vendorid=None)
            for total in (-12.0, -12.0, 12.0, -13.0)
        ),
        make_trip(
            pulocationid=132, dolocationid=132, fare_amount=-10.0, total_amount=-12.0
        ),
        {},
    ]


def _make_later_trips(rng):
    return [
        *make_clean_trips(rng, "2024-02", 300),
        *make_clean_trips(rng, "2024-03", 300),
        *[make_later_trip("2024-03-10 02:30", 1800)] * 200,
        *_make_edge_case_trips("2024-02-09 10:00"),
        make_later_trip("2024-03-10 01:50", 2400),
        make_later_trip("2024-02-29 23:59:59", 3600),
        make_later_trip("2024-02-01 00:00", trip_distance=3.0, vendorid=3),
        make_later_trip("2024-04-02 10:00"),
        *make_clean_trips(rng, "2024-01", 60),
        make_later_trip(pulocationid=2**40),
        *(
            make_later_trip(vendorid=vendor)
            for vendor in (5_000_000_000, 2**53, 2**53 + 1)
        ),
        *(
            make_later_trip(file_month=month)
            for month in ("2024-03", "2024-2", "", "../up [1]*%2F")
        ),
        {"file_month": "2024-05"},
    ]


def _uploads(rng):
    raw_timestamps = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None]
    rows = [
        make_upload(upload_id, pickup=text, pulocationid=2)
        for upload_id, text in enumerate(raw_timestamps)
    ]
    for upload_id in range(100, 200):
        fields = {
            "vendorid": rng.choice((1, 1, None)),
            "pulocationid": rng.choice((100, 132, None, 300)),
            "dolocationid": rng.choice((101, 132)),
            "fare_amount": rng.choice((9.0, 11.0, -9.0, NAN)),
            "ratecodeid": rng.choice((1, 1, 1, 1.5)),
        }
        received_at = f"2024-02-0{rng.randint(1, 3)}"
        dropoff = rng.choice(("2024-01-15 10:45",) * 6 + (None, "soon"))
        rows.append(
            make_upload(
                upload_id,
                received_at,
                rng.choice(("2024-01-15 10:00", "2024-01-09T10:00")),
                dropoff,
                **fields,
            )
        )
    return rows + rows[::5]


def _make_requests(rng):
    raw_timestamps = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None]
    rows = [
        request(message_id, pickup=text)
        for message_id, text in enumerate(raw_timestamps, start=1000)
    ]
    for message_id in rng.sample(range(-200, 200), 300):
        fields = {
            "batch_id": rng.choice((1, 1, 2, message_id)),
            "trip_distance": rng.choice(
                (1.0, 3.0, 14.0, -2.5, 4200.0, -4200.0, None, NAN, INF)
            ),
            "passenger_count": rng.choice((1.0, 2.9, -0.5, 6.5, None, NAN, -INF, 1e20)),
            "vendor_id": rng.choice((1, 2, 6, 10, None)),
            "ratecode_id": rng.choice((1, 2, 99, None)),
            "pu_location_id": rng.choice((*_ZONES, None, 999)),
            "do_location_id": rng.choice((*_ZONES, None)),
        }
        pickup = rng.choice(
            (_random_timestamp(rng, "2024-03", 600).isoformat(),) * 8
            + ("2024-02-02 17:30", "soon")
        )
        request_id = rng.choice((0, rng.randrange(60)))
        rows.append(
            request(
                message_id,
                request_id,
                f"2024-02-0{rng.randint(1, 4)}",
                pickup,
                **fields,
            )
        )
    return [*rows, request(2**62, -(2**62)), request(2**62 + 1, 2**40)]


def _make_outcomes(rng):
    seconds = (None, -60, 59, 60, 1799, 1800, 10800, 10801)
    rows = [
        make_outcome(
            rng.randrange(70), f"2024-03-0{rng.randint(1, 2)}", rng.choice(seconds)
        )
        for _ in range(120)
    ]
    return rows + rows[::4]


def _make_zones():
    boroughs = {
        1: "Île Haute",
        2: "Unknown",
        10: "",
        100: "Dock's End",
        132: "Île Haute",
        264: None,
        999: "Nowhere",
    }
    return [
        {"location_id": zone, "borough": name, "zone_name": f"Zone, {zone}"}
        for zone, name in boroughs.items()
    ]


def _make_weather_readings(rng):
    timestamps = {
        _random_timestamp(rng, month, 20)
        for month in ("2024-01", "2024-02", "2024-03")
        for _ in range(60)
    }
    timestamps |= {
        at("2024-01-15 07:00"),
        at("2024-03-10 02:30"),
        at("2024-03-10 02:30:00.000001"),
        at("1969-12-31 23:30"),
    }
    rows = [
        {
            "observed_at": timestamp,
            "temperature_c": rng.choice((-3.0, 8.5, NAN)),
            "precipitation_mm": rng.choice((0.0, -0.0, 1.2, None, NAN)),
            "wind_kmh": rng.choice((5.0, 30.0, None)),
        }
        for timestamp in sorted(timestamps)
    ]
    return rows + rows[::3]


def _make_events(rng):
    intervals = [
        (101, at("2024-02-10"), at("9999-12-31")),
        (2**40, at("2024-01-01"), at("2024-05-01")),
    ]
    for _ in range(120):
        start = _random_timestamp(
            rng, rng.choice(("2024-01", "2024-02", "2024-03")), 60
        )
        hours = rng.choice((None, -2, 0, 1, 5, 24, 60))
        intervals.append(
            (
                rng.choice((*_ZONES, 7, None)),
                start,
                None if hours is None else start + timedelta(hours=hours),
            )
        )
    return [
        {
            "permit_id": permit_id,
            "location_id": zone,
            "starts_at": start,
            "ends_at": end,
        }
        for permit_id, (zone, start, end) in enumerate(intervals + intervals[::7])
    ]
