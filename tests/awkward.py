"""Small edge-case input tables. All data, including the malformed strings, is synthetic."""

import json
import math
import random
from datetime import timedelta

from tests.support import START, reading

BAD_TIMESTAMPS = (
    None,
    "",
    "2024-02-30T08:00:00+05:30",
    "2023-02-29T08:00:00Z",
    "2024-01-01T24:00:00+05:30",
    "2024-01-01T08:00:60+05:30",
    "2024-01-01T08:00:00+18:01",
    "2024-01-01T08:00:00+0530",
    "2024-01-01T08:00:00",
    "2024-01-01 08:00:00+05:30",
    "2024-01-01T08:00:00.000Z",
    "2024-01-01T08:00:00z",
    "2024-1-1T08:00:00+05:30",
    " 2024-01-01T08:00:00+05:30",
    "2024-01-01T08:00:00+05:30\n",
    "0000-01-01T08:00:00Z",
    "２０２４-01-01T08:00:00Z",
)
EDGE_TIMESTAMPS = (
    "2023-01-01T05:29:59+05:30",
    "2023-01-01T05:30:00+05:30",
    "2022-12-31T06:00:00-18:00",
    "2025-01-01T05:29:59+05:30",
    "2025-01-01T05:30:00+05:30",
    "2024-12-31T23:00:00-01:00",
    "2025-01-01T17:59:59+18:00",
    "2024-02-29T23:59:59Z",
    "2024-03-10T02:30:00-00:00",
    "1969-12-31T23:00:00Z",
)
EDGE_PM25_VALUES = (
    None,
    math.nan,
    math.inf,
    -0.01,
    0.0,
    12.0,
    12.05,
    35.45,
    35.5,
    250.45,
    500.0,
    500.01,
)

# The last two names sort differently by code point than by UTF-16 code unit.
LOCATION_NAMES = (
    "Harbour",
    "harbour",
    "Harbour ",
    "Unknown",
    "Unknown",
    "",
    'A "B", C\\',
    "Ａ",
    "🌲",
)

# Start of the time series, in hours since the start of 2024 (late June).
FIRST_HOUR = 4250


def readings(rng: random.Random) -> list[dict]:
    """Generate readings with gaps, outages, station changes, duplicates, late and invalid data."""
    rows = []
    for station_no, name in enumerate(LOCATION_NAMES, start=1):
        station = {
            "station": 2**40 + station_no,
            "location": name,
            "latitude": 6.9 + station_no * 0.006,
        }
        for step in range((400, 260, 30, 49, 150, 73, 120, 90, 90)[station_no - 1]):
            hours = FIRST_HOUR + step + (1500 if station_no == 2 and step > 100 else 0)
            pm25 = (
                40.0 if station_no >= 8 else round(rng.uniform(5, 25 * station_no), 1)
            )
            for _ in range(
                rng.choice((0, 1, 1, 1, 1, 1, 2, 3)) if station_no < 8 else 1
            ):
                row = reading(hours + rng.choice((0, 0.5)), pm25, **station)
                row["landed_at"] += timedelta(hours=rng.choice((1, 1, 1, 300)))
                rows.append(row | (_random_dirty_fields(rng) if station_no < 8 else {}))
    rows += [reading(FIRST_HOUR + step, 60.0, 20, latitude=95.0) for step in range(80)]
    rows += [
        reading(step, 80.0, -21, latitude=-0.001, longitude=-180.0)
        for step in range(80)
    ]
    rows += [
        reading(station=22, datetime=timestamp)
        for timestamp in BAD_TIMESTAMPS + EDGE_TIMESTAMPS
    ]
    rng.shuffle(rows)
    return rows


def _random_dirty_fields(rng: random.Random) -> dict:
    overrides = (
        {"pm25": rng.choice(EDGE_PM25_VALUES)},
        {"datetime": rng.choice(BAD_TIMESTAMPS)},
        {"location": rng.choice((None, "Renamed"))},
        {"latitude": rng.choice((None, math.nan, 7.0))},
        {"longitude": rng.choice((None, -math.inf, 80.0))},
        {"sensor_id": 5},
    )
    return rng.choice(overrides) if rng.random() < 0.15 else {}


def weather(rng: random.Random) -> list[dict]:
    """Generate weather with missing hours, out-of-range values, inconsistent seasons and bad dates."""
    overrides = (
        {"temperature": math.nan},
        {"temperature": 50.0},
        {"temperature": -10.1},
        {"humidity": None},
        {"humidity": 100.0},
        {"wind_speed": math.inf},
        {"wind_speed": math.nan},
        {"wind_speed": -1.0},
        {"season": "southwest monsoon"},
        {"season": "Second Inter-monsoon"},
        *({"datetime": timestamp} for timestamp in BAD_TIMESTAMPS[:4]),
    )
    rows = []
    for hours in rng.sample(range(FIRST_HOUR, FIRST_HOUR + 420), 380):
        event_time = START + timedelta(hours=hours)
        row = {
            "datetime": f"{event_time.isoformat()}+05:30",
            "date": event_time.date().isoformat(),
            "hour": event_time.hour,
            "temperature": round(rng.uniform(22, 34), 2),
            "humidity": round(rng.uniform(50, 99), 2),
            "wind_speed": round(rng.uniform(0, 9), 2),
            "month": event_time.month,
            "season": "Southwest Monsoon",
        }
        rows.append(row | (rng.choice(overrides) if rng.random() < 0.2 else {}))
    valid_measures = {"temperature": 25.0, "humidity": 70.0, "wind_speed": 1.0}
    bad_keys = [
        {"date": date_str}
        for date_str in ("2024-1-2", "2024-02-30", "2024-01-02 ", "soon")
    ]
    return rows + [
        rows[0] | valid_measures | key
        for key in (*bad_keys, {"hour": 24}, {"hour": -1})
    ]


def make_forecasts(rng: random.Random) -> list[dict]:
    """Generate reissued, tied, duplicate and invalid forecasts, plus a single-forecast model."""
    rows = []
    for forecast_id in range(1500):
        target_time = START + timedelta(hours=FIRST_HOUR + rng.randrange(400))
        rows.append(
            {
                "forecast_id": forecast_id,
                "model_version": rng.choice(("a", "a", "a", "A")),
                "location_id": 2**40 + rng.choice((1, 1, 1, 2, 5, 8)),
                "date": target_time.date(),
                "hour": target_time.hour,
                "reg_pred": (
                    rng.choice((None, math.nan, math.inf, -3.0))
                    if rng.random() < 0.1
                    else round(rng.uniform(20, 160), 2)
                ),
                "clf_pred": rng.choice((None, -1, 6, 0, 1, 1, 1, 1, 2, 2, 3, 4, 5)),
                "issued_at": target_time + timedelta(hours=rng.randrange(2)),
            }
        )
    single_forecast = {
        "forecast_id": -1,
        "model_version": "lone",
        "location_id": -21,
        "hour": 6,
    }
    single_forecast |= {
        "date": (START + timedelta(days=1)).date(),
        "reg_pred": 90.0,
        "clf_pred": 1,
    }
    return [*rows, *rows[:50], rows[0] | single_forecast]


def _make_malformed_responses(body: str) -> list[tuple[int, str | None]]:
    invalid_bodies = (
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "<html>",
        body[:-1],
        body[:-9],
        body + " x",
    )
    invalid_bodies += (
        body + body,
        f"{body},{body}",
        f"{body}]",
        f"[{body}]",
        body.replace('"', "'"),
    )
    valid_empty_bodies = ("{}", '{"results":null}', ' {"results":[]}\n')
    return [(200, text) for text in invalid_bodies + valid_empty_bodies] + [
        (500, body),
        (408, None),
    ]


def location_pages(rng: random.Random) -> list[dict]:
    """Generate pages of duplicate station listings with changing, missing and null fields."""

    def drop_or_null_fields(fields: dict) -> dict:
        retained_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.93
        }
        return {
            name: value if rng.random() < 0.95 else None
            for name, value in retained_fields.items()
        }

    def make_sensor() -> dict:
        parameter = rng.choice(("pm25", "pm25", "PM2.5", "x Pm25 y", "pm2x5", "pm10"))
        return drop_or_null_fields(
            {"id": rng.randrange(30), "name": "µ", "parameter": {"name": parameter}}
        )

    def make_station() -> dict:
        coordinates = {
            "latitude": rng.choice((6.9, 7.0, 7.15, 7.16, 366.9)),
            "longitude": 79.8612,
        }
        return drop_or_null_fields(
            {
                "id": 2**53 + rng.randrange(15),
                "name": rng.choice((*LOCATION_NAMES, "two\nlines")),
                "locality": "Town",
                "provider": drop_or_null_fields({"name": "Network"}),
                "coordinates": drop_or_null_fields(coordinates),
                "sensors": [make_sensor() for _ in range(rng.randrange(4))] + [None],
                "extra": [{"id": "ignored"}],
            }
        )

    bodies = [
        json.dumps({"results": [make_station() for _ in range(8)] + [None]})
        for _ in range(8)
    ]
    responses = [(200, body) for body in bodies] + _make_malformed_responses(bodies[0])
    return [
        {
            "page_id": n,
            "fetched_at": START + timedelta(days=n % 3),
            "status": status,
            "body": body,
        }
        for n, (status, body) in enumerate(responses)
    ]


def measurement_pages(rng: random.Random) -> list[dict]:
    """Generate overlapping, duplicate, missing and malformed pages with every `found` format."""
    timestamps = [reading(hours)["datetime"] for hours in range(6)] * 6
    timestamps += [*BAD_TIMESTAMPS, *EDGE_TIMESTAMPS]

    def make_result() -> dict | None:
        value = rng.choice((None, -5, 10, 10.0, 33.3))
        complete_result = {
            "value": value,
            "period": {"datetimeTo": {"local": rng.choice(timestamps)}},
        }
        return (
            rng.choice((None, {}, {"period": None}))
            if rng.random() < 0.1
            else complete_result
        )

    def make_body() -> str:
        found = rng.choice((0, 3, 6, 9, ">3", "<6", " 6 ", "> 3", "many", "", None))
        meta = rng.choice((None, {"found": found}, *[{"limit": 3, "found": found}] * 4))
        return json.dumps(
            {"meta": meta, "results": [make_result() for _ in range(rng.randrange(5))]}
        )

    responses = [(200, make_body()) for _ in range(250)] + _make_malformed_responses(
        make_body()
    )
    rows = []
    for page_id, (status, body) in enumerate(responses):
        fetch_id = rng.randrange(120)
        rows.append(
            {
                "page_id": page_id,
                "fetch_id": fetch_id,
                "sensor_id": fetch_id % 32,
                "page_no": rng.choice((0, 1, 1, 1, 1, 1, 1, 2, 2, 3)),
                "fetched_at": START + timedelta(days=40 * rng.randrange(3)),
                "status": status,
                "body": body,
            }
        )
    return rows + rng.sample(rows, 40)


def tables() -> dict[str, list[dict]]:
    """Generate the edge-case tables deterministically from a fixed seed."""
    rng = random.Random(7)
    revised_readings = [
        reading(
            hours, pm25, 23, sensor_id=sensor_id, landed_at=START + timedelta(days=40)
        )
        for sensor_id in range(30)
        for hours, pm25 in ((0, 99.0), (0, math.nan), (1, None))
    ]
    return {
        "readings_raw": readings(rng) + revised_readings,
        "weather_raw": weather(rng),
        "forecast_log": make_forecasts(rng),
        "location_pages": location_pages(rng),
        "measurement_pages": measurement_pages(rng),
    }
