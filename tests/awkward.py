"""Randomly generated test tables with a high rate of edge cases.

Low-cardinality airports and carriers cause key collisions, timestamps fall on or one microsecond off
coarse intervals to hit boundaries exactly, and nullable columns are frequently null.
"""

import datetime
import random

from flightloom.layout import CLOCKS, HEADER
from tests.builders import AIRPORT_ZONES, make_flight_line, number_lines, utc, zip_bytes

AIRPORTS = ["HUB", "HUB", "HUB", "hub", "AAA", "BBB", "ÉEE", "", "ALL"]
CARRIERS = ["Q1", "Q1", "Q1", "q1", "ALL"]
DELAY_TEXTS = ["15.00", "720", "-720.00", "", "NaN", "1e2", " 7.00"]

# Includes DST transition dates in the test airports' time zones.
DATES = [
    "2015-01-02",
    "2015-03-07",
    "2015-03-08",
    "2015-10-18",
    "2015-10-31",
    "2015-11-01",
    "2016-03-13",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    reports = [
        _random_report(rng, report_id) for report_id in rng.sample(range(10_000), 900)
    ]
    feed = [
        _random_message(rng, message_id)
        for message_id in rng.sample(range(10_000), 900)
    ]
    lines = [
        row
        for stem in ("20153-a", "201503-a", "201511-é", "extra")
        for row in number_lines(
            [HEADER, *(_random_line(rng) for _ in range(120))],
            f"flights/raw/{stem}.csv",
        )
    ]
    daily_reports = [
        {
            **reports[1],
            "report_id": -day,
            "fl_num": "daily",
            "fl_date": datetime.date(2015, 3, day),
            "arr_delay": delay,
        }
        for day, delay in enumerate([15, None, 60, 60, 14], 1)
    ]
    return {
        "ontime_reports": reports
        + rng.choices(reports, k=60)
        + reports[:1] * 300
        + daily_reports,
        "event_feed": feed + rng.choices(feed, k=60) + feed[:1] * 300,
        "flight_lines": lines,
        "flight_archives": [_random_archive(rng, folder_id) for folder_id in range(80)],
    }


def _random_clock(rng: random.Random) -> str:
    if rng.random() < 0.03:
        return rng.choice(["", "", "745", "12:30", "１２００"])
    return f"{rng.choice([0, 1, 2, 3, 12, 13, 23, 24, 49]):02d}{rng.choice(['00', '30', '59'])}"


def _inject_nulls(rng: random.Random, values: dict) -> dict:
    return {
        name: None if rng.random() < 0.06 else value for name, value in values.items()
    }


def _random_flight(rng: random.Random, dates: list[str]) -> dict:
    return {
        "fl_date": datetime.date.fromisoformat(rng.choice(dates)),
        "unique_carrier": rng.choice(CARRIERS),
        "fl_num": str(rng.choice([1, rng.randrange(40)])),
        "origin": rng.choice(AIRPORTS),
        "dest": rng.choice(AIRPORTS),
    }


def _random_report(rng: random.Random, report_id: int) -> dict:
    nullable = {
        **{name: _random_clock(rng) for name in CLOCKS},
        **{
            name: rng.choice([-20, 0, 14, 15, 16, 60, 61, 700])
            for name in ("dep_delay", "arr_delay")
        },
        **{
            name: rng.choice([-1, 0, 9, 30])
            for name in ("taxi_out", "taxi_in", "carrier_delay", "nas_delay")
        },
        **{name: rng.choice([0, 0, 0, 1, 2]) for name in ("cancelled", "diverted")},
        **{
            f"{prefix}_airport_seq_id": rng.choice([*AIRPORT_ZONES] * 4 + ["0101"])
            for prefix in ("origin", "dest")
        },
        **{f"{prefix}_airport_id": rng.choice("1239") for prefix in ("origin", "dest")},
        **{
            f"{prefix}_city_market_id": rng.choice(["1", "10", "9", "a", "B"])
            for prefix in ("origin", "dest")
        },
        "cancellation_code": rng.choice(["A", "B", "C", "D", "a", ""]),
        "distance": rng.choice([0, 100, 200, 300, 1375]),
        "crs_elapsed_time": rng.choice([0, 720, 721]),
        "tail_num": rng.choice(["N1", "n1", " N1 ", "N2", "", " "]),
    }
    reported_at = utc("2015-12-31 23:00") + datetime.timedelta(hours=rng.randrange(3))
    return {
        "report_id": report_id,
        "reported_at": reported_at,
        **_random_flight(rng, DATES),
        **_inject_nulls(rng, nullable),
    }


def _random_message(rng: random.Random, message_id: int) -> dict:
    base_time = utc("2016-03-12 22:00") + datetime.timedelta(
        hours=rng.choice([0, 0, 0, 11, 24, 96])
    )

    def random_timestamp() -> datetime.datetime:
        return base_time + datetime.timedelta(
            minutes=15 * rng.randrange(16), microseconds=rng.choice([0, 0, 1, -1])
        )

    nullable = {
        **{name: random_timestamp() for name in CLOCKS},
        **{
            name: rng.choice([-3.5, 0.0, 14.75, 15.0, 40.0])
            for name in ("dep_delay", "arr_delay", "taxi_out")
        },
        "distance": rng.choice([0.0, 500.0]),
    }
    return {
        "message_id": message_id,
        "received_at": random_timestamp(),
        "notify_time": random_timestamp(),
        "event": rng.choice(["departed", "arrived"] * 10 + ["diverted"]),
        **_random_flight(rng, ["2016-03-12", "2016-03-13"]),
        **_inject_nulls(rng, nullable),
    }


def _random_line(rng: random.Random) -> str:
    line = make_flight_line(
        fl_date=rng.choice(DATES * 5 + ["2015-02-29", "2015-3-08", ""]),
        fl_num=rng.choice(["1", "1", "2", ""]),
        origin=rng.choice(AIRPORTS),
        **{name: _random_clock(rng) for name in CLOCKS},
        **{
            f"{prefix}_airport_seq_id": rng.choice([*AIRPORT_ZONES] * 4 + ["", "7"])
            for prefix in ("origin", "dest")
        },
        **{name: rng.choice(DELAY_TEXTS) for name in ("dep_delay", "arr_delay")},
    )
    return rng.choice(
        [line] * 15 + ["", HEADER, "FL_DATE", f"{line},", f'"{line}",, \t', line[:40]]
    )


def _random_archive(rng: random.Random, folder_id: int) -> tuple:
    stem = rng.choice(["201503", "20153", "201511", "201613"]) + rng.choice(
        ["-a", "-é", " =%", ""]
    )
    header = rng.choice(
        [HEADER] * 5 + [f" {HEADER}", HEADER.lower(), f"\N{BYTE ORDER MARK}{HEADER}"]
    )
    endings = [",\n", ",\r\n", "\r", ",,\N{NO-BREAK SPACE}\n", '," \n']
    text = "".join(
        line + rng.choice(endings)
        for line in [header, *(_random_line(rng) for _ in range(rng.randrange(8)))]
    )
    csv_content = rng.choice([text] * 6 + [text[:-1], "", text.encode("utf-16")])
    members = [("1_ONTIME.csv", csv_content), ("notes.txt", "hello")]
    content = zip_bytes(*(members if rng.random() < 0.9 else reversed(members)))
    fetched_at = utc("2016-01-01") + datetime.timedelta(days=rng.randrange(3))
    return (
        f"inbox/{folder_id}/{stem}.zip",
        fetched_at,
        content if rng.random() < 0.9 else content[:-30],
    )
