"""A small test dataset in which nearly every row is an edge case.

All of the data is synthetic, and much of it is intentionally malformed.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from spokeflow.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    METRICS_HEADER,
    append_parquet,
    as_bytes,
    entry,
    make_notification_record,
    make_records_payload,
    make_queue_record,
    make_tagged_item,
    make_trip,
)

STATION_NAMES = [
    *(
        "Harbour",
        "harbour",
        " Harbour ",
        "Törö",
        "To\u0308ro\u0308",
        "unknown",
        "NA",
        "null",
        "007",
    ),
    *(
        None,
        "",
        " ",
        "\t",
        '"',
        'Old "Yard", west',
        "back\\slash\\",
        "#1",
        "🚲",
        "～",
        "x" * 5000,
    ),
]
TIMESTAMP_STRINGS = [
    *(
        "2024-06-01",
        "2024-06-30 23:59:59.999999",
        "2024-06-30T23:30:00-11:00",
        "2024-07-01T00:00:00Z",
    ),
    *(
        "2024-03-31 02:30:00",
        "2024-10-27 02:30:00.5",
        "2023-06-15 12:00:00+23:00",
        "2024-02-29 08:00:00",
    ),
    *(
        "2024-06-09 08:00:00",
        "2024-05-31 08:00:00",
        "1970-01-01 00:00:00",
        "1500-03-01 10:00:00",
    ),
    *(
        "2023-02-29 08:00:00",
        "2024-06-01 24:00:00",
        "2024-06-01 08:00:60",
        "2024-06-01 08:00",
    ),
    *(
        " 2024-06-01",
        "2024-6-1",
        "2024-06-01Z",
        "0000-01-01",
        "2024-06-01 08:00:00.1234567",
        None,
        "",
    ),
    *(
        "31.03.2024 02:30",
        "31.02.2024 08:00",
        "1.3.2024 08:00",
        "01.03.+999999999 08:00",
        "junk",
    ),
]
NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    -7.5,
    10.0,
    12.25,
    50.0,
    60.0,
    1e9,
]
TRIP_HEADER = ["departure", "departure_name", "return_name"]
NOON = datetime(2024, 6, 1, 12)


def write_tables(data_dir: Path, empty: bool = False) -> str:
    """Write all test tables under `data_dir`, with no rows if `empty` is set."""
    tables = {
        "raw_trips": _make_trip_rows(),
        "trip_files": _to_file_rows(_make_export_files()),
        "month_files": _to_object_rows(_make_month_files()),
        "bucket_objects": _to_object_rows(_make_objects()),
        "handler_events": _make_delivery_rows(),
        "stored_metrics": _make_item_rows(),
        "item_puts": _make_put_rows(),
        "daily_files": _to_file_rows(_make_daily_files()),
    }
    for name, rows in tables.items():
        append_parquet(
            data_dir / f"{name}.parquet", [] if empty else rows, TABLE_SCHEMAS[name]
        )
    return str(data_dir)


def _make_trip_rows() -> list[tuple]:
    choice = random.Random(1).choice
    station_ids = [None, -(2**63), 2**63 - 1, *range(12)]
    received_times = [
        NOON,
        datetime(2024, 6, 3),
        datetime(2024, 7, 1),
        datetime(2024, 4, 2, 2, 45),
    ]
    rows = [
        make_trip(
            choice(TIMESTAMP_STRINGS),
            choice(STATION_NAMES),
            choice(STATION_NAMES),
            return_time=choice(TIMESTAMP_STRINGS[:14]),
            departure_id=choice(station_ids),
            return_id=choice(station_ids),
            received_at=choice(received_times),
            **{
                measure: choice(NUMBERS)
                for measure in ("distance", "duration", "speed", "temperature")
            },
        )
        for _ in range(600)
    ]
    redelivered_rows = [(*row[:-1], datetime(2024, 9, 1)) for row in rows[:40]]
    isolated_trip = make_trip(
        "2022-01-01", "Island", None, departure_id=99, return_id=None, received_at=NOON
    )
    return [
        *rows,
        *rows[:60],
        *redelivered_rows,
        isolated_trip,
        make_trip(start="two\r\n\nlines\n"),
        make_trip(speed=0.0),
        make_trip(speed=-0.0),
    ]


def _make_trip_csv(
    seed: int, header=TRIP_HEADER, names=STATION_NAMES, **csv_options
) -> str:
    choice = random.Random(seed).choice
    buffer = io.StringIO()
    writer = csv.writer(buffer, **csv_options)
    writer.writerow(header)
    for _ in range(40):
        writer.writerow(
            [
                choice(TIMESTAMP_STRINGS if column.lower() == "departure" else names)
                for column in header
            ]
        )
    return buffer.getvalue()


def _make_export_files() -> dict:
    return {
        "plain.csv": _make_trip_csv(1, lineterminator="\n"),
        "plain (copy).csv": _make_trip_csv(1, lineterminator="\n"),
        "_marked.csv": "\ufeff"
        + _make_trip_csv(
            2, ["Return_Name", "NOTE", "Departure"], quoting=csv.QUOTE_ALL
        ),
        "latin.csv": _make_trip_csv(
            3, [*TRIP_HEADER, "Sää"], ["Törö", "Ã", None]
        ).encode("latin-1"),
        "extra.csv": "\r\n\n"
        + _make_trip_csv(
            4, [*TRIP_HEADER, "bike type (v2.1)", "a`b", "period", "fields"]
        ),
        "padded.csv": _make_trip_csv(5, ["departure ", "departure_name"]),
        "short.csv": "departure,distance,speed,note\n2024-08-01\n\n \n2024-08-02,007,1e3\n2024-08-02,-3,4",
        "numbers.csv": "departure_id,distance,speed,duration\n1234567890123456,.5,+1,\n2,1.,1,\n",
        "long.csv": "departure,return_name\n2024-06-01,A\n2024-06-01,A,\n",
        "header.csv": "departure,unused",
        "empty.csv": "",
        "blank.csv": "\ufeff\r\n\n",
        **dict.fromkeys(
            [".hidden.csv", "old/plain.csv", "upper.CSV", "notes.txt"],
            _make_trip_csv(6),
        ),
    }


def _make_month_files() -> dict:
    return {
        "a/2024-06.csv": "\ufeff" + _make_trip_csv(7),
        "a/2024-05 copy.csv": _make_trip_csv(8, TRIP_HEADER[::-1]),
        "a/2024-13.csv": _make_trip_csv(9),
        "a/2024-04.csv.tmp": _make_trip_csv(10),
        "a/_100% [odd]*{name}:+.csv": _make_trip_csv(11),
        "a/.csv": _make_trip_csv(12),
        "a/redo/2024-06.csv": _make_trip_csv(21),
        "b/2024-01.csv": "departure,departure_name,return_name\n",
        "b/2024-02.csv": "",
        "b/2024-03.csv": "departure,departure_name,return_name\n2024-03-31T23:00:00-05:00,,\n",
        "b/2024-07.csv": "departure_name,return_name\nA,B\n",
        "b/2024-08.csv": _make_trip_csv(13, names=["Törö"]).encode("latin-1"),
        "b/metrics_2022-01.csv": METRICS_HEADER + "A,1,1\n",
        "../2024-09.csv": _make_trip_csv(14),
    }


def _make_objects() -> dict:
    return {
        "a/raw/2024-06.csv": _make_trip_csv(15),
        "a/raw-trial/2024-01.csv": _make_trip_csv(16),
        "a/raw/deep/2024-01.csv": _make_trip_csv(17),
        "a/raw/../2024-01.csv": _make_trip_csv(18),
        "a/raw/": "",
        "b/raw/2024-01.csv": _make_trip_csv(19),
        "b/raw/2024-02.csv": _make_trip_csv(20),
        "b/raw/2024-05.csv": "departure\n1,2\n",
        "c/raw/2024-05.csv": "departure,departure_name\n2024-05-01,A\n",
        "a/metrics/metrics_2024-05.csv": METRICS_HEADER
        + "A,1,2\nA,10,20\n,3,0\n,0,4\nunknown,1,1\n ,5,5\n",
        "b/metrics/metrics_2024-05.csv": "return_count,station_name\n7,A\n3.0,B\n,C\n-2,NA\n",
        "b/metrics/metrics_2024-01.csv": METRICS_HEADER,
        "b/metrics/metrics_2024-02.csv": METRICS_HEADER + "A,1,1,1\n",
        "b/metrics/rättad a+b/metrics_2024-05.csv": METRICS_HEADER
        + 'B,nan,\nB,2,x\nB,8,9\n"x,""y""",1,1',
        "b/metrics/metrics_metrics_2024-04.csv.bak": "departure_count,return_count\n1,1\n",
        "b/metrics/latin.csv": (METRICS_HEADER + "Törö,1,1\n").encode("latin-1"),
        "b/metrics/.csv": METRICS_HEADER + "A,6,6\n",
        "b/metrics/done": "all done\nreally\n",
        "b/Metrics/metrics_2024-05.csv": METRICS_HEADER + "A,99,99\n",
        "c/metrics-trial/metrics_2024-05.csv": METRICS_HEADER + "A,99,99\n",
        "c/metrics/metrics_2024-05.csv": METRICS_HEADER
        + "C,999999999999999,1000000000000000\nD,1,1\n",
        "c/metrics/~50%2F*.csv": "",
    }


def _make_delivery_rows() -> list[tuple]:
    may_key = "metrics/metrics_2024-05.csv"
    corrected_key = "metrics/r%C3%A4ttad+a%2Bb/metrics_2024-05.csv"
    other_keys = [
        "metrics/latin.csv",
        "metrics/gone.csv",
        "metrics/done",
        "metrics/.csv",
        "raw/2024-01.csv",
    ]
    malformed_keys = [
        "metrics/%zz",
        "metrics/%4",
        "metrics/%+1",
        "metrics/%FF",
        "metrics/%EF%BF%BD",
    ]
    payloads = [
        make_records_payload(
            entry(may_key, "a"),
            make_queue_record(make_records_payload(entry(may_key), entry(may_key))),
            make_notification_record(make_records_payload(entry(corrected_key))),
        ),
        make_records_payload(
            make_queue_record(
                make_records_payload(*map(entry, other_keys + malformed_keys))
            )
        ),
        make_records_payload(
            {"body": "", **entry("metrics%2Fmetrics_2024-02.csv")},
            {"body": None},
            None,
            5,
            "text",
        ),
        make_records_payload(
            make_queue_record('{"Records": [{"s3"'),
            make_notification_record("{oops"),
            make_notification_record(""),
            make_queue_record("[1]"),
            make_queue_record(" "),
        ),
        make_records_payload(
            make_queue_record(make_records_payload()),
            make_notification_record(make_records_payload()),
            make_queue_record('{"ping": 1}'),
            make_queue_record('{"Records": 1}'),
        ),
        make_records_payload(
            make_queue_record(
                json.dumps({"Event": "s3:TestEvent", "Records": [entry(may_key, "c")]})
            )
        ),
        make_records_payload(
            make_queue_record(
                json.dumps(
                    {"Message": {"Records": []}, "Records": [entry(may_key, "a")]}
                )
            )
        ),
        make_records_payload(
            make_queue_record(
                make_records_payload(
                    {"s3": {"bucket": {"name": "b"}}},
                    {"s3": "flat"},
                    None,
                    entry(may_key),
                )
            )
        ),
        *(
            make_records_payload(),
            "{}",
            '{"Records": {}}',
            "[]",
            "null",
            "",
            None,
            make_records_payload(entry(may_key))[:-1],
        ),
    ]
    return [
        (index, NOON + timedelta(seconds=0.7 * index), payload)
        for index, payload in enumerate(payloads + payloads[:2])
    ]


def _make_item_rows() -> list[tuple]:
    station_rows = [
        ("2024-05", f"STATION_STATS_{name}", name, 3, None)
        for name in [*STATION_NAMES, "A", "D"]
    ]
    return [
        *station_rows,
        ("2024-04", "STATION_STATS_unknown", "unknown", 1, 1),
        ("2024-01", "STATION_STATS_Harbour", "Harbour", None, None),
        ("2024-05-01", "OTHER", "Harbour", -4, 2),
        ("", "", "two\r\nlines\r", 1, 1),
        ("a/b=%", "x", "Harbour", 3, None),
    ]


def _make_put_rows() -> list[tuple]:
    choice = random.Random(2).choice
    items = [
        *[
            make_tagged_item(
                departures=choice("12"), station_name=choice([None, {"S": "A"}])
            )
            for _ in range(40)
        ],
        *[make_tagged_item(station=name) for name in STATION_NAMES if name is not None],
        *[
            make_tagged_item(station="B", returns=text)
            for text in ("", "3.0", "nan", "-007", "+1", " 1", "1" * 16)
        ],
        make_tagged_item(
            station="D",
            departure_count=None,
            return_count={"S": "5"},
            station_name={"NULL": True},
        ),
        make_tagged_item(
            station="E",
            station_name="untagged",
            departure_count=[1],
            note={"S": "y" * 5000},
        ),
        *(
            make_tagged_item(""),
            make_tagged_item(metric_type=None),
            make_tagged_item()[:-1],
            f"[{make_tagged_item()}]",
            "{}",
            "7",
            "",
            None,
        ),
    ]
    rows = [
        (index, NOON + timedelta(microseconds=choice(range(9))), item)
        for index, item in enumerate(items)
    ]
    return rows + rows[::3]


def _make_daily_files() -> dict:
    header = "date,avg_distance,avg_duration,avg_speed,avg_temperature\r\n"
    rows = "2020-05-01,2000.5,600,1e1,-3\r\n2020-06-01,n/a,NaN, 1,1d\r\ntotal,5\r\n2020-02-30,1\r\n2020-5-2,,\r\n"
    return {
        "one.csv": "\ufeff" + header + rows,
        "deep/again.txt": header + rows,
        "turned.csv": 'avg_speed,date\n"11.5",2020-06-02\n,2020-06-03\n',
        "long.csv": header + "2020-05-01,1,1,1,1,1\n",
        "header.csv": header,
        "empty.csv": "",
    }


def _to_file_rows(files: dict) -> list[tuple]:
    return [(path, NOON, as_bytes(content)) for path, content in files.items()]


def _to_object_rows(files: dict) -> list[tuple]:
    return [
        (*path.split("/", 1), NOON + timedelta(seconds=index % 3), as_bytes(content))
        for index, (path, content) in enumerate(files.items())
    ]
