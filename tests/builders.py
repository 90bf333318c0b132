"""Test helpers for building synthetic trips, files and notifications."""

import json
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow import schemas

METRICS_HEADER = "station_name,departure_count,return_count\n"
EPOCH = datetime(1970, 1, 1)

# Two valid exports with different schemas, two unreadable ones and a file excluded from the listing.
DROP_FOLDER = {
    "a.csv": (
        "Departure,Departure_Name,Return_Name\n"
        "2020-05-01 08:00:00,Market,Törö\n"
        "2020-05-01 09:00:00,Market,Market\n"
        '2020-05-31 23:59:59,"Yard ""A"", east",Hill\n'
        "2020-05-02 10:00:00,,Market\n"
        "2020-05-03 10:00:00,Market,\n"
        "not-a-date,Market,Hill\n"
        ",Market,Hill\n"
    ),
    "b.csv": (
        "Return_Name,Departure,Departure_Name,Note\n" + "Market,2020-06-01,Törö,x\n" * 2
    ).encode("latin-1"),
    "c.csv": "",
    "d.csv": "departure\n2020-07-01\n2020-07-02,too many\n",
    "notes.txt": "departure\n2020-08-01\n",
}


def make_trip(
    departure="2024-05-01 08:00:00", start="A", end="B", **overrides
) -> tuple:
    """Build a raw trip row; any column can be overridden by keyword."""
    row = {
        "departure": departure,
        "return_time": departure,
        "departure_id": 1,
        "departure_name": start,
        "return_id": 2,
        "return_name": end,
        "distance": 1000.0,
        "duration": 300.0,
        "speed": 12.0,
        "temperature": 15.0,
        "received_at": datetime(2024, 5, 2, 3),
    }
    return tuple((row | overrides).values())


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = schemas.TRIPS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def evaluate_column_function(
    spark: SparkSession, function, values: list, data_type: str = "STRING"
) -> list:
    """Apply a column function to each value and collect the results."""
    result: Column = function(col("value"))
    rows = (
        make_df(spark, [(value,) for value in values], f"value {data_type}")
        .select(result)
        .collect()
    )
    return [row[0] for row in rows]


def append_parquet(
    folder: Path, rows: Iterable[tuple], schema: str = schemas.TRIPS_SCHEMA
) -> str:
    """Append one file to a Parquet table and return the table's path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), folder / f"{uuid.uuid4().hex}.parquet"
    )
    return str(folder)


def as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def write_files(
    folder: Path, files: Mapping[str, str | bytes], modified: int | None = None
) -> str:
    """Write individual files, optionally setting their mtime in epoch seconds, and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(as_bytes(content))
        if modified is not None:
            os.utime(path, (modified, modified))
    return str(folder)


def pack_files(
    folder: Path, files: Mapping[str, str | bytes], modified: int = 0
) -> str:
    """Append one row per file to a packed Parquet table and return the table's path."""
    rows = [
        (name, EPOCH + timedelta(seconds=modified), as_bytes(content))
        for name, content in files.items()
    ]
    return append_parquet(
        folder.with_suffix(".parquet"), rows, schemas.PACKED_FOLDER_SCHEMA
    )


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under `folder`, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def entry(key: str, bucket: str = "b") -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


def make_records_payload(*records) -> str:
    """Serialize records in a `Records` envelope, for use as an event payload or an S3 event message."""
    return json.dumps({"Records": records})


def make_queue_record(message: str) -> dict:
    return {"messageId": "m", "body": message}


def make_notification_record(message: str) -> dict:
    return make_queue_record(json.dumps({"Type": "Notification", "Message": message}))


def make_tagged_item(
    date="2024-05", station="A", departures="1", returns="2", **overrides
) -> str:
    """Build a type-tagged (DynamoDB JSON) item, omitting attributes overridden with None."""
    item = {
        "date": {"S": date},
        "metric_type": {"S": f"STATION_STATS_{station}"},
        "station_name": {"S": station},
        "departure_count": {"N": departures},
        "return_count": {"N": returns},
    }
    return json.dumps(
        {name: value for name, value in (item | overrides).items() if value is not None}
    )
