"""Schemas and column lists for the tables and files shared between jobs."""

MEASURES = ("distance", "duration", "speed", "temperature")
STATION_NAMES = ("departure_name", "return_name")
TRIP_COLUMNS = (
    "departure",
    "return_time",
    "departure_id",
    "departure_name",
    "return_id",
    "return_name",
    *MEASURES,
)
INGESTED_COLUMNS = (*TRIP_COLUMNS, "extra")

COUNTS = ("departure_count", "return_count")
METRICS_COLUMNS = ("station_name", *COUNTS)
ITEM_KEY = ("date", "metric_type")
ITEM_COLUMNS = (*ITEM_KEY, *METRICS_COLUMNS)

DAILY_MEANS = tuple(f"avg_{measure}" for measure in MEASURES)
DAILY_COLUMNS = ("date", *DAILY_MEANS)

OBJECT_ID_COLUMNS = ("bucket", "object_key")

TRIPS_SCHEMA = (
    "departure STRING, return_time STRING, departure_id BIGINT, departure_name STRING, "
    "return_id BIGINT, return_name STRING, distance DOUBLE, duration DOUBLE, speed DOUBLE, "
    "temperature DOUBLE, received_at TIMESTAMP_NTZ"
)
METRICS_SCHEMA = "station_name STRING, departure_count BIGINT, return_count BIGINT"
ITEMS_SCHEMA = f"date STRING, metric_type STRING, {METRICS_SCHEMA}"
PUTS_SCHEMA = "put_id BIGINT, sent_at TIMESTAMP_NTZ, item STRING"
DELIVERIES_SCHEMA = "delivery_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
DAILY_SERIES_SCHEMA = "date DATE, " + ", ".join(
    f"{column} DOUBLE" for column in DAILY_MEANS
)

_PACKED_FILE_FIELDS = "modified_at TIMESTAMP_NTZ, content BINARY"
PACKED_FOLDER_SCHEMA = f"file_path STRING, {_PACKED_FILE_FIELDS}"
PACKED_MONTH_FILES_SCHEMA = f"bucket STRING, file_name STRING, {_PACKED_FILE_FIELDS}"
PACKED_OBJECTS_SCHEMA = f"bucket STRING, object_key STRING, {_PACKED_FILE_FIELDS}"
