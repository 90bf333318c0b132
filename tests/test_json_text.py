"""Test JSON edge cases that parsers handle differently. All inputs are synthetic, many deliberately malformed."""

from spokeflow import schemas
from spokeflow.operators import notifications, puts
from tests.builders import (
    EPOCH,
    entry,
    make_df,
    make_records_payload,
    make_queue_record,
    make_tagged_item,
)


def test_decode_items_requires_single_json_object_with_string_tags(spark):
    valid_item = make_tagged_item()
    invalid_items = [
        valid_item + "}",
        valid_item + " junk {}",
        f"{valid_item},{valid_item}",
        valid_item + "]}",
        valid_item.replace('"', "'"),
        f"[{valid_item}]",
        None,
    ]
    cases = [
        *[(item, "bad_json", None) for item in invalid_items],
        (f" \n{valid_item}\t", "ok", 1),
        (
            valid_item[:-1] + ', "x": {"y": 1, "y": 2}, "departure_count": {"N": "5"}}',
            "ok",
            5,
        ),
        (make_tagged_item(station_name="untagged")[:-1] + ', "x": 1, "x": 2}', "ok", 1),
        (make_tagged_item(note={"S": "x" * 21_000_000}), "ok", 1),
        (make_tagged_item(departures=3.0), "ok", None),
        (make_tagged_item(date=True), "bad_key", None),
    ]
    decoded_df = puts.decode_items(
        make_df(spark, [case[:1] for case in cases], "item STRING")
    )
    assert decoded_df.select("status", "departure_count").collect() == [
        case[1:] for case in cases
    ]


def test_parse_entries_allows_duplicate_keys_but_rejects_trailing_content(spark):
    message = make_records_payload(entry("metrics/x"))
    duplicate_key_json = message[:-1] + ', "id": 1, "id": 2}'
    payloads = [
        message + "}",
        make_records_payload(make_queue_record(message + " junk {}")),
        duplicate_key_json,
        make_records_payload(make_queue_record(duplicate_key_json)),
    ]
    deliveries_df = make_df(
        spark,
        [(i, EPOCH, payload) for i, payload in enumerate(payloads)],
        schemas.DELIVERIES_SCHEMA,
    )
    actual = (
        notifications.parse_entries(deliveries_df)
        .select("reason", "object_key")
        .collect()
    )
    assert actual == [
        ("bad_payload", None),
        ("bad_message", None),
        (None, "metrics/x"),
        (None, "metrics/x"),
    ]
