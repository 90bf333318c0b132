"""Test that operators that split hot keys return the same results as the naive computation."""

import random
from collections import defaultdict
from itertools import groupby
from statistics import median_low

import pytest
from pyspark.sql.functions import spark_partition_id

from spokeflow.hot_keys import salted_lookup_join, with_group_min_and_count
from spokeflow.operators import versions
from spokeflow.operators.medians import lower_medians
from tests.builders import make_df
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    ("chunks", "busy_key_writes"), [(1, 1000), (1, 100), (7, 100), (40, 1)]
)
def test_version_history_is_merged_across_chunks(
    spark, monkeypatch, chunks, busy_key_writes
):
    monkeypatch.setattr(versions, "task_count", lambda _: chunks)
    rng = random.Random(chunks)
    value = None
    writes = []
    for seq in range(400):
        value = rng.choice([None, 1, 2]) if rng.random() < 0.15 else value
        writes.append(
            (rng.choices(["hot", "a", "z"], [20, 1, 1])[0], seq // 150, seq, value)
        )

    expected = []
    for key, key_writes in groupby(sorted(writes), lambda write: write[0]):
        changes = [next(run) for _, run in groupby(key_writes, lambda write: write[3])]
        end_times = [time for _, time, *_ in changes[1:]] + [None]
        for version, ((_, valid_from, seq, value), valid_to) in enumerate(
            zip(changes, end_times), 1
        ):
            expected.append((key, version, seq, value, valid_from, valid_to))

    rng.shuffle(writes)
    df = make_df(
        spark, writes + writes[:50], "key STRING, time INT, number INT, value INT"
    )
    change_log = versions.ChangeLog(["key"], ["value"], "time", "number")
    assert_rows_equal(change_log.history(df, busy_key_writes), expected)


@pytest.mark.parametrize("max_sorted", [1_000_000, 5])
def test_medians_are_exact(spark, max_sorted):
    rng, groups = random.Random(0), defaultdict(list)
    groups["hot"] = [600 + rng.random() for _ in range(3000)] + [1e9, 1e-9]
    groups["same"] = [7.0] * 50
    groups["even"] = [4.0, 1.0, 3.0, 2.0]
    for _ in range(300):
        groups[str(rng.randrange(40))].append(float(rng.randint(1, 20)))

    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k STRING, v DOUBLE",
    )
    medians = dict(lower_medians(df, ["k"], "v", max_sorted).collect())
    assert medians == {key: median_low(values) for key, values in groups.items()}


def test_salted_joins_are_exact_and_spread_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(2000).selectExpr("id", "least(id, 100) AS key")
    enriched_df = salted_lookup_join(
        skewed_df,
        session.range(1, 101).selectExpr("id AS key", "-id AS found"),
        "key",
        "id",
        "left",
    )
    with_stats_df = with_group_min_and_count(skewed_df, "key", "id", "first", "size")

    keys = [min(row_id, 100) for row_id in range(2000)]
    assert_rows_equal(
        enriched_df, [(key, row_id, -key or None) for row_id, key in enumerate(keys)]
    )
    assert_rows_equal(
        with_stats_df,
        [(key, row_id, key, keys.count(key)) for row_id, key in enumerate(keys)],
    )
    for joined_df in (enriched_df, with_stats_df):
        assert (
            joined_df.filter("key = 100")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 2
        )
