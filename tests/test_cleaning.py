"""Test edge cases of validation rules, deduplication and derived columns."""

import math
from datetime import date

from flagfall.functions.identity import NATURAL_KEY
from flagfall.operators.cleaning import (
    filter_valid_trips,
    rejected_rows,
    build_trip_fact,
)
from flagfall.operators.marts import daily_kpis
from flagfall.operators.staging import stage_trips
from tests.builders import make_fact_df, make_raw_df, make_staged_df, make_trip, values

RULE_CASES = [
    ({}, ""),
    ({"seconds": 0}, "time_order"),
    ({"seconds": -30000}, "time_order"),
    ({"seconds": 0.001}, ""),
    ({"seconds": 21600.999}, ""),
    ({"seconds": 21601}, "max_duration"),
    ({"tpep_dropoff_datetime": None}, "time_order,max_duration"),
    (
        {"tpep_pickup_datetime": None},
        "time_order,max_duration,period_year,period_month",
    ),
    ({"trip_distance": 0.0}, "positive_distance"),
    ({"trip_distance": 100.0}, ""),
    ({"trip_distance": 100.01}, "max_distance"),
    ({"trip_distance": math.nan}, "positive_distance,max_distance"),
    ({"trip_distance": None}, "positive_distance,max_distance"),
    ({"fare_amount": -0.0, "total_amount": math.inf}, ""),
    ({"fare_amount": -0.01}, "fare"),
    ({"fare_amount": math.nan, "total_amount": None}, "fare,total"),
    ({"passenger_count": None}, ""),
    ({"passenger_count": 8}, ""),
    ({"passenger_count": 0}, "passengers"),
    ({"passenger_count": 9}, "passengers"),
    ({"pulocationid": 265, "dolocationid": 1}, ""),
    ({"pulocationid": 0, "dolocationid": 266}, "pickup_zone,dropoff_zone"),
    ({"pulocationid": None}, "pickup_zone"),
    ({"at": "2024-01-31 23:59:59.999999"}, ""),
    ({"month": "13"}, "period_month"),
    ({"month": "1"}, "period_month"),
    ({"month": "+1"}, "period_month"),
    ({"year": "2023"}, "period_year"),
    ({"payment_type": 99, "ratecodeid": None, "tip_amount": math.nan}, ""),
]


def test_each_row_is_valid_or_rejected_with_failed_rules(spark):
    staged_df = make_staged_df(
        spark,
        [
            make_trip(vendorid=n, **overrides)
            for n, (overrides, _) in enumerate(RULE_CASES)
        ],
    )
    actual = [
        (vendor, "") for vendor in values(filter_valid_trips(staged_df), "vendor_id")
    ]
    actual += values(rejected_rows(staged_df), "vendor_id", "failed_rules")
    assert [rules for _, rules in sorted(actual)] == [rules for _, rules in RULE_CASES]


def test_partition_month_requires_two_ascii_digits(spark):
    ascii_pairs = [
        chr(first) + chr(second) for first in range(128) for second in range(128)
    ]
    raw_df = make_raw_df(
        spark, [{"month": text} for text in [*ascii_pairs, "", "1", "001", "٣", "１２"]]
    )
    parsed_df = stage_trips(raw_df, "month").filter("partition_month IS NOT NULL")
    assert values(parsed_df, "month", "partition_month") == [
        (f"{n:02d}", n) for n in range(100)
    ]


def test_deduplication_keeps_one_whole_row_and_sorts_nan_then_null_last(spark):
    duplicates = [
        make_trip(payment_type=None, tip_amount=0.0),
        make_trip(payment_type=2, extra=None, tip_amount=1.0),
        make_trip(payment_type=2, extra=math.nan, tip_amount=2.0),
        make_trip(payment_type=1, passenger_count=0, tip_amount=3.0),
    ]
    for rows in (duplicates, duplicates[::-1], duplicates * 3):
        assert values(make_fact_df(spark, rows), "payment_type_id", "tip_amount") == [
            (2, 2.0)
        ]


def test_column_pruning_does_not_change_selected_values(spark):
    staged_df = make_staged_df(
        spark,
        [make_trip(payment_type=p, fare_amount=9.0 - p, extra=p) for p in (3, 1, 2)],
    )
    columns = (*NATURAL_KEY, "trip_key", "fare_amount")
    pruned_df = build_trip_fact(staged_df, ["fare_amount"])
    assert "extra" not in pruned_df.columns
    assert values(pruned_df, *columns) == values(build_trip_fact(staged_df), *columns)


def test_trip_key_depends_only_on_natural_key(spark):
    distinct_trips = [
        make_trip(),
        make_trip(vendorid=None),
        make_trip(at="2024-01-15 08:00:00.000001"),
        make_trip(pulocationid=1, dolocationid=12),
        make_trip(pulocationid=11, dolocationid=2),
        make_trip(total_amount=math.nextafter(16.0, 17.0)),
    ]
    assert len(set(values(make_fact_df(spark, distinct_trips), "trip_key"))) == len(
        distinct_trips
    )
    signed_zero_trips = make_trip(total_amount=0.0), make_trip(
        total_amount=-0.0, payment_type=2
    )
    first, second = (
        values(make_fact_df(spark, [row]), "trip_key") for row in signed_zero_trips
    )
    assert first == second


def test_timestamps_keep_wall_clock_time_across_dst_transitions(spark):
    fact_df = make_fact_df(
        spark,
        [make_trip("2024-03-10 02:30:59", 2459), make_trip("2024-11-03 00:30", 7200)],
    )
    assert values(
        fact_df, "pickup_date", "pickup_hour", "pickup_dow", "trip_duration_min"
    ) == [
        (date(2024, 3, 10), 2, 7, 40),
        (date(2024, 11, 3), 0, 7, 120),
    ]


def test_card_share_rounds_half_up_and_treats_null_as_non_card(spark):
    rows = [make_trip(vendorid=n, payment_type=None if n else 1) for n in range(16)]
    assert values(
        daily_kpis(make_fact_df(spark, rows)), "trips", "pct_paid_by_card"
    ) == [(16, 6.3)]
