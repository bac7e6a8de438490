"""Test reports on small synthetic datasets against manually calculated results."""

import logging
import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.queries import get_named_queries
from flagfall.schemas import TRIP_FILE_SCHEMA, to_ddl
from flagfall.sources.dataset import SOURCE_TABLES
from tests.builders import make_trip, values

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
BOROUGHS = {1: "North", 2: "North", 3: "North", 4: "North", 5: None}
ZONES = [
    {"locationid": zone, "borough": name, "zone": "Same"}
    for zone, name in BOROUGHS.items()
]


@pytest.fixture
def report(spark, tmp_path):
    """Run a named query on the given rows and return the selected columns, sorted ascending."""

    def run_query(name, columns, bronze_trips=(), **tables):
        rows_by_table = {"bronze_trips": bronze_trips, "taxi_zones": ZONES, **tables}
        for table_name, column_types in SOURCE_TABLES.items():
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(column_types)))
            arrow_table = pa.Table.from_pylist(
                list(rows_by_table.get(table_name, ())), schema
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return values(get_named_queries()[name](spark, str(tmp_path)), *columns.split())

    return run_query


def make_trips(count, at="2024-01-15 08:00", **overrides):
    return [make_trip(at, seconds=600 + n, **overrides) for n in range(count)]


def test_growth_uses_calendar_months_and_avoids_division_by_zero(report):
    rows = make_trips(4, "2023-02-28 23:59") + make_trips(
        1, "2024-01-31 23:59", total_amount=0.0
    )
    rows += (
        make_trips(1, "2024-02-01")
        + make_trips(1, "2024-02-29")
        + make_trips(1, "2024-04-01")
    )
    columns = "pickup_month active_days trips_vs_prior_month revenue_vs_prior_month"
    assert report("monthly_kpi_growth", f"{columns} revenue_vs_prior_year", rows) == [
        (date(2023, 2, 1), 1, None, None, None),
        (JANUARY, 1, None, None, None),
        (FEBRUARY, 2, 2.0, None, 0.5),
        (date(2024, 4, 1), 1, None, None, None),
    ]


def test_rolling_sums_include_empty_days_and_month_to_date_resets(report):
    rows = (
        make_trips(1, "2024-01-26")
        + make_trips(2, "2024-01-31")
        + make_trips(4, "2024-02-02")
    )
    actual = report(
        "rolling_daily_kpis", "trip_date trips_7d trips_28d revenue_month_to_date", rows
    )
    assert [row[1:] for row in actual] == [(1, 1, 16.0)] * 5 + [
        (3, 3, 48),
        (3, 3, 0),
        (6, 7, 64),
    ]


def test_anomaly_baseline_is_median_of_at_least_four_prior_weeks(report):
    weekly_counts = enumerate([1, 3, 5, 9, 6, 2, 7])
    rows = [
        row
        for week, n in weekly_counts
        for row in make_trips(n, JANUARY + timedelta(7 * week))
    ]
    actual = report("daily_volume_anomalies", "trip_date baseline verdict", rows)
    expected_verdicts = [(4.0, "normal"), (5.0, "low"), (4.0, "high")]
    assert [row[1:] for row in actual[::7]] == [
        (None, "unknown")
    ] * 4 + expected_verdicts


def test_reporting_gaps_include_leap_day_and_ignore_null_vendor(report):
    rows = (
        make_trips(2, "2024-02-27")
        + make_trips(1, "2024-03-02")
        + make_trips(1, "2024-03-03")
    )
    rows += [make_trip(day, vendorid=None) for day in ("2024-02-01", "2024-02-29")]
    columns = "vendor_id gap_start gap_end gap_days trips_before trips_after"
    assert report("vendor_reporting_gaps", columns, rows) == [
        (1, date(2024, 2, 28), date(2024, 3, 1), 3, 2, 1)
    ]


def test_drift_detects_bin_change_and_last_bin_is_unbounded(report):
    rows = [
        make_trip(JANUARY, fare_amount=95.0),
        make_trip(FEBRUARY, fare_amount=900.0, trip_distance=3.0),
    ]
    assert dict(
        report("monthly_distribution_drift", "measure drift", rows)
    ) == pytest.approx(
        {
            "fare_amount": 0,
            "trip_distance": 2 * math.log(3) / 11,
            "trip_duration_min": 0,
        }
    )


def test_zone_ranking_breaks_ties_by_id_and_groups_null_boroughs(report):
    trip_counts = {4: 2, 3: 1, 2: 1, 1: 1, 5: 1, 99: 3}
    rows = [
        row
        for zone, n in trip_counts.items()
        for row in make_trips(n, pulocationid=zone)
    ]
    assert report(
        "top_zones_by_borough", "borough zone_rank zone_id borough_share", rows
    ) == [
        (None, 1, 5, 1.0),
        ("North", 1, 4, 0.4),
        ("North", 2, 1, 0.2),
        ("North", 3, 2, 0.2),
    ]


def test_flow_matrix_groups_unmatched_zones_with_null_boroughs(report):
    rows = [make_trip(dolocationid=zone, trip_distance=zone) for zone in (1, 5, 6, 7)]
    assert report(
        "borough_flow_matrix", "dropoff_borough avg_distance origin_share", rows
    ) == [
        (None, 6.0, 0.75),
        ("North", 1.0, 0.25),
    ]


def test_trip_spanning_midnight_counts_as_inflow_in_hour_zero(report):
    rows = [make_trip("2024-01-31 23:55", dolocationid=1)]
    actual = report("zone_net_flow", "hour_of_day net_inflow running_inflow", rows)
    assert [row[1:] for row in actual] == [(1, 1), *[(0, 1)] * 22, (-1, 0)]


def test_cube_distinguishes_null_vendor_from_subtotal(report):
    actual = report(
        "revenue_cube",
        "totalled vendor_id trips",
        make_trips(2) + [make_trip(vendorid=None)],
    )
    assert len(actual) == 24
    assert actual[-4:] == [(13, None, 1), (13, 1, 2), (14, None, 3), (15, None, 3)]


def test_tip_rate_excludes_invalid_tips(report):
    tips = [3.0, 0.0, -1.0, math.nan, None, math.inf]
    rows = [make_trip(vendorid=n, tip_amount=tip) for n, tip in enumerate(tips)]
    rows += make_trips(2, "2024-01-20", payment_type=None, fare_amount=0.0)
    columns = "payment_type_id trip_share tipped_trips tip_rate"
    actual = report("payment_mix_and_tips", columns, rows)
    assert actual == [(None, 0.25, 2, None), (1, 0.75, 1, 0.15)]


def test_refund_counts_once_and_requires_exact_amount_match(report):
    rows = [make_trip(), make_trip(vendorid=None), make_trip(total_amount=-15.99)]
    rows += [
        make_trip(vendorid=None, total_amount=-16.0, month=month)
        for month in ("01", "03")
    ]
    columns = "trips refunded_trips refunded_revenue net_revenue"
    assert report("revenue_net_of_refunds", columns, rows) == [(2, 1, 16.0, 16.0)]


def test_hour_profile_averages_over_calendar_days(report):
    rows = [
        make_trip("2024-01-05 08:00"),
        make_trip("2024-01-13 08:00", 300),
        make_trip("2024-01-13 08:59", 900),
    ]
    columns = "is_weekend calendar_days trips_per_day avg_mph"
    assert report("weekend_hour_profile", columns, rows) == [
        (False, 6, 1 / 6, 12.0),
        (True, 3, 2 / 3, 12.0),
    ]


def test_concurrency_can_peak_at_midnight_and_adjacent_trips_do_not_overlap(report):
    rows = make_trips(2, "2024-01-31 23:55") + [make_trip("2024-02-01 09:00")]
    rows += [make_trip("2024-02-02 09:00"), make_trip("2024-02-02 09:10")]
    assert report("peak_concurrent_trips", "peak_at peak_trips trips", rows) == [
        (datetime(2024, 1, 31, 23, 55), 2, 2),
        (datetime(2024, 2, 1), 2, 1),
        (datetime(2024, 2, 2, 9), 1, 2),
    ]


def test_percentiles_use_nearest_rank(report):
    rows = [
        make_trip(seconds=100 * n + 0.9, fare_amount=n // 2, trip_distance=n)
        for n in range(1, 11)
    ]
    columns = "trips median_seconds p90_seconds median_fare median_distance"
    assert report("route_statistics", columns, rows) == [(10, 500, 900, 2.0, 5.0)]


def test_fare_at_exactly_twice_or_half_the_median_is_not_an_outlier(report):
    fares = [4.99, 5.0, 10.0, 12.0, 20.0, 20.01]
    rows = [make_trip(vendorid=n, fare_amount=fare) for n, fare in enumerate(fares)]
    rows += [
        make_trip(vendorid=n, fare_amount=10.0**n, dolocationid=3) for n in range(4)
    ]
    assert report("route_fare_outliers", "fare_amount median_fare direction", rows) == [
        (4.99, 10.0, "low"),
        (20.01, 10.0, "high"),
    ]


def test_one_cent_tolerance_uses_double_precision_and_mismatches_only_warn(
    report, caplog
):
    # As doubles, 16.01 - 16 is just above 0.01, and 16 - 15.99 is just below it.
    rows = [make_trip(total_amount=total) for total in (15.98, 15.99, 16.0, 16.01)]
    rows += [
        make_trip(total_amount=50.0, extra=None),
        make_trip(total_amount=60.0, extra=math.nan),
    ]
    with caplog.at_level(logging.WARNING, "flagfall"):
        assert report("amount_reconciliation", "total_amount", rows) == [15.98, 16.01]
    [warning] = caplog.records
    assert warning.levelname == "WARNING" and 2 in warning.args
    assert report(
        "amount_mismatch_rate", "period mismatched unchecked mismatch_rate", rows
    ) == [
        ("2024-01", 2, 2, 1 / 3),
        ("all", 2, 2, 1 / 3),
    ]


def test_amount_gap_is_attributed_to_first_matching_component(report):
    rows = [
        make_trip(total_amount=14.0, tip_amount=2.5),
        make_trip(total_amount=13.5, airport_fee=1.0),
    ]
    rows += [make_trip(total_amount=18.5), make_trip(total_amount=14.0, vendorid=None)]
    assert report("amount_gap_causes", "vendor_id cause total_gap", rows) == [
        (None, "tip_amount", 2.0),
        (1, "both_surcharges", 3.5),
        (1, "congestion_surcharge", 2.5),
        (1, "other", 2.5),
    ]


def test_audits_account_for_every_raw_row(report):
    rows = [
        make_trip(),
        make_trip(store_and_fwd_flag="Y"),
        make_trip(extra=None),
        make_trip(fare_amount=None),
    ]
    rows += [make_trip(month="13"), make_trip(month="13", seconds=0)]
    assert report(
        "silver_retention", "month rejected_rows duplicate_rows retention", rows
    ) == [
        ("01", 1, 2, 0.25),
        ("13", 2, 0, 0.0),
    ]
    assert report("out_of_period_trips", "month row_count otherwise_valid", rows) == [
        ("13", 2, 1)
    ]
    assert report("duplicate_trip_groups", "copies versions", rows) == [(3, 2)]


def test_empty_bronze_table_fails_partition_check(report, caplog):
    assert report("bronze_partition_counts", "year") == []
    [failure] = caplog.records
    assert failure.levelname == "ERROR" and "has no partition" in failure.message


def test_redelivery_diff_compares_only_months_present_in_both_versions(report):
    old_rows = [
        make_trip(vendorid=None, extra=math.nan),
        make_trip(),
        make_trip(vendorid=2),
        make_trip("2023-12-01"),
    ]
    new_rows = [
        old_rows[0],
        make_trip(total_amount=17.0),
        make_trip(vendorid=2, extra=None, payment_type=2),
    ]
    columns = "vendor_id change_type changed_columns"
    assert report(
        "redelivery_diff",
        columns,
        old_rows,
        refresh_trips=[*new_rows, make_trip(FEBRUARY)],
    ) == [
        (1, "added", None),
        (1, "withdrawn", None),
        (2, "changed", "payment_type_id,extra"),
    ]


def test_trips_missed_by_watermark_are_labeled_with_a_reason(report):
    pickup_times = [
        "2024-01-15 08:00",
        "2023-12-31 23:59",
        "2024-01-01",
        "2024-01-15 08:00:00.000001",
    ]
    new_rows = [
        make_trip(),
        *(
            make_trip(pickup_at, vendorid=2 + n)
            for n, pickup_at in enumerate(pickup_times)
        ),
    ]
    assert report(
        "watermark_missed_trips",
        "vendor_id reason",
        [make_trip()],
        refresh_trips=new_rows,
    ) == [
        (2, "at_mark"),
        (3, "month_not_loaded"),
        (4, "late"),
    ]


def test_changed_source_files_use_latest_successful_check(report):
    checks = [
        ("same", 1, 200, 9),
        ("same", 2, 200, 5),
        ("same", 3, 500, 7),
        ("same", 4, 200, None),
    ]
    checks += [
        ("tied", 1, 200, 5),
        ("tied", 1, 200, 6),
        ("New", 1, 200, 5),
        ("bad", 1, 200, 5),
    ]
    listing = [
        dict(
            zip(
                SOURCE_TABLES["source_listing"],
                ("b", name, datetime(2024, 1, day), *rest),
            )
        )
        for name, day, *rest in checks
    ]
    sizes = {"same": 5, "tied": 5, "new": 5, "bad": None}
    bucket_objects = [
        {"object_path": f"b/landing/{name}", "size_bytes": size}
        for name, size in sizes.items()
    ]
    tables = {"source_listing": listing, "bucket_objects": bucket_objects}
    assert report("changed_source_files", "file_name reason remote_size", **tables) == [
        ("New", "missing", 5),
        ("bad", "size_differs", 5),
        ("tied", "size_differs", 6),
    ]


def test_reports_each_type_of_schema_drift(report):
    file_schema = {
        name: data_type.removesuffix("_ntz")
        for name, data_type in TRIP_FILE_SCHEMA.items()
    }
    file_schema |= {
        "VendorID": file_schema.pop("vendorid"),
        "extra ": file_schema.pop("extra"),
    }
    file_schema |= {"passenger_count": "double"}
    tables = {
        "landing_files": [{"upload_id": 1, "file_columns": list(file_schema.items())}],
        "landing_trips": [
            {"upload_id": 1, "passenger_count": n} for n in (1.0, 1.5, 1.5, None)
        ],
    }
    assert report(
        "schema_drift_report", "finding found_name unfit_values", **tables
    ) == [
        ("case_differs", "VendorID", None),
        ("extra", "extra ", None),
        ("missing", None, None),
        ("type_differs", "passenger_count", 2),
    ]
