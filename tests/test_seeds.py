"""Test reading, writing and validating the CSV lookup tables."""

import pytest

from flagfall.plans.quality import CheckFailure
from flagfall.plans.refresh import publish_lookups
from flagfall.sources.dataset import read_lookups
from flagfall.sources.seeds import read_seeds, write_seeds
from tests.builders import lookups, values
from tests.compare import assert_same_rows, collect_rows


def test_csv_round_trip_preserves_edge_case_strings(spark, data_dirs, tmp_path):
    original_lookups = read_lookups(spark, data_dirs["awkward"])
    write_seeds(spark, original_lookups, str(tmp_path))
    for name, loaded_df in read_seeds(spark, str(tmp_path)).items():
        assert_same_rows(collect_rows(loaded_df), collect_rows(original_lookups[name]))


def test_handwritten_csv_files_are_read_with_declared_schema(spark, tmp_path):
    csv_contents = {
        "meter_vendors": "vendor_id,vendor_name\r\n1,N/A\r\n2,\r\n",
        "payment_types": "payment_type_id,payment_type_name\n",
        "rate_codes": "rate_code_name,rate_code_id\n1,2\n",
        "taxi_zones": '"locationid","borough","zone","service_zone"\n1,"007","a, ""b""",""\n',
    }
    for name, content in csv_contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    seeds = read_seeds(spark, str(tmp_path))
    assert values(seeds["meter_vendors"], "vendor_id", "vendor_name") == [
        (1, "N/A"),
        (2, None),
    ]
    assert collect_rows(seeds["taxi_zones"]) == [(1, "007", 'a, "b"', "")]
    with pytest.raises(Exception, match="header does not conform"):
        seeds["rate_codes"].collect()


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_duplicate_or_null_key_raises_check_failure(spark, warehouse, keys):
    with pytest.raises(CheckFailure, match="dim_vendor"):
        publish_lookups(warehouse, lookups(spark, meter_vendors=keys))
