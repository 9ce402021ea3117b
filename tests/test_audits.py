"""Tests that audits detect SCD2 violations and duplicate landing files."""

from starloom.audits.merges import count_scd2_violations
from starloom.operators.changes import END_AT, START_AT
from starloom.sources.inspection import landing_duplicate_files
from tests.support import to_multiset, make_df, write_landing_file


def test_counts_each_scd2_violation_type(spark):
    versions = {
        "sound": [("a", 1, 2), (None, 2, None)],
        "empty_periods": [("a", 1, 1), ("b", 1, None)],
        "gaps": [("a", 1, 2), ("a", 3, None)],
        "overlapping": [("a", 1, None), ("b", 2, None)],
        "closed_keys": [("a", 1, 2)],
        "needless_splits": [(None, 1, 2), (None, 2, None)],
    }
    rows = [(key, *version) for key in versions for version in versions[key]]
    actual = count_scd2_violations(
        make_df(spark, rows, f"k string, v string, {START_AT} int, {END_AT} int"),
        "k",
        ["v"],
    ).first()
    expected_violations = dict.fromkeys(list(versions)[1:], 1)
    assert actual.asDict() == {
        "key_column": "k",
        "key_count": 6,
        "version_count": 11,
        **expected_violations,
    }


def test_detects_full_and_partial_duplicates_of_earlier_files(spark, tmp_path):
    files = {
        "a": "1,DE 1,DE 2,US",
        "b": "2,US",
        "c": "1,DE 3,US 3,US",
        "d": "4,DE",
        "e": "",
    }
    for name, records in files.items():
        write_landing_file(
            tmp_path, f"erp/{name}_LOC_A101.csv", "cid,cntry", *records.split()
        )
    duplicates_df = landing_duplicate_files(spark, str(tmp_path)).drop("feed")
    assert to_multiset(duplicates_df) == to_multiset(
        [("erp/b_LOC_A101.csv", 1, 1, True), ("erp/c_LOC_A101.csv", 3, 1, False)]
    )
