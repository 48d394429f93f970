from datetime import datetime
from math import nan

from emberwick.operators import cleaning
from emberwick.workspace import create_small_df
from tests.support import assert_rows, create_df_from_columns


def test_selects_columns_by_name_and_type(spark):
    df = create_small_df(
        spark, [(1, "a", 2.0)], "id int, `home town` string, `rate.max` double"
    )
    assert cleaning.select_columns(
        df, drop=["id"], rename={"home town": "town"}
    ).columns == ["town", "rate.max"]
    assert_rows(cleaning.select_columns(df, kind="numeric"), [(1, 2.0)])
    assert_rows(cleaning.select_columns(df, kind="text"), [("a",)])


def test_nan_counts_as_missing_and_empty_string_does_not(spark):
    df = create_df_from_columns(spark, name=["", None, "c"], spend=[1.0, 2.0, nan])
    assert_rows(
        cleaning.fill_missing(df, {"name": "Unknown", "spend": 0}),
        [("", 1.0), ("Unknown", 2.0), ("c", 0.0)],
    )
    assert_rows(cleaning.drop_missing(df), [("", 1.0)])
    assert_rows(cleaning.drop_missing(df, ["name"]), [("", 1.0), ("c", nan)])


def test_parses_month_first_and_day_first_timestamps(spark):
    invalid_values = [
        "3/7/24 9:05",
        "3/7/2024 9:05:00",
        "3/7/2024 9:05\n",
        "3/7/2024 9:60",
        "1/1/0000 0:00",
        "",
        None,
    ]
    df = create_df_from_columns(
        spark, text=["3/7/2024 9:05", "25/2/2024 0:00", *invalid_values]
    )
    parsed_df = cleaning.parse_timestamps(
        cleaning.parse_timestamps(df, "text", "month_first"), "text", day_first=True
    )
    expected_valid = [
        (datetime(2024, 7, 3, 9, 5), datetime(2024, 3, 7, 9, 5)),
        (datetime(2024, 2, 25), None),
    ]
    assert_rows(parsed_df, expected_valid + [(None, None)] * len(invalid_values))


def test_recode_does_not_chain_mappings(spark):
    df = create_df_from_columns(spark, level=[0, 3, 4, None])
    assert_rows(
        cleaning.recode(df, {"level": {4: 0, 0: 3}}), [(3,), (3,), (0,), (None,)]
    )


def test_subset_classes_assigns_labels_in_list_order(spark):
    df = create_df_from_columns(spark, name=["Forest", "River", "river", None])
    assert_rows(
        cleaning.subset_classes(df, "name", ["River", "Road", "Forest"]),
        [("Forest", 2), ("River", 0)],
    )


def test_finds_duplicates_with_skewed_key(spark, many_partitions):
    notes = sorted(["copy"] * 150 + [f"note {i:03}" for i in range(150)]) + [None, None]
    rows = [(None, note) for note in notes] + [(key, "alone") for key in range(100)]
    duplicates_df = cleaning.find_duplicate_rows(
        create_small_df(spark, rows, "key int, note string"), ["key"]
    )
    assert_rows(
        duplicates_df,
        [(None, occurrence, note) for occurrence, note in enumerate(notes[1:], 2)],
    )


def test_finds_duplicates_on_all_columns(spark):
    assert_rows(
        cleaning.find_duplicate_rows(
            create_df_from_columns(spark, key=[1, 1, 1, 2]), ["key"]
        ),
        [(1, 2), (1, 3)],
    )
