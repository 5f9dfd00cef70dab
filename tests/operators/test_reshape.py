import pytest
from pyspark.sql.functions import col, lit

from regiometer.operators import filters, grids, quality, reshape, unions
from regiometer.sources.literals import create_literal_table
from tests.support import rows


def texts(spark, *values):
    return create_literal_table(spark, [(value,) for value in values], "t string")


def test_project_and_rename_handle_special_characters_in_column_names(spark):
    df = create_literal_table(spark, [(1, 2, 3)], "a int, b int, c int").toDF(
        "a", "b", "x.y|`z"
    )
    swapped_df = reshape.rename_columns(df, {"a": "b", "b": "a", "absent": "q"})
    assert rows(reshape.project_columns(swapped_df, ["x.y|`z", "a"])) == [(3, 2)]
    assert reshape.project_columns(df, drop=["b"]).columns == ["a", "x.y|`z"]
    with pytest.raises(quality.MissingColumnsError, match="p, q"):
        reshape.project_columns(df, ["p", "a", "q"])
    with pytest.raises(ValueError, match="2 names for 3 columns"):
        reshape.rename_positional(df, ["p", "q"])


def test_unpivot_pivot_round_trip(spark):
    wide_df = create_literal_table(
        spark, [("a", "1", None), ("b", "3", "4")], "k string, x string, y string"
    )
    long_df = reshape.unpivot_wide(wide_df, ["k"], "code", "v")
    assert ("a", "y", None) in rows(long_df)
    with_order_df = reshape.add_constants(long_df, n=1)
    assert rows(reshape.pivot_first(with_order_df, ["k"], "code", "v", "n")) == rows(
        wide_df
    )


def test_pivot_takes_first_non_null_value_and_drops_null_keys_and_empty_rows(spark):
    data = [("a", "x", None, 1), ("a", "x", "late", 3), ("a", "x", "first", 2)]
    data += [("b", "x", None, 4), ("c", "other", "1", 5), (None, "x", "1", 6)]
    long_df = create_literal_table(
        spark, data, "k string, code string, v string, n int"
    )
    actual = rows(reshape.pivot_first(long_df, ["k"], "code", "v", "n", ["x", "y"]))
    assert actual == [("a", "first", None)]


def test_split_with_drop_empty_skips_empty_and_missing_indicators(spark):
    data = [("a", 1, None), ("b", None, None), (None, 2, 2)]
    wide_df = create_literal_table(spark, data, "k string, x int, y int")
    assert list(reshape.split_wide_indicators(wide_df, ["k"], ["x", "y"])) == ["x", "y"]
    non_empty_dfs = reshape.split_wide_indicators(
        wide_df, ["k"], ["x", "y", "z"], drop_empty=True
    )
    assert {code: rows(df) for code, df in non_empty_dfs.items()} == {"x": [("a", 1)]}
    assert (
        reshape.split_wide_indicators(wide_df.limit(0), ["k"], ["z"], drop_empty=True)
        == {}
    )


def test_split_header_drops_headers_with_wrong_part_count(spark):
    headers_df = texts(
        spark, "t|Content|2009", "t||", "t|2009|Huur|Content", "Provincies", None
    )
    split_df = reshape.split_header(headers_df, "t", [None, "answer", "year"])
    assert rows(split_df) == [("", ""), ("Content", "2009")]


def test_only_string_dimensions_are_slugified(spark):
    df = create_literal_table(
        spark, [("A b", "A b", 1)], "dim_x string, x string, dim_n int"
    )
    assert rows(reshape.slugify_dimensions(df)) == [("a_b", "A b", 1)]


def test_filters_handle_nulls_and_whitespace(spark):
    assert rows(filters.filter_sentinel(texts(spark, "-", " -", None), "t")) == [
        (None,),
        (" -",),
    ]
    assert rows(
        filters.filter_equals_ci(texts(spark, "AB", " ab", None), "t", "Ab")
    ) == [("AB",)]
    names_df = texts(spark, "a (o.)", "a (ox)", None)
    assert rows(filters.filter_contains_any(names_df, "t", ["(o.)", "zz"])) == [
        ("a (o.)",)
    ]
    assert filters.filter_contains_any(names_df, "t", []).isEmpty()


def test_filter_labelled_rows_drops_labels_equal_to_value(spark):
    data = [
        ("2021", 2021.0),
        ("2021", 0.5),
        ("Content", None),
        ("7", None),
        (None, 0.5),
    ]
    df = create_literal_table(spark, data, "label string, v double")
    assert rows(filters.filter_labelled_rows(df, "label", "v")) == sorted(data[1:4])


def test_national_row_matching_filter_is_not_duplicated(spark):
    filtered_df = filters.retain_national_rows(
        texts(spark, "nl", "x"), col("t") == "nl", lit(True)
    )
    assert rows(filtered_df) == [("nl",), ("x",)]


def test_batches_are_assigned_years_by_position_and_unioned_by_name(spark):
    history_df = create_literal_table(spark, [(2023, 1)], "year int, v int")
    batches = [
        create_literal_table(spark, [(5,)], "v int"),
        create_literal_table(spark, [("n", 5)], "t string, v int"),
    ]
    series_df = unions.append_yearly_batches(history_df, batches, 2024)
    assert rows(series_df) == [(2023, 1, None), (2024, 5, None), (2025, 5, "n")]
    assert unions.union_sources([]).count() == 0


def test_grid_positions_apply_per_sheet_and_missing_cells_are_null(spark):
    data = [
        ("a", 0, 1, "2021"),
        ("a", 0, 2, "2024*"),
        ("a", 0, 3, "2024.9"),
        ("a", 1, 0, "Ja"),
    ]
    data += [
        ("a", 1, 1, "0.5"),
        ("a", 2, 1, "0.7"),
        ("b", 1, 0, "Nee"),
        ("b", 1, 1, "0.1"),
    ]
    cells_df = create_literal_table(
        spark, data, "sheet_name string, row_no int, col_no int, cell string"
    )
    cells_df = cells_df.withColumn("sheet", col("sheet_name"))
    block_df = grids.promote_header_row(
        cells_df, ["sheet"], 0, range(1, 3), range(1, 4)
    )
    assert rows(block_df, "label", "year", "cell") == [
        ("Ja", 2021, "0.5"),
        ("Ja", 2024, None),
    ]
    extracted_df = grids.extract_named_columns(
        grids.first_rows(cells_df, 2, skip_rows=1), ["sheet"], {"l": 0, "v": 1}
    )
    assert rows(extracted_df) == [
        ("a", 1, "Ja", "0.5"),
        ("a", 2, None, "0.7"),
        ("b", 1, "Nee", "0.1"),
    ]


def test_sensitive_columns_are_removed_with_a_warning(spark):
    with pytest.warns(quality.SensitiveDataWarning, match="steward"):
        public_df = quality.drop_sensitive(
            texts(spark, "x").withColumn("steward", lit("y")), ["steward"]
        )
    assert public_df.columns == ["t"]


def test_shape_summary_includes_empty_tables(spark):
    shapes_df = quality.summarize_indicator_shapes(
        {"full": texts(spark, "x", None), "empty": texts(spark)}
    )
    assert rows(shapes_df) == [("empty", 0, 1, "t"), ("full", 2, 1, "t")]
    with pytest.raises(quality.NoRowsError, match="nothing left"):
        quality.require_rows(texts(spark), "nothing left")
