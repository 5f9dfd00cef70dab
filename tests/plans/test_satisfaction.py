import pytest

from regiometer.operators.quality import DataQualityWarning
from regiometer.plans.satisfaction import grids, indicators
from regiometer.sources.tables import read_tables
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import StoredTable
from tests.plans.areas import AREAS, NORTH
from tests.support import append_source_tables, records, rows, sheet

EXPORTS = records(
    "file_path geolevel csv_text",
    (
        "answers.csv",
        "prov_code",
        '\ufeff"Oordeel woning|Half, half|2009";Provincies;Oordeel woning|Zéér blij|2009;'
        "Oordeel groen|Blij|2009;Totaal\r\n51.9;Heuvelland;.;7;100\r\n\r\n-;Elders\r\n",
    ),
    (
        "tenure.csv",
        "corop_id",
        "Provincies;Oordeel woning|2012|Private huur|Blij;Oordeel woning|2012|Kraak|Blij\n"
        f"Heuvelland: {NORTH};60;39\n",
    ),
    ("country.csv", "nederland", "Nederland;Oordeel woning|Blij|2009\nNederland;2,9"),
    ("no id.csv", "nederland", "Provincies;Oordeel woning|Blij|2009\nHeuvelland;5"),
    ("empty.csv", "prov_code", ""),
)


@pytest.fixture
def inputs(tmp_path):
    return append_source_tables(
        tmp_path / "in", geo_areas=AREAS, survey_exports=EXPORTS
    )


def test_published_values_are_truncated_and_non_numeric_defaults_to_zero(
    spark, inputs, tmp_path
):
    with pytest.warns(DataQualityWarning, match="^2 export"):
        indicators.housing_satisfaction_indicator(spark, inputs, tmp_path)
    assert rows(Publication(spark, tmp_path).read("MO_11b")) == [
        (None, "0", "zéér_blij", "2009", "prov_code"),
        ("nl00", "0", "blij", "2009", "nederland"),
        ("pv1", "0", "zéér_blij", "2009", "prov_code"),
        ("pv1", "51", "half_half", "2009", "prov_code"),
    ]
    assert rows(StoredTable(spark, tmp_path / "quarantine").read()) == [
        ("empty.csv", "missing columns Provincies"),
        ("no id.csv", "missing columns Nederland"),
    ]


def test_crosstab_topic_and_default_are_configurable(spark, inputs):
    source_dfs = read_tables(spark, inputs, "survey_exports", "geo_areas")
    result_df = indicators.parse_survey_crosstab(
        *source_dfs, topic="Oordeel groen", default=None
    )
    assert rows(result_df, "geoitem", "mo_11b") == [(None, None), ("pv1", 7)]


def test_tenure_indicator_resolves_region_with_province_prefix(spark, inputs):
    result_df = indicators.survey_tenure_indicator(spark, inputs)
    assert rows(result_df, "geoitem", "dim_eigendom_1", "mo_11b") == [
        ("cr1", None, 39),
        ("cr1", "12", 60),
    ]


def test_share_check_tolerates_one_percentage_point_per_cell(spark, inputs):
    result_df = indicators.survey_share_check(spark, inputs)
    assert rows(result_df.filter("plausible"), "file_path", "total") == [
        ("tenure.csv", 99)
    ]
    assert rows(
        result_df.filter("n_suppressed > 0"), "n_cells", "n_numbers", "total"
    ) == [(2, 1, 51)]
    assert result_df.filter("file_path = 'no id.csv'").count() == 1


def test_grid_row_count_and_scaling_are_configurable(spark, tmp_path):
    cells = sheet(
        "grid_1",
        [["Titel"], [None, 2021, "2024*"], ["Blij", -0.25, 0.5], ["Boos", 0.75]],
    )
    inputs = append_source_tables(tmp_path, sheet_cells=cells)
    columns = ["jaartal", "categorie", "waarde"]
    assert rows(grids.survey_year_grid(spark, inputs), *columns) == [
        (2021, "Blij", -25),
        (2021, "Boos", 75),
    ]
    first_row_df = grids.survey_year_grid(spark, inputs, n_rows=1, as_percent=False)
    assert rows(first_row_df, *columns) == [(2021, "Blij", -0.25)]
