"""Detect the regional values in a workbook with an unknown layout.

Regions are arranged in either rows or columns. Both orientations use the same coordinates:
`along` is the index that varies by region, and `line` is the row or column that all regions
share. Each region occupies a block of `step` positions, and the first block starts at `first`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    when,
)

from regiometer.functions.numbers import parse_number
from regiometer.functions.text import normalize_name
from regiometer.operators.aggregates import get_latest_per_key
from regiometer.operators.joins import lookup
from regiometer.plans.geography.areas import filter_areas_by_level
from regiometer.sources.tables import read_tables
from regiometer.storage.workspace import materialize

_WORKBOOK_KEYS = ["province", "workbook"]
_SHEET_KEYS = [*_WORKBOOK_KEYS, "sheet_no"]
_LAYOUT_FIELDS = [
    "sheet_no",
    "regions_in",
    "label_line",
    "line",
    "first",
    "step",
    "offset",
    "n_regions",
]

_YEAR_PATTERN = r"(?<![0-9.,-])((?:19|20)[0-9]{2})(?![0-9]|[.,][0-9])"

# True if the workbook's layout (`own`) selects a subset of the cells of the peer layout (`usual`).
_MATCHES_PEER_LAYOUT = """
    own.sheet_no = usual.sheet_no AND own.regions_in = usual.regions_in
    AND own.label_line = usual.label_line AND own.line = usual.line
    AND own.offset % usual.step = usual.offset AND own.step % usual.step = 0
    AND own.first >= usual.first AND (own.first - usual.first) % usual.step = 0
    AND own.first + own.step * (own.n_regions - 1)
        <= usual.first + usual.step * (usual.n_regions - 1)
"""


def propose_layouts(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Propose a layout for each workbook that lists two or more of its province's regions in a line.

    Region `i`, with `0 <= i < n_regions`, has its name at (`label_row`, `label_col`) and its value
    at (`value_row`, `value_col`), each offset by `i` times (`row_step`, `col_step`). `unit` is
    `fraction`, `percent` or `dwellings`. `support` is the fraction of same-named workbooks with the
    same layout; `basis` is `peers` if their layout compensated for a missing or misspelt name.
    """
    label_lines = materialize(_find_label_lines(cells, areas))
    detected = materialize(
        _select_best_run(
            _profile_cell_runs(lookup(cells, label_lines, _SHEET_KEYS, "inner"))
        )
    )
    first = col("first")
    return _fill_from_peer_layouts(detected).select(
        *_SHEET_KEYS,
        "sheet_name",
        "regions_in",
        *_orient_coordinates(first, col("label_line"), "label_row", "label_col"),
        *_orient_coordinates(
            first + col("offset"), col("line"), "value_row", "value_col"
        ),
        *_orient_coordinates(col("step"), lit(0), "row_step", "col_step"),
        "n_regions",
        "unit",
        "basis",
        "support",
    )


def read_proposed_cells(cells: DataFrame, proposals: DataFrame) -> DataFrame:
    """Read the `label` and `value` cells selected by `propose_layouts` to check its proposals."""
    region_no = explode(sequence(lit(0), col("n_regions") - 1))
    region_rows = proposals.withColumn("region_no", region_no)
    for kind in ("label", "value"):
        position = {
            f"{axis}_no": col(f"{kind}_{axis}") + col("region_no") * col(f"{axis}_step")
            for axis in ("row", "col")
        }
        cell_values = cells.select(*_SHEET_KEYS, *position, col("cell").alias(kind))
        region_rows = region_rows.withColumns(position).join(
            cell_values, [*_SHEET_KEYS, *position], "left"
        )
    return region_rows.select(*_WORKBOOK_KEYS, "region_no", "label", "value", "unit")


def detect_workbook_layouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose the sheet, cells and unit from which to load each workbook's regional values."""
    return propose_layouts(*read_tables(spark, input_dir, "sheet_cells", "geo_areas"))


def _orient_coordinates(
    a: Column, b: Column, first_name: str, second_name: str
) -> list[Column]:
    """Convert (`along`, `line`) to (row, column), or vice versa."""
    in_rows = col("regions_in") == "rows"
    return [
        when(in_rows, a).otherwise(b).alias(first_name),
        when(in_rows, b).otherwise(a).alias(second_name),
    ]


def _with_oriented_coordinates(cells: DataFrame) -> DataFrame:
    return cells.select(
        "*", *_orient_coordinates(col("row_no"), col("col_no"), "along", "line")
    )


def _find_label_lines(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Find the `label_line` with the most region names per sheet, and derive its region blocks."""
    regions = filter_areas_by_level(areas, "cr").select(
        col("parent_geoitem").alias("province"),
        normalize_name("area_name").alias("name"),
    )
    text_cells = cells.filter(col("cell").rlike(r"\p{L}")).withColumn(
        "name", normalize_name("cell")
    )
    label_cells = lookup(text_cells, regions, ["province", "name"], "left_semi")
    both_orientations = label_cells.withColumn(
        "regions_in", explode(lit(["rows", "columns"]))
    )
    line_keys = [*_SHEET_KEYS, "regions_in", "line"]
    # Each window partition is one row or column of a sheet, so the workbook format limits its size.
    gap = col("along") - lag("along").over(
        Window.partitionBy(*line_keys).orderBy("along")
    )
    lines = (
        _with_oriented_coordinates(both_orientations)
        .withColumn("gap", gap)
        .groupBy(*line_keys)
        .agg(
            count_distinct("name").alias("n_names"),
            F.min("along").alias("first"),
            F.max("along").alias("last"),
            F.min("gap").alias("step"),
        )
        .filter(col("n_names") >= 2)
    )
    best_lines = get_latest_per_key(
        lines, _SHEET_KEYS, ["n_names", -col("line"), "regions_in"]
    )
    n_regions = expr("int((last - first) div step + 1)").alias("n_regions")
    return best_lines.select(
        *_SHEET_KEYS,
        "regions_in",
        col("line").alias("label_line"),
        "first",
        "step",
        n_regions,
    )


def _profile_cell_runs(cells: DataFrame) -> DataFrame:
    """Profile each run: the cells of one `line` at the same `offset` in every region's block.

    A line's header cells, which precede the first block, form a run with a null offset. `unit` is
    null if every value has a percent sign, and `year` is set if all cells contain the same year.
    """
    along, first, step, magnitude = map(col, ("along", "first", "step", "size"))
    in_blocks = along.between(first, first + step * col("n_regions") - 1)
    has_percent_sign = col("cell").contains("%")
    unitless_value = when(~has_percent_sign, magnitude)
    unit = (
        when(
            ~bool_or(has_percent_sign | (magnitude % 1 != 0))
            | (F.max(magnitude) > 100),
            "dwellings",
        )
        .when(count_if(unitless_value < 1) * 2 > count(unitless_value), "fraction")
        .when(count(unitless_value) > 0, "percent")
    )
    has_single_year = (F.min("year") == F.max("year")) & (F.min("year") != "")
    return (
        _with_oriented_coordinates(cells)
        .filter((col("line") != col("label_line")) & (in_blocks | (along < first)))
        .withColumn("offset", when(in_blocks, (along - first) % step))
        .withColumn("size", F.abs(parse_number(regexp_replace("cell", r"% *\z", ""))))
        .withColumn("year", regexp_extract("cell", _YEAR_PATTERN, 1))
        .groupBy(*_WORKBOOK_KEYS, *_LAYOUT_FIELDS)
        .agg(
            F.max("sheet_name").alias("sheet_name"),
            F.max(magnitude).alias("largest"),
            unit.alias("unit"),
            when(has_single_year, F.min("year")).alias("year"),
        )
    )


def _select_best_run(runs: DataFrame) -> DataFrame:
    """Select the run most likely to hold each workbook's values, and return its layout as `own`.

    Prefer rates over counts, then a line or offset whose header has the year in the workbook's name
    rather than another year, then larger values, so that totals rank above their components.
    """
    is_header = col("offset").isNull()
    year = col("year")
    workbook_year = regexp_extract("workbook", "(?:19|20)[0-9]{2}", 0)
    year_score = when(year == workbook_year, 1).when(year.isNotNull(), -1)
    by_line, by_offset = (
        Window.partitionBy(*_SHEET_KEYS, key) for key in ("line", "offset")
    )
    scores = F.max(when(is_header, year_score)).over(by_line), F.max(year_score).over(
        by_offset
    )
    candidates = (
        runs.withColumn("dated", sum(coalesce(score, lit(0)) for score in scores))
        .withColumn("is_rate", ~col("unit").eqNullSafe("dwellings"))
        .filter(~is_header & year.isNull() & col("largest").isNotNull())
    )
    tiebreakers = [-col(position) for position in ("sheet_no", "line", "offset")]
    best_runs = get_latest_per_key(
        candidates, _WORKBOOK_KEYS, ["is_rate", "dated", "largest", *tiebreakers]
    )
    return best_runs.select(
        *_WORKBOOK_KEYS, "sheet_name", "unit", struct(*_LAYOUT_FIELDS).alias("own")
    )


def _fill_from_peer_layouts(detected: DataFrame) -> DataFrame:
    """Fill in partial layouts and missing units from the most common ones per workbook name."""
    layout_groups = detected.groupBy(
        "workbook", col("own").alias("usual"), col("unit").alias("its_unit")
    )
    n_peers = F.sum("count").alias("n_peers")
    peer_layouts = get_latest_per_key(
        layout_groups.count(), ["workbook"], ["count", "usual", "its_unit"], n_peers
    )
    matches_peers = expr(_MATCHES_PEER_LAYOUT)
    resolved = materialize(
        lookup(detected, peer_layouts, "workbook")
        .withColumn("settings", when(matches_peers, col("usual")).otherwise(col("own")))
        .withColumn("unit", coalesce("unit", when(matches_peers, col("its_unit"))))
        .fillna({"unit": "percent"})
    )
    keys = ["workbook", "settings"]
    layout_counts = resolved.groupBy(keys).agg(count("*").alias("n_agreeing"))
    return lookup(resolved, layout_counts, keys).select(
        *_WORKBOOK_KEYS,
        "sheet_name",
        "unit",
        "settings.*",
        when(col("settings") == col("own"), "own").otherwise("peers").alias("basis"),
        (col("n_agreeing") / col("n_peers")).alias("support"),
    )
