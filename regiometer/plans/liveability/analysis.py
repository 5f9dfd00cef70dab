"""Liveability score analyses: geographic rollups, weighted means, rankings and trends."""

from itertools import combinations, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    get,
    inline,
    lit,
    lower,
    nvl2,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    upper,
    when,
)

from regiometer.operators.aggregates import exact_mean, group_mean
from regiometer.operators.filters import filter_in_list
from regiometer.operators.graphs import connected_components
from regiometer.operators.joins import lookup
from regiometer.operators.lookups import correct_codes, build_correction_links
from regiometer.operators.ordering import add_quantile_buckets, top_n_per_group
from regiometer.operators.reshape import rename_columns, unpivot_wide
from regiometer.plans.liveability.scores import (
    MEASURES,
    PUBLISHED_MEASURES,
    PUBLISHED_YEARS,
    select_finite_scores,
    enrich_scores_with_regions,
    read_score_inputs,
)
from regiometer.plans.population.figures import get_municipal_populations
from regiometer.sources.tables import read_table, read_tables

# Maps each crosswalk column to its geographic level.
LEVELS = {"wk_code": "wijk", "gm_code": "gemeente", "corop_naam": "corop"}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def liveability_all_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute yearly mean liveability scores for every district, municipality and region.

    Each mean is computed directly from the score rows, never from lower-level means.
    """
    scores, corrections, crosswalk = read_score_inputs(spark, input_dir)
    score_cols = ["year", *PUBLISHED_MEASURES]
    selected = scores.withColumnRenamed("jaar", "year").select("bu_code", *score_cols)
    enriched = enrich_scores_with_regions(
        selected, corrections, crosswalk, list(LEVELS)
    ).select(*score_cols, *LEVELS)
    per_level = unpivot_wide(
        rename_columns(enriched, LEVELS), score_cols, "geolevel", "area"
    )
    return group_mean(per_level, ["geolevel", "area", "year"], list(PUBLISHED_MEASURES))


def liveability_population_weighted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute regional mean liveability, both unweighted and weighted by municipal population.

    The published mean gives more weight to municipalities with many small neighbourhoods. Both
    means here include only municipalities with a score and a population for that year.
    """
    scores, corrections, crosswalk = read_score_inputs(spark, input_dir)
    population_stats, areas = read_tables(
        spark, input_dir, "population_stats", "geo_areas"
    )
    valid_scores = select_finite_scores(scores, ["lbm"]).dropna()
    municipal_totals = (
        enrich_scores_with_regions(valid_scores, corrections, crosswalk, ["gm_code"])
        .groupBy(lower("gm_code").alias("geoitem"), "year")
        .agg(F.sum("lbm").alias("lbm_sum"), count("*").alias("n_scores"))
    )
    weighted_score = col("lbm_sum") / col("n_scores") * col("population")
    return (
        municipal_totals.join(
            get_municipal_populations(population_stats, areas), ["geoitem", "year"]
        )
        .filter(col("parent_geoitem").isNotNull())
        .groupBy(col("parent_geoitem").alias("geoitem"), "year")
        .agg(
            count("*").alias("n_municipalities"),
            F.sum("population").alias("population"),
            (F.sum(weighted_score) / F.sum("population")).alias("weighted_lbm"),
            (F.sum("lbm_sum") / F.sum("n_scores")).alias("unweighted_lbm"),
        )
    )


def liveability_largest_declines(
    spark: SparkSession,
    input_dir: str,
    first: int = 2014,
    last: int = 2024,
    places: int = 5,
) -> DataFrame:
    """Return each region's top neighbourhoods by liveability decline, using corrected codes."""
    scores, corrections, crosswalk = read_score_inputs(spark, input_dir)
    selected = filter_in_list(scores, "jaar", [first, last]).select(
        "bu_code", "jaar", "lbm"
    )
    start_col, end_col = (f"lbm_{year}" for year in (first, last))
    declines = (
        enrich_scores_with_regions(
            selected, corrections, crosswalk, ["corop_naam", "bu_naam"]
        )
        .filter(col("corop_naam").isNotNull())
        .groupBy("corop_naam", "bu_code", "bu_naam")
        .agg(
            exact_mean(when(col("jaar") == first, col("lbm"))).alias(start_col),
            exact_mean(when(col("jaar") == last, col("lbm"))).alias(end_col),
        )
        .withColumn("decline", col(start_col) - col(end_col))
        .filter(col("decline") > 0)
    )
    ranked = top_n_per_group(
        declines, ["corop_naam"], [desc("decline"), "bu_code"], places, "place"
    )
    return ranked.select(
        "corop_naam", "place", "bu_code", "bu_naam", start_col, end_col, "decline"
    )


def liveability_quintile_moves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count neighbourhood transitions between national quintiles in consecutive published years."""
    scores, corrections = read_tables(
        spark, input_dir, "neighbourhood_scores", "code_corrections"
    )
    valid_scores = select_finite_scores(
        filter_in_list(scores, "jaar", PUBLISHED_YEARS), ["lbm"]
    ).dropna()
    corrected = correct_codes(valid_scores, "bu_code", corrections)
    yearly_means = corrected.groupBy("bu_code", "year").agg(
        exact_mean("lbm").alias("score")
    )
    quintiles = add_quantile_buckets(
        yearly_means, "year", "score", "bu_code", bands=5, name="quintile"
    )
    pivot_exprs = [
        F.max(when(col("year") == year, col("quintile"))).alias(f"in_{year}")
        for year in PUBLISHED_YEARS
    ]
    pivoted = quintiles.groupBy("bu_code").agg(*pivot_exprs)
    transition_structs = [
        struct(
            lit(from_year).alias("from_year"),
            lit(to_year).alias("to_year"),
            col(f"in_{from_year}").alias("from_quintile"),
            col(f"in_{to_year}").alias("to_quintile"),
        )
        for from_year, to_year in pairwise(PUBLISHED_YEARS)
    ]
    transitions = pivoted.select(inline(array(*transition_structs))).dropna()
    return transitions.groupBy(*transitions.columns).agg(
        count("*").alias("n_neighbourhoods")
    )


def comparable_area_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute yearly liveability for areas comparable across renumbering, merges and splits.

    Each area is a connected component over all correction rows, identified by its smallest code.
    """
    scores, corrections = read_tables(
        spark, input_dir, "neighbourhood_scores", "code_corrections"
    )
    edges = build_correction_links(corrections).select("code", "target").toDF("a", "b")
    components = connected_components(edges)
    component_stats = components.groupBy("leader").agg(
        F.min("code").alias("smallest"), count("*").alias("size")
    )
    normalized = scores.select(
        upper("bu_code").alias("code"), col("jaar").alias("year"), "lbm"
    )
    enriched = lookup(normalized, components, "code").withColumn(
        "leader", coalesce("leader", "code")
    )
    means = group_mean(enriched, ["leader", "year"], ["lbm"])
    return means.join(component_stats, "leader", "left").select(
        coalesce("smallest", "leader").alias("group_code"),
        "year",
        coalesce("size", lit(1)).alias("n_codes"),
        "n_rows",
        "lbm",
    )


def liveability_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the yearly Pearson correlation of each measure pair over pairwise-complete rows."""
    scores = select_finite_scores(read_table(spark, input_dir, "neighbourhood_scores"))
    pairs = list(combinations(sorted(MEASURES), 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    paired = scores.selectExpr(
        "year", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )
    a = nvl2("b", "a", lit(None))
    b = nvl2("a", "b", lit(None))
    # Floating-point error can give a constant measure a tiny variance, so check its range instead.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    measure_names = {
        "measure_a": [a for a, _ in pairs],
        "measure_b": [b for _, b in pairs],
    }
    return (
        paired.dropna(subset="year")
        .groupBy("year", "pair")
        .agg(
            count(a).alias("n_rows"), when(both_vary, correlation).alias("correlation")
        )
        .withColumns(
            {column: get(lit(names), "pair") for column, names in measure_names.items()}
        )
        .select("year", *measure_names, "n_rows", "correlation")
    )


def liveability_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each measure per year, for map legends."""
    scores = select_finite_scores(read_table(spark, input_dir, "neighbourhood_scores"))
    percentiles = [10, 50, 90]
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        unpivot_wide(scores.drop("bu_code"), ["year"], "measure", "value")
        .dropna()
        .groupBy("year", "measure")
        .agg(
            count("*").alias("n_values"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )
