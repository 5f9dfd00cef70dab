"""A short-term population forecast per municipality."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from regiometer.plans.population.figures import build_municipal_series
from regiometer.sources.tables import read_table
from regiometer.storage.workspace import materialize

MIN_HISTORY_YEARS = 5

# Candidate trend damping factors (0 = flat, 1 = full trend); a backtest selects the best one.
TREND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def population_forecast(
    spark: SparkSession,
    input_dir: str,
    last_year: int = 2023,
    horizon: int = 3,
    half_life: float = 10,
    largest_factor: float = 2.5,
) -> DataFrame:
    """Forecast each municipality's population for the years after `last_year`.

    The trend is the municipality's exponentially weighted historical growth rate, with a half-life
    of `half_life` years. It is damped by the factor with the lowest nationwide error in a backtest
    over the `horizon` years up to `last_year`. Forecasts are clamped to within a factor of
    `largest_factor` of the last observation. Later observations only appear as `actual`, for
    evaluating the forecast and the no-change `baseline`.
    """
    yearly = build_municipal_series(read_table(spark, input_dir, "population_stats"))
    # Years have four digits, which bounds the size of a series.
    series = sort_array(collect_list(struct("year", "population"))).alias("series")
    histories = materialize(yearly.groupBy("region_key").agg(series))

    def forecast(weight: float) -> Column:
        limit = lit(math.log(largest_factor))
        return col("baseline") * exp(
            greatest(least(col("trend") * weight, limit), -limit)
        )

    backtest = _project_trends(
        histories, last_year - horizon, horizon, half_life
    ).dropna(subset="actual")
    abs_log_errors = [
        F.abs(log(forecast(weight) / col("actual"))) for weight in TREND_WEIGHTS
    ]
    mean_errors = backtest.agg(*map(avg, abs_log_errors)).first()
    best_weight = (
        0.5 if mean_errors[0] is None else min(zip(mean_errors, TREND_WEIGHTS))[1]
    )
    return _project_trends(histories, last_year, horizon, half_life).select(
        "region_key",
        "year",
        "baseline",
        "actual",
        forecast(best_weight).alias("forecast"),
    )


def _project_trends(
    histories: DataFrame, last_year: int, horizon: int, half_life: float
) -> DataFrame:
    """Return `baseline`, `actual` and the log-scale `trend` per municipality and forecast year."""
    observed, steps = col("known"), col("steps")

    def compute_growth_step(earlier: Column, index: Column) -> Column:
        later = observed[index]
        log_growth = log(later["population"] / earlier["population"])
        weight = F.pow(0.5, (observed[0]["year"] - later["year"]) / half_life)
        rate = log_growth / (later["year"] - earlier["year"])
        return struct(rate.alias("rate"), weight.alias("weight"))

    def sum_trimmed(term: Callable[[Column], Column]) -> Column:
        # Trim the lowest and highest rates so one municipal merger or typo cannot skew the trend.
        trimmed = F.slice(steps, 2, size(steps) - 2)
        return aggregate(trimmed, lit(0.0), lambda acc, x: acc + term(x))

    newest_first = reverse(F.filter("series", lambda x: x["year"] <= last_year))
    rate = try_divide(
        sum_trimmed(lambda s: s["rate"] * s["weight"]),
        sum_trimmed(lambda s: s["weight"]),
    )
    return (
        histories.withColumn("known", newest_first)
        .filter(size(observed) >= MIN_HISTORY_YEARS)
        .withColumn(
            "steps",
            sort_array(
                transform(F.slice(observed, 2, size(observed)), compute_growth_step)
            ),
        )
        .withColumn("rate", coalesce(rate, lit(0.0)))
        .withColumn(
            "year", explode(sequence(lit(last_year + 1), lit(last_year + horizon)))
        )
        .select(
            "region_key",
            "year",
            observed[0]["population"].alias("baseline"),
            try_element_at(map_from_entries("series"), "year").alias("actual"),
            (col("rate") * (col("year") - observed[0]["year"])).alias("trend"),
        )
    )
