"""Data quality audits of the building records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    least,
    lit,
    sha2,
    struct,
    when,
)

from regiometer.operators.aggregates import group_sum, total
from regiometer.operators.balance import COPIES, repartition_for_aggregation
from regiometer.operators.ordering import top_n_per_group
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    list_batch_numbers,
    batch_year,
)
from regiometer.sources.tables import read_table
from regiometer.storage.workspace import materialize

# Reporting metadata; all other columns describe the completion and form the deduplication key.
REPORT_COLUMNS = ("batch_no", "reported_at")


def building_double_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much duplicate completions inflate each region's yearly additions.

    Duplicates count as repeats in a completion's first batch and as carried over in later batches.
    Records missing a plan ID or completion date cannot be matched and never count as duplicates.
    A single shuffle aggregates the records to one row per completion with its count in each batch.
    """
    records = read_table(spark, input_dir, "building_records")
    batch, copies = col("batch_no"), col("copies")
    dedup_keys = [name for name in records.columns if name not in REPORT_COLUMNS]
    batch_counts = {
        n: total(when(batch == n, col(COPIES)))
        for n in list_batch_numbers(records) or [0]
    }
    batch_structs = [
        struct(lit(batch_no).alias("batch_no"), count.alias("copies"))
        for batch_no, count in batch_counts.items()
    ]
    completions = (
        repartition_for_aggregation(records.select(*dedup_keys, batch), dedup_keys)
        .groupBy(dedup_keys)
        .agg(F.min(batch).alias("first_batch"), array(*batch_structs).alias("reports"))
        .select("*", inline("reports"))
        .filter(copies > 0)
    )
    is_identifiable = col("plan_id").isNotNull() & col("completed_on").isNotNull()
    is_first_batch = batch == col("first_batch")
    repeats = when(is_identifiable & is_first_batch, copies - 1).otherwise(0)
    carried_over = when(is_identifiable & ~is_first_batch, copies).otherwise(0)
    return completions.groupBy("corop", batch_year()).agg(
        total(copies).alias("n_records"),
        total(repeats).alias("n_repeats"),
        total(carried_over).alias("n_carried_over"),
        total(col(ADDITIONS_COLUMN) * copies).alias("additions"),
        total(col(ADDITIONS_COLUMN) * (copies - repeats - carried_over)).alias(
            "additions_once"
        ),
    )


def building_audit_sample(
    spark: SparkSession, input_dir: str, size: int = 10
) -> DataFrame:
    """Sample building plans, stratified by region and year, to check against municipal records.

    Plans are selected in order of the SHA-256 of `year|plan_id`, so the sample is reproducible.
    `weight` is the number of plans that each sampled plan represents.
    """
    records = read_table(spark, input_dir, "building_records").withColumn(
        "year", batch_year()
    )
    stratum_keys = ["corop", "year"]
    plans = materialize(
        group_sum(records, [*stratum_keys, "plan_id"], ADDITIONS_COLUMN, "additions")
    )
    hashed = plans.withColumn("lot", sha2(concat_ws("|", "year", "plan_id"), 256))
    stratum_sizes = plans.groupBy(*stratum_keys).agg(F.count("*").alias("n_plans"))
    weight = col("n_plans") / least("n_plans", lit(size))
    sample = top_n_per_group(hashed, stratum_keys, ["lot"], size, "draw_no").join(
        stratum_sizes, stratum_keys
    )
    return sample.select(
        *stratum_keys, "plan_id", "draw_no", "additions", weight.alias("weight")
    )
