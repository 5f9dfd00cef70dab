"""Scratch folders and temporary tables in the cluster's shared checkpoint directory."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from regiometer.session import is_local
from regiometer.storage.locations import Location

_scratch_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named in `spark.checkpoint.dir`.

    Only a session in a single process can do without one. It gets a folder in `hadoop.tmp.dir`,
    which is taken away when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_root = Location(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))
    sc.setCheckpointDir(str(temp_root.temporary("regiometer")))
    return Location(spark, sc.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return `output_dir` if given, or else a unique path in the shared folder."""
    return (
        Location(spark, output_dir)
        if output_dir
        else get_shared_folder(spark).unused("output")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table, kept until the application exits, and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table is also
    columnar and has a known size, so downstream joins are planned on actual sizes, not estimates.
    """
    spark = df.sparkSession
    path = str(get_scratch_folder(spark).unused("table"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, count_expr: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and evaluate the aggregate `count_expr` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count_expr.alias("count")))
    return materialized_df, observation.get["count"]


def get_scratch_folder(spark: SparkSession) -> Location:
    """Return this application's scratch folder in the shared folder. It is deleted on exit."""
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, str(shared_dir))
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = str(shared_dir.temporary("scratch"))
    return Location(spark, _scratch_folders[cache_key])
