"""Joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from regiometer.functions.columns import named
from regiometer.operators.balance import fits_broadcast, find_hot_keys

_HASH = "_key_hash"
_SALT = "_salt"


def lookup(
    facts: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `facts` to a lookup `table` of any size.

    Lookup tables grow with the number of areas, so `table` is only broadcast if it fits the
    threshold. Otherwise, one scan of the join keys finds the hot keys, which may include null.
    These are salted: their fact rows are spread across reducers and their lookup rows replicated
    to each. Other keys are joined as usual. Adaptive query execution cannot handle this, because
    it skips skew join optimization when the table has just been aggregated on the join key, as
    most lookup tables have.

    The salt is derived from a hash of all fact columns, so pass only the columns that are needed.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or drops facts; it cannot be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(table):
        joined = facts.join(broadcast(table), keys, how)
    elif hot_keys := find_hot_keys(facts, keys):
        joined = _salted_join(facts, table, keys, how, hot_keys)
    else:
        joined = facts.join(table, keys, how)
    # Spark moves join keys to the front. Restore the original order, with lookup columns last.
    return joined.select(
        *map(named, facts.columns + joined.columns[len(facts.columns) :])
    )


def join_measures(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two measure tables that each have one row per key."""
    conflicting_cols = sorted((set(left.columns) & set(right.columns)) - set(keys))
    if conflicting_cols:
        raise ValueError(f"both sides have the columns {', '.join(conflicting_cols)}")
    return left.join(right, list(keys))


def _salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    is_hot = expr(f"{_HASH} IN ({', '.join(map(str, hot_keys))})")
    n_salts = when(is_hot, max(hot_keys.values())).otherwise(1)
    hashed = facts.withColumn(_HASH, xxhash64(*keys))
    # Row contents vary the salt within a partition, and the partition id varies it for identical
    # rows. Both are stable across task retries. Map columns cannot be hashed.
    hashable_cols = [
        named(name) for name, data_type in facts.dtypes if "map<" not in data_type
    ]
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    salted = hashed.withColumn(
        _SALT, when(is_hot, pmod(row_hash, n_salts)).otherwise(0).cast("int")
    )
    replicated = (
        # Equal keys only produce the same hash if their data types match.
        table.withColumns(
            {key: col(key).cast(facts.schema[key].dataType) for key in keys}
        )
        .withColumn(_HASH, xxhash64(*keys))
        .withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    )
    return (
        salted.drop(_HASH).join(replicated.drop(_HASH), [*keys, _SALT], how).drop(_SALT)
    )
