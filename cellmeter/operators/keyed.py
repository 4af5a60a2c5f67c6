"""Per-key aggregation, deduplication, top-N and upserts. All reduce map-side before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.session import get_shuffle_partitions

_TASK_WAVES = 4


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(source_col: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, adding each source's name as the first column."""
    return union_by_name(
        *(df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items())
    )


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute each measure's SQL expression, aliased to its keyword."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def aggregate_sketches(
    df: DataFrame, keys: Sequence[Column | str], **measures: str
) -> DataFrame:
    """Coalesce the input, then ``aggregate`` it into a few large sketches.

    One reducer merges a key's partial sketches from all map tasks, so the number of map tasks is
    bounded by cluster size rather than input size: a few tasks per core.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark),
        _TASK_WAVES * spark.sparkContext.defaultParallelism,
    )
    return aggregate(df.coalesce(num_partitions), keys, **measures)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    output_cols = (name if name in keys else f"_latest.{name}" for name in df.columns)
    return df.groupBy(*keys).agg(latest).selectExpr(*output_cols)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task, so a hot key is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def add_totals(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert additive measures by summing every non-key column."""
    sums = {name: f"sum({name})" for name in stored.columns if name not in keys}
    return aggregate(stored.unionByName(changes), keys, **sums)


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Merge ``changes`` into ``stored``, keeping the latest row for each key according to ``order_by``.

    Ties keep the stored row. ``insert_only`` columns always keep their stored value or, for a new
    key, take the value from its earliest change.
    """
    versions = stored.selectExpr("*", "true AS _is_stored").unionByName(
        changes.selectExpr("*", "false AS _is_stored")
    )
    update_cols = [name for name in stored.columns if name not in (*keys, *insert_only)]
    agg_exprs = {
        "last": F.max_by(F.struct(*update_cols), F.struct(*order_by, "_is_stored"))
    }
    if insert_only:
        agg_exprs["first"] = F.min_by(
            F.struct(*insert_only), F.struct(~F.col("_is_stored"), *order_by)
        )
    merged = versions.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return merged.selectExpr(*keys, *(f"{name}.*" for name in agg_exprs)).select(
        *stored.columns
    )
