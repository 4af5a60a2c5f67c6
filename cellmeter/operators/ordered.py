"""Skew-tolerant window operations that split hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which fails for a gateway
with a third of the traffic. Here a key's rows are first split into consecutive *slices* by
``split_hot_keys`` or ``split_by_period``. Each slice is an ordinary window partition that receives
the state it needs from earlier slices as extra *seed* rows, which are dropped afterwards. Results
are exact for any slice boundaries, and if no key is split the plan is a plain window.

``order_by`` must start with the position column used for splitting, and sorts ascending, nulls first.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from cellmeter.functions.numbers import zero_if_null
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.skew import HotKeys

SLICE_COLUMN = "slice_no"
"""Slice index, increasing with position within a key; null for keys that are not split."""

Fold = Callable[[str], Column]
"""An aggregate function that can merge its own partial results: ``F.sum``, ``F.max`` or ``F.min``."""

_INFINITY = float("inf")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], position: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Add ``SLICE_COLUMN``, splitting hot keys into ranges of ``position``.

    Rows with the same position cannot be split. Only if they would overload a task, hot-key rows that
    match on all columns except ``sums`` are merged by summing those columns; the downstream calculation
    must give the same result either way. This samples ``df`` eagerly, so pass a scan or a checkpoint.
    """
    return split_known_hot_keys(df, HotKeys.find(df, keys, position), sums)


def split_known_hot_keys(
    df: DataFrame, hot_keys: HotKeys, sums: Sequence[str] = ()
) -> DataFrame:
    """Add ``SLICE_COLUMN`` as in ``split_hot_keys``, using precomputed hot keys."""
    if hot_keys.has_pile:
        group_cols = [name for name in df.columns if name not in sums]
        hot_df = df.filter(hot_keys.is_hot())
        sum_exprs = {name: f"sum({name})" for name in sums}
        merged_df = (
            aggregate(hot_df, group_cols, **sum_exprs) if sums else hot_df.distinct()
        )
        df = df.filter(~hot_keys.is_hot()).unionByName(merged_df)
    if not hot_keys.cuts:
        return df.withColumn(SLICE_COLUMN, F.lit(None))
    position_df = df.withColumn(
        "_position", F.expr(f"nvl(double({hot_keys.position}), double('-inf'))")
    )
    bucketizer = Bucketizer(
        splits=[-_INFINITY, *hot_keys.cuts, _INFINITY],
        inputCol="_position",
        outputCol=SLICE_COLUMN,
    )
    slice_no = F.when(hot_keys.is_hot(), F.col(SLICE_COLUMN).cast("int"))
    return (
        bucketizer.transform(position_df)
        .withColumn(SLICE_COLUMN, slice_no)
        .drop("_position")
    )


def split_by_period(df: DataFrame, time_col: str, period_seconds: int) -> DataFrame:
    """Add ``SLICE_COLUMN`` without reading data, for series with bounded rows per period, such as candles."""
    return df.withColumn(
        SLICE_COLUMN, F.expr(f"floor(unix_seconds({time_col}) / {period_seconds})")
    )


def before_row(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def through_row(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def through_ties(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows, the current row and its ties."""
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Fold, Column]],
    frame: Callable[[WindowSpec], WindowSpec] = through_row,
) -> DataFrame:
    """Add per-key running aggregates over each row's ``frame``.

    The running maximum of ``struct(position, value)`` forward-fills the latest value, which
    makes this an as-of join when ``df`` is the union of two tables.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    def aggregate_preceding_slices(sliced_df: DataFrame) -> DataFrame:
        totals = (
            agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
        )
        return (
            sliced_df.groupBy(*keys, SLICE_COLUMN)
            .agg(*totals)
            .withColumns(aggregate_over(before_row(_cross_slice_window(keys))))
        )

    values_df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    seeded_df = _add_seed_rows(values_df, aggregate_preceding_slices)
    return _drop_seed_rows(
        seeded_df.withColumns(aggregate_over(frame(_slice_window(keys, order_by))))
    )


def add_lagged_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
    names: Sequence[str] = ("previous",),
) -> DataFrame:
    """Add one column per entry in ``names``, holding the row at lag 1, lag 2 and so on.

    Each is a struct of ``order_by`` and ``columns``, or null if the key has no row at that lag. Only
    duplicate rows may tie on ``order_by``.
    """
    fields = [*order_by, *columns]
    max_lag = len(names)

    def build_lag_seeds(sliced_df: DataFrame) -> DataFrame:
        descending_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
            *(F.desc(name) for name in order_by)
        )
        # A slice may have fewer rows than the maximum lag, so one row can seed several slices.
        following_window = _cross_slice_window(keys, *order_by).rowsBetween(1, max_lag)
        return (
            sliced_df.select(
                *keys,
                SLICE_COLUMN,
                *fields,
                F.row_number().over(descending_window).alias("_from_end"),
            )
            .filter(f"_from_end <= {max_lag}")
            .withColumn(
                "_needed_in", F.collect_set(SLICE_COLUMN).over(following_window)
            )
            .selectExpr(
                *keys,
                *fields,
                f"explode(array_remove(_needed_in, {SLICE_COLUMN})) AS {SLICE_COLUMN}",
            )
        )

    window = _slice_window(keys, order_by)
    lag_cols = {
        name: _lag_struct(fields, lag, window)
        for lag, name in enumerate(names, start=1)
    }
    return _drop_seed_rows(_add_seed_rows(df, build_lag_seeds).withColumns(lag_cols))


def assign_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    starts_run: Column,
) -> DataFrame:
    """Add ``run_id``, the cumulative count of run starts within each key.

    ``starts_run`` is a condition on the structs ``current`` and ``previous``, which hold ``order_by``
    and ``columns`` and remain in the result. ``previous`` is null on a key's first row. For a row that
    represents several duplicates, ``starts_run`` may also be the number of runs they start. Only
    duplicate rows may tie on ``order_by``.
    """
    run_starts = zero_if_null(starts_run.cast("bigint"))
    window = _slice_window(keys, order_by)
    current = F.struct(*order_by, *columns)
    previous = _lag_struct([*order_by, *columns], 1, window)

    def add_row_structs(df: DataFrame) -> DataFrame:
        return df.withColumn("previous", previous).withColumn("current", current)

    def build_run_seeds(sliced_df: DataFrame) -> DataFrame:
        slice_summaries = (
            add_row_structs(sliced_df)
            .groupBy(*keys, SLICE_COLUMN)
            .agg(
                F.min("current").alias("current"),
                F.max("current").alias("_last"),
                F.sum(F.when(F.isnotnull("previous"), run_starts).otherwise(0)).alias(
                    "_inner_starts"
                ),
            )
        )
        summary_window = _cross_slice_window(keys)
        return (
            slice_summaries.withColumn("previous", F.lag("_last").over(summary_window))
            .withColumn(
                "run_id",
                F.sum(run_starts + F.col("_inner_starts")).over(
                    before_row(summary_window)
                ),
            )
            .filter("previous IS NOT NULL")
            .select(*keys, SLICE_COLUMN, "previous.*", "run_id")
        )

    seeded_df = _add_seed_rows(df.withColumn("run_id", F.lit(0)), build_run_seeds)
    run_count = F.sum(F.when(F.col("_is_row"), run_starts).otherwise(F.col("run_id")))
    return _drop_seed_rows(
        add_row_structs(seeded_df).withColumn(
            "run_id", run_count.over(through_row(window))
        )
    )


def _add_seed_rows(
    df: DataFrame, build_seeds: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Append seed rows built from the sliced rows, marking them with ``_is_row = false``."""
    df = df.withColumn("_is_row", F.lit(True))
    if df.schema[SLICE_COLUMN].dataType == NullType():
        return df
    seeds = build_seeds(df.filter(f"{SLICE_COLUMN} IS NOT NULL")).withColumn(
        "_is_row", F.lit(False)
    )
    return df.unionByName(seeds, allowMissingColumns=True)


def _drop_seed_rows(df: DataFrame) -> DataFrame:
    return df.filter("_is_row").drop("_is_row")


def _slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_is_row", *order_by)


def _cross_slice_window(keys: Sequence[str], *order_by: str) -> WindowSpec:
    """Return a window over a few summary rows per slice, which stays small even for a hot key."""
    return Window.partitionBy(*keys or [F.isnull(SLICE_COLUMN)]).orderBy(
        SLICE_COLUMN, *order_by
    )


def _lag_struct(fields: Sequence[str], lag: int, window: WindowSpec) -> Column:
    # Lagging a struct would make Spark build it before the shuffle, shuffling every field twice.
    values = (F.lag(name, lag).over(window).alias(name) for name in fields)
    return F.when(F.lag("_is_row", lag).over(window).isNotNull(), F.struct(*values))
