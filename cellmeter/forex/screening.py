"""Rolling-median outlier detection, so that one bad quote cannot distort downstream results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.numbers import is_finite
from cellmeter.operators.ordered import add_running_aggregates, split_hot_keys
from cellmeter.operators.skew import skewed_join
from cellmeter.sources.workspace import checkpoint

_QUOTE_KEY = ["pair", "ts", "price"]


def screen_prices(
    prices: DataFrame,
    neighbours: int = 10,
    spike_factor: float = 2.0,
    block_size: int = 100_000,
) -> DataFrame:
    """Add ``local_median`` and ``status`` (incomplete, bad_price, spike or accepted) to every row.

    Each pair's distinct valid quotes are ordered by timestamp and price. ``local_median`` is the lower
    median over a centred window with ``neighbours`` quotes on each side. A quote is a spike if it
    differs from that median by a factor of more than ``spike_factor`` in either direction. Long series
    are processed in overlapping blocks, which does not affect the result.
    """
    invalid_status = F.when(F.expr("pair IS NULL OR ts IS NULL"), "incomplete").when(
        ~F.coalesce(is_finite("price") & (F.col("price") > 0), F.lit(False)),
        "bad_price",
    )
    valid_quotes = checkpoint(
        prices.filter(invalid_status.isNull()).select(*_QUOTE_KEY).distinct()
    )
    numbered_df = add_running_aggregates(
        split_hot_keys(valid_quotes, ["pair"], "ts"),
        ["pair"],
        ["ts", "price"],
        {"step": (F.sum, F.lit(1))},
    )
    block_at_offset = f"(step + {{}}) DIV {block_size}".format
    block_ids_sql = (
        f"sequence({block_at_offset(-neighbours)}, {block_at_offset(neighbours)})"
    )
    median_window = (
        Window.partitionBy("pair", "block")
        .orderBy("step")
        .rowsBetween(-neighbours, neighbours)
    )
    medians = (
        numbered_df.selectExpr("*", f"explode({block_ids_sql}) AS block")
        .withColumn("nearby", F.sort_array(F.collect_list("price").over(median_window)))
        .filter(f"block = {block_at_offset(0)}")
        .selectExpr(*_QUOTE_KEY, "nearby[(size(nearby) - 1) DIV 2] AS local_median")
    )
    is_spike = F.expr(
        f"price > local_median * {spike_factor}D OR price * {spike_factor}D < local_median"
    )
    status = invalid_status.when(is_spike, "spike").otherwise("accepted")
    return skewed_join(prices, medians, _QUOTE_KEY, "left").select(
        *prices.columns, "local_median", status.alias("status")
    )
