"""Joins and range expansions with high fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate
from cellmeter.operators.skew import skewed_join
from cellmeter.session import get_shuffle_partitions
from cellmeter.sources.workspace import checkpoint


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint to a lookup table of fixed-width rows if it has at most ``max_rows``.

    A larger table is returned without the hint and uses a shuffle join.
    """
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Run a salted inner or left equi-join that limits each left row's fan-out within a task.

    Each key's right rows are salted by a hash of ``spread_by`` into buckets of about
    ``rows_per_salt``, and its left rows are replicated once per bucket. Adaptive query execution
    cannot do this: it detects skew from the size of a join's input, not its output.
    """
    salt_counts = aggregate(
        right, keys, _salts=f"ceil(count(*) / {rows_per_salt})"
    ).filter("_salts > 1")
    salted_right = skewed_join(right, salt_counts, keys, "left")
    salted_right = salted_right.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), nvl(_salts, 1))")
    )
    used_salts = aggregate(
        salted_right.filter("_salts > 1"), keys, _used="collect_set(_salt)"
    )
    salted_keys = [*keys, "_salt"]
    replicated_left = (
        skewed_join(checkpoint(left), used_salts, keys, "left")
        .selectExpr("* EXCEPT (_used)", "explode(nvl(_used, array(0L))) AS _salt")
        .repartition(get_shuffle_partitions(left.sparkSession), *salted_keys)
    )
    return replicated_left.join(salted_right.drop("_salts"), salted_keys, how).drop(
        "_salt"
    )


def expand_ranges(
    df: DataFrame, start_col: str, end_col: str, output_col: str, chunk: int = 4096
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col``, inclusive.

    The end must not be less than the start. Long ranges are split into chunks and repartitioned
    across all tasks before they are exploded.
    """
    is_short = F.expr(f"{end_col} - {start_col} < {chunk}")
    short_ranges = df.filter(is_short).withColumn(
        output_col, F.expr(f"explode(sequence({start_col}, {end_col}))")
    )
    long_ranges = (
        df.filter(~is_short)
        .withColumn(
            output_col, F.expr(f"explode(sequence({start_col}, {end_col}, {chunk}))")
        )
        .repartition(get_shuffle_partitions(df.sparkSession), output_col)
        .withColumn(
            output_col,
            F.expr(
                f"explode(sequence({output_col}, least({output_col} + {chunk - 1}, {end_col})))"
            ),
        )
    )
    return short_ranges.unionByName(long_ranges)
