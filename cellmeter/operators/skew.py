"""Hot key detection and salted joins for skewed data."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.session import get_shuffle_partitions

MIN_ROWS_PER_TASK_CONF = "spark.cellmeter.minRowsPerShare"
"""Config key for the minimum rows per task when splitting a key. Overrides each operator's ``min_share``."""

_MIN_ROWS_PER_TASK = 20_000
_TASKS_PER_PARTITION = 4
_MAX_TASKS = 20_000
_SAMPLES_PER_TASK = 30


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed the target number of rows per task, identified by their hashes.

    ``parts`` is the number of tasks the largest key needs. ``cuts`` are boundaries on the ``position``
    column that split the combined rows of all hot keys into roughly task-sized ranges. ``has_pile`` is
    set if a key exceeds the target at a single position. These only affect partitioning: results never
    depend on them.
    """

    keys: Sequence[str]
    position: str = "NULL"
    hashes: Sequence[int] = ()
    parts: int = 1
    cuts: Sequence[float] = ()
    has_pile: bool = False

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position: str = "NULL",
        min_share: int = _MIN_ROWS_PER_TASK,
    ) -> "HotKeys":
        """Detect hot keys by counting and sampling ``df``, which should be a scan or a checkpoint.

        As in Spark's range partitioning, the sample size depends only on the number of shuffle
        partitions. The driver collects two numbers per row for at most about 600,000 rows.
        """
        spark = df.sparkSession
        row_count = df.count()
        num_tasks = min(
            row_count // get_min_rows_per_task(spark, min_share),
            _TASKS_PER_PARTITION * get_shuffle_partitions(spark),
            _MAX_TASKS,
        )
        if num_tasks < 2:
            return cls(keys)
        sampled_df = df.sample(
            min(1.0, _SAMPLES_PER_TASK * num_tasks / row_count), seed=0
        )
        sample = sampled_df.selectExpr(_key_hash(keys), f"double({position})").collect()
        samples_per_task = max(1, len(sample) // num_tasks)
        hot_counts = {
            key: count
            for key, count in Counter(key for key, _ in sample).items()
            if count > samples_per_task
        }
        positions = sorted(
            value for key, value in sample if key in hot_counts and value is not None
        )
        return cls(
            keys,
            position,
            hashes=sorted(hot_counts),
            parts=max(hot_counts.values(), default=0) // samples_per_task + 1,
            cuts=sorted(set(positions[samples_per_task::samples_per_task])),
            has_pile=any(
                count > samples_per_task for count in Counter(sample).values()
            ),
        )

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        hash_literals = ", ".join(f"{value}L" for value in self.hashes)
        return F.expr(
            f"{_key_hash(self.keys)} IN ({hash_literals})" if hash_literals else "false"
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner, left, semi or anti join of ``df`` to a lookup with few rows per key.

        A hot key's rows are salted across several tasks, and its lookup rows are replicated to each.
        Spark's adaptive skew handling does not apply when one side is aggregated by the join key.
        The salt is a hash of the row's values, so it is deterministic across task retries.
        """
        if not self.hashes:
            return df.join(lookup, list(self.keys), how)
        num_salts = F.when(self.is_hot(), self.parts).otherwise(1)
        hashable_cols = [
            name for name, data_type in df.dtypes if "map<" not in data_type
        ]
        salted_df = df.withColumn("_salt", F.pmod(F.hash(*hashable_cols), num_salts))
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def skewed_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``df`` and join it to ``lookup`` with ``HotKeys.join``."""
    return HotKeys.find(df, keys).join(df, lookup, how)


def get_min_rows_per_task(spark: SparkSession, default: int) -> int:
    """Return the configured minimum number of rows per task, or ``default`` if unset."""
    return int(spark.conf.get(MIN_ROWS_PER_TASK_CONF, str(default)))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"
