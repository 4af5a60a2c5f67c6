"""Exact Jaccard set-similarity self-join with prefix and positional filtering.

With items in one global order, rarest first, two similar sets must share an item in their prefixes
(Xiao, Wang, Lin and Yu, 2008). Only prefix items are joined. A frequent item sorts last in every
set, so it counts towards the similarity without making candidates of all sets that contain it.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.joins import fan_out_join
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.ordered import add_running_aggregates, split_hot_keys
from cellmeter.operators.skew import HotKeys, skewed_join
from cellmeter.sources.workspace import checkpoint


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return ``owner_a, owner_b, shared, jaccard`` for set pairs with similarity of at least ``threshold``.

    ``members`` has one or more rows per ``owner`` and ``item``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    num = threshold.numerator
    den = threshold.denominator
    ranked_items = _rank_shared_items(
        checkpoint(members.select("owner", "item").distinct()), min_size
    )

    def select_join_side(side: str) -> DataFrame:
        columns = (
            f"{column} AS {side}_{column}" for column in ("owner", "size", "remaining")
        )
        return ranked_items.selectExpr("item", *columns)

    def meets_threshold(overlap: str) -> str:
        return f"{overlap} * {num + den} >= {num} * (small_size + large_size)"

    # Positional filter: at a pair's first common item, the items remaining in either set bound the overlap.
    pair_cols = ["small_owner", "small_size", "large_owner", "large_size"]
    candidates = (
        fan_out_join(
            select_join_side("large").filter(
                f"large_remaining * {den} >= {num} * large_size"
            ),
            select_join_side("small").filter(
                f"small_remaining * {num + den} >= {2 * num} * small_size"
            ),
            ["item"],
            spread_by="small_owner",
        )
        .filter("(small_size, small_owner) < (large_size, large_owner)")
        .filter(meets_threshold("least(small_remaining, large_remaining)"))
        .select(*pair_cols)
        .distinct()
    )
    small_items = ranked_items.selectExpr("owner AS small_owner", "item")
    common_items = skewed_join(
        checkpoint(candidates), small_items, ["small_owner"]
    ).join(
        ranked_items.selectExpr("owner AS large_owner", "item"),
        ["large_owner", "item"],
        "left_semi",
    )
    return (
        aggregate(common_items, pair_cols, shared="count(*)")
        .filter(meets_threshold("shared"))
        .selectExpr(
            "least(small_owner, large_owner) AS owner_a",
            "greatest(small_owner, large_owner) AS owner_b",
            "shared",
            "shared / (small_size + large_size - shared) AS jaccard",
        )
    )


def _rank_shared_items(members: DataFrame, min_size: int) -> DataFrame:
    """Return items found in multiple sets, with the set ``size`` and inclusive suffix length ``remaining``."""
    # A running count from the most frequent item gives each suffix length in rarest-first order. The
    # hash fraction breaks frequency ties, so that a very large set can be split into slices.
    item_rarity = (
        aggregate(members, ["item"], owners="count(*)")
        .filter("owners > 1")
        .selectExpr("item", "pmod(xxhash64(item), 65536) / 65536 - owners AS rarity")
    )
    set_sizes = aggregate(members, ["owner"], size="count(*)").filter(
        f"size >= {min_size}"
    )
    shared_items = checkpoint(
        HotKeys.find(members, ["owner"]).join(
            skewed_join(members, item_rarity, ["item"]), set_sizes
        )
    )
    ranked_items = add_running_aggregates(
        split_hot_keys(shared_items, ["owner"], "rarity"),
        ["owner"],
        ["rarity", "item"],
        {"remaining": (F.sum, F.lit(1))},
    )
    return checkpoint(ranked_items.select("owner", "item", "size", "remaining"))
