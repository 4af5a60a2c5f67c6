"""Extract the main text of web pages by classifying their text blocks with a decision tree.

A block is classified by its own and its neighbours' word counts and link densities, and by its
enclosing markup. Extraction runs in a single pass without a shuffle.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.html_blocks import BlockFeatures, extract_text_blocks
from cellmeter.llm.html_examples import generate_example_blocks
from cellmeter.llm.texts import batched_udf, utf8

_MARKING_INDEX = BlockFeatures._fields.index("marking")


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node: a leaf with a prediction, or a split on ``features[feature] <= threshold``."""

    is_main: bool
    feature: int = 0
    threshold: float = 0.0
    low: "BlockTree | None" = None
    high: "BlockTree | None" = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int = 8,
        min_leaf_size: int = 4,
    ) -> "BlockTree":
        """Fit a tree by greedily choosing the splits that minimise Gini impurity (Breiman et al., 1984).

        The tree splits on the markup hint first, so count thresholds learned from unmarked blocks are
        not applied to marked ones.
        """
        num_rows = len(labels)
        positives = np.count_nonzero(labels)
        leaf = cls(bool(2 * positives >= num_rows))
        if not max_depth or num_rows < 2 * min_leaf_size or positives in (0, num_rows):
            return leaf
        order = np.argsort(features, axis=0, kind="stable")
        values = np.take_along_axis(features, order, axis=0)
        num_below = np.arange(1, num_rows)[:, None]
        positives_below = np.cumsum(labels[order], axis=0)[:-1]
        purity = positives_below**2 / num_below + (
            positives - positives_below
        ) ** 2 / (num_rows - num_below)
        purity[
            (values[:-1] == values[1:])
            | (np.minimum(num_below, num_rows - num_below) < min_leaf_size)
        ] = 0
        if purity[:, _MARKING_INDEX].any():
            purity[:, np.arange(purity.shape[1]) != _MARKING_INDEX] = 0
        if not purity.any():
            return leaf
        row, feature = np.unravel_index(np.argmax(purity), purity.shape)
        threshold = values[row : row + 2, feature].mean()
        is_low = features[:, feature] <= threshold
        low, high = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf_size)
            for mask in (is_low, ~is_low)
        )
        return (
            low
            if low == high
            else cls(leaf.is_main, int(feature), float(threshold), low, high)
        )

    def accepts(self, features: BlockFeatures) -> bool:
        """Predict whether a block is main content."""
        node = self
        while node.low:
            node = node.low if features[node.feature] <= node.threshold else node.high
        return node.is_main

    def main_text(self, html: bytes) -> str:
        """Return the text of a page's main content blocks, one per line."""
        blocks = extract_text_blocks(html.decode(errors="replace"))
        return "\n".join(text for text, features in blocks if self.accepts(features))


@cache
def default_tree() -> BlockTree:
    """Return the tree trained on the built-in labelled examples."""
    features, labels = zip(*generate_example_blocks(), strict=True)
    return BlockTree.fit(np.array(features, float), np.array(labels))


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return ``page_id, block_no, text`` and the ``BlockFeatures`` of every block, to label for training."""
    feature_schema = ", ".join(f"{name} double" for name in BlockFeatures._fields)
    blocks_udf = batched_udf(
        lambda html: [
            (text, *map(float, row))
            for text, row in extract_text_blocks(html.decode(errors="replace"))
        ],
        f"array<struct<text string, {feature_schema}>>",
    )
    exploded = pages.select(
        "page_id", F.posexplode(blocks_udf(utf8("html"))).alias("block_no", "block")
    )
    return exploded.select("page_id", "block_no", "block.*")


def train_block_tree(labelled: DataFrame, max_blocks: int = 100_000) -> BlockTree:
    """Fit a tree on the output of ``extract_page_blocks`` with an added boolean ``is_main`` label.

    Rows with a null label or feature are dropped, then at most ``max_blocks`` rows are sampled by hash.
    A tree trained on no rows accepts every block.
    """
    columns = [*BlockFeatures._fields, "is_main"]
    sample = (
        labelled.dropna(subset=columns)
        .orderBy(F.xxhash64("page_id", "block_no", *columns))
        .limit(max_blocks)
    )
    training_data = np.array(sample.select(columns).collect(), float).reshape(
        -1, len(columns)
    )
    return BlockTree.fit(training_data[:, :-1], training_data[:, -1] > 0)


def extract_main_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id, url, html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in page order. The text is empty if ``html`` is null or has no main content. Duplicate rows
    are preserved, and other columns are ignored.
    """
    main_text_udf = batched_udf((tree or default_tree()).main_text, "string")
    return pages.select("page_id", "url", main_text_udf(utf8("html")).alias("text"))
