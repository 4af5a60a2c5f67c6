"""Document quality scoring with ordinal regression on hashed text features, filtered by tail probability.

The model is trained on a size-limited sample of labelled documents. It then scores the full text of
every document in a single pass, without a shuffle.
"""

import string
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.ordinal import fit_ordinal, sigmoid
from cellmeter.llm.texts import WORD_BYTES, batched_udf, chunks, utf8

TOXIC, JUNK, CLEAN = 0, 1, 2

# ASCII character classes. Lowercase letters and all non-ASCII bytes share one additional class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "'\"()-",
)
_OTHER_CHAR_CLASS = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    (
        0
        if byte >= 0x80 or chr(byte).islower()
        else next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            _OTHER_CHAR_CLASS,
        )
    )
    for byte in range(256)
)
_N_CHAR_CLASSES = _OTHER_CHAR_CLASS + 1
_STYLE_FEATURES = np.array(
    [crc32(b"kinds %d" % pair) for pair in range(_N_CHAR_CLASSES**2)]
    + [crc32(b"repeated pairs")],
    np.int64,
)
# Style features are in [0, 1]. Scale them up so they are regularized less than correlated word features.
_STYLE_SCALE = 8.0
_MIN_DOCS_PER_FEATURE = 3
_DOCS_PER_STEP = 1_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Collects at most ``max_examples`` documents and ``max_entries`` total features."""

    max_examples: int = 10_000
    max_entries: int = 3_000_000
    penalty: float = 1.0
    iterations: int = 150


@dataclass(frozen=True)
class QualityModel:
    """Non-zero ``weights`` for sorted feature ``hashes``, and ``thresholds`` between ascending ``grades``."""

    hashes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, text: bytes) -> np.ndarray:
        """Return each grade's probability. Text with no words gets the lowest grade with probability 1."""
        hashes, values = text_features(text)
        indices = np.searchsorted(self.hashes, hashes)
        is_known = indices < np.searchsorted(self.hashes, hashes, "right")
        score = (
            values[is_known] @ self.weights[indices[is_known]]
            if len(hashes)
            else -np.inf
        )
        return -np.diff(np.concatenate([[1], sigmoid(score - self.thresholds), [0]]))

    def assess(
        self, text: bytes, min_grade: float
    ) -> tuple[float | None, float | None]:
        """Return the expected grade and P(grade >= ``min_grade``), both None if the model has no grades."""
        if not len(self.grades):
            return None, None
        probabilities = self.probabilities(text)
        return probabilities @ self.grades, probabilities @ (self.grades >= min_grade)


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit feature hashes and their values, or empty arrays if the text has no words.

    The features are word presence, character class transition frequencies, and the fraction of
    repeated word bigrams. Only the word presence features grow with the length of the text.
    """
    words_by_chunk = (chunk.split() for chunk in chunks(text.translate(WORD_BYTES)))
    chunk_hashes = [
        np.fromiter(map(crc32, words), np.int64, len(words))
        for words in words_by_chunk
        if words
    ]
    if not chunk_hashes:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    word_hashes = np.concatenate(chunk_hashes)
    unique_hashes = _fast_unique(word_hashes)
    repeated_bigrams = (
        len(word_hashes)
        - 1
        - len(_fast_unique(word_hashes[:-1] << 31 ^ word_hashes[1:]))
    )

    transition_counts = np.zeros(_N_CHAR_CLASSES**2)
    for chunk in chunks(text):
        class_ids = np.frombuffer(chunk.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
        transition_counts += np.bincount(
            class_ids[:-1] * _N_CHAR_CLASSES + class_ids[1:],
            minlength=_N_CHAR_CLASSES**2,
        )
    style = np.append(
        np.sqrt(transition_counts / len(text)), repeated_bigrams / len(word_hashes)
    )
    values = np.concatenate(
        [np.ones(len(unique_hashes)), _STYLE_SCALE * style[style > 0]], dtype=np.float32
    )
    return (
        np.concatenate([unique_hashes, _STYLE_FEATURES[style > 0]]).astype(np.int32),
        values,
    )


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to ``doc_id, grade``, where ``TOXIC`` < ``JUNK`` < ``CLEAN``.

    The grade is null when a null flag makes it ambiguous.
    """
    grade_expr = f"""CASE WHEN int(toxic) = 1 THEN {TOXIC}
                     WHEN int(toxic) = 0 AND int(quality) = 0 THEN {JUNK}
                     WHEN int(toxic) = 0 AND int(quality) = 1 THEN {CLEAN} END"""
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the ``doc_id, text`` rows that have a numeric ``grade`` in ``ratings`` (higher is better).

    Sampling is hash-based, so training is deterministic. Ratings with nulls are dropped and duplicate
    rows count once. A document with conflicting ratings contributes one example per rating.
    """
    sampled_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double"))
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", "grade"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    features_udf = batched_udf(
        text_features, "struct<hashes array<int>, values array<float>>"
    )
    cumulative_entries = F.sum(F.size("features.hashes")).over(
        Window.orderBy("draw", "tie")
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ratings), "doc_id")
        .distinct()
        .select(
            "draw",
            F.xxhash64("text").alias("tie"),
            "grade",
            features_udf(utf8("text")).alias("features"),
        )
        .orderBy("draw", "tie")
        .limit(config.max_examples)
        .withColumn("entries", cumulative_entries)
        .filter(F.col("entries") <= config.max_entries)
        .select("grade", "features.*")
        .toArrow()
    )
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(0, np.int32), np.zeros(0), np.zeros(0), grades)

    feature_hashes, *coo_arrays = _build_sparse_matrix(sample)
    weights, thresholds = fit_ordinal(
        *coo_arrays, levels, config.penalty, config.iterations
    )
    return QualityModel(
        feature_hashes[weights != 0], weights[weights != 0], thresholds, grades
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, expected_grade, tail_probability, keep`` for each ``doc_id, text`` row.

    ``keep`` is true when P(grade >= ``min_grade``) is at least ``min_probability``. Text that is null or
    has no words gets the model's lowest grade. A model trained on no ratings returns null scores and
    keeps every row. Duplicate rows are scored separately, and other columns are ignored.
    """
    scored_docs = docs.select(
        "doc_id", _score_quality(docs, model, min_grade).alias("assessment")
    )
    keep = _passes_threshold(F.col("assessment"), min_probability)
    return scored_docs.select("doc_id", "assessment.*", keep.alias("keep"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``grade_documents`` marks as ``keep``, preserving all columns."""
    return docs.filter(
        _passes_threshold(_score_quality(docs, model, min_grade), min_probability)
    )


def _build_sparse_matrix(sample: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the hashes that meet the minimum document frequency, and their COO rows, columns and values."""
    unique_hashes, counts = np.unique(
        pc.list_flatten(sample["hashes"]).to_numpy(), return_counts=True
    )
    feature_hashes = unique_hashes[counts >= _MIN_DOCS_PER_FEATURE]
    vocabulary = pa.array(feature_hashes)
    coo_batches = []
    for offset in range(0, len(sample), _DOCS_PER_STEP):
        batch = sample[offset : offset + _DOCS_PER_STEP]
        columns = pc.index_in(pc.list_flatten(batch["hashes"]), vocabulary)
        coo_arrays = (
            pc.add(pc.list_parent_indices(batch["hashes"]), offset),
            columns,
            pc.list_flatten(batch["values"]),
        )
        coo_batches.append(
            [array.filter(columns.is_valid()).to_numpy() for array in coo_arrays]
        )
    return feature_hashes, *map(np.concatenate, zip(*coo_batches, strict=True))


def _score_quality(docs: DataFrame, model: QualityModel, min_grade: float) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = batched_udf(
        lambda text: broadcast_model.value.assess(text, min_grade),
        "struct<expected_grade double, tail_probability double>",
    )
    return score_udf(utf8("text"))


def _passes_threshold(assessment: Column, min_probability: float) -> Column:
    return F.coalesce(assessment["tail_probability"] >= min_probability, F.lit(True))


def _fast_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
