"""Pipeline stages that turn a raw corpus into training sequences, using production models and settings.

Each stage takes the previous stage's output and the corpus directory, which holds its auxiliary tables.
All stages except ``pack_tokens`` preserve the input columns and return empty output for empty input.
"""

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from cellmeter.llm.decontamination import drop_contaminated, build_item_windows
from cellmeter.llm.packing import pack_documents
from cellmeter.llm.quality import (
    QualityModel,
    drop_low_quality,
    grades_from_labels,
    train_quality_model,
)
from cellmeter.llm.secret_samples import generate_training_samples
from cellmeter.llm.secret_scan import redact_secrets, train_secret_model
from cellmeter.llm.simhash import drop_near_duplicates
from cellmeter.llm.tables import load
from cellmeter.llm.tokens import Vocabulary
from cellmeter.sources.workspace import new_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in a corpus directory."""
    ratings = grades_from_labels(load(spark, data_dir, "labels"))
    return train_quality_model(load(spark, data_dir, "documents"), ratings)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 49k word BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=2, ignores_spaces=True)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or toxic than clean, including those with no words."""
    return drop_low_quality(docs, train_corpus_quality_model(spark, data_dir))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter item in full."""
    return drop_contaminated(
        docs, build_item_windows(load(spark, data_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a marker. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, train_secret_model(generate_training_samples(docs)))


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return chunks with their token ids, packed into sequences of up to 4096 tokens. Null text counts as empty."""
    return pack_documents(docs, load_word_vocabulary())


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
    output_path: str | None = None,
) -> DataFrame:
    """Run the named stages in order on a corpus's documents and return the last stage's output.

    Each result is written as Parquet to ``output_path/<name>`` and read back, so losing an executor
    never recomputes an earlier stage. ``output_path`` defaults to a new path in the shared directory.
    """
    output_path = output_path or new_temp_path(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for name, stage in stages:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{output_path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_path}/{name}")
    return docs
