"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact, pack."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cellmeter.llm import stages
from cellmeter.session import build_session

STAGES = [
    ("quality_classifier", stages.keep_clean),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("secret_scans", stages.redact),
    ("packing", stages.pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory, each reading the previous stage's output."""
    return stages.run_stages(spark, sf_dir, STAGES, output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a folder that gets one new dataset per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
