"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage takes a SparkSession, the previous stage's output and the input directory containing the labels and
benchmark tables. Every stage except packing only filters rows and preserves the input schema. Empty input
produces empty output, and null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.exact_duplicates import drop_exact_duplicates
from reelmart.llm.jobs import pack_with_checksums, train_quality_model, table
from reelmart.llm.near_duplicates import drop_near_duplicates
from reelmart.llm.packing import assemble_sequences
from reelmart.operators.skew import repartition_small_scan
from reelmart.storage.scratch import Scratch, releasing_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop documents that are blank or score below 0.5."""
    return train_quality_model(spark, sf_dir).keep_good(repartition_small_scan(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (weighted Jaccard threshold 0.8) and all rows with a null id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return its chunks with their ids and positions in 1,024-token sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = scratch.replace(result)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
