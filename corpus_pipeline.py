"""Pipeline that turns raw documents into packed training windows.

Every stage takes the Spark session, the output of the previous stage, and the snapshot directory
that contains the labels and the benchmark. All but the last stage preserve the input schema,
including extra columns. Every stage accepts an empty DataFrame and reads texts without truncation.
Duplicate rows are treated identically until ``remove_copies`` deduplicates them.

    spark-submit corpus_pipeline.py SNAPSHOT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from plugtrace.llm.decontamination import drop_contaminated
from plugtrace.llm.language import drop_unknown_languages, fit_languages
from plugtrace.llm.near_duplicates import drop_near_duplicates
from plugtrace.llm.quality import drop_low_quality, fit_quality_model
from plugtrace.llm.queries import (
    MIN_QUALITY,
    pack_for_training,
    read_documents,
    read_table,
)
from plugtrace.llm.tables import materialize_parquet
from plugtrace.runtime import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows with a null ``lang`` are scored like any other. If it is null in every row, all are dropped.
    """
    return drop_unknown_languages(docs, fit_languages(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and drop documents with a low score.

    Null text is scored as empty. If no document has a label, none reaches the minimum score.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, MIN_QUALITY)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts count as duplicates of each other, as do identical rows. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks, packed into windows that follow the source mixture.

    A null or empty text yields only the end token, a long text spans several windows, and a null
    source is treated as a separate source.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality", filter_quality),
    ("near_dedup", remove_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("snapshot", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.snapshot).write.parquet(arguments.output)
