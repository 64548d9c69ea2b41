"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from staycast.llm.decontamination import drop_contaminated
from staycast.llm.jobs import build_packing_plan, train_quality_classifier
from staycast.llm.line_dedup import drop_repeated_lines
from staycast.llm.quality import drop_low_quality
from staycast.llm.simhash import drop_near_duplicates
from staycast.runtime import spread, start_session, temporary_tables
from staycast.sources.tables import read_table, write_table
from staycast.sources.versions import resolve_job_output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    docs = spread(docs)
    return drop_low_quality(docs, train_quality_classifier(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence.

    Documents left empty are dropped, and ``n_chars`` is recomputed if present.
    """
    deduped = drop_repeated_lines(spread(docs))
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(spread(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with items from the ``benchmark`` table."""
    return drop_contaminated(spread(docs), read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return build_packing_plan(spread(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing plan.

    Each stage's output is written to a Parquet table named after the stage, then read back. The tables are published
    together as a new version in ``out_dir``, which defaults to a directory under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    with resolve_job_output(spark, out_dir, "corpus_pipeline").publish() as version_dir:
        for name, stage in STAGES:
            with temporary_tables(spark):
                docs = write_table(stage(spark, docs, sf_dir), version_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("out_dir", help="where to write the table of each stage")
    options = parser.parse_args()
    run_pipeline(
        start_session("corpus pipeline"), options.data_dir, options.out_dir
    ).show()
