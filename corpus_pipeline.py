"""Five-stage pipeline that converts raw documents into token shards for pretraining.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so losing an executor
recomputes at most part of one stage. All stages but the last preserve the document schema; see each operator's
docstring for how it handles null, empty, duplicate and very long rows.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.languages import fit_language_model, filter_by_language_score
from starloom.llm.mixing import PRETRAINING_CONFIG, mix_sources
from starloom.llm.token_shards import export_tokens
from starloom.session import build_session
from starloom.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    short_lived_shuffles,
)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with no letters or no clear language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% Jaccard similarity on five-word shingles."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to match the weights in the pretraining config."""
    return mix_sources(docs, PRETRAINING_CONFIG).rows.select("document.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token shards, then read them back and return each document's position and checksum."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Without ``output_dir``, shards last until the application exits."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"output_dir": output_dir} if stage is tokenize else {}
        stage_path = create_scratch_folder(spark, name).path
        with scratch_scope(), short_lived_shuffles(spark):
            stage(spark, docs, sf_dir, **stage_kwargs).write.mode("append").parquet(
                stage_path
            )
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards for pretraining."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args()
    result_df = run(build_session(), args.data_dir, args.output_dir)
    result_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
