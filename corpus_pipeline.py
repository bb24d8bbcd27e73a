"""Prepare a training corpus: quality and toxicity filtering, deduplication, decontamination and source mixing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER

Each stage takes the Spark session, the previous stage's output and the source table directory. Every stage except the
last preserves the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.llm.columns import pack_columns, word_count
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.mixing import training_order
from tillhouse.llm.quality import apply_quality_rules, with_host_verdicts
from tillhouse.llm.queries import train_toxicity_lexicon, read_table, plan_standard_mix
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.session import create_session
from tillhouse.storage.scratch import Scratch, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a mostly low-quality host."""
    checked_df = apply_quality_rules(
        pack_columns(docs, source=col("source"), text=col("text"))
    )
    # Failed documents still count toward the host's failure rate, but their text does not need to be stored.
    row_if_passed = when(~col("failed"), col("row")).alias("row")
    return (
        with_host_verdicts(checked_df.select(row_if_passed, "source", "failed"))
        .where("kept")
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the labels table. Null and empty texts are kept."""
    scored_df = score_toxicity(
        pack_columns(docs, text=col("text")), train_toxicity_lexicon(spark, sf_dir)
    )
    return scored_df.where("NOT is_toxic").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-gram with a benchmark item or contain a whole shorter item. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row per time sampled. Documents without words are never sampled.

    Adds the ``size``, ``epoch`` and ``position`` columns. Input columns that clash with the mix's columns are dropped.
    """
    return training_order(
        plan_standard_mix(docs.withColumn("size", word_count("text")))
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the result in training order.

    Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``. A stage's intermediate input and
    scratch data are deleted as soon as its output is written.
    """
    *filter_stages, mix_stage = (stage for _, stage in STAGES)
    scratch, previous_outputs = Scratch(spark), []
    docs = read_table(spark, sf_dir, "documents")
    for stage in filter_stages:
        with scratch_scope(spark):
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        scratch.free(*previous_outputs)
        previous_outputs = [docs]
    return mix_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the documents in training order")
    arguments = parser.parse_args()
    run(create_session(), arguments.source).write.parquet(arguments.target)
