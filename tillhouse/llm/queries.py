"""Predefined queries that run the corpus operators on a folder of tables, and settings shared with the pipeline.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html), each as a Parquet file or directory named ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.columns import word_count
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.extraction import extract_text
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.lexicon import learn_lexicon
from tillhouse.llm.mixing import plan_mix, schedule, source_sizes, source_targets
from tillhouse.llm.quality import apply_quality_rules, with_host_verdicts
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.tokens import count_tokens
from tillhouse.llm.toxicity import Lexicon, score_toxicity
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    extract_url_aliases,
    filter_urls,
    create_rules_table,
)
from tillhouse.operators.ranking import with_global_row_number
from tillhouse.storage.scratch import materialize

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# (start, end) weight ramps, assigned to sources round-robin. Their average weights are 3, 1 and 2.
WEIGHT_RAMPS = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, whose labels are reserved for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train the toxicity lexicon on the folder's labels, excluding the holdout split."""
    train_labels_df = read_table(spark, folder, "labels").where(~is_held_out())
    return learn_lexicon(read_table(spark, folder, "documents"), train_labels_df)


def plan_standard_mix(docs_df: DataFrame) -> DataFrame:
    """Plan the standard curriculum for documents with a ``size``. Weights are assigned in source order, nulls last."""
    ranked_df = with_global_row_number(
        source_sizes(docs_df), [asc_nulls_last("source")]
    )
    schedules = array(
        *(
            schedule((0, start_weight), (1, end_weight))
            for start_weight, end_weight in WEIGHT_RAMPS
        )
    )
    sources_df = ranked_df.withColumn(
        "schedule", schedules[(col("position") - 1) % len(WEIGHT_RAMPS)]
    )
    return plan_mix(docs_df, source_targets(sources_df, BUDGET_SHARE, MAX_EPOCHS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from lexicon training."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_lexicon(spark, folder)
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
        array_join("toxic_hits.entry", ",").alias("entries"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed, based on :data:`URL_RULES` and the URL aliases that the pages declare."""
    pages_df = read_table(spark, folder, "pages")
    verdicts_df = filter_urls(
        pages_df.select("page_id", "url"),
        create_rules_table(spark, URL_RULES),
        extract_url_aliases(pages_df),
    )
    return verdicts_df.drop("url")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_table(spark, folder, "documents"), model_path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    extracted_df = extract_text(read_table(spark, folder, "pages"))
    texts_df = extracted_df.select(
        "page_id", "url", array_join("blocks", " ").alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, a hash of the matched item IDs, and its longest match length."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("matches").cast("long").alias("n_items"),
        sha2(array_join("matches.item_id", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard curriculum samples from each document, ordered by first position."""
    docs_df = read_table(spark, folder, "documents")
    plan_df = plan_standard_mix(
        materialize(
            docs_df.select("doc_id", "source", word_count("text").alias("size"))
        )
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules and the host-level filter."""
    checked_df = apply_quality_rules(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )
    return with_host_verdicts(checked_df.drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("failed", "domain", "host_failure_rate", "host_blocked"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(read_table(spark, folder, "documents"))
