"""Learn a toxicity lexicon from human-labelled documents, in any language present in the corpus."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.columns import elementwise_udf, sanitize_text
from tillhouse.llm.folding import fold_and_tokenize
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.toxicity import Lexicon, LexiconMatcher, per_100_words
from tillhouse.storage.scratch import materialize, scratch_scope

STEM_LENGTHS = range(4, 9)

# Candidate term thresholds: the minimum number of toxic documents and the minimum toxic-to-clean frequency ratio.
MIN_TOXIC_DOCUMENTS = 2
MIN_FREQUENCY_RATIO = 8

# An exception phrase must occur in at least this many clean documents, and in at least twice as many clean as toxic.
MIN_CLEAN_DOCUMENTS = 3

# L1 and L2 regularization strengths, in units of a single document's log-likelihood.
SPARSITY, SHRINKAGE = 0.05, 0.005
GRADIENT_STEPS = 600
MIN_WEIGHT = 0.05


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, text: str = "text"
) -> Lexicon:
    """Learn lexicon entries, weights and exceptions from ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Spark finds candidate words and stems that are much more frequent in toxic documents. A sparse, non-negative
    logistic regression then weights the candidates and selects those that predict the labels. Phrases in which an entry
    repeatedly occurs in clean documents become exceptions. Exact and near duplicates with the same label are
    deduplicated first, so a heavily duplicated text neither inflates its own term frequencies nor dilutes the others.

    Null labels, null IDs and IDs with no matching document are ignored. Conflicting labels resolve to toxic. If there
    are no toxic examples, the lexicon is empty.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their ID. The feature
            matrix collected to the driver has one cell per sampled document and candidate term it contains.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = broadcast(_sample_labels(labels, max_examples))
        fold_udf = elementwise_udf(
            lambda: lambda value: " ".join(fold_and_tokenize(value)), "string"
        )
        labelled_docs = docs.select("doc_id", sanitize_text(text).alias("text")).join(
            sampled_labels, "doc_id"
        )
        examples = _deduplicate_examples(
            labelled_docs.select("doc_id", "toxic", fold_udf("text").alias("folded"))
        )

        candidates = Lexicon(dict.fromkeys(_find_candidate_terms(examples), 1.0))
        if not candidates.weights:
            return candidates
        hits = materialize(_hits(examples, candidates))
        weights, bias = _fit_weights(hits)
        return Lexicon(
            weights,
            _find_exception_phrases(hits.where(col("entry").isin(*weights))),
            bias,
        )


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` labels, prefiltering by hash to keep the sort input close to that size."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    prefiltered = valid_labels.where(
        sample_key < 2 * max_examples / max(valid_labels.count(), 1)
    )
    return (
        prefiltered.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the example with the smallest ``doc_id`` for each near-duplicate group and label.

    A group keeps one example per label, because the few words that differ may be what makes one of its texts toxic.
    """
    # IDs may not be unique, so assign a surrogate key and materialize it to keep it stable.
    numbered = materialize(examples.withColumn("number", monotonically_increasing_id()))
    groups = find_near_duplicate_groups(
        numbered.select(col("number").alias("doc_id"), "folded"), text="folded"
    )
    grouped = numbered.join(
        broadcast(groups.select(col("doc_id").alias("number"), "component_id")),
        "number",
    )
    representative = min_by("number", struct("doc_id", xxhash64("folded"))).alias(
        "number"
    )
    retained_keys = materialize(
        grouped.groupBy("component_id", "toxic").agg(representative).select("number")
    )
    return numbered.join(broadcast(retained_keys), "number", "left_semi").drop("number")


def _find_candidate_terms(examples: DataFrame) -> list[str]:
    """Return words and stems that are much more frequent in toxic documents, counting each word once per document."""
    words = examples.select(
        "toxic", array_distinct(split("folded", " ")).alias("words")
    )
    totals_by_label = dict(words.groupBy("toxic").agg(F.sum(size("words"))).collect())
    word_counts = _count_by_label(
        words.select("toxic", explode("words").alias("word")), "word"
    )
    stems = (
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    )
    # Drop stems with a single observed continuation, like "path*" for "pathetic", because they would overgeneralize.
    extended_prefix = left("word", length("entry"))
    has_branches = (
        F.min(xxhash64(extended_prefix)) != F.max(xxhash64(extended_prefix))
    ).alias("branches")
    entry_counts = (
        word_counts.withColumn("entry", explode(array("word", *stems)))
        .where("entry <> ''")
        .groupBy("entry")
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            F.sum("in_clean").alias("in_clean"),
            has_branches,
        )
        .where(col("branches") | ~col("entry").endswith("*"))
    )
    ratio = (
        col("in_toxic")
        / (col("in_clean") + 1)
        * (totals_by_label.get(False, 0) / totals_by_label.get(True, 1))
    )
    candidates = entry_counts.where(
        (col("in_toxic") >= MIN_TOXIC_DOCUMENTS) & (ratio >= MIN_FREQUENCY_RATIO)
    )
    return sorted(candidates.select("entry").toArrow()["entry"].to_pylist())


def _hits(examples: DataFrame, candidates: Lexicon) -> DataFrame:
    """Return one row per lexicon hit with its ``entry`` and ``phrase``. Both are null for an example with no hits."""

    def build_match_fn():
        matcher = LexiconMatcher(candidates)
        return lambda folded: {
            "n_words": len(words := folded.split()),
            "hits": list(matcher.in_context(words)),
        }

    match_udf = elementwise_udf(
        build_match_fn,
        "struct<n_words: bigint, hits: array<struct<entry: string, phrase: string>>>",
    )
    matches = examples.select("doc_id", "toxic", match_udf("folded").alias("found"))
    return matches.select(
        "doc_id", "toxic", "found.n_words", inline_outer("found.hits")
    )


def _fit_weights(hits: DataFrame) -> tuple[dict[str, float], float]:
    """Fit the weights and bias by accelerated projected gradient descent on a sparse example-by-entry matrix."""
    density = F.sum(
        per_100_words(col("entry").isNotNull().cast("int"), col("n_words"))
    ).alias("density")
    features = (
        hits.groupBy("doc_id", "toxic", coalesce("entry", lit("")).alias("entry"))
        .agg(density)
        .toArrow()
    )
    features = features.sort_by([("doc_id", "ascending"), ("entry", "ascending")])
    _, first_idx, example_idx = np.unique(
        features["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    entries, entry_idx = np.unique(features["entry"].to_numpy(), return_inverse=True)
    labels = features["toxic"].to_numpy()[first_idx]
    values = features["density"].to_numpy()

    # The bias is stored as the last weight. Each weight's step size is the inverse of a bound on its curvature.
    row_sums = np.bincount(example_idx, values) + 1
    step_sizes = 1 / (
        np.append(
            np.bincount(entry_idx, values * row_sums[example_idx]), row_sums.sum()
        )
        / 4
        + SHRINKAGE
    )
    lower_bounds = np.append(np.zeros(len(entries)), -np.inf)
    weights = lookahead = np.append(np.zeros(len(entries)), math.log(labels.mean()))
    for iteration in range(GRADIENT_STEPS):
        log_odds = lookahead[-1] + np.bincount(
            example_idx, values * lookahead[entry_idx]
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        gradient = np.append(
            np.bincount(entry_idx, values * errors[example_idx])
            + SPARSITY
            + SHRINKAGE * lookahead[:-1],
            errors.sum(),
        )
        prev_weights, weights = weights, np.maximum(
            lookahead - step_sizes * gradient, lower_bounds
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    *weights, bias = weights.round(4).tolist()
    return {
        entry: weight for entry, weight in zip(entries, weights) if weight >= MIN_WEIGHT
    }, bias


def _find_exception_phrases(hits: DataFrame) -> tuple[str, ...]:
    """Return the phrases that contain a lexicon entry but occur mostly in clean documents."""
    phrases = (
        hits.where(col("phrase").contains(" "))
        .select("phrase", "doc_id", "toxic")
        .distinct()
    )
    min_clean_count = greatest(lit(MIN_CLEAN_DOCUMENTS), 2 * col("in_toxic"))
    exceptions = _count_by_label(phrases, "phrase").where(
        col("in_clean") >= min_clean_count
    )
    return tuple(sorted(exceptions.select("phrase").toArrow()["phrase"].to_pylist()))


def _count_by_label(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias("in_clean")
    )
