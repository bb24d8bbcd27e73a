"""Document quality rules and host-level filtering. Everything runs in the JVM, without Python UDFs.

If a host serves mostly low-quality content, even its passing documents are suspect. Raw failure rates would block a
host whose only document fails, so each rate is first shrunk towards a beta prior estimated from all hosts.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    trim,
    var_pop,
)

from tillhouse.llm.columns import WORD_PATTERN, unpack_columns, pack_columns
from tillhouse.operators.lookup import join_dimensions
from tillhouse.storage.scratch import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

# Minimum and maximum prior strength, in documents. The minimum keeps one or two documents from deciding a host's rate.
PRIOR_STRENGTH_BOUNDS = (5.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. The first two are the base rules."""

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbols_per_100_words: int = 10


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, parameterized by its mean and strength (alpha + beta)."""

    mean: float
    strength: float


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add :data:`QUALITY_METRICS` and flags for failing a base rule (``base_failed``) or any rule (``failed``).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only lines that contain a word are
    counted; ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    any trigram that occurs more than once in the text, including its first occurrence.

    A null or empty text has no words and fails. Repeats are found by sorting, so the cost is O(n log n) in text length.
    """
    tokenized_df = pack_columns(docs_df, text=coalesce(text_col, lit(""))).select(
        "row",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("text", lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    # Compute each array as a separate column, because an expression inside a lambda is re-evaluated for every element.
    ngrams_df = tokenized_df.withColumn("windows", _sorted_ngrams()).withColumn(
        "starts", _repeated_ngram_starts()
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(),
    }
    metrics_df = ngrams_df.select(
        "row",
        *(metric_exprs[name].cast("long").alias(name) for name in QUALITY_METRICS),
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_pct * n_words
    )
    failed = base_failed | (
        100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    flagged_df = metrics_df.withColumns({"base_failed": base_failed, "failed": failed})
    return unpack_columns(flagged_df, *QUALITY_METRICS, "base_failed", "failed")


def with_host_verdicts(
    checked_df: DataFrame, host_col: str = "source", min_relative_pass_rate: float = 0.5
) -> DataFrame:
    """Add ``domain``, ``host_failure_rate``, ``host_blocked`` and ``kept`` to :func:`apply_quality_rules` output.

    ``host_col`` names a column of URLs, hostnames or source names. A host is blocked if its smoothed pass rate is below
    ``min_relative_pass_rate`` times that of the average host. A document is kept if it passes every rule and its host
    is not blocked. Documents without a host have a null rate and are evaluated on the rules alone. Duplicate rows are
    counted separately.

    The input is materialized once, so drop the text column first if only the verdicts are needed.
    """
    packed_df = materialize(
        pack_columns(
            checked_df,
            domain=_extract_domain(host_col),
            failed=col("failed"),
            number=monotonically_increasing_id(),
        )
    )
    hosts_df = compute_host_verdicts(packed_df, min_relative_pass_rate).select(
        "domain", "host_failure_rate", "host_blocked"
    )
    joined_df = join_dimensions(
        packed_df, {"domain": hosts_df}, spread_by="number", how="left"
    ).fillna({"host_blocked": False})
    flagged_df = joined_df.withColumn("kept", ~col("failed") & ~col("host_blocked"))
    return unpack_columns(
        flagged_df, "domain", "host_failure_rate", "host_blocked", "kept"
    )


def compute_host_verdicts(
    checked_df: DataFrame, min_relative_pass_rate: float
) -> DataFrame:
    """Compute ``documents``, ``failures``, the smoothed ``host_failure_rate`` and ``host_blocked`` per ``domain``."""
    agg_exprs = count("*").alias("documents"), count_if("failed").alias("failures")
    hosts_df = materialize(
        checked_df.where("domain IS NOT NULL").groupBy("domain").agg(*agg_exprs)
    )
    prior = fit_prior(hosts_df)
    failure_rate = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    is_blocked = 1 - failure_rate < min_relative_pass_rate * (1 - prior.mean)
    return hosts_df.withColumns(
        {"host_failure_rate": failure_rate, "host_blocked": is_blocked}
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Estimate the prior by the method of moments. Hosts are weighted equally, so the largest does not dominate.

    For hosts with n documents, the rate has variance ``mean * (1 - mean) * (1 / n + (1 - 1 / n) / (strength + 1))``. If
    sampling noise explains all of the observed variance, the hosts are homogeneous and the prior gets maximum strength.
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, sampling_noise = hosts_df.agg(
        avg(failure_rate), var_pop(failure_rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    overdispersion = (
        variance / (mean * (1 - mean)) - sampling_noise
        if variance and sampling_noise < 1
        else 0
    )
    strength = (
        (1 - sampling_noise) / overdispersion - 1
        if overdispersion > 0
        else max_strength
    )
    return BetaPrior(mean or 0.0, min(max(strength, min_strength), max_strength))


def _extract_domain(host_col: str) -> Column:
    """Extract the lowercase hostname, stripping the scheme, user info, ``www.``, port and path."""
    hostname = regexp_extract(
        lower(trim(host_col)),
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return nullif(hostname, lit(""))


def _sorted_ngrams() -> Column:
    """Return every n-gram of ``words`` with its ``start`` index, sorted so that equal n-grams are adjacent."""
    n_ngrams = greatest(size("words") - (REPEAT_NGRAM_SIZE - 1), lit(0))
    shifted_words = (
        F.slice("words", offset + 1, n_ngrams).alias(f"word_{offset}")
        for offset in range(REPEAT_NGRAM_SIZE)
    )
    return sort_array(
        arrays_zip(
            *shifted_words,
            F.slice(sequence(lit(0), n_ngrams), 1, n_ngrams).alias("start"),
        )
    )


def _repeated_ngram_starts() -> Column:
    """Return the start indices, in ascending order, of the n-grams in ``windows`` that equal an adjacent n-gram."""

    def equals_ngram_at(ngram: Column, index: Column) -> Column:
        other = get("windows", index)
        return reduce(
            and_,
            (
                ngram[f"word_{n}"] == other[f"word_{n}"]
                for n in reversed(range(REPEAT_NGRAM_SIZE))
            ),
        )

    repeated_ngrams = F.filter(
        "windows",
        lambda ngram, index: equals_ngram_at(ngram, index - 1)
        | equals_ngram_at(ngram, index + 1),
    )
    return sort_array(repeated_ngrams["start"])


def _count_covered_words() -> Column:
    """Count the words covered by the n-grams at ``starts``, counting overlaps once."""

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_NGRAM_SIZE
        return struct(
            (acc["words"] + end - greatest(start, acc["end"])).alias("words"),
            end.alias("end"),
        )

    return aggregate(
        "starts",
        struct(lit(0).alias("words"), lit(0).alias("end")),
        accumulate_coverage,
    )["words"]
