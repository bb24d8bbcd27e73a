import re
from collections import Counter

import pytest

from tests.compare import to_multiset, create_dataframe, physical_plan, rows
from tests.llm.corpus import (
    edge_case_documents,
    collect_by_id,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.quality import (
    QUALITY_METRICS,
    PRIOR_STRENGTH_BOUNDS,
    apply_quality_rules,
    fit_prior,
    with_host_verdicts,
)


def reference_quality_metrics(text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def host(name, n_passing, n_failing):
    return [
        (None, generate_text(f"{name} {n}", 60), name) for n in range(n_passing)
    ] + [(None, "too short", name)] * n_failing


def test_quality_metrics_match_brute_force(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a b c d b c d e",
        "ab c d a bc d",
        "# <a> 5% | x",
        "A b c a b c",
    ]
    data = edge_case_documents() + [
        (100 + i, text, None) for i, text in enumerate(texts)
    ]
    expected = (
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text, _ in data
    )
    assert rows(
        apply_quality_rules(documents(spark, data)), "doc_id", *QUALITY_METRICS
    ) == to_multiset(*expected)


def test_document_exactly_at_threshold_passes(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(30) + " x" * 30,
        make_distinct_words(30) + " x" * 31,
    ]
    texts += [make_distinct_words(50) + "#" * 5, make_distinct_words(50) + "#" * 6]
    assert rows(
        apply_quality_rules(documents_from_texts(spark, texts)),
        "doc_id",
        "base_failed",
        "failed",
    ) == to_multiset(
        (0, True, True),
        (1, False, False),
        (2, False, False),
        (3, True, True),
        (4, False, False),
        (5, False, True),
    )


def test_blocks_entire_low_quality_host_but_not_host_with_small_sample(
    spark, as_if_huge
):
    data = [row for i in range(30) for row in host(f"site{i}.org", 9, 1)]
    data += (
        host("https://WWW.Junk.com:8080/a?b", 4, 16)
        + host("junk.com", 4, 16)
        + host("small.org", 1, 3)
    )
    data += host("huge.org", 150, 15) + host(None, 2, 30)
    verdicts_df = with_host_verdicts(apply_quality_rules(documents(spark, data)))
    kept_counts = rows(verdicts_df.where("kept"), "domain")
    assert rows(verdicts_df.where("host_blocked"), "domain") == Counter(
        {("junk.com",): 40}
    )
    assert (
        kept_counts["junk.com",],
        kept_counts["small.org",],
        kept_counts["huge.org",],
        kept_counts[None,],
    ) == (0, 1, 150, 2)
    rates = collect_by_id(verdicts_df, "host_failure_rate", key="domain")
    assert (
        rates[None] is None
        and rates["site0.org"] < rates["small.org"] < 0.5 < rates["junk.com"] < 0.8
    )


def test_prior_matches_hand_computed_method_of_moments_estimate(spark):
    def fit_from_counts(*host_counts):
        return fit_prior(
            create_dataframe(spark, "documents bigint, failures bigint", host_counts)
        )

    # The observed variance of 0.01 is 1/16 of 0.2 * 0.8; sampling noise accounts for 1/100 of that product.
    prior = fit_from_counts((100, 10), (100, 30))
    assert (prior.mean, prior.strength) == pytest.approx(
        (0.2, 0.99 / (1 / 16 - 0.01) - 1)
    )
    for degenerate_counts in (
        [(100, 20), (100, 21)],
        [(1, 0), (1, 1)],
        [(5, 5), (9, 9)],
        [],
    ):
        assert fit_from_counts(*degenerate_counts).strength == PRIOR_STRENGTH_BOUNDS[1]


def test_host_verdicts_preserve_input_rows_and_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()), "words", "number", "KEPT", "n_words"
    )
    verdicts_df = with_host_verdicts(apply_quality_rules(docs))
    passthrough_columns = [
        "doc_id",
        "text",
        "source",
        "words",
        "number",
        "row",
        "`a.b c`",
    ]
    assert rows(verdicts_df, *passthrough_columns) == rows(docs, *passthrough_columns)
    assert rows(verdicts_df.where("kept"), "doc_id") == to_multiset(
        (20,), (30,), (30,), (40,), (40,), (None,)
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        with_host_verdicts(apply_quality_rules(documents(spark, [])))
        .select("kept")
        .collect()
        == []
    )


def test_quality_rules_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = physical_plan(
        apply_quality_rules(
            spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
        )
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("sort_array(arrays_zip") == 1
    )
