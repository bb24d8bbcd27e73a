import math
from collections import Counter

import pytest

from tests.compare import to_multiset, rows
from tests.llm.corpus import (
    edge_case_documents,
    collect_by_id,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import plain_words
from tillhouse.llm.count_tables import PartitionConfig
from tillhouse.llm.language_model import score_documents


def count_ngrams(texts, order):
    """Count n-grams of every length up to ``order``. The empty n-gram holds the total word count."""
    texts = map(plain_words, texts)
    return Counter(
        tuple(words[end - n : end])
        for words in texts
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force(text, counts, own, order):
    words = plain_words(text)
    n_unseen = 0
    n_backed_off = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        backoff_steps = 0
        while ngram and counts[ngram] == own[ngram]:
            ngram = ngram[1:]
            backoff_steps = backoff_steps + 1
        ngram_count = counts[ngram] - own[ngram] if ngram else 1
        log_score += math.log(
            0.4**backoff_steps
            * ngram_count
            / max(counts[ngram[:-1]] - own[ngram[:-1]], 1)
        )
        n_unseen = n_unseen + (not ngram)
        n_backed_off = n_backed_off + (backoff_steps > 0)
    return len(words), n_unseen, n_backed_off, round(log_score, 4)


def collect_scores(df):
    return rows(
        df.selectExpr(
            "doc_id", "n_words", "n_unseen", "n_backed_off", "round(log_score, 4)"
        )
    )


def test_backoff_matches_hand_computed_scores(spark):
    corpus = documents_from_texts(spark, ["a b c", "a b d", "c d"])
    (row,) = score_documents(
        documents_from_texts(spark, ["A b, c d a x"]), corpus
    ).collect()
    factors = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 8, 0.4**3 / 8]
    assert (row.n_words, row.n_unseen, row.n_backed_off) == (6, 1, 3)
    score = math.prod(factors)
    assert (row.log_score, row.perplexity) == pytest.approx(
        (math.log(score), score ** (-1 / 6))
    )


def test_multilevel_partitioning_bounds_fan_out_at_any_corpus_size():
    assert [
        PartitionConfig().splits(n_words) for n_words in (0, 10**8, 16 * 10**12)
    ] == [[1], [25], [2000, 2000]]


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (3, PartitionConfig()),
        (3, PartitionConfig(500, 3000)),
        (1, PartitionConfig(5000, 3000, fan_out=5)),
        (5, PartitionConfig(500, 3000, fan_out=3)),
    ],
    ids=["one bucket", "many buckets", "teams", "teams of teams"],
)
def test_leave_one_out_scores_match_brute_force(spark, order, layout):
    shared_passage = generate_text("a passage in a third of the documents", 30)
    data = edge_case_documents() + [
        (100 + n, f"{generate_text(n, 40)} {shared_passage * (n % 3 == 0)}", None)
        for n in range(60)
    ]
    counts = count_ngrams([text for _, text, _ in data], order)
    docs = with_conflicting_columns(
        documents(spark, data), "block", "counted", "n_words"
    )
    expected = (
        (doc_id, *brute_force(text, counts, count_ngrams([text], order), order))
        for doc_id, text, _ in data
    )
    assert collect_scores(
        score_documents(docs, order=order, layout=layout)
    ) == to_multiset(*expected)


def test_reference_corpus_scores_match_brute_force(spark, as_if_huge):
    corpus = [generate_text(n, 300) for n in range(30)] + [None]
    texts = [generate_text(n, 80) for n in range(25, 35)] * 2
    counts = count_ngrams(corpus, 3)
    scored_df = score_documents(
        documents_from_texts(spark, texts),
        documents_from_texts(spark, corpus),
        layout=PartitionConfig(3000, 1000),
    )
    assert collect_scores(scored_df) == to_multiset(
        *((n, *brute_force(text, counts, Counter(), 3)) for n, text in enumerate(texts))
    )


def test_handles_input_without_words_or_rows(spark):
    assert collect_by_id(
        score_documents(documents_from_texts(spark, [None, "..."])), "perplexity"
    ) == {0: None, 1: None}
    assert collect_scores(
        score_documents(documents_from_texts(spark, ["alone"]))
    ) == to_multiset((0, 1, 1, 1, round(math.log(0.4), 4)))
    assert score_documents(documents_from_texts(spark, [])).collect() == []
