import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import to_multiset, create_dataframe, physical_plan, rows
from tests.llm.corpus import (
    edge_case_documents,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import decontaminate, find_contamination
from tillhouse.llm.suffix_array import build_suffix_array

BENCHMARK_SCHEMA = "item_id bigint, text string"


def plain_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, window):
    """Return the word count, hit count, hit positions and longest match per item by trying all start offset pairs."""
    words = plain_words(text)
    hit_positions = set()
    longest_by_item = {}
    for item_id, item_text in items:
        item_words, item_key = plain_words(item_text), (
            "" if item_id is None else str(item_id)
        )
        starts = (
            (d, i)
            for i, item_word in enumerate(item_words)
            for d, word in enumerate(words)
            if word == item_word
        )
        for doc_start, item_start in starts:
            pairs = zip(
                words[doc_start : doc_start + len(item_words)], item_words[item_start:]
            )
            length = [*(a == b for a, b in pairs), False].index(False)
            if length >= min(window, len(item_words)):
                hit_positions.update(range(doc_start, doc_start + length))
                longest_by_item[item_key] = min(
                    (-length, doc_start, item_start),
                    longest_by_item.get(item_key, (0,)),
                )
    matches = tuple(
        (item_key, item_pos, doc_pos, -neg_length)
        for item_key, (neg_length, doc_pos, item_pos) in sorted(longest_by_item.items())
    )
    return len(words), len(hit_positions), frozenset(hit_positions), matches


def collect_contamination(df):
    def normalize_row(row):
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.hit_spans, row.hit_spans[1:])
        )
        hit_positions = frozenset(
            position for span in row.hit_spans for position in range(*span)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            hit_positions,
            tuple(map(tuple, row.matches)),
        )

    return to_multiset(*map(normalize_row, df.collect()))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_sorted_suffixes(words):
    assert build_suffix_array(np.array(words, int)).tolist() == sorted(
        range(len(words)), key=lambda start: words[start:]
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 300, "block_bytes": 100}],
    ids=["whole", "shards and blocks"],
)
def test_contamination_matches_brute_force_on_three_word_vocabulary(spark, sizes):
    rng = random.Random(6)

    def random_text(max_words):
        return "".join(
            rng.choice("abC") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(rng.randint(0, max_words))
        )

    texts = [random_text(40) for _ in range(80)] + ["a " * 30]
    items = [(i % 11, random_text(12)) for i in range(14)] + [
        (None, "A " * 9),
        (50, None),
        (51, "?!"),
        (52, "x b"),
    ]
    result_df = find_contamination(
        documents_from_texts(spark, texts),
        create_dataframe(spark, BENCHMARK_SCHEMA, items + items[:2]),
        5,
        **sizes,
    )
    assert collect_contamination(result_df) == to_multiset(
        *(
            (doc_id, *brute_force_matches(text, items, 5))
            for doc_id, text in enumerate(texts)
        )
    )


def test_contamination_matches_brute_force_on_edge_cases(spark):
    data = edge_case_documents()
    long_doc_suffix = " ".join(data[-7][1].split()[-12:])
    items = [
        (1, long_doc_suffix.encode().upper().decode()),
        (2, "two, words"),
        (10, generate_text("repeated", 10)),
    ]
    docs = with_conflicting_columns(documents(spark, data), "matches", "new")
    result_df = find_contamination(
        docs, create_dataframe(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_contamination(result_df) == to_multiset(
        *((doc_id, *brute_force_matches(text, items, 10)) for doc_id, text, _ in data)
    )
    assert rows(result_df.where("n_hit > 0"), "doc_id", "new") == to_multiset(
        (4, "mine"), (20, "mine"), (30, "mine"), (30, "mine")
    )


def test_removal_requires_ten_word_match_within_one_document(spark):
    item_words = generate_text("item", 30).split()
    texts = [
        " ".join(words)
        for words in (
            ["x", *item_words[5:15], "y"],
            item_words[5:14],
            item_words[:5],
            item_words[5:10],
        )
    ]
    docs = with_conflicting_columns(
        documents_from_texts(spark, texts).coalesce(1).sortWithinPartitions("doc_id"),
        "n_hit",
    )
    clean_df = decontaminate(
        docs, create_dataframe(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    )
    assert clean_df.dtypes == docs.dtypes and rows(clean_df) == rows(
        docs.where("doc_id > 0")
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents_from_texts(spark, ["some words", None])
    empty_benchmark = create_dataframe(spark, BENCHMARK_SCHEMA, [])
    assert rows(
        find_contamination(docs, empty_benchmark), "n_words", "n_hit"
    ) == to_multiset((2, 0), (0, 0))
    assert (
        decontaminate(
            docs.limit(0), create_dataframe(spark, BENCHMARK_SCHEMA, [(1, "some")])
        ).collect()
        == []
    )


def test_plan_has_single_udf_evaluation_and_no_shuffle(spark, data_dir):
    docs, benchmark = (
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = physical_plan(decontaminate(docs, benchmark))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
