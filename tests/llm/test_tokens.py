import os
from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import to_multiset, rows
from tests.llm.corpus import edge_case_documents, documents, with_conflicting_columns
from tillhouse.llm.queries import TOKENIZER_FILE
from tillhouse.llm.tokens import TokenCounter, count_merges, count_tokens

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "the",
    "ing",
    "a",
    "é",
    "==",
    ");",
    "12",
    "<s>",
    "🙂",
    "漢",
]


def tokenizer_model_path():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@cache
def counter_and_library():
    return TokenCounter(tokenizer_model_path().read_bytes()), SentencePieceProcessor(
        model_file=str(tokenizer_model_path())
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {"bc": 0, "ab": 1}) == 1
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"ab": 0, "bc": 1, "cd": 2, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map("".join)
)
def test_token_count_matches_sentencepiece(text):
    counter, reference_tokenizer = counter_and_library()
    assert counter.count(text) == len(reference_tokenizer.encode(text))


def test_token_count_is_correct_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokens.REMEMBERED_WORDS", 3)
    counter, reference_tokenizer = counter_and_library()
    text = "these words are more than three, and these words come again"
    assert (
        counter.count(text) == len(reference_tokenizer.encode(text))
        and len(counter) <= 3
    )


def test_counts_tokens_for_edge_cases_and_very_long_word(spark):
    records = [*edge_case_documents(), (50, "ab" * 50_000, None)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, records), "n_tokens"),
        tokenizer_model_path(),
    )
    _, reference_tokenizer = counter_and_library()
    expected = (
        (doc_id, "mine", len(reference_tokenizer.encode(text or "")))
        for doc_id, text, _ in records
    )
    assert rows(counts_df, "doc_id", "row", "n_tokens") == to_multiset(*expected)
    assert count_tokens(documents(spark, []), tokenizer_model_path()).collect() == []
