"""Score toxicity with a weighted lexicon, matching all entries in a single pass with an Aho-Corasick automaton."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from tillhouse.llm.columns import (
    elementwise_udf,
    unpack_columns,
    pack_columns,
    sanitize_text,
)
from tillhouse.llm.folding import fold_and_tokenize

# Smoothing term added to every word count, so that a single borderline word does not flag a short text as toxic.
LENGTH_PADDING = 50


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxicity lexicon. Entries and exceptions are normalized like the texts, so any spelling variant works.

    Attributes:
        weights: For each word or phrase, the increase in the log-odds of toxicity per occurrence in 100 words. An entry
            ending in ``*`` is a stem and matches any suffix. A word that matches several entries counts for each.
        exceptions: Allowlisted phrases, such as "pond scum". Matches inside them are ignored.
        bias: The log-odds for a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = math.log(0.01)


class LexiconMatcher:
    """Matches lexicon entries against normalized words."""

    def __init__(self, lexicon: Lexicon):
        self._weights = lexicon.weights
        self._automaton = ahocorasick.Automaton()
        # Exceptions are stored as patterns whose entry is None.
        entry_by_phrase = {entry: entry for entry in lexicon.weights} | dict.fromkeys(
            lexicon.exceptions
        )
        for phrase, entry in entry_by_phrase.items():
            if words := fold_and_tokenize(phrase):
                pattern = (
                    _join_with_padding(words).rstrip()
                    if phrase.endswith("*")
                    else _join_with_padding(words)
                )
                self._automaton.add_word(pattern, (len(pattern), entry))
        self._automaton.make_automaton()

    def measure(self, text: str) -> dict:
        """Return a text's word count, total match weight and match count per entry."""
        words = fold_and_tokenize(text)
        entry_counts = sorted(
            Counter(
                entry for _, _, entry in self._hits(_join_with_padding(words))
            ).items()
        )
        total_weight = sum(
            self._weights[entry] * count for entry, count in entry_counts
        )
        return {"n_words": len(words), "weight": total_weight, "hits": entry_counts}

    def in_context(self, words: list[str]) -> Iterator[tuple[str, str]]:
        """Yield each match's entry and context: the matched words plus one word on either side."""
        padded_text = _join_with_padding(words)
        for start, end, entry in self._hits(padded_text):
            left_boundary = padded_text.rfind(" ", 0, start)
            right_boundary = padded_text.find(" ", padded_text.index(" ", end) + 1)
            yield entry, padded_text[left_boundary + 1 : right_boundary].strip()

    def _hits(self, padded_text: str) -> list[tuple[int, int, str]]:
        """Return the start offset, inclusive end offset and entry of each match not contained in an exception."""
        matches = self._automaton.iter(padded_text) if len(self._automaton) else ()
        spans = [(end + 1 - length, end, entry) for end, (length, entry) in matches]
        exception_spans = sorted(
            (start, end) for start, end, entry in spans if entry is None
        )
        exception_starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            (start, end, entry)
            for start, end, entry in spans
            if end > max_ends[bisect_right(exception_starts, start)]
        ]


def score_toxicity(
    docs_df: DataFrame, lexicon: Lexicon, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``is_toxic`` (score at or above ``threshold``) and the matches in ``toxic_hits``.

    The score is the sigmoid of the bias plus the total match weight per 100 words. It depends only on the text, so
    identical texts get identical scores. A text with no matches, including a null or empty one, gets the bias-only score.
    """
    match_udf = elementwise_udf(
        lambda: LexiconMatcher(lexicon).measure,
        "struct<n_words: bigint, weight: double, hits: array<struct<entry: string, count: bigint>>>",
    )
    matches_df = pack_columns(docs_df, found=match_udf(sanitize_text(text_col)))
    log_odds = lexicon.bias + per_100_words(col("found.weight"), col("found.n_words"))
    scored_df = matches_df.withColumns(
        {"toxicity": 1 / (1 + exp(-log_odds)), "toxic_hits": col("found.hits")}
    )
    return unpack_columns(
        scored_df.withColumn("is_toxic", col("toxicity") >= threshold),
        "toxicity",
        "is_toxic",
        "toxic_hits",
    )


def per_100_words(value: Column, n_words: Column) -> Column:
    """Convert a value to a rate per 100 words, smoothing the word count with :data:`LENGTH_PADDING`."""
    return 100 * value / (n_words + LENGTH_PADDING)


def _join_with_padding(words: list[str]) -> str:
    """Join words with a space on both sides of each, so that patterns match only at word boundaries."""
    return f" {' '.join(words)} "
