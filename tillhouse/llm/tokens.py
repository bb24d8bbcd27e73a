"""Count byte-pair encoding (BPE) tokens without materializing them, as initial symbols minus merges."""

import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.columns import elementwise_udf, sanitize_text

# The character that SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Pre-tokenization patterns, finest first: split at spaces and around Latin letters, at spaces only, or not at all. A
# split does not affect the count if no vocabulary piece spans it, and shorter words give a higher cache hit rate.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD_PATTERNS = (
    f"{SPACE_MARKER}*+(?:[{_LATIN}]+|[^{_LATIN}{SPACE_MARKER}]+)|{SPACE_MARKER}+",
    f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+",
    "(?s).+",
)

# Limits for the per-task token count cache: number of words and characters per word. The cache is cleared when full.
REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64


def count_tokens(
    docs_df: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    ``model_path`` must point to a BPE model with byte fallback. It is read on the driver and sent to the executors. A
    null or empty text has zero tokens, and special token strings such as ``<s>`` are treated as ordinary text.
    """
    model_proto = Path(model_path).read_bytes()
    tokenizer = SentencePieceProcessor(model_proto=model_proto)
    if not tokenizer.is_byte(tokenizer.piece_to_id("<0x00>")):
        raise ValueError(f"{model_path} has no byte fallback")
    count_udf = elementwise_udf(lambda: TokenCounter(model_proto).count, "bigint")
    return docs_df.withColumn("n_tokens", count_udf(sanitize_text(text_col)))


def count_merges(word: str, ranks: Mapping[str, float]) -> int:
    """Count BPE merges, merging the lowest-ranked adjacent pair (leftmost on ties) until no ranked pair remains.

    Symbols are indexed by start offset in a doubly linked list, and candidate pairs are kept in a min-heap. Pairs
    invalidated by a merge stay in the heap and are skipped when popped (lazy deletion), so n characters take O(n log n).
    """
    length, n_merges = len(word), 0
    prev_start = list(range(-1, length))
    next_start = list(range(1, length + 2))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(length - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if next_start[right] != end:
            continue
        n_merges += 1
        # Unlink the right symbol. Pointing it at the end of the word invalidates any queued pair that starts with it.
        next_start[left], prev_start[end], next_start[right] = end, left, length
        if left and (pair := word[prev_start[left] : end]) in ranks:
            heappush(heap, (ranks[pair], prev_start[left], end))
        if end < length and (pair := word[left : next_start[end]]) in ranks:
            heappush(heap, (ranks[pair], left, next_start[end]))
    return n_merges


class TokenCounter(dict):
    """Cache of per-word token counts, computed lazily on first lookup."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        special_token_checks = model.is_control, model.is_unknown, model.is_byte
        regular_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_token_checks)
        )
        self._ranks = {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}
        self._characters = {piece for piece in self._ranks if len(piece) == 1}
        patterns = map(re.compile, _WORD_PATTERNS)
        self._words = next(
            pattern for pattern in patterns if all(map(pattern.fullmatch, self._ranks))
        ).findall

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        return sum(map(self.__getitem__, self._words(self._model.normalize(text))))

    def __missing__(self, word: str) -> int:
        # An out-of-vocabulary character falls back to one symbol per UTF-8 byte, and byte symbols are never merged.
        n_symbols = len(word)
        if not self._characters.issuperset(word):
            n_symbols = sum(
                1 if character in self._characters else len(character.encode())
                for character in word
            )
        n_tokens = n_symbols - count_merges(word, self._ranks)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens
