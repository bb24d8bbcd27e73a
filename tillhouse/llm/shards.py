"""Encode batches of texts as arrays of word IDs, in shards that fit in a task's memory."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Applied to UTF-8 bytes: lowercases A-Z, maps non-alphanumeric ASCII to a space, and leaves all other bytes unchanged.
_BYTE_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Texts are tokenized in chunks of about this many bytes to keep intermediate copies small.
_SPLIT_BYTES = 1 << 20


class Shard(NamedTuple):
    """The concatenated word IDs of multiple texts. Text ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray


def compute_shard_ranges(texts: pa.Array, shard_bytes: int) -> Iterator[slice]:
    """Split texts into ranges of similar byte size. No range exceeds ``shard_bytes`` by more than its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = max(int(sizes.sum()), 1)
    shard_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // shard_bytes) // total_bytes
    )
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def build_shard(texts: pa.Array) -> Shard:
    """Lowercase A-Z, tokenize and dictionary-encode texts. A word is a run of alphanumeric or non-ASCII characters."""
    word_chunks = []
    word_counts = [np.zeros(1, np.int64)]
    for chunk in compute_shard_ranges(texts, _SPLIT_BYTES):
        normalized = [
            text.translate(_BYTE_TRANSLATION_TABLE).strip() or None
            for text in texts[chunk].cast(pa.binary()).to_pylist()
        ]
        tokenized = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        word_chunks.append(tokenized.values)
        word_counts.append(np.diff(tokenized.offsets))
    encoded_words = (
        pa.chunked_array(word_chunks, pa.string()).dictionary_encode().combine_chunks()
    )
    return Shard(
        encoded_words.dictionary,
        encoded_words.indices.to_numpy(),
        np.cumsum(np.concatenate(word_counts)),
    )
