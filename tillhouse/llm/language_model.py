"""Score document perplexity with a stupid-backoff n-gram language model trained on a whole corpus.

See Brants, Popat, Xu, Och and Dean, "Large Language Models in Machine Translation", EMNLP 2007.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    try_divide,
    when,
)

from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.count_tables import PartitionConfig
from tillhouse.llm.ngrams import with_ngram_counts

ORDER = 3
BACKOFF_FACTOR = 0.4


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF_FACTOR,
    text: str = "text",
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unseen``, ``n_backed_off``, ``log_score`` and ``perplexity`` for each row.

    A word's score is the relative frequency of the longest observed n-gram ending at that word, multiplied by
    ``backoff`` for each context word dropped. An out-of-vocabulary word backs off once more, to a count of one.
    ``log_score`` is the sum of the natural logs of the word scores. Stupid backoff is not normalized, so ``perplexity``
    is only meaningful for comparing documents.

    The model counts every n-gram in ``corpus``, without pruning. If no corpus is given, each document is scored against
    all *other* rows of ``docs`` (leave-one-out), because its own counts would make even gibberish look predictable.
    Duplicate texts and rows still inflate each other's scores, so deduplicate first if that matters.

    Tokenization lowercases A-Z and treats ASCII punctuation as a separator. A text with no words, including null, gets
    a ``log_score`` of 0 and a null ``perplexity``. IDs may be duplicated or null. Other columns are ignored.
    """
    if not 1 <= order <= 8 or not 0 < backoff <= 1:
        raise ValueError(
            "the order lies between 1 and 8, and the backoff above 0 and up to 1"
        )
    texts = _prepare_texts(
        docs, col("doc_id"), text, counted=corpus is None, wanted=True
    )
    if corpus is not None:
        texts = texts.union(
            _prepare_texts(corpus, lit(None), text, counted=True, wanted=False)
        )
    ngram_counts = with_ngram_counts(texts, order, layout)

    # An n-gram's context count is the count of the (n-1)-gram ending at the previous word.
    contexts = F.slice(array_prepend("ngrams", lit(None)), 1, size("ngrams"))
    words = inline(arrays_zip("ngrams", contexts, sequence(lit(0), size("ngrams"))))
    exploded = ngram_counts.select(
        "block",
        "place",
        "doc_id",
        "corpus_words",
        words.alias("word", "context", "before"),
    )

    max_order = least(col("before") + 1, lit(order))
    matched_order, frequency = _longest_seen_ngram(order)
    scores = exploded.groupBy("block", "place", "doc_id").agg(
        count("word.count_1").alias("n_words"),
        count_if(matched_order == 0).alias("n_unseen"),
        count_if(matched_order < max_order).alias("n_backed_off"),
        coalesce(
            F.sum(log(frequency) + (max_order - matched_order) * math.log(backoff)),
            lit(0.0),
        ).alias("log_score"),
    )
    return scores.drop("block", "place").withColumn(
        "perplexity", exp(-try_divide("log_score", "n_words"))
    )


def _prepare_texts(
    docs: DataFrame, doc_id: Column, text: str, counted: bool, wanted: bool
) -> DataFrame:
    flagged = docs.select(doc_id, sanitize_text(text), lit(counted), lit(wanted))
    return flagged.toDF("doc_id", "text", "counted", "wanted")


def _longest_seen_ngram(order: int) -> tuple[Column, Column]:
    """Return the order of the longest observed n-gram ending at ``word``, and its frequency relative to ``context``.

    Both are null in the padding row after a document's last word. That row keeps empty documents in the result.
    """
    counts = {n: col(f"word.count_{n}") for n in range(1, order + 1)}
    matched_order = (counts[1] > 0).cast("int")
    frequency = when(counts[1] == 0, 1).otherwise(counts[1]) / greatest(
        "corpus_words", lit(1)
    )
    for n in range(2, order + 1):
        matched_order = when(counts[n] > 0, n).otherwise(matched_order)
        # The context count can only be lower than the n-gram count if there is a hash collision.
        frequency = when(
            counts[n] > 0, counts[n] / greatest(f"context.count_{n - 1}", counts[n])
        ).otherwise(frequency)
    return matched_order, frequency
