"""Toxicity scoring and lexicon training tests. The insults and their obfuscated spellings are synthetic test data."""

import math
import random
from itertools import product

import pytest

from tests.compare import to_multiset, create_dataframe, rows
from tests.llm.corpus import (
    SYLLABLES,
    edge_case_documents,
    collect_by_id,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.folding import fold_and_tokenize
from tillhouse.llm.lexicon import learn_lexicon
from tillhouse.llm.toxicity import Lexicon, LexiconMatcher, score_toxicity

LEXICON = Lexicon(
    {"idiot*": 3.0, "scum": 2.0, "loser": 2.0, "shut up": 1.0},
    ("pond scum", "idiot-proof"),
    bias=-4.0,
)
LABELS_SCHEMA = "doc_id bigint, toxic int"
RARE_WORDS = ["y" + "".join(parts) for parts in product(SYLLABLES, repeat=3)][:3_200]


def train_lexicon(spark, examples):
    """Train a lexicon from (text, label) pairs."""
    labels = [(doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(examples)]
    return learn_lexicon(
        documents_from_texts(spark, [text for text, _ in examples]),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "!d!ot",
        "іdіоt",
        "ídíöt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "(idiot)!!",
        "idiot$$$",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert fold_and_tokenize(disguise) == ["idiot"]


def test_numbers_and_prices_are_not_decoded_as_leetspeak():
    assert fold_and_tokenize("455 or $5 at 10!") == ["455", "or", "5", "at", "10"]


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("scum scum, 5cum", [("scum", 3)]),
        ("a scumbag is closer than no-idiots", [("idiot*", 1)]),
        ("SHUT\n  UP 10ser", [("loser", 1), ("shut up", 1)]),
        ("pond scum in an idiot-proof tank", []),
        ("p0nd scum scum", [("scum", 1)]),
    ],
)
def test_entries_match_whole_words_outside_exceptions(text, hits):
    assert LexiconMatcher(LEXICON).measure(text)["hits"] == hits


def test_score_normalizes_hit_weights_by_document_length(spark):
    texts = [
        f"idiot {generate_text(1, 48)} scum",
        f"idiot {generate_text(1, 948)} scum",
        generate_text(1, 50),
    ]
    scored_df = score_toxicity(documents_from_texts(spark, texts), LEXICON)
    log_odds = {0: -4 + 5, 1: -4 + 0.5, 2: -4}
    expected = {
        doc_id: 1 / (1 + math.exp(-logit)) for doc_id, logit in log_odds.items()
    }
    assert collect_by_id(scored_df, "toxicity") == pytest.approx(expected)
    assert collect_by_id(scored_df, "is_toxic") == {0: True, 1: False, 2: False}


@pytest.mark.parametrize("lexicon", [LEXICON, Lexicon({}, bias=-4.0)])
def test_edge_case_rows_get_bias_only_score_and_preserve_columns(spark, lexicon):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "found", "Toxicity"
    )
    scored_df = score_toxicity(docs_df, lexicon)
    assert rows(scored_df, "doc_id", "text", "found", "row") == rows(
        docs_df, "doc_id", "text", "found", "row"
    )
    assert [row.toxicity for row in scored_df.collect()] == pytest.approx(
        [1 / (1 + math.exp(4))] * docs_df.count()
    )
    assert score_toxicity(docs_df.limit(0), lexicon).collect() == []


def test_very_long_text_is_not_truncated(spark):
    scored_df = score_toxicity(
        documents_from_texts(spark, [generate_text(2, 200_000) + " loser"]), LEXICON
    )
    assert rows(scored_df.selectExpr("inline(toxic_hits)")) == to_multiset(("loser", 1))


def test_learned_entries_and_exceptions_generalize_to_unlabelled_documents(spark):
    rng = random.Random(1)
    insults = ["grox", "wexyq", "jorwyx"]

    def make_text(doc_id):
        words = generate_text(doc_id, rng.randint(60, 200)).split()
        benign_phrases = ["a grox tree"] if doc_id % 25 == 1 else []
        injected_phrases = (
            rng.choices(insults, k=2 + len(words) // 60)
            if doc_id % 8 == 0
            else benign_phrases
        )
        for phrase in injected_phrases:
            words.insert(rng.randrange(len(words)), phrase)
        return " ".join(words)

    docs_df = documents(
        spark,
        [(doc_id, make_text(doc_id), None) for doc_id in range(800)]
        + [(None, None, None)],
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    labels += [(0, 0), (0, 1), (700, None), (None, 1), (9999, 1)]
    lexicon = learn_lexicon(
        with_conflicting_columns(docs_df, "toxic", "folded"),
        create_dataframe(spark, LABELS_SCHEMA, labels),
        max_examples=500,
    )
    assert "a grox tree" in lexicon.exceptions
    flagged_df = score_toxicity(docs_df.where("doc_id >= 600"), lexicon).where(
        "is_toxic"
    )
    assert rows(flagged_df, "doc_id") == to_multiset(
        *((doc_id,) for doc_id in range(600, 800, 8))
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_lexicon_is_empty_without_examples_of_both_classes(spark, labels):
    assert learn_lexicon(
        documents_from_texts(spark, ["a b c", "a b d"]),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    ) == Lexicon({})


def test_learns_insults_despite_heavily_duplicated_long_toxic_text(spark):
    insults = ["grox", "wexyq", "jorwyx"]

    def make_example(seed):
        is_toxic = seed % 8 == 0
        return (
            generate_text(seed, 150) + f" {insults[seed % 3]}" * 3 * is_toxic,
            is_toxic,
        )

    long_text = " ".join(RARE_WORDS) + " grox" * 60
    duplicates = [(long_text + f" {i}" * (i % 2), True) for i in range(120)]
    lexicon = train_lexicon(spark, [*map(make_example, range(240)), *duplicates])
    assert set(insults) <= set(lexicon.weights)
    texts, labels = zip(*map(make_example, range(240, 360)))
    assert collect_by_id(
        score_toxicity(documents_from_texts(spark, texts), lexicon), "is_toxic"
    ) == dict(enumerate(labels))


def test_learns_rare_insult_among_thousands_of_more_frequent_candidates(spark):
    noisy_examples = [
        (" ".join(random.Random(seed).sample(RARE_WORDS, len(RARE_WORDS))), True)
        for seed in range(3)
    ]
    insult_examples = [
        (f"grox {generate_text(seed, 20)} grox", True) for seed in ("one", "other")
    ]
    lexicon = train_lexicon(
        spark,
        [
            *noisy_examples,
            *insult_examples,
            *((generate_text(seed, 300), False) for seed in range(300)),
        ],
    )
    assert "grox" in lexicon.weights
    held_out_df = documents_from_texts(
        spark, [f"grox {generate_text('new', 20)} grox", generate_text("new", 20)]
    )
    assert collect_by_id(score_toxicity(held_out_df, lexicon), "is_toxic") == {
        0: True,
        1: False,
    }


def test_maintains_per_language_recall_despite_heavily_duplicated_short_toxic_text(
    spark,
):
    stems = ["grox", "wexyq", "jorwyx"]

    # Each synthetic language has one toxic stem with many suffixes. Some non-toxic texts also use the stem once.
    def make_example(doc_id):
        is_toxic = doc_id % 8 == 0
        suffixes = random.Random(doc_id).sample(
            RARE_WORDS, 5 if is_toxic else int(doc_id % 4 == 1)
        )
        return (
            " ".join(
                [
                    generate_text(doc_id, 120),
                    *(stems[doc_id % 3] + suffix[1:] for suffix in suffixes),
                ]
            ),
            is_toxic,
        )

    short_text, _ = make_example(0)
    duplicates = [(short_text + f" {i}" * (i % 2), True) for i in range(240)]
    lexicon = train_lexicon(spark, [*map(make_example, range(480)), *duplicates])
    held_out_df = documents(
        spark,
        [
            (doc_id, make_example(doc_id)[0], stems[doc_id % 3])
            for doc_id in range(480, 720)
        ],
    )
    flagged_df = score_toxicity(held_out_df, lexicon).where("is_toxic")
    assert rows(flagged_df, "source", "doc_id") == to_multiset(
        *((stems[doc_id % 3], doc_id) for doc_id in range(480, 720, 8))
    )
