"""Small test corpora. All text is synthetic."""

import random

from tests.compare import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ke",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "tö",
    "vé",
    "ña",
    "zu",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  blanks  at\tboth   ends \n",
    "no\u00a0break\u2003and\x1fother\x85blanks stay inside words",
    "ÉCOLE école İstanbul STRASSE straße 漢字 🙂 \x00 <s> </s> <unk> ▁ ▁▁x",
    "again " * 40,
    "same line\nsame line\n\n \nother line\nsame line\nsame line \n",
]


def generate_text(seed, num_words):
    """Generate synthetic words with a skewed distribution, so that some n-grams repeat but most are unique."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )


def edge_case_documents():
    """Return rows covering unusual and very long texts, nulls in every column, a duplicate row and a duplicate ID."""
    edge_case_rows = [
        (doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (30, generate_text("repeated", 80), None)
    return [
        *edge_case_rows,
        (20, generate_text("long", 70_000), "long"),
        *[duplicate_row, duplicate_row],
        *[
            (40, generate_text("first", 60), "odd"),
            (40, generate_text("second", 61), "odd"),
        ],
        *[(None, generate_text("unnamed", 70), "odd"), (None, None, None)],
    ]


def documents(spark, data, num_partitions=3):
    return create_dataframe(spark, DOCUMENTS_SCHEMA, data).repartition(num_partitions)


def documents_from_texts(spark, texts):
    return documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "row", "a.b c"))
    )


def collect_by_id(df, column, key="doc_id"):
    return dict(df.select(key, column).collect())
