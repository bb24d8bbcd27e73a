"""Test text, money and time expressions against plain Python. The malformed strings are synthetic test data."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import to_multiset, create_dataframe, rows
from tests.shop import at
from tillhouse.functions.money import percent, ratio
from tillhouse.functions.text import (
    WHITE_SPACE,
    WORD_PUNCTUATION,
    strip,
    normalize_text,
)
from tillhouse.functions.times import (
    timestamp_literal,
    month_starts,
    period_start,
    seconds_between,
    full_days_between,
)
from tillhouse.settings import Run


def reference_normalize_text(text):
    stripped = text.strip(WHITE_SPACE)
    word_starts = [True] + [char in WHITE_SPACE + WORD_PUNCTUATION for char in stripped]
    return "".join(
        char.upper() if is_start else char.lower()
        for char, is_start in zip(stripped, word_starts)
    )


def test_normalize_text_and_strip_match_python_on_random_text(spark):
    rng = random.Random(1)
    alphabet = "abABéÉжЖ市'`=19" * 4 + WHITE_SPACE + WORD_PUNCTUATION
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    texts += [
        "Pants & Capris",
        "A-B c",
        "Shipped",
        "shipped\n",
        " word-of-MOUTH",
        "o'neill",
        "O'Neill",
        "AB",
        "A ",
    ]
    texts += [
        "Île-De-France",
        "Île-de-France",
        "北市 2",
        "1A",
        "a-  b " * 5000,
        "A-B " * 5000 + "C",
    ]
    df = create_dataframe(spark, "text string", [(text,) for text in [*texts, None]])
    cleaned_df = df.selectExpr(
        "text",
        strip("text"),
        normalize_text("text"),
        normalize_text("text", known=["Shipped"]),
    )
    expected = [
        (
            text,
            text.strip(WHITE_SPACE),
            reference_normalize_text(text),
            reference_normalize_text(text),
        )
        for text in texts
    ]
    assert rows(cleaned_df) == to_multiset(*expected, (None, None, None, None))


def test_ratio_and_percent_round_once_half_away_from_zero(spark):
    rng = random.Random(2)
    amounts = [
        (rng.randrange(-(10**6), 10**6), rng.choice([1, 2, 8, 200, 800, -400, 10**13]))
        for _ in range(500)
    ]
    # Double-rounding cases: each is just below half a cent and would round up if first rounded to six decimals.
    amounts += [(5 * 10**10 - 1, 10**13), (5 * 10**8 - 1, 10**13)]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in amounts
    ]
    undefined_pairs = [(Decimal(1), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    df = create_dataframe(
        spark, "a decimal(28,2), b decimal(28,2)", pairs + undefined_pairs
    )

    def round_half_up(value):
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = [
        (round_half_up(a / b), round_half_up(100 * a / b)) for a, b in pairs
    ] + [(None, None)] * 3
    assert rows(df.select(ratio("a", "b"), percent("a", "b"))) == to_multiset(*expected)


def test_durations_ignore_daylight_saving_and_truncate_toward_zero(spark):
    start = timestamp_literal(at("2025-03-08 02:30"))
    end_times = [
        ("2025-03-09 02:30",),
        ("2025-03-09 02:29:59.999999",),
        ("2025-03-06 14:30",),
    ]
    df = create_dataframe(
        spark, "end timestamp_ntz", [(at(end),) for (end,) in end_times]
    )
    durations_df = df.select(
        full_days_between(start, col("end")), seconds_between(start, col("end"))
    )
    assert rows(durations_df) == to_multiset(
        (1, 86400), (0, Decimal("86399.999999")), (-1, -129600)
    )


def test_weeks_start_on_monday(spark):
    week_start_df = spark.range(1).select(period_start(lit(date(2026, 1, 4)), "week"))
    assert rows(week_start_df) == to_multiset((date(2025, 12, 29),))


def test_month_starts_crosses_year_boundary():
    assert month_starts(date(2026, 1, 31), 3) == [
        date(2025, 11, 1),
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]


@pytest.mark.parametrize(
    "settings", [{"at": datetime(2026, 1, 1, tzinfo=UTC)}, {"active_days": -1}]
)
def test_run_rejects_timezone_aware_timestamps_and_negative_active_days(settings):
    with pytest.raises(ValueError):
        Run(**{"at": datetime(2026, 1, 1), **settings})
