"""Helpers for building the reference SQL used in tests.

Each package's ``expected_sql`` module defines the expected results of its queries in plain DuckDB SQL, favoring
simplicity over scalability. The tests compare Spark output against these statements; the jobs never use them.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

_WHITESPACE_PATTERN = r"[\p{Z}\t\n\v\f\r\x{85}]"
_WORD_DELIMITER_PATTERN = r"""[\p{Z}\t\n\v\f\r\x{85}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]"""


def with_ctes(ctes: Mapping[str, str], query: str) -> str:
    """Wrap ``query`` in a statement that defines the given CTEs."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM ({query})"
    )


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL timestamp literal."""
    return f"TIMESTAMP '{timestamp}'"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(text: str) -> str:
    """Strip the text and convert it to title case, one character at a time."""
    stripped = f"({strip(text)})"
    cased_char = f"if(i = 1 OR regexp_matches({stripped}[i - 1], '{_WORD_DELIMITER_PATTERN}'), upper({stripped}[i]), lower({stripped}[i]))"
    return f"if({stripped} = '', '', array_to_string(list_transform(range(1, length({stripped}) + 1), lambda i: {cased_char}), ''))"


def round_to_cents(amount: str) -> str:
    """Round half away from zero to two decimal places."""
    return f"round({amount}, 2)::DECIMAL(18,2)"


def sum_or_zero(amount: str) -> str:
    """Sum monetary amounts, returning zero if there are no non-null values."""
    return round_to_cents(f"coalesce(sum({amount}), 0)")


def count_where(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER ({condition})"


def ratio(dividend: str, divisor: str, factor: int = 1) -> str:
    """Divide and round half away from zero to two places, using integers because DuckDB divides decimals as floats."""
    numerator = f"(({dividend}) * 100)::HUGEINT"
    denominator = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    hundredths = f"(abs({numerator}) * {200 * factor} + abs({denominator})) // (2 * abs({denominator}))"
    return f"((sign({numerator}) * sign({denominator}) * ({hundredths}))::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)"


def percent(part: str, whole: str) -> str:
    """Return ``100 * part / whole``, rounded like :func:`ratio`."""
    return ratio(part, whole, factor=100)


def full_days_between(start: str, end: str) -> str:
    """Count the full 24-hour periods between two timestamps, truncating toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"
