"""Text normalization helpers that return Spark SQL expressions for ``selectExpr`` or ``expr``."""

from collections.abc import Sequence

# Every character with the Unicode property White_Space, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation that delimits words. The apostrophe is excluded.
WORD_PUNCTUATION = r'[](){}/|\<>!?@"^#$&~_,.:;*%+-'

_ESCAPED_PUNCTUATION = "".join(f"\\{char}" for char in WORD_PUNCTUATION)
_WORD_DELIMITER_PATTERN = rf"([{_ESCAPED_PUNCTUATION}\p{{IsWhite_Space}}&&[^ ]])"

# An uppercase letter followed by lowercase letters or apostrophes (\x27); digits and uncased letters match anywhere.
_NORMALIZED_WORD_PATTERN = r"[\p{Lu}\p{Lo}\d][\p{Ll}\p{Lo}\d\x27]*+"
_NORMALIZED_TEXT_PATTERN = (
    rf"\A(?:{_NORMALIZED_WORD_PATTERN}(?:[ {_ESCAPED_PUNCTUATION}]++|\z))++(?<! )\z"
)


def strip(column: str) -> str:
    """Remove leading and trailing Unicode whitespace; by default, Spark's ``trim`` removes only spaces."""
    return f"btrim({column}, '{WHITE_SPACE}')"


def normalize_text(column: str, known: Sequence[str] = ()) -> str:
    """Strip the text and capitalise each word, so that ``" word-of-MOUTH\\n"`` becomes ``"Word-Of-Mouth"``.

    ``initcap`` starts a word only after a blank, so every other word break is lent one for the duration of the call.
    That keeps the expression inside generated code, which splitting into an array of words would not.

    Case mapping is costly and most values need none, so those that are plainly tidy skip it. Where a few tidy values
    make up most of the column, naming them in ``known`` makes that test cheaper still.
    """
    known_literals = ", ".join(map(repr, known))
    is_normalized = (
        f"{column} IN ({known_literals})"
        if known
        else f"{column} RLIKE r'{_NORMALIZED_TEXT_PATTERN}'"
    )
    padded = f"regexp_replace({strip(column)}, r'{_WORD_DELIMITER_PATTERN}', '$1 ')"
    return f"if({is_normalized}, {column}, regexp_replace(initcap({padded}), r'{_WORD_DELIMITER_PATTERN} ', '$1'))"
