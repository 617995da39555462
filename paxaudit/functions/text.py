"""Text Column functions: white space, number parsing, normalization and ordered keyword rules.

All are native Spark expressions (regular expressions run in the JVM, inside whole-stage
code generation); none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space: tab, line feed, vertical tab, form feed, carriage return, the four
#: information separators, space, next line, no-break space, Ogham space mark, the en quad to
#: hair space block, line and paragraph separators, narrow no-break space, medium mathematical
#: space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
#: One white-space character, as a Java regular-expression class.
WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
#: A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: The text written where a question was not put to a respondent.
NOT_APPLICABLE = "Not applicable"
#: Answers that mean "asked, but no usable answer".
REFUSALS = ("NS", "NS/NR", "NS/NR/NA", "Unknown/no answer")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(col_(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or NULL when empty or only white space."""
    return F.nullif(strip_ws(c), F.lit(""))


def parse_number(c: str | Column) -> Column:
    """The trimmed text read as a finite decimal number, else NULL."""
    s = strip_ws(col_(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def normalize_text(c: str | Column) -> Column:
    """NULL to empty, trimmed, lower-cased, white-space runs collapsed; accents kept."""
    s = F.lower(strip_ws(F.coalesce(col_(c), F.lit(""))))
    return F.regexp_replace(s, WS + "+", " ")


def normalize_key(c: str | Column) -> Column:
    """:func:`normalize_text` without trailing dots, the lookup key of code lists."""
    return F.regexp_replace(normalize_text(c), r"\.+$", "")


def plain_words(c: str | Column) -> Column:
    """Lower-case words without accents or punctuation, one space apart: ``"Táxi / ônibus."`` is ``taxi onibus``."""
    unmarked = F.regexp_replace(normalize_text(c), r"\p{M}+", "")
    plain = F.translate(unmarked, "áàâãäéèêëíìîïóòôõöúùûüçñ", "aaaaaeeeeiiiiooooouuuucn")
    return F.trim(F.regexp_replace(plain, "[^a-z0-9]+", " "))


def classify(c: str | Column, classes: Sequence[tuple[str, str]], default: str = "Other") -> Column:
    """The first class one of whose whole words or phrases occurs in the answer, else ``default``.

    ``classes`` holds ``(label, pattern)`` pairs; a pattern is a regular expression over
    :func:`plain_words` that must start and end at word borders, so ``casa`` does not match
    ``casamento``. Blank answers give NULL and the ``Not applicable`` sentinel passes through.
    """

    def first_class(words: Column) -> Column:
        found = F.when(F.lit(False), F.lit(default))
        for label, pattern in classes:
            found = found.when(words.rlike(rf"\b(?:{pattern})\b"), F.lit(label))
        return found.otherwise(F.lit(default))

    # a one-element array, so that the words are worked out once and not per class
    named = F.element_at(F.transform(F.array(plain_words(c)), first_class), 1)
    return (
        F.when(normalize_text(c) == "", F.lit(None).cast("string"))
        .when(normalize_key(c) == NOT_APPLICABLE.lower(), F.lit(NOT_APPLICABLE))
        .otherwise(named)
    )


def map_category(c: str | Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Look up normalized text without trailing dots; a miss gives ``default`` or the trimmed value.

    NULL stays NULL and the ``Not applicable`` sentinel passes through.
    """
    col = F.col(c) if isinstance(c, str) else c
    key = normalize_key(col)
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    miss = F.lit(default) if default is not None else strip_ws(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(key == NOT_APPLICABLE.lower(), F.lit(NOT_APPLICABLE))
        .otherwise(F.coalesce(F.try_element_at(m, key), miss))
    )
