"""Normalize and validate names and email addresses."""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted email address format. In Java, `$` also matches before a single trailing line break.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

_LONG_TEXT_BYTES = 256


@cache
def _combining_marks_pattern() -> str:
    """Build a Java regex that matches characters with a nonzero combining class.

    `\\p{Mn}` is not equivalent: it also matches vowel signs, such as U+0941, that must be preserved.
    """
    combining_marks = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.combining(chr(code_point))
    ]
    ranges = []
    for _, run in groupby(
        enumerate(combining_marks), key=lambda pair: pair[1] - pair[0]
    ):
        code_points = [code_point for _, code_point in run]
        ranges.append(rf"\x{{{code_points[0]:x}}}-\x{{{code_points[-1]:x}}}")
    # The lookahead avoids testing ASCII characters against every range.
    return rf"(?=\P{{ASCII}})[{''.join(ranges)}]"


def strip_accents(text: Column) -> Column:
    """Decompose to NFKD and drop combining marks: ã becomes a and ﬁ becomes fi; ø and ß are unchanged.

    Spark has no Unicode normalization function, so this calls its bundled ICU library, for non-ASCII
    text only. Spark allows such a call in a projection or a filter; select the result before
    grouping or joining on it.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    has_non_ascii = F.octet_length(text) != F.length(text)
    return F.when(
        has_non_ascii, F.regexp_replace(decomposed, _combining_marks_pattern(), "")
    ).otherwise(text)


def normalize_email(email: Column) -> Column:
    """Trim spaces, strip accents and convert to lowercase."""
    return F.lower(strip_accents(F.trim(email)))


def normalize_name(name: Column) -> Column:
    """Trim spaces, strip accents and capitalize each space-separated word. A leading ß is preserved."""
    # initcap would turn a leading ß into Ss. ² is a safe placeholder because NFKD output never contains it.
    escaped = F.replace(F.lower(strip_accents(F.trim(name))), F.lit("ß"), F.lit("²"))
    return F.replace(F.initcap(escaped), F.lit("²"), F.lit("ß"))


def is_email(text: Column) -> Column:
    """Check whether the text matches the email address format; null for null input."""
    # The regex backtracks quadratically on long invalid strings with many dots, so prefilter long input.
    is_long_and_malformed = (F.octet_length(text) > _LONG_TEXT_BYTES) & ~text.rlike(
        r"^[^@\s]++@[^@\s]++$"
    )
    return ~is_long_and_malformed & text.rlike(EMAIL_PATTERN)


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty; never null."""
    return text.isNotNull() & (text != "")


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))
