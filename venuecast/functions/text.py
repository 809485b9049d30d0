"""Text and attribute cleaning as Column expressions.

All parsing uses the ``try_*`` family so that malformed values become null
under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaned attribute texts that mean "no value".
MISSING_TOKENS = ["", "na", "null", "none_selected"]

# Cleaned texts read as true / false by ``parse_flag``.
TRUE_TOKENS = ["true", "yes", "1", "t"]
FALSE_TOKENS = ["false", "no", "0", "f"]

# A word: letters, digits or underscore, where an apostrophe (straight or
# curly) or a period between two word characters stays inside the word.
# This follows Unicode word-boundary rules closely enough that "don't",
# "café" and "food.great" remain single tokens.
WORD_PATTERN = r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*"

# The shape a token needs to be matched against a lexicon.
LEXICON_TOKEN_SHAPE = r"^[a-z]+$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_attr(c: str | Column) -> Column:
    """Normalise an attribute string: lower case, drop ``u'`` and ``'``, trim;
    the texts in MISSING_TOKENS become null."""
    x = F.trim(F.replace(F.replace(F.lower(as_col(c)), F.lit("u'"), F.lit("")),
                         F.lit("'"), F.lit("")))
    return F.when(x.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(x)


def wifi_level(c: str | Column) -> Column:
    x = clean_attr(c)
    return (F.when(x.contains("free"), "free")
            .when(x.contains("paid"), "paid")
            .when(x == "no", "no"))


def alcohol_level(c: str | Column) -> Column:
    x = clean_attr(c)
    return (F.when(x == "none", "none")
            .when(x.contains("wine"), "beer_and_wine")
            .when(x.contains("full"), "full_bar"))


def noise_level(c: str | Column) -> Column:
    x = clean_attr(c)
    return (F.when(x.contains("quiet"), "quiet")
            .when(x.contains("average"), "average")
            .when(x == "loud", "loud")
            .when(x.contains("very"), "very_loud"))


def parse_flag(c: str | Column) -> Column:
    """Boolean-like text to 1 / 0 / null."""
    x = clean_attr(c)
    return (F.when(x.isin(TRUE_TOKENS), 1)
            .when(x.isin(FALSE_TOKENS), 0)
            .otherwise(F.lit(None)).cast("int"))


def try_double(c: str | Column) -> Column:
    """Numeric text to double, null when not numeric (blanks tolerated)."""
    return F.trim(as_col(c)).try_cast("double")


def try_int(c: str | Column) -> Column:
    return F.trim(as_col(c)).try_cast("int")


def squish(c: str | Column) -> Column:
    """Replace CR, LF and every white-space run by one blank, then trim."""
    return F.trim(F.regexp_replace(as_col(c), r"\s+", " "))


def word_count(c: str | Column) -> Column:
    """Number of maximal non-white-space runs; 0 for null text."""
    return F.coalesce(F.regexp_count(as_col(c), F.lit(r"\S+")), F.lit(0)).cast("int")


def words(c: str | Column) -> Column:
    """Array of lower-cased word tokens of a text (empty for null)."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(as_col(c)), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def list_items(c: str | Column, sep: str = ",") -> Column:
    """Split a delimited list, trim the pieces and drop empty ones."""
    parts = F.split(as_col(c), sep)
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def any_substring(c: str | Column, terms: list[str]) -> Column:
    """True when the text contains any of ``terms`` (plain substrings,
    case-insensitive)."""
    low = F.lower(as_col(c))
    out = F.lit(False)
    for t in terms:
        out = out | low.contains(t.lower())
    return out
