"""Extract product codes from an export's free-text item field."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CODE = "N/A"

# Valid product codes that have no digits, in order of precedence.
EXCEPTION_CODES = ("TIGIN", "TICAR", "TICHA")

# Standard product code: three to five letters, Unicode digits, and an optional unit suffix.
CODE_PATTERN = r"[A-Za-z]{3,5}\p{Nd}+[A-Za-z]*"


def exception_code(item: Column, codes: Sequence[str] = EXCEPTION_CODES) -> Column:
    """Return the first code, in list order, that is a substring of the item, or null if none is."""
    return F.coalesce(*[F.when(item.contains(code), code) for code in codes])


def pattern_code(item: Column, pattern: str = CODE_PATTERN) -> Column:
    """Return the leftmost regex match in the item, even inside a word, or null if there is none."""
    return F.regexp_substr(item, F.lit(pattern))


def product_code(item: Column) -> Column:
    """Return the item's exception code, falling back to the regex match and then to ``N/A``."""
    # Avoid ``pattern_code``: Spark would evaluate its regex twice as a later ``coalesce`` argument.
    matched_code = F.coalesce(
        exception_code(item), F.regexp_extract(item, CODE_PATTERN, 0)
    )
    return F.coalesce(F.nullif(matched_code, F.lit("")), F.lit(NO_CODE))


def code_rule(item: Column) -> Column:
    """Return the rule that produced the item's code: ``exception``, ``pattern`` or ``none``."""
    return (
        F.when(exception_code(item).isNotNull(), "exception")
        .when(item.rlike(CODE_PATTERN), "pattern")
        .otherwise("none")
    )


def is_cut_code(item: Column) -> Column:
    """Check whether the regex matched only part of a longer word, as in ``SEMOLINA20LB``."""
    extended_match = pattern_code(item, rf"[A-Za-z]?{CODE_PATTERN}\p{{Nd}}?")
    return (code_rule(item) == "pattern") & (extended_match != pattern_code(item))
