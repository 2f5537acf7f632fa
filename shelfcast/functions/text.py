"""Parse and normalize the text fields of an export."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and accounting tools use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_PLAIN_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"
_SCIENTIFIC_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_FORMATTED_CURRENCY = r"^ *+-?\$?(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)? *+\z"


def blank_missing(field: Column) -> Column:
    """Replace the field with null if it exactly matches a missing-value marker, without trimming."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def is_plain_number(field: Column) -> Column:
    """Check whether the field is ASCII digits with optional sign, decimal point and space padding."""
    return field.rlike(_PLAIN_NUMBER)


def plain_number(field: Column) -> Column:
    """Parse a plain decimal number; null if it has commas, an exponent, units or other text."""
    return F.when(is_plain_number(field), field.try_cast("double"))


def parse_number(field: Column) -> Column:
    """Parse a number in plain decimal or scientific notation; null otherwise."""
    return F.when(field.rlike(_SCIENTIFIC_NUMBER), field.try_cast("double"))


def money(field: Column) -> Column:
    """Parse a plain number or a currency amount such as ``-$1,250.00``; null otherwise."""
    numeric_text = F.when(
        field.rlike(_FORMATTED_CURRENCY), F.translate(field, "$,", "")
    )
    return F.coalesce(plain_number(field), numeric_text.try_cast("double"))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(memo: Column) -> Column:
    """Trim the memo and lowercase its ASCII letters; null if the result is empty."""
    return ascii_lower(F.nullif(F.trim(memo), F.lit("")))
