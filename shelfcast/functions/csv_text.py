"""Column expressions implementing the CSV grammar shared by all readers.

- A record ends at an unquoted LF or CRLF, or at end of file. The file's final line ending, which
  may be a lone CR, is never data. Any other lone CR is data.
- Empty lines outside quotes are skipped. A line containing only spaces is a record.
- A quote opens only at the start of a field, so the quote in ``12" pan`` is literal. Inside quotes,
  a doubled quote is an escaped quote. Text after the closing quote is part of the field.
- A leading byte order mark is ignored, and backslash is not an escape character.
- A file is *CR-delimited* if its header ends in a lone CR. Readers split such files on CR first.

Spark's CSV reader is not used because it requires one schema for all files, and because it handles
line endings and blank lines differently depending on whether a file is splittable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD_IN_FILE = (
    r'(?<=\A|\A\ufeff|[,\n])"(?:[^"\r\n]++|""|(?!\r?\n?\z)[\r\n])*+"?'
)
_RECORD = rf'(?!\A\ufeff)(?:[^"\r\n]++|{_QUOTED_FIELD_IN_FILE}|"|\r(?!\n|\z))++'
_LINE_ENDS = r"(?:\r?\n)*+"
_ENDS_IN_QUOTES = rf'\A(?:[^"]++|(?<=[^,])"|{_QUOTED_FIELD_PREFIX}")*+"'
_FIELD = rf',((?:{_QUOTED_FIELD_PREFIX}"?)?+[^,]*+)'
_QUOTING = r'(?s)\A"|\G(?!\A)([^"]*+)"(?:(")|(.*))'
_CR_TERMINATED_HEADER = (
    rf'\A\ufeff?+\r*+(?:[^"\r\n]++|{_QUOTED_FIELD_IN_FILE}|")++\r++[^\n]'
)


def has_cr_line_endings(file_prefix: Column) -> Column:
    """Check whether a file prefix has a lone CR between the header and the first record."""
    return file_prefix.rlike(_CR_TERMINATED_HEADER)


def normalize_line_endings(content: Column) -> Column:
    """Convert all line endings to LF, even inside quotes, if the file is CR-delimited."""
    return F.when(
        has_cr_line_endings(content), F.regexp_replace(content, r"\r\n?", "\n")
    ).otherwise(content)


def split_records(content: Column) -> Column:
    """Split file content into raw records, header first, without line endings."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Extract the header record without splitting the rest of the file; null for an empty file."""
    return F.regexp_substr(content, F.lit(_RECORD))


def count_line_feeds(text: Column) -> Column:
    """Count the LF characters in a string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))


def records_by_line(content: Column) -> Column:
    """Map each physical line to the ``number`` and ``text`` of the record starting on it, or null.

    The header is record 0.
    """

    def expand_to_lines(record: Column, index: Column) -> Column:
        first_line = F.struct(index.alias("number"), record["text"].alias("text"))
        padding = F.array_repeat(F.lit(None), count_line_feeds(record["ended"]) - 1)
        return F.concat(F.array(first_line), padding)

    terminated_records = F.regexp_extract_all(content, F.lit(_RECORD + _LINE_ENDS), 0)
    records = F.arrays_zip(
        split_records(content).alias("text"), terminated_records.alias("ended")
    )
    leading_blanks = count_line_feeds(
        F.regexp_extract(content, rf"\A\ufeff?{_LINE_ENDS}", 0)
    )
    return F.concat(
        F.array_repeat(F.lit(None), leading_blanks),
        F.flatten(F.transform(records, expand_to_lines)),
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field, so the record continues on the next line."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), text.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def strip_trailing_cr(text: Column) -> Column:
    """Remove the trailing CR, if any, from a record that was split at an LF or at end of file."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        unquoted_field = F.regexp_replace(field, _QUOTING, "$1$2$3")
        return F.when(field.startswith('"'), unquoted_field).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    unquoted_fields = F.transform(raw_fields, unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def join_fields(fields: Column) -> Column:
    """Serialize a string array as a CSV record, quoting as needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted_field = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted_field).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",", null_replacement="")
