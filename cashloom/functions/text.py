"""Parse single-byte legacy text with built-in Spark expressions.

Spark has no CP866 decoder, so files are parsed as *raw* text (ISO-8859-1), in which each code
point equals the original byte value. Only the retained substrings are then decoded as CP866.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    decode,
    endswith,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from cashloom.functions.columns import ColumnLike, column
from cashloom.functions.money import MONEY

_HIGH_BYTES = bytes(range(0x80, 0x100))

# Number formats in shop reports: unsigned integers, and signed amounts of at most 99999.99.
WHOLE_NUMBER_PATTERN = r"\A[0-9]+\z"
AMOUNT_PATTERN = r"\A-?(?=\.?[0-9])[0-9]{0,5}(\.[0-9]{0,2})?\z"


def raw_lines(content: ColumnLike) -> Column:
    """Split binary file content into an array of raw lines.

    Lines end with LF or CRLF. A trailing newline does not add an empty line, and an empty file
    yields an empty array.
    """
    num_bytes = length(content)
    trailing_newline_length = (
        when(endswith(content, lit(b"\r\n")), 2)
        .when(endswith(content, lit(b"\n")), 1)
        .otherwise(0)
    )
    text = decode(
        substring(content, 1, num_bytes - trailing_newline_length), "ISO-8859-1"
    )
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return when(num_bytes > 0, lines).otherwise(array())


def from_cp866(raw: ColumnLike) -> Column:
    """Decode raw text from CP866 to Unicode."""
    decoded = translate(raw, _HIGH_BYTES.decode("latin-1"), _HIGH_BYTES.decode("cp866"))
    is_ascii = octet_length(raw) == length(raw)
    return when(is_ascii, column(raw)).otherwise(decoded)


def null_if_empty(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def first_word(text: ColumnLike) -> Column:
    """Extract the first space- or tab-delimited word, or an empty string if there is none."""
    return regexp_extract(text, r"[^ \t]+", 0)


def whole_number(field: ColumnLike) -> Column:
    """Parse a space-padded field of digits as a bigint, returning null for anything else."""
    trimmed = trim(field)
    return when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast("bigint"))


def masked_amount(field: ColumnLike) -> Column:
    """Parse a space-padded field as money, returning null unless it matches ``AMOUNT_PATTERN``."""
    trimmed = trim(field)
    return when(trimmed.rlike(AMOUNT_PATTERN), trimmed.try_cast(MONEY))


def clean_code(code: ColumnLike) -> Column:
    """Trim an account code and uppercase its ASCII letters, returning null if it is empty."""
    return null_if_empty(
        translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)
    )


def base_name(path: ColumnLike) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)
