"""String expressions for filing text."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    length,
    lit,
    lpad,
    replace,
    substring,
    substring_index,
    when,
)

# The Unicode White_Space characters and the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def one_line(text: Column) -> Column:
    """Replace each line feed with a space and trim leading and trailing whitespace."""
    return strip(replace(text, lit("\n"), lit(" ")))


def unix_line_ends(text: Column) -> Column:
    """Normalize CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to `width`. Unlike `lpad`, this never truncates longer values."""
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def slice_text(text: Column, start: int, stop: int) -> Column:
    """Return the substring from `start` (inclusive) to `stop` (exclusive), as zero-based code point offsets."""
    return substring(text, start + 1, stop - start)


def file_name(path: Column) -> Column:
    """Return the last component of a slash-separated path."""
    return substring_index(path, "/", -1)


def is_alphabetic(token: Column) -> Column:
    """Check whether a cleaned token contains only letters, with no digits or hyphens."""
    return token.rlike(r"\A[a-z]+\z")


def count_words(text: Column) -> Column:
    """Count the words delimited by `WHITESPACE` characters, returning 0 for null text.

    Splitting is several times faster on long texts than `regexp_count`.
    """

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len((value.as_py() or "").split()) for value in texts], pa.int32()
        )

    return arrow_udf(count, "int")(text)
