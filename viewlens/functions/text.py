"""String expressions for messy text: trimming, strict parsing, CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the trending jobs treat as padding.
# Java's String.trim strips exactly this set (space and all control
# characters below it), so country codes like " GB\t" become "GB".
PADDING_CHARS = "".join(chr(code) for code in range(0x21))

# One CSV field: a quoted field ("..." with "" as an escaped quote, closed by
# a lone quote) or an unquoted field that does not start with a quote. The
# quantifiers are possessive so long descriptions cannot overflow the regex
# engine's stack through backtracking.
_QUOTED = '"(?:[^"]++|"")*+"'
_UNQUOTED = '[^,"][^,]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})?"
# A whole field that is a closed quoted field.
QUOTED_FIELD = f"^{_QUOTED}\\z"


def _lit(value: str) -> Column:
    return F.lit(value)


def java_trim(col: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, _lit(PADDING_CHARS))


def drop_trailing_cr(col: Column | str) -> Column:
    """Drop exactly one trailing carriage return, if present."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _lit("\r\\z"), _lit(""))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, VT, FF)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _lit("^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+\\z"), _lit(""))


def parse_bigint_digits(col: Column) -> Column:
    """A string of ASCII digits only, as bigint; null when not digits or too large."""
    return F.when(col.rlike("^[0-9]+\\z"), col.try_cast("bigint"))


def parse_iso_date(col: Column) -> Column:
    """A strict ``yyyy-MM-dd`` calendar date, or null."""
    return F.when(col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"),
                  F.try_to_date(col, "yyyy-MM-dd"))


def csv_line_is_valid(line: Column, n_fields: int) -> Column:
    """True when ``line`` is exactly ``n_fields`` well-formed CSV fields.

    Fields are comma separated; a field starting with a double quote runs to
    the next lone quote ("" inside is one quote) and must be followed by a
    comma or the end; quotes inside unquoted fields are literal.
    """
    pattern = f"^{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\\z"
    return line.rlike(pattern)


def csv_is_well_formed(line: Column) -> Column:
    """True when ``line`` is any number of well-formed CSV fields."""
    return line.rlike(f"^{_FIELD}(?:,{_FIELD})*+\\z")


def csv_ends_in_open_quote(line: Column) -> Column:
    """True when ``line`` is well-formed CSV fields and then a quoted field without its closing quote."""
    return line.rlike(f'^(?:{_FIELD},)*+"(?:[^"]++|"")*+\\z')


def csv_fields(line: Column) -> Column:
    """Raw field texts of a line already checked by :func:`csv_line_is_valid`."""
    return F.regexp_extract_all(F.concat(_lit(","), line),
                                _lit(f",({_QUOTED}|[^,]*+)"), F.lit(1))


def unquote_csv_field(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, _lit('""'), _lit('"'))).otherwise(field)


def duck_trim(expr: str) -> str:
    """DuckDB SQL text trimming characters up to U+0020, for reference queries."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
