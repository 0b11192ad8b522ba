"""Column expressions shared by the jobs; all run JVM-side in generated code."""

from viewlens.functions.text import (
    java_trim, drop_trailing_cr, strip_whitespace, parse_bigint_digits, parse_iso_date,
    csv_line_is_valid, csv_fields, unquote_csv_field,
)

__all__ = [
    "java_trim", "drop_trailing_cr", "strip_whitespace", "parse_bigint_digits", "parse_iso_date",
    "csv_line_is_valid", "csv_fields", "unquote_csv_field",
    
]
