"""Column expressions that normalize email addresses and error messages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``translate`` is slow, so skip it for strings without those letters."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def commenter(email: Column | str) -> Column:
    """Normalize an email to a commenter key: trim spaces, lowercase ASCII and map empty to null."""
    trimmed = F.trim(email)
    return F.when(trimmed != "", ascii_lower(trimmed))


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or only spaces, tabs, carriage returns and line feeds."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def first_line(text: Column | str) -> Column:
    return F.regexp_extract(text, r"\A[^\r\n]*+", 0)


def mask_variable_tokens(text: Column, table_name: Column) -> Column:
    """Replace each token that contains a digit or equals the table name with '#'.

    A token is a maximal sequence of ASCII letters, digits and underscores.
    """
    has_table_name = table_name.rlike(r"\A[A-Za-z_]+\z") & text.contains(table_name)
    table_pattern = F.concat(F.lit(r"(?<!\w)"), table_name, F.lit(r"(?!\w)"))
    masked = F.when(
        has_table_name, F.regexp_replace(text, table_pattern, "#")
    ).otherwise(text)
    return F.regexp_replace(masked, r"(?<!\w)[A-Za-z_]*+\d\w*+", "#")
