"""Helpers to quote and sanitize column and table names that may contain arbitrary characters."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    """Return a top-level column by its literal name. ``F.col`` treats dots as nested access."""
    return F.col(quote_identifier(name))


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``base_name`` until it differs from existing names, ignoring case."""
    existing_lower = {name.lower() for name in existing_names}
    name = base_name
    while name.lower() in existing_lower:
        name += "_"
    return name


def to_unique_identifier(name: str) -> str:
    """Convert any string to a lowercase identifier, with a hash suffix to avoid collisions."""
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:40]
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def to_safe_table_name(name: str) -> str:
    """Convert a string from the data to a valid table name.

    Catalogs are case-insensitive and allow few characters, so names such as ``Posts`` get a hash
    suffix to avoid colliding with ``posts``.
    """
    return (
        name if re.fullmatch(r"[a-z0-9_]{1,100}", name) else to_unique_identifier(name)
    )
