"""Shared column expressions and naming helpers. Nothing here reads or writes data."""
