"""Reports on posts, comments, fetches and runs, implemented as DataFrame transformations.

Arguments called ``posts`` and ``comments`` hold one row per id, like the clean tables. Arguments
called ``history`` hold every version, like the bronze tables. ``runs`` is the audit table.
"""
