"""Command-line interface with one subcommand per layer, so any scheduler can run them as tasks."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.lakehouse import Lakehouse
from tierline.operators.split import SplitRules
from tierline.plans import bronze, gold, maintenance, removal, silver, workflow
from tierline.queries import all_queries
from tierline.schemas import COMMENT_SCHEMA, POST_SCHEMA, PROFILE_SCHEMA
from tierline.session import build_session
from tierline.sources.fetch import Getter, fetch_urls, http_get
from tierline.sources.landing import read_saved_responses
from tierline.sources.responses import filter_by_urls

DECLARED_SCHEMAS = {
    "posts": POST_SCHEMA,
    "comments": COMMENT_SCHEMA,
    "profiles": PROFILE_SCHEMA,
}

LAKEHOUSE_OPTIONS = (
    "catalog",
    "bronze_schema",
    "silver_schema",
    "gold_schema",
    "config_schema",
    "audit_table",
    "format",
    "location",
)


def main(argv: Sequence[str] | None = None, get: Getter = http_get) -> None:
    """Run one subcommand. Job failures are audited before the exception terminates the process.

    ``get`` fetches a page; pass your own for authentication or retries.
    """
    options = _build_parser().parse_args(argv, Namespace(get=get))
    options.command(options)


def _bronze(options: Namespace) -> None:
    """Load JSON records into a bronze table."""
    lake = _build_lakehouse(options)
    schema = _resolve_record_schema(options.fields)
    if options.lines:
        if schema is None:
            raise SystemExit("--lines needs --fields")
        row_count = bronze.ingest_landing_folder(
            lake, options.lines, options.table, schema
        )
    else:
        responses_df = _load_responses(lake.spark, options)
        row_count = bronze.ingest(
            lake,
            responses_df,
            options.table,
            schema,
            options.mode,
            id_fields=options.id_fields,
        )
    print(f"Loaded {row_count} rows into {lake.bronze(options.table)}")


def _silver(options: Namespace) -> None:
    """Split a bronze table into clean, quarantined and duplicate rows."""
    rules = SplitRules(
        options.key, options.required, validate_first=options.validate_first
    )
    print(
        silver.refine(
            _build_lakehouse(options), options.table, rules=rules, run_id=options.run_id
        )
    )


def _gold(options: Namespace) -> None:
    """Count posts per user, comments per post and comments received per user."""
    for gold_df in gold.aggregate(
        _build_lakehouse(options), options.posts_table, options.comments_table
    ):
        gold_df.show()


def _workflow(options: Namespace) -> None:
    """Run bronze, silver and gold for the given sources, or for stored posts and comments."""
    table_args = options.source, options.key, options.required
    urls, keys, required = (
        {name: values for name, *values in entries} for entries in table_args
    )
    if not (urls or options.responses) or not all([*urls.values(), *keys.values()]):
        raise SystemExit(
            "Give stored responses or sources, a URL per source and a column per key"
        )
    if unknown_sources := (keys.keys() | required.keys()) - urls.keys():
        raise SystemExit(f"No --source is called {', '.join(sorted(unknown_sources))}")
    lake = _build_lakehouse(options)
    stored_df = (
        lake.spark.read.parquet(options.responses) if options.responses else None
    )

    def build_source(name: str) -> workflow.Source:
        if stored_df is None:
            responses_df = fetch_urls(lake.spark, name, urls[name], options.get)
        else:
            responses_df = filter_by_urls(stored_df, name, urls[name])
        return workflow.Source.inferred(
            name, responses_df, keys.get(name, ["id"]), required.get(name)
        )

    tables = options.posts_table, options.comments_table
    if urls:
        result = workflow.run_sources(
            lake, list(map(build_source, urls)), *tables, options.run_id
        )
    else:
        result = workflow.run_workflow(lake, stored_df, *tables, run_id=options.run_id)
    for gold_df in result:
        gold_df.show()


def _compact(options: Namespace) -> None:
    """Compact small files in the closed date partitions of a bronze table."""
    lake = _build_lakehouse(options)
    target_bytes = options.target_mb << 20
    print(
        f"Rewrote {len(maintenance.compact(lake, options.table, options.before, target_bytes))} days"
    )


def _rollback(options: Namespace) -> None:
    """Roll back failed loads in a bronze table and repair the silver tables."""
    rules = SplitRules(
        options.key, options.required, validate_first=options.validate_first
    )
    removed_count = removal.roll_back_failed_loads(
        _build_lakehouse(options), options.table, rules
    )
    print(f"Removed {removed_count} rows")


def _erase(options: Namespace) -> None:
    """Erase accounts and their content from every layer."""
    lake = _build_lakehouse(options)
    print(
        f"Erased {removal.erase_accounts(lake, lake.spark.read.parquet(options.requests))} rows"
    )


def _query(options: Namespace) -> None:
    """Run a built-in job or report on a directory of Parquet tables."""
    result_df = all_queries()[options.name](build_session(), options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list(_: Namespace) -> None:
    """List the built-in jobs and reports."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_lakehouse(options: Namespace) -> Lakehouse:
    return Lakehouse(
        build_session(), **{name: vars(options)[name] for name in LAKEHOUSE_OPTIONS}
    )


def _resolve_record_schema(name_or_ddl: str | None) -> StructType | None:
    if name_or_ddl is None:
        return None
    return DECLARED_SCHEMAS.get(name_or_ddl) or StructType.fromDDL(name_or_ddl)


def _load_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.url:
        return fetch_urls(spark, options.table, options.url, options.get)
    if options.files:
        return read_saved_responses(spark, options.files, options.table)
    return spark.read.parquet(options.responses)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tierline", description="Refine fetched JSON into audited tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], uses_lakehouse: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        for option in LAKEHOUSE_OPTIONS if uses_lakehouse else ():
            flag = f"--{option.replace('_', '-')}"
            default = getattr(Lakehouse, option)
            command.add_argument(flag, default=default, help="default: %(default)s")
        return command

    command = add_command("bronze", _bronze)
    command.add_argument("table")
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", nargs="+", help="pages to fetch")
    source.add_argument("--responses", help="a Parquet table of fetched responses")
    source.add_argument(
        "--files", help="a folder of files that each hold one JSON array"
    )
    source.add_argument(
        "--lines", help="a folder of JSON Lines files, which are always appended"
    )
    command.add_argument(
        "--fields", help="posts, comments, profiles or DDL; inferred by default"
    )
    command.add_argument(
        "--id-fields", nargs="+", default=[], help="fields that must be integers"
    )
    command.add_argument("--mode", choices=bronze.WRITE_MODES, default="append")

    def add_command_with_rules(
        name: str, handler: Callable[[Namespace], None]
    ) -> ArgumentParser:
        command = add_command(name, handler)
        command.add_argument("table")
        command.add_argument("--key", nargs="+", default=["id"], help="default: id")
        command.add_argument("--required", nargs="*", help="default: all columns")
        command.add_argument("--validate-first", action="store_true")
        return command

    command = add_command_with_rules("silver", _silver)
    command.add_argument(
        "--run-id", help="repeat an id to replace the rows of that run"
    )

    command = add_command("gold", _gold)
    command.add_argument("--posts-table", default="posts_clean")
    command.add_argument("--comments-table", default="comments_clean")

    command = add_command("workflow", _workflow)
    command.add_argument(
        "responses", nargs="?", help="a Parquet table to use instead of fetching"
    )
    for flag, metavar, help_text in (
        (
            "--source",
            "URL",
            "a table and its pages, or the endings of their stored URLs",
        ),
        ("--key", "COLUMN", "a table and its key; default: id"),
        ("--required", "COLUMN", "a table and its required columns; default: all"),
    ):
        kwargs = {
            "action": "append",
            "nargs": "+",
            "default": [],
            "metavar": ("TABLE", metavar),
        }
        command.add_argument(flag, help=help_text, **kwargs)
    command.add_argument(
        "--posts-table", default="posts", help="what gold takes as posts"
    )
    command.add_argument(
        "--comments-table", default="comments", help="what gold takes as comments"
    )
    command.add_argument(
        "--run-id", help="repeat an id to restart that run where it failed"
    )

    command = add_command("compact", _compact)
    command.add_argument("table")
    command.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first open day"
    )
    command.add_argument(
        "--target-mb", type=int, default=128, help="default: %(default)s"
    )

    add_command_with_rules("rollback", _rollback)

    command = add_command("erase", _erase)
    command.add_argument("requests", help="a Parquet table with the column userid")

    command = add_command("query", _query, uses_lakehouse=False)
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("folder")
    command.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )

    add_command("list", _list, uses_lakehouse=False)
    return parser
