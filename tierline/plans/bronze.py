"""Bronze layer: append raw records with ingestion metadata to date-partitioned history tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tierline.functions.names import to_safe_table_name
from tierline.lakehouse import Lakehouse
from tierline.plans.audit import append_audit_rows, audited
from tierline.schemas import (
    BRONZE,
    FAILED,
    INGESTION_DATE,
    SUCCESS,
    with_ingestion_fields,
)
from tierline.session import run_concurrently
from tierline.sources.fetch import fetch_urls
from tierline.sources.inference import MAX_COLUMNS, observe_field_types, record_schema
from tierline.sources.landing import (
    corrupt_lines,
    valid_records,
    parse_lines,
    read_lines,
)
from tierline.sources.responses import (
    ParsedResponses,
    validate_responses,
    filter_by_table,
)
from tierline.sources.tables import Table, rebalance_by_partition
from tierline.staging import cached, iter_row_chunks, materialize, materialize_and_count

DATE_PARTITION_COLUMNS = (INGESTION_DATE,)
WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")
FETCH_OUTCOMES = "fetch_outcomes"

# Above this many endpoints, partitioning the responses once is cheaper than a scan per endpoint.
MAX_RESCANS = 6

# Error messages written to the audit table for failed loads and fetches.
NO_DATA_MESSAGE = "No data fetched from API"
INVALID_PAYLOAD_MESSAGE = "The response is not an array of objects"
TYPE_MISMATCH_MESSAGE = (
    "An id or another declared field in the response has the wrong type"
)

logger = logging.getLogger(__name__)


class NoDataError(ValueError):
    """Raised when no response contains loadable records."""

    def __init__(self) -> None:
        super().__init__(NO_DATA_MESSAGE)


def ingest(
    lake: Lakehouse,
    source: DataFrame | str | Sequence[str],
    table_name: str,
    schema: StructType | None = None,
    mode: str = "append",
    *,
    endpoint: str | None = None,
    keep_new_fields: bool | Collection[str] = False,
    id_fields: Sequence[str] = (),
    id_columns: Sequence[str] = (),
    lineage: bool = False,
    load_id: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> int:
    """Load one endpoint into a bronze table of ``lake``, and return the number of rows loaded.

    source: fetched responses, or the URLs of the pages to fetch.
    schema: the fields to keep. If omitted, the schema is inferred from all records.
    mode: a Spark write mode. A load that finds no data fails and overwrites nothing.
    endpoint: the ``table_name`` to filter responses by, if it differs from the target table.
    keep_new_fields: infer and keep fields missing from ``schema``: True for all, or a collection
        of names. Each field, nested or not, is added by the first load that has a value for it.
    id_fields: JSON fields that must be 64-bit integers or null, or the response is rejected.
    id_columns: the subset of ``id_fields`` that get a column even if no record contains them.
    lineage: track each record's source response and its position in that response.
    load_id: makes an append idempotent. Rerunning with the same id adds no rows.
    max_columns: the maximum number of columns in an inferred schema.
    """
    endpoint = table_name if endpoint is None else endpoint
    table = lake.bronze(table_name)
    with audited(lake, BRONZE, table_name) as run:
        if not isinstance(source, DataFrame):
            urls = [source] if isinstance(source, str) else source
            source = fetch_urls(lake.spark, endpoint, urls)
        responses = filter_by_table(source, endpoint)
        if schema is None or keep_new_fields:
            observed = dict.fromkeys(id_columns, LongType())
            observed |= observe_field_types(responses, id_fields, max_columns)
            if isinstance(keep_new_fields, Collection):
                observed = {
                    name: observed[name] for name in observed if name in keep_new_fields
                }
            schema = record_schema(observed, schema, _stored_schema(table))
        parsed = ParsedResponses(responses, schema, id_fields)
        try:
            run.record_count = _load_records(
                table, parsed.records(lineage), mode, load_id
            )
        except NoDataError as error:
            cause_counts = parsed.verdicts().groupBy("cause").count()
            error.add_note(f"Responses by cause: {dict(cause_counts.collect())}")
            raise
    return run.record_count


@dataclass(frozen=True)
class LoadedEndpoint:
    """An ingested endpoint with its bronze table name and inferred schema."""

    name: str
    table_name: str
    schema: StructType


def ingest_all_endpoints(
    lake: Lakehouse,
    responses: DataFrame,
    id_fields: Sequence[str] = (),
    lineage: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> list[LoadedEndpoint]:
    """Append each endpoint's records to its own bronze table, using an inferred schema.

    An endpoint that has no data or otherwise fails is audited as FAILED and omitted from the
    result. The remaining endpoints are still loaded.
    """
    names, count = materialize_and_count(responses.select("table_name").distinct())
    get_responses = (
        _stage_by_endpoint(responses) if count > MAX_RESCANS else lambda _: responses
    )

    def load_endpoint(name: str) -> LoadedEndpoint | None:
        table = lake.bronze(to_safe_table_name(name))
        endpoint_df = filter_by_table(get_responses(name), name)
        try:
            with audited(lake, BRONZE, table.name) as run:
                observed = observe_field_types(endpoint_df, id_fields, max_columns)
                schema = record_schema(observed, stored=_stored_schema(table))
                records = ParsedResponses(endpoint_df, schema, id_fields).records(
                    lineage
                )
                run.record_count = _load_records(table, records, "append")
        except Exception as error:
            logger.warning("Loading the endpoint %r failed: %s", name, error)
            return None
        return LoadedEndpoint(name, table.name, schema)

    results = []
    for chunk in iter_row_chunks(names):
        results += run_concurrently(
            lake.spark, *(partial(load_endpoint, name) for (name,) in chunk)
        )
    return sorted(filter(None, results), key=lambda endpoint: endpoint.name)


def _stage_by_endpoint(responses: DataFrame) -> Callable[[str], DataFrame]:
    """Stage responses partitioned by endpoint hash, and return a partition-pruning reader."""
    hashed = responses.withColumn("name_hash", F.hash("table_name"))
    staged = materialize(
        rebalance_by_partition(hashed, "name_hash"), partition_by=["name_hash"]
    )
    return lambda name: staged.filter(F.col("name_hash") == F.hash(F.lit(name)))


def _stored_schema(table: Table) -> StructType | None:
    return table.read().schema if table.exists() else None


def _load_records(
    table: Table, records: DataFrame, mode: str, load_id: str | None = None
) -> int:
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}"
        )
    if mode == "overwrite":
        if records.isEmpty():
            raise NoDataError
        return table.overwrite(records, DATE_PARTITION_COLUMNS)
    if mode != "append" and table.exists():
        if mode == "ignore":
            return 0
        raise FileExistsError(f"{table} already exists")
    row_count = table.append(records, DATE_PARTITION_COLUMNS, load_id)
    if not row_count:
        raise NoDataError
    return row_count


def ingest_landing_folder(
    lake: Lakehouse,
    folder: str,
    table_name: str,
    schema: StructType,
    run_time: datetime | None = None,
) -> int:
    """Append a folder of JSON Lines files, routing corrupt lines to ``<table_name>_corrupt``."""
    table = lake.bronze(table_name)
    ingestion_time = F.lit(run_time or datetime.now(UTC))
    with audited(lake, BRONZE, table_name) as run:
        # All rows share one date partition, so insert them without shuffling by date.
        table.accommodate(with_ingestion_fields(schema), DATE_PARTITION_COLUMNS)
        with cached(
            parse_lines(read_lines(lake.spark, folder), schema, ingestion_time)
        ) as parsed:
            run.record_count, _ = run_concurrently(
                lake.spark,
                partial(table.insert, valid_records(parsed)),
                partial(corrupt_table(lake, table_name).append, corrupt_lines(parsed)),
            )
    return run.record_count


def corrupt_table(lake: Lakehouse, table_name: str) -> Table:
    return lake.bronze(f"{table_name}_corrupt")


def fetch_outcomes(validation_results: DataFrame) -> DataFrame:
    """Build one bronze audit row per fetch, with extra ``response_id`` and ``cause`` columns."""
    return validation_results.selectExpr(
        "concat('fetch-', response_id) AS audit_id",
        f"'{BRONZE}' AS layer",
        "table_name",
        f"if(cause IS NULL, '{SUCCESS}', '{FAILED}') AS status",
        "record_count",
        "fetched_at AS start_time",
        "fetched_at AS end_time",
        f"""CASE WHEN cause IS NULL THEN ''
                 WHEN cause = 'not_records' THEN '{INVALID_PAYLOAD_MESSAGE}'
                 WHEN cause = 'bad_id' THEN '{TYPE_MISMATCH_MESSAGE}'
                 ELSE '{NO_DATA_MESSAGE}' END AS error_message""",
        "response_id",
        "cause",
    )


def audit_fetches(lake: Lakehouse, responses: DataFrame) -> None:
    """Append one audit row per response, and record its cause in the ``fetch_outcomes`` table."""
    with cached(fetch_outcomes(validate_responses(responses))) as outcomes:
        run_concurrently(
            lake.spark,
            partial(lake.config(FETCH_OUTCOMES).append, outcomes),
            partial(append_audit_rows, lake, outcomes),
        )
