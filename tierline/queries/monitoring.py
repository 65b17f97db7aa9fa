"""Reports and models on the audit table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tierline.queries.shared import union_post_and_comment_reports
from tierline.reports import errors, models, runs, sketches
from tierline.sources.data_folder import DataFolder

TRAIN_BEFORE = datetime(2025, 4, 11, tzinfo=UTC)

_RUNS_CTE = """
    runs AS (
        SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration,
               row_number() OVER (PARTITION BY layer, table_name ORDER BY start_time, audit_id) AS n
        FROM audit_logs)"""


def health_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate runs, failures, record counts and duration by layer and day, with subtotals."""
    return runs.health_rollup(DataFolder(spark, folder).runs)


HEALTH_ROLLUP_SQL = f"""
    WITH {_RUNS_CTE}
    SELECT CASE grouping(layer, run_date) WHEN 0 THEN 'day' WHEN 1 THEN 'layer' ELSE 'all' END
               AS grain,
           layer, run_date, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
           avg((status = 'FAILED')::INT) AS failure_rate,
           coalesce(sum(record_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records,
           avg(duration) FILTER (duration >= 0) AS avg_seconds
    FROM (SELECT *, (start_time AT TIME ZONE 'UTC')::DATE AS run_date FROM runs)
    GROUP BY ROLLUP (layer, run_date)"""


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status, last success and staleness flag for each table and layer."""
    return runs.freshness(DataFolder(spark, folder).runs)


TABLE_FRESHNESS_SQL = f"""
    WITH {_RUNS_CTE}
    SELECT layer, table_name, last(status ORDER BY n) AS last_status, max(start_time) AS last_start,
           last(end_time ORDER BY n) FILTER (status = 'SUCCESS') AS last_success_end,
           last(record_count::BIGINT ORDER BY n) FILTER (status = 'SUCCESS') AS last_record_count,
           max(n) - coalesce(max(n) FILTER (status = 'SUCCESS'), 0) AS runs_since_success,
           coalesce(last_success_end < max(now) - INTERVAL 72 HOURS, true) AS stale
    FROM (SELECT *, max(end_time) OVER () AS now FROM runs) GROUP BY layer, table_name"""


def failure_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive failed runs into incidents, with the first error and time to recovery."""
    return runs.incidents(DataFolder(spark, folder).runs)


FAILURE_INCIDENTS_SQL = f"""
    WITH {_RUNS_CTE},
    counted AS (
        SELECT *, count(*) FILTER (status = 'SUCCESS')
                      OVER (PARTITION BY layer, table_name ORDER BY n) AS successes
        FROM runs),
    incidents AS (
        SELECT first(audit_id ORDER BY n) AS first_audit_id, layer, table_name,
               min(start_time) AS began_at, first(error_message ORDER BY n) AS first_error,
               count(*) AS failed_runs, successes + 1 AS successes
        FROM counted WHERE status = 'FAILED' GROUP BY layer, table_name, successes)
    SELECT i.* EXCLUDE (successes), end_time AS recovered_at,
           (epoch_us(end_time) - epoch_us(began_at)) / 1e6 AS recovery_seconds
    FROM incidents i
    LEFT JOIN (FROM counted WHERE status = 'SUCCESS') USING (layer, table_name, successes)"""


def error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Group error messages after masking numbers, ids and table names and removing stack traces."""
    return runs.error_signatures(DataFolder(spark, folder).runs)


ERROR_SIGNATURES_SQL = r"""
    SELECT layer,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(regexp_extract(error_message, '^[^\r\n]*'), '\w+|\W+'),
               lambda piece: if(regexp_matches(piece, '\d')
                                OR piece = table_name AND regexp_matches(piece, '\w'), '#', piece)
           ), ''), '') AS signature,
           count(*) AS failures, count(DISTINCT table_name) AS tables_hit,
           min(start_time) AS first_seen, max(start_time) AS last_seen
    FROM audit_logs WHERE status = 'FAILED' GROUP BY ALL"""


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs that overlap in time with another run on the same table and layer."""
    return runs.find_overlapping_runs(DataFolder(spark, folder).runs)


OVERLAPPING_RUNS_SQL = """
    WITH timed AS (FROM audit_logs WHERE end_time > start_time)
    SELECT a.audit_id, a.layer, a.table_name, a.start_time, a.end_time, count(*) AS overlapping_runs
    FROM timed a JOIN timed b USING (layer, table_name)
    WHERE a.audit_id != b.audit_id AND a.start_time < b.end_time AND b.start_time < a.end_time
    GROUP BY ALL"""


def task_order(spark: SparkSession, folder: str) -> DataFrame:
    """Match each silver run to the preceding bronze run and report the upstream status."""
    return runs.match_upstream_runs(DataFolder(spark, folder).runs)


_UPSTREAM_JOIN_SQL = """
    SELECT d.audit_id, d.table_name, u.audit_id AS upstream_audit_id,
           (epoch_us(d.start_time) - epoch_us(u.end_time)) / 1e6 AS wait_seconds,
           CASE WHEN u.audit_id IS NULL THEN 'no_upstream'
                WHEN u.status = 'SUCCESS' THEN 'ok' ELSE 'upstream_failed' END AS verdict
    FROM downstream d
    LEFT JOIN upstream u ON u.table_name = d.table_name AND u.end_time <= d.start_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY d.audit_id, d.table_name ORDER BY u.end_time DESC, u.audit_id DESC)"""

TASK_ORDER_SQL = f"""
    WITH downstream AS (FROM audit_logs WHERE layer = 'silver'),
         upstream AS (FROM audit_logs WHERE layer = 'bronze')
    {_UPSTREAM_JOIN_SQL}"""


def gold_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each gold run to the preceding silver runs for posts and comments, with their status."""
    return runs.gold_inputs(DataFolder(spark, folder).runs)


GOLD_INPUTS_SQL = f"""
    WITH downstream AS (SELECT audit_id, unnest(['posts', 'comments']) AS table_name, start_time
                        FROM audit_logs WHERE layer = 'gold'),
         upstream AS (FROM audit_logs WHERE layer = 'silver')
    {_UPSTREAM_JOIN_SQL}"""


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each bronze load against the audit record for its run."""
    data = DataFolder(spark, folder)
    runs_df = data.runs.filter("table_name IN ('posts', 'comments')")
    return runs.reconcile_loads(
        union_post_and_comment_reports(data, runs.loads), runs_df
    )


LOAD_RECONCILIATION_SQL = """
    WITH loads AS (
        SELECT 'posts' AS table_name, ingestion_time, count(*) AS loaded_rows
        FROM bronze_posts GROUP BY 2
        UNION ALL SELECT 'comments', ingestion_time, count(*) FROM bronze_comments GROUP BY 2)
    SELECT l.*, audit_id, record_count::BIGINT AS record_count,
           CASE WHEN audit_id IS NULL THEN 'no_audit' WHEN status != 'SUCCESS' THEN 'run_failed'
                WHEN record_count IS NULL THEN 'no_count'
                WHEN record_count != loaded_rows THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM loads l LEFT JOIN (FROM audit_logs WHERE layer = 'bronze') r
      ON r.table_name = l.table_name AND ingestion_time BETWEEN start_time AND end_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY l.table_name, ingestion_time ORDER BY start_time DESC, audit_id DESC)"""


def slow_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful runs that took over three times the median duration of the previous nine."""
    return runs.find_slow_runs(DataFolder(spark, folder).runs)


SLOW_RUNS_SQL = """
    WITH timed AS (
        SELECT *, epoch_us(end_time) - epoch_us(start_time) AS micros
        FROM audit_logs WHERE status = 'SUCCESS' AND end_time >= start_time)
    SELECT audit_id, layer, table_name, start_time, micros / 1e6 AS run_seconds,
           median(micros) OVER recent / 1e6 AS baseline_seconds
    FROM timed
    WINDOW recent AS (PARTITION BY layer, table_name ORDER BY start_time, audit_id
                      ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 9 AND micros > 3 * median(micros) OVER recent"""


def volume_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful runs with under half or over twice the median volume of the previous nine."""
    return runs.find_volume_anomalies(DataFolder(spark, folder).runs)


VOLUME_SWINGS_SQL = """
    WITH compared AS (
        SELECT audit_id, layer, table_name, start_time, record_count::BIGINT AS record_count,
               median(record_count) OVER recent AS baseline_count
        FROM audit_logs WHERE status = 'SUCCESS' AND record_count IS NOT NULL
        WINDOW recent AS (PARTITION BY layer, table_name ORDER BY start_time, audit_id
                          ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER recent = 9)
    SELECT *, CASE WHEN record_count < baseline_count / 2 THEN 'drop'
                   WHEN record_count > baseline_count * 2 THEN 'surge' END AS swing
    FROM compared WHERE swing IS NOT NULL"""


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of run duration by layer and status."""
    return sketches.duration_quantiles(DataFolder(spark, folder).runs)


def duration_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit a per-layer linear regression of duration on record count and test it on later runs."""
    return models.duration_model(DataFolder(spark, folder).runs, train_before)


DURATION_MODEL_SQL = f"""
    WITH {_RUNS_CTE},
    timed AS (
        SELECT *, start_time < TIMESTAMPTZ '2025-04-11 00:00:00+00' AS trains FROM runs
        WHERE status = 'SUCCESS' AND record_count IS NOT NULL AND duration >= 0),
    lines AS (
        SELECT layer, regr_intercept(duration, record_count) AS fixed_seconds,
               regr_slope(duration, record_count) AS seconds_per_record
        FROM timed WHERE trains GROUP BY 1 HAVING count(DISTINCT record_count) > 1)
    SELECT layer, count(*) FILTER (trains) AS train_runs, count(*) FILTER (NOT trains) AS test_runs,
           fixed_seconds, seconds_per_record,
           avg(abs(fixed_seconds + seconds_per_record * record_count - duration))
               FILTER (NOT trains) AS test_mae
    FROM timed JOIN lines USING (layer) GROUP BY ALL"""


def failure_risk(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the failure probability of recent runs using a model trained on earlier runs."""
    return models.failure_risk(DataFolder(spark, folder).runs, train_before)


def error_families(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each failed run to a cluster of related errors."""
    return errors.error_families(DataFolder(spark, folder).runs)
