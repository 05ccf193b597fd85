"""Audit-log reports: scanning, parsing, accounting and command statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import audit as fa
from lakewatch.jobs.common import AUDIT_CTES, LOG_DAY_SQL, SETTINGS, TOKENS_CTE, events, tables
from lakewatch.operators import audit as audit_ops
from lakewatch.operators import usage as usage_ops
from lakewatch.plans.deliveries import DeliveredLog
from lakewatch.session import new_run_dir

_AUDIT = f"WITH {AUDIT_CTES}\n"


def hourly_call_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file system's load per hour and who causes most of it."""
    return audit_ops.hourly_call_load(audit_ops.all_calls(tables(spark, tables_dir).audit_lines))


HOURLY_CALL_LOAD_SQL = _AUDIT + """, calls AS (
  SELECT date, CAST(substr(time, 1, 2) AS INTEGER) AS hour, user
  FROM (SELECT *, string_split(replace(value, chr(9), ' '), ' ')[2] AS time FROM parsed)
  WHERE NOT ends_with(file_name, 'tmp') AND date IS NOT NULL AND cmd IS NOT NULL
    AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{3}')),
by_user AS (
  SELECT date, hour, user, COUNT(*) AS n,
         row_number() OVER (PARTITION BY date, hour ORDER BY user IS NULL, COUNT(*) DESC, user) AS r
  FROM calls GROUP BY date, hour, user)
SELECT date, hour, CAST(SUM(n) AS BIGINT) AS n_calls, COUNT(user) AS n_users,
       MAX(CASE WHEN r = 1 THEN user END) AS top_user,
       MAX(CASE WHEN r = 1 AND user IS NOT NULL THEN n END) AS top_user_calls
FROM by_user GROUP BY date, hour"""


def audit_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw audit-log line with the file it came from."""
    return tables(spark, tables_dir).audit_lines.select("file_name", "value")


AUDIT_LOG_SCAN_SQL = "SELECT file_name, value FROM audit_lines"


def completed_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of finished log files only."""
    return audit_ops.completed_log_files(tables(spark, tables_dir).audit_lines)


COMPLETED_LOG_FILES_SQL = "SELECT file_name, value FROM audit_lines WHERE NOT ends_with(file_name, 'tmp')"


def audit_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its token count, date, command and path."""
    return audit_ops.audit_parse(tables(spark, tables_dir).audit_lines)


AUDIT_PARSE_SQL = _AUDIT + "SELECT file_name, value, n_tokens, date, cmd, path FROM parsed"


def command_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the six tracked commands from finished log files."""
    return events(tables(spark, tables_dir))


COMMAND_FILTER_SQL = _AUDIT + "SELECT date, cmd, path FROM events"


def audit_token_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per token count."""
    return audit_ops.audit_token_layouts(tables(spark, tables_dir).audit_lines)


AUDIT_TOKEN_LAYOUTS_SQL = f"""WITH {TOKENS_CTE}
SELECT CAST(len(t) AS INTEGER) AS n_tokens, COUNT(*) AS n_lines FROM tokens GROUP BY 1"""


def command_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per command name over every parsable line, unfinished files included."""
    return audit_ops.command_name_counts(tables(spark, tables_dir).audit_lines)


COMMAND_NAME_SQL = _AUDIT + "SELECT cmd, COUNT(*) AS n_lines FROM parsed WHERE cmd IS NOT NULL GROUP BY cmd"


def audit_parse_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per directory day and outcome (parsed, or why not)."""
    return audit_ops.audit_parse_outcomes(tables(spark, tables_dir).audit_lines,
                                          SETTINGS.commands)


AUDIT_PARSE_OUTCOMES_SQL = _AUDIT + f"""SELECT {LOG_DAY_SQL} AS log_day,
  CASE WHEN ends_with(file_name, 'tmp') THEN 'tmp_file'
       WHEN n_tokens NOT IN (13, 16) THEN 'layout'
       WHEN cmd IS NULL OR cmd NOT IN ('open', 'create', 'append', 'delete', 'mkdirs', 'rename') THEN 'command'
       WHEN date IS NULL THEN 'bad_date'
       ELSE 'parsed' END AS outcome,
  COUNT(*) AS n_lines
FROM parsed GROUP BY 1, 2"""


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines present more than once in the same file."""
    return audit_ops.duplicate_log_lines(tables(spark, tables_dir).audit_lines)


DUPLICATE_LOG_LINES_SQL = """SELECT file_name, value, COUNT(*) AS copies FROM audit_lines
GROUP BY file_name, value HAVING COUNT(*) >= 2"""


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events held in a directory of another day than their own date."""
    return audit_ops.late_log_lines(tables(spark, tables_dir).audit_lines, SETTINGS.commands)


LATE_LOG_LINES_SQL = _AUDIT + f"""SELECT {LOG_DAY_SQL} AS log_day, date, COUNT(*) AS n_events
FROM events WHERE date IS NOT NULL AND date <> {LOG_DAY_SQL} GROUP BY 1, 2"""


def daily_command_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per day and command across the whole log."""
    return audit_ops.daily_command_totals(events(tables(spark, tables_dir)))


DAILY_COMMAND_TOTALS_SQL = _AUDIT + """SELECT date, cmd, COUNT(*) AS n_events FROM events
WHERE date IS NOT NULL GROUP BY date, cmd"""


def command_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per command over the whole log, before attribution."""
    return audit_ops.command_counts(events(tables(spark, tables_dir)))


COMMAND_COUNTS_SQL = _AUDIT + "SELECT cmd, COUNT(*) AS ccmd FROM events GROUP BY cmd"


def top_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tracked commands."""
    return audit_ops.top_commands(events(tables(spark, tables_dir)), 10)


TOP_COMMANDS_SQL = _AUDIT + """SELECT CAST(row_number() OVER (ORDER BY ccmd DESC, cmd) AS INTEGER) AS rank, cmd, ccmd
FROM (SELECT cmd, COUNT(*) AS ccmd FROM events GROUP BY cmd)
ORDER BY ccmd DESC, cmd LIMIT 10"""


def audit_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten dated events by date, command and path."""
    return audit_ops.audit_preview(events(tables(spark, tables_dir)), 10)


AUDIT_PREVIEW_SQL = _AUDIT + """SELECT date, cmd, path FROM events WHERE date IS NOT NULL
ORDER BY date, cmd, path LIMIT 10"""

LOG_UNION_DIRECTORIES = ("/apps/hdfs_audit_log/20240328/", "/apps/hdfs_audit_log/20240329/",
                         "/apps/hdfs_audit_log/20240330/")


def log_union(spark: SparkSession, tables_dir: str, directories=LOG_UNION_DIRECTORIES
              ) -> DataFrame:
    """Events of several log directories in one table, duplicates included; no directory gives no rows."""
    lines = audit_ops.lines_in_directories(tables(spark, tables_dir).audit_lines, directories)
    return audit_ops.command_filter(lines, SETTINGS.commands)


LOG_UNION_SQL = _AUDIT + """SELECT date, cmd, path FROM events
WHERE starts_with(file_name, '/apps/hdfs_audit_log/20240328/')
   OR starts_with(file_name, '/apps/hdfs_audit_log/20240329/')
   OR starts_with(file_name, '/apps/hdfs_audit_log/20240330/')"""


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log directory day: the run date and the local and remote snapshot dates."""
    lines = tables(spark, tables_dir).audit_lines
    days = lines.select(fa.log_day("file_name").alias("log_day")).where(
        F.col("log_day").isNotNull()).distinct()
    run = F.date_add("log_day", 1)
    return days.select("log_day", run.alias("run_date"), F.date_sub(run, 1).alias("local_date"),
                       F.date_sub(run, 2).alias("remote_date"))


SNAPSHOT_DATE_SQL = f"""SELECT log_day, log_day + 1 AS run_date, log_day AS local_date,
       log_day - 1 AS remote_date
FROM (SELECT DISTINCT {LOG_DAY_SQL} AS log_day FROM audit_lines) WHERE log_day IS NOT NULL"""


def approx_heavy_hitter_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths taking at least 1% of all open calls."""
    return usage_ops.heavy_hitter_paths(events(tables(spark, tables_dir)), "open", 0.01)


def sampled_command_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each command's share of events, estimated from a 10% sample of the log."""
    return usage_ops.sampled_command_mix(tables(spark, tables_dir).audit_lines,
                                         SETTINGS.commands, 0.1, 7)


def redelivered_log_ingest(spark: SparkSession, tables_dir: str, log: DeliveredLog | None = None) -> DataFrame:
    """Events of a log that is shipped in pieces and partly again: each line once, by its latest delivery."""
    log = log or DeliveredLog(spark, f"{new_run_dir(spark, 'delivered_log')}/lines")
    log.ingest(tables(spark, tables_dir).log_deliveries, SETTINGS.commands)
    return log.events()


# The line number travels in front of the file name, so that the common rules apply to the lines that count.
REDELIVERED_LOG_INGEST_SQL = f"""WITH audit_lines AS (
  SELECT line_no || ':' || file_name AS file_name, value FROM log_deliveries
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY delivery_id DESC) = 1),
{AUDIT_CTES}
SELECT regexp_replace(file_name, '^[0-9]+:', '') AS file_name, CAST(split_part(file_name, ':', 1) AS BIGINT) AS line_no, date, cmd, path
FROM events WHERE date IS NOT NULL"""
