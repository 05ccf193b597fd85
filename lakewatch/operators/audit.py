"""Parsing and accounting of audit-log lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import audit as fa
from lakewatch.session import at_most, checkpointed
from lakewatch.settings import DEFAULT


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` once.

    The tokens come out of a one-element ``explode``: a generator that the
    optimizer does not inline into later filters and projections, so each
    line is split exactly once however many fields are read from it.
    """
    return lines.select("*", F.explode(F.array(fa.audit_tokens("value"))).alias("tokens"))


def audit_parse(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``file_name, value, n_tokens, date, cmd, path`` and the columns ``carry`` for every line, repeats kept."""
    fields = fa.parsed_fields(F.col("tokens"))
    return with_tokens(lines).select(
        "file_name", "value", *carry, *[c.alias(n) for n, c in fields.items()])


def events_with_caller(lines: DataFrame, commands=DEFAULT.commands) -> DataFrame:
    """Tracked events of finished log files with the calling ``user`` and client ``ip``."""
    parsed = with_tokens(completed_log_files(lines))
    fields = fa.parsed_fields(F.col("tokens"))
    return (parsed.select(fields["date"].alias("date"), fields["cmd"].alias("cmd"),
                          fields["path"].alias("path"),
                          fa.user_name(F.col("tokens")).alias("user"),
                          fa.client_address(F.col("tokens")).alias("ip"))
            .where(F.col("cmd").isin(*commands)))


def all_calls(lines: DataFrame) -> DataFrame:
    """Dated calls of finished log files, whatever their command and whether allowed or refused.

    ``date, cmd, path, user``, the ``hour`` of day (NULL for a malformed time) and ``refused``.
    """
    tokens = F.col("tokens")
    fields = fa.parsed_fields(tokens)
    time = F.get(tokens, fa.TIME_POSITION)
    hour = F.when(time.rlike(fa.TIME_PATTERN), F.substr(time, F.lit(1), F.lit(2)).cast("int"))
    parsed = with_tokens(completed_log_files(lines)).select(
        fields["date"].alias("date"), fields["cmd"].alias("cmd"), fields["path"].alias("path"),
        fa.user_name(tokens).alias("user"), hour.alias("hour"),
        (F.get(tokens, fa.ALLOWED_POSITION) == "allowed=false").alias("refused"))
    return parsed.where(F.col("date").isNotNull() & F.col("cmd").isNotNull())


def hourly_call_load(calls: DataFrame) -> DataFrame:
    """Calls and users per (date, hour), and the user with most calls (ties: the first by name).

    Counted per user first, so a busy hour or user never meets in one task.
    """
    n, user = F.col("n"), F.col("user")
    by_user = (calls.where(F.col("hour").isNotNull()).groupBy("date", "hour", "user")
               .agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.when(user.isNotNull(), F.struct((-n).alias("less"), user.alias("user"))))
    return (by_user.groupBy("date", "hour")
            .agg(F.sum(n).alias("n_calls"), F.count(user).alias("n_users"), top.alias("top"))
            .select("date", "hour", "n_calls", "n_users", F.col("top.user").alias("top_user"),
                    (-F.col("top.less")).alias("top_user_calls")))


def completed_log_files(lines: DataFrame) -> DataFrame:
    """Lines of finished log files; files whose name ends in ``tmp`` are skipped."""
    return lines.where(~fa.is_unfinished_log("file_name"))


def lines_in_directory(lines: DataFrame, directory: str) -> DataFrame:
    """Lines of the log files under one directory (a ``startswith`` on ``file_name``)."""
    prefix = directory if directory.endswith("/") else directory + "/"
    return lines.where(F.col("file_name").startswith(prefix))


def command_filter(lines: DataFrame, commands=DEFAULT.commands, keep=("date", "cmd", "path")
                   ) -> DataFrame:
    """Events of the tracked commands from finished log files.

    ``keep`` names the output columns; ``file_name`` may be added to it.
    """
    parsed = audit_parse(completed_log_files(lines))
    return parsed.where(F.col("cmd").isin(*commands)).select(*keep)


def audit_token_layouts(lines: DataFrame) -> DataFrame:
    """Number of lines per token count."""
    return (lines.select(F.size(fa.audit_tokens("value")).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_lines")))


def command_name_counts(lines: DataFrame) -> DataFrame:
    """Lines per parsed command name (case kept), all files included."""
    return (audit_parse(lines).where(F.col("cmd").isNotNull())
            .groupBy("cmd").agg(F.count(F.lit(1)).alias("n_lines")))


def parse_outcome(lines: DataFrame, commands=DEFAULT.commands, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``log_day``, its ``outcome`` and the columns ``carry``.

    The first that applies: ``tmp_file``, ``layout`` (not 13 or 16 tokens),
    ``command`` (not a tracked command), ``bad_date``, else ``parsed``.
    """
    p = audit_parse(lines, carry)
    n = F.col("n_tokens")
    outcome = (F.when(fa.is_unfinished_log("file_name"), "tmp_file")
               .when(~n.isin(*fa.LAYOUTS), "layout")
               .when(~F.coalesce(F.col("cmd").isin(*commands), F.lit(False)), "command")
               .when(F.col("date").isNull(), "bad_date")
               .otherwise("parsed"))
    return p.select("file_name", "value", *carry, fa.log_day("file_name").alias("log_day"),
                    "date", "cmd", "path", outcome.alias("outcome"))


def audit_parse_outcomes(lines: DataFrame, commands=DEFAULT.commands) -> DataFrame:
    """Lines per (log_day, outcome)."""
    return (parse_outcome(lines, commands).groupBy("log_day", "outcome")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def duplicate_log_lines(lines: DataFrame, max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """(file_name, value) pairs present at least twice, with their count.

    Most lines of a log occur once. Counting 64-bit hashes first finds those that may
    occur again, so that only their text is held and compared.
    """
    code = F.xxhash64("file_name", "value")
    again = checkpointed(lines.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") >= 2).select("code"))
    if at_most(again, max_broadcast_rows):
        again = F.broadcast(again)
    return (lines.withColumn("code", code).join(again, "code", "left_semi")
            .groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def events_with_log_day(lines: DataFrame, commands=DEFAULT.commands) -> DataFrame:
    """Tracked events with the day of the log directory that holds them."""
    ev = command_filter(lines, commands, keep=("file_name", "date", "cmd", "path"))
    return ev.select(fa.log_day("file_name").alias("log_day"), "date", "cmd", "path")


def late_log_lines(lines: DataFrame, commands=DEFAULT.commands) -> DataFrame:
    """Events whose own date differs from their directory's day, per (log_day, date)."""
    ev = events_with_log_day(lines, commands)
    return (ev.where(F.col("date").isNotNull() & (F.col("date") != F.col("log_day")))
            .groupBy("log_day", "date").agg(F.count(F.lit(1)).alias("n_events")))


def daily_command_totals(events: DataFrame) -> DataFrame:
    """Events per (date, cmd), late lines under their own date."""
    return (events.where(F.col("date").isNotNull()).groupBy("date", "cmd")
            .agg(F.count(F.lit(1)).alias("n_events")))


def command_counts(events: DataFrame) -> DataFrame:
    """Events per command over the whole log (``ccmd``)."""
    return events.groupBy("cmd").agg(F.count(F.lit(1)).alias("ccmd"))


def top_commands(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent commands, ties broken by name, ranked from 1."""
    counts = command_counts(events)
    top = counts.orderBy(F.desc("ccmd"), F.asc("cmd")).limit(k)
    # The ranking window runs over at most k rows, after the top-k.
    w = Window.orderBy(F.desc("ccmd"), F.asc("cmd"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cmd", "ccmd")


def audit_preview(events: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` dated events ordered by date, cmd and path."""
    return (events.where(F.col("date").isNotNull())
            .orderBy("date", "cmd", "path").limit(n))


def lines_in_directories(lines: DataFrame, directories) -> DataFrame:
    """The lines of the files below any of the directories; each line once, none for no directory."""
    below = [F.col("file_name").startswith(f"{d.rstrip('/')}/") for d in directories]
    return lines.where(reduce(or_, below, F.lit(False)))
