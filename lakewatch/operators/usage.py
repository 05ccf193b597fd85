"""Usage counts per table, day and command, and reports built on them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import paths
from lakewatch.operators.attribution import segment_access_counts
from lakewatch.operators.audit import command_filter
from lakewatch.operators.storage import outside_of
from lakewatch.session import checkpointed, key_side
from lakewatch.settings import DEFAULT

COUNT_COLUMNS = ["date", "db", "table_name", "location", "cmd", "cmdcount"]


def table_access_counts(events: DataFrame, snapshot: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                        max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Attributed events per (date, db, table_name, cmd), with the stored location."""
    return segment_access_counts(events, snapshot, fs_prefix, max_broadcast_rows).select(
        *COUNT_COLUMNS)


def salted_access_counts(attributed: DataFrame, hot=("open",), buckets: int = 200,
                         seed: int = 17) -> DataFrame:
    """The same counts, with each hot command spread over ``buckets`` random sub-keys.

    The first aggregation counts by keys plus salt, the second sums the
    buckets away, so no salted command name survives and the counts equal an
    unsalted count whatever the random split.
    """
    keys = ["date", "db", "table_name", "location", "cmd"]
    salt = F.when(F.col("cmd").isin(*hot), F.floor(F.rand(seed) * buckets)).otherwise(F.lit(0))
    return (attributed.withColumn("salt", salt)
            .groupBy(*keys, "salt").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*keys).agg(F.sum("n").cast("bigint").alias("cmdcount")))


def size_enrichment(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add this run's ``filesize`` by exact location; counts of unsized locations drop.

    ``sizes`` has one row per location, so every count row appears at most once.
    """
    return counts.join(sizes.select("location", "filesize"), "location").select(
        "date", "db", "table_name", "location", "cmd", "cmdcount", "filesize")


def touched_keys(events: DataFrame, keys: DataFrame,
                 max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Distinct table keys that some event path equals or lies below.

    With a small key set, each event's prefixes are filtered against the
    broadcast keys right after the scan and only surviving keys are
    de-duplicated (map-side first), so no per-path data is shuffled.
    Otherwise distinct paths are formed first and then joined.
    """
    k = keys.select("key").where(F.col("key").isNotNull()).distinct()
    small, lo, hi = key_side(k, "key", max_broadcast_rows)
    ev = events.select("path").where(F.col("path").isNotNull())
    if small:
        return (paths.explode_prefixes(ev, "path", "key", lo, hi).select("key")
                .join(F.broadcast(k), "key", "left_semi").distinct())
    exploded = paths.explode_prefixes(ev.distinct(), "path", "key", lo, hi).select("key")
    return exploded.join(k, "key", "left_semi").distinct()


def idle_tables(existence: DataFrame, events: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Kept tables with no event at or below their location during the whole log."""
    with_key = existence.withColumn("key", paths.log_path_key("location", fs_prefix))
    touched = touched_keys(events, with_key, max_broadcast_rows)
    return (with_key.join(touched, "key", "left_anti")
            .select("db", "table_name", "location", "filesize"))


def unattributed_paths(events: DataFrame, kept: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                       max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Distinct event paths under no kept location, with their event count."""
    per_path = events.groupBy("path").agg(F.count(F.lit(1)).alias("n_events"))
    keys = kept.select(paths.log_path_key("location", fs_prefix).alias("key"))
    return outside_of(per_path, keys, max_broadcast_rows).select("path", "n_events")


def _ranked(df: DataFrame, order: list, k: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *cols)


def top_accessed_tables(counts: DataFrame, cmd: str = "open", k: int = 20) -> DataFrame:
    """The ``k`` tables with most ``cmd`` events over all dates."""
    totals = (counts.where(F.col("cmd") == cmd).groupBy("db", "table_name")
              .agg(F.sum("cmdcount").cast("bigint").alias("n_open")))
    return _ranked(totals, [F.desc("n_open"), F.asc("db"), F.asc("table_name")], k,
                   ["db", "table_name", "n_open"])


def table_first_last_access(counts: DataFrame) -> DataFrame:
    """First and last day each table was touched, on how many days, how often."""
    return counts.groupBy("db", "table_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
        F.sum("cmdcount").cast("bigint").alias("n_events"))


def database_access_daily(counts: DataFrame) -> DataFrame:
    """Daily counts per database and command, with the number of tables touched."""
    return counts.groupBy("date", "db", "cmd").agg(
        F.sum("cmdcount").cast("bigint").alias("cmdcount"),
        F.count_distinct("table_name").alias("n_tables"))


def approx_distinct_paths(attributed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct paths per (date, db, table_name).

    A DataSketches HLL sketch per group: small groups are counted exactly in
    its list mode, large ones within about 1% at ``lg_config_k = 14``.  The
    sketch is built map-side and merged after the shuffle, so a hot table
    costs one bounded sketch per task.
    """
    return (attributed.groupBy("date", "db", "table_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("path", lg_config_k))
                 .cast("bigint").alias("approx_paths")))


def heavy_hitter_paths(events: DataFrame, cmd: str = "open", share: float = 0.01,
                       error: float = 0.001) -> DataFrame:
    """Paths taking at least ``share`` of all ``cmd`` events, with estimated counts.

    One aggregate with Spark's mergeable frequent-items sketch: every task keeps a
    bounded number of counters, so events and rare paths never cross the shuffle.
    Tracking ``10 / error`` items keeps estimates within ``error / 2`` of all events.
    Reporting those of at least ``(share - error)`` then returns every path at or
    above ``share`` and none below ``share - 2 * error``.
    """
    least = share - error
    sketch = f"approx_top_k(path, {math.ceil(1 / least) + 1}, {math.ceil(10 / error)})"
    found = (events.where(F.col("cmd") == cmd)
             .agg(F.expr(sketch).alias("top"), F.count(F.lit(1)).alias("total")))
    return (found.select("total", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(least) * F.col("total")))
            .select(F.col("item").alias("path"), F.col("count").cast("bigint").alias("est_count")))


def sampled_command_mix(lines: DataFrame, commands=DEFAULT.commands, fraction: float = 0.1,
                        seed: int = 7) -> DataFrame:
    """Each command's share of events, estimated from a Bernoulli sample of log lines.

    Lines are sampled before they are parsed, so only the sample is
    tokenized; a Bernoulli sample of lines, filtered to tracked events, is a
    Bernoulli sample of those events.  ``est_events`` is the sample count
    scaled by ``1 / fraction`` and ``share_stderr`` the binomial standard
    error of the share.
    """
    sample = command_filter(lines.sample(withReplacement=False, fraction=fraction, seed=seed),
                            commands)
    per_cmd = sample.groupBy("cmd").agg(F.count(F.lit(1)).alias("sample_events"))
    # The window spans one row per command, after the aggregation.
    w = Window.partitionBy()
    n = F.sum("sample_events").over(w)
    share = F.col("sample_events") / n
    return per_cmd.select(
        "cmd", "sample_events",
        F.round(F.col("sample_events") / F.lit(fraction)).cast("bigint").alias("est_events"),
        share.alias("share"),
        F.sqrt(share * (1 - share) / n).alias("share_stderr"))


def access_anomaly_days(counts: DataFrame, min_days: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Days whose access volume exceeds the table's mean by ``sigmas`` standard deviations."""
    daily = counts.groupBy("date", "db", "table_name").agg(
        F.sum("cmdcount").cast("bigint").alias("n"))
    w = Window.partitionBy("db", "table_name")
    stats = daily.select("*", F.avg("n").over(w).alias("m"),
                         F.stddev_pop("n").over(w).alias("s"),
                         F.count(F.lit(1)).over(w).alias("days"))
    return (stats.where((F.col("days") >= min_days) & (F.col("s") > 0)
                        & (F.col("n") > F.col("m") + sigmas * F.col("s")))
            .select("date", "db", "table_name", "n",
                    ((F.col("n") - F.col("m")) / F.col("s")).alias("z")))


def command_mix(counts: DataFrame, commands) -> DataFrame:
    """Per table: total events and the share of each command."""
    pivot = (counts.groupBy("db", "table_name").pivot("cmd", list(commands))
             .agg(F.sum("cmdcount")).na.fill(0))
    total = sum((F.col(c) for c in commands), F.lit(0))
    return pivot.select("db", "table_name", total.cast("bigint").alias("n_events"),
                        *[(F.col(c) / total).alias(f"{c}_share") for c in commands])


def table_access_clusters(counts: DataFrame, commands, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster tables by their command mix with k-means, and name each cluster.

    Features are each table's shares of reads (``open``), writes
    (``create``, ``append``, ``mkdirs``) and churn (``delete``, ``rename``).
    A cluster is named by its centre's largest share: ``read-mostly``,
    ``write-heavy`` or ``churn``.  Training is distributed (MLlib k-means);
    only the k centres come back to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    mix = command_mix(counts, commands)
    share = {c: F.col(f"{c}_share") for c in commands}
    feats = mix.select(
        "db", "table_name", "n_events",
        share["open"].alias("read_share"),
        (share["create"] + share["append"] + share["mkdirs"]).alias("write_share"),
        (share["delete"] + share["rename"]).alias("churn_share"))
    cols = ["read_share", "write_share", "churn_share"]
    # One row per table, read by every k-means pass: materialize it once.
    vec = checkpointed(VectorAssembler(inputCols=cols, outputCol="features").transform(feats))
    n_tables = vec.limit(k).count()
    model = KMeans(k=max(1, min(k, n_tables)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    names = []
    for i, centre in enumerate(model.clusterCenters()):
        label = ("read-mostly", "write-heavy", "churn")[int(max(range(3), key=lambda j: centre[j]))]
        names.append((i, label))
    spark = counts.sparkSession
    labels = spark.createDataFrame(names, "cluster int, profile string")
    return (model.transform(vec).drop("features")
            .join(F.broadcast(labels), "cluster")
            .select("db", "table_name", "n_events", *cols, "cluster", "profile"))


def caller_table_access(events: DataFrame, snapshot: DataFrame, caller: str = "user",
                        fs_prefix: str = DEFAULT.fs_prefix,
                        max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Attributed events per (date, ``caller``, db, table_name, cmd).

    ``caller`` is an event column such as the calling ``user`` or client ``ip``.
    """
    counts = segment_access_counts(events, snapshot, fs_prefix, max_broadcast_rows,
                                   carry=(caller,))
    return counts.groupBy("date", caller, "db", "table_name", "cmd").agg(
        F.sum("cmdcount").cast("bigint").alias("cmdcount"))


def cold_storage_candidates(idle: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` idle tables holding the most bytes, ranked from 1."""
    sized = idle.where(F.col("filesize").isNotNull())
    return _ranked(sized, [F.desc("filesize"), F.asc("db"), F.asc("table_name")], k,
                   ["db", "table_name", "location", "filesize"])


def denied_table_access(calls: DataFrame, snapshot: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                        max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Refused calls per (user, db, table_name), with the first and last day; unknown users are one."""
    refused = calls.where("refused").select("date", "cmd", "path", "user")
    counts = segment_access_counts(refused, snapshot, fs_prefix, max_broadcast_rows,
                                   carry=("user",))
    return counts.groupBy("user", "db", "table_name").agg(
        F.sum("cmdcount").cast("bigint").alias("n_denied"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def refreshed_unread_tables(counts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Tables written on days after their last read, with those writes and the latest stored size.

    ``open`` reads, ``create`` and ``append`` write. A window over one table holds a few rows per day.
    """
    table = ["db", "table_name"]
    last_read = F.max(F.when(F.col("cmd") == "open", F.col("date"))).over(Window.partitionBy(*table))
    idle = (counts.withColumn("last_read", last_read)
            .where(F.col("cmd").isin("create", "append")
                   & (F.col("last_read").isNull() | (F.col("date") > F.col("last_read")))))
    writes = idle.groupBy(*table, "last_read").agg(
        F.sum("cmdcount").cast("bigint").alias("n_writes"),
        F.count_distinct("date").alias("n_write_days"), F.max("date").alias("last_write"))
    latest = snapshot.groupBy(*table).agg(
        F.max_by(F.struct("location", "filesize"), "date").alias("latest"))
    return writes.join(latest, table).select(
        *table, "latest.location", "latest.filesize", "last_read", "n_writes", "n_write_days",
        "last_write")


def partition_read_age(attributed: DataFrame, fs_prefix: str = DEFAULT.fs_prefix, percent: int = 99) -> DataFrame:
    """How far back readers go in each table's ``dt=`` partitions.

    A read's age is its date minus the partition's, in days. Per table: reads of partitions,
    the smallest age that ``percent`` percent of them do not exceed (exact), and the greatest. Reads are
    counted per age first, so however many there are, a table sorts a few thousand ages at most.
    """
    below = F.substr(F.col("path"), F.length(paths.log_path_key("location", fs_prefix)) + 2)
    age = F.date_diff("date", paths.partition_date(below))
    ages = (attributed.where(F.col("cmd") == "open").select("db", "table_name", age.alias("age"))
            .where(F.col("age").isNotNull()).groupBy("db", "table_name", "age").agg(F.count(F.lit(1)).alias("n")))
    table = Window.partitionBy("db", "table_name")
    up_to = F.sum("n").over(table.orderBy("age").rowsBetween(Window.unboundedPreceding, 0))
    ranked = ages.select("*", up_to.alias("up_to"), F.sum("n").over(table).alias("n_opens"))
    enough = 100 * F.col("up_to") >= percent * F.col("n_opens")
    return ranked.groupBy("db", "table_name").agg(
        F.sum("n").alias("n_opens"), F.min(F.when(enough, F.col("age"))).alias(f"age_{percent}"), F.max("age").alias("max_age"))


def monthly_table_report(snapshots: DataFrame, counts: DataFrame) -> DataFrame:
    """Stored bytes, reads and writes of every table and month, tables without events included.

    ``byte_days`` adds up the sizes of all stored days, ``last_filesize`` is that of the latest one.
    """
    def month(date: str) -> F.Column:
        return F.trunc(date, "month").alias("month")

    def events(*commands: str) -> F.Column:
        return F.sum(F.when(F.col("cmd").isin(*commands), F.col("cmdcount")).otherwise(0))

    stored = snapshots.where(F.col("date").isNotNull()).groupBy(month("date"), "db", "table_name").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("filesize").alias("byte_days"), F.max_by("filesize", "date").alias("last_filesize"))
    used = counts.groupBy(month("date"), "db", "table_name").agg(
        events("open").alias("n_reads"), events("create", "append").alias("n_writes"), F.sum("cmdcount").alias("n_events"),
        F.max(F.when(F.col("cmd") == "open", F.col("date"))).alias("last_read"))
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_reads", "n_writes", "n_events")]
    return stored.join(used, ["month", "db", "table_name"], "left").select(
        "month", "db", "table_name", "n_days", "byte_days", "last_filesize", *zero, "last_read")
