"""Storage: bytes and files under locations, from a file system listing.

A listing (``files``) has one row per file or directory: ``path`` (full URI,
unique), ``is_dir`` and ``length`` (logical bytes, 0 for directories).

Everything here rests on one idea: a path lies at or below a location ``L``
exactly when ``L`` is one of the path's segment prefixes
(:func:`lakewatch.functions.paths.explode_prefixes`).  Exploding each listing
row into its prefixes turns "sum everything under ``L``" into an equi-join
plus a group-by, which Spark partitions, pre-aggregates map-side and never
evaluates as a nested loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import paths
from lakewatch.session import key_side
from lakewatch.settings import BLOCK_BYTES, DEFAULT


def _rollup_aggs():
    is_file = ~F.col("is_dir")
    return [
        F.bool_or(F.col("prefix") == F.col("path")).alias("exists"),
        F.bool_or((F.col("prefix") == F.col("path")) & F.col("is_dir")).alias("is_dir"),
        F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("bigint")
        .alias("total_bytes"),
        F.count(F.when(is_file & (F.col("prefix") != F.col("path")), True)).alias("n_files"),
        F.count(F.when(is_file & (F.col("prefix") != F.col("path"))
                       & (F.col("length") < BLOCK_BYTES), True)).alias("n_small"),
    ]


def path_rollup(files: DataFrame, keys: DataFrame | None = None,
                max_broadcast_rows: int = DEFAULT.broadcast_rows, by: tuple[str, ...] = ()) -> DataFrame:
    """Per prefix: whether it is itself listed, bytes and files at or below it.

    Columns: ``prefix``, ``exists`` (a listed path equals it), ``is_dir``,
    ``total_bytes`` (files at or below it; directories add 0), ``n_files``
    and ``n_small`` (files strictly below it, and those under one block).

    Without ``keys`` every directory gets a row.  With ``keys`` (a column
    ``prefix``) only those prefixes are rolled up: when the key set is
    proven small it is broadcast and filters the exploded rows before any
    shuffle; otherwise the rows are pre-aggregated per prefix and then
    joined.  Hot prefixes such as the warehouse root collapse in the
    map-side partial aggregation, so they cause no skew.

    ``by`` names further columns of ``files``, such as the day of a listing, to roll up by.
    """
    rows = files.select(*by, "path", "is_dir", "length")
    if keys is None:
        # Directories need a row even when empty, so each directory keeps its
        # own prefix; a file contributes only to its parents.
        exploded = paths.explode_prefixes(rows, "path", "prefix")
        exploded = exploded.where(F.col("is_dir") | (F.col("prefix") != F.col("path")))
        return exploded.groupBy(*by, "prefix").agg(*_rollup_aggs())

    wanted = keys.select("prefix").where(F.col("prefix").isNotNull()).distinct()
    small, lo, hi = key_side(wanted, "prefix", max_broadcast_rows)
    # Only prefixes as deep as some key can match: the shared roots above the
    # shallowest location and the files' own paths below the deepest one are
    # never generated.
    exploded = paths.explode_prefixes(rows, "path", "prefix", lo, hi)
    if small:
        return exploded.join(F.broadcast(wanted), "prefix").groupBy(*by, "prefix").agg(*_rollup_aggs())
    return exploded.groupBy(*by, "prefix").agg(*_rollup_aggs()).join(wanted, "prefix")


def location_rollup(locations: DataFrame, files: DataFrame,
                    max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Rollup for each distinct ``location`` string (trailing ``/`` ignored for matching).

    Adds ``filesize``: NULL when no listed path equals the location, else
    the bytes at or below it (0 for an empty directory).
    """
    locs = (locations.select("location").where(F.col("location").isNotNull()).distinct()
            .withColumn("prefix", paths.strip_trailing_slashes("location")))
    rolled = path_rollup(files, locs, max_broadcast_rows)
    out = locs.join(rolled, "prefix", "left")
    return out.select(
        "location", "prefix",
        F.coalesce(F.col("exists"), F.lit(False)).alias("exists"),
        F.when(F.col("exists"), F.col("total_bytes")).alias("filesize"),
        F.coalesce(F.col("n_files"), F.lit(0)).alias("n_files"),
        F.coalesce(F.col("n_small"), F.lit(0)).alias("n_small"),
    )


def location_sizes(locations: DataFrame, files: DataFrame,
                   max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """``location, filesize`` for each distinct location string."""
    return location_rollup(locations, files, max_broadcast_rows).select("location", "filesize")


def location_existence(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each kept table with ``filesize``; tables whose location is missing keep a NULL.

    ``sizes`` is unique on ``location``, so the left join neither drops nor
    repeats tables.
    """
    return kept.join(sizes.select("location", "filesize"), "location", "left").select(
        *kept.columns, "filesize")


def directory_size_rollup(files: DataFrame) -> DataFrame:
    """Bytes and file count below every listed directory."""
    return (path_rollup(files).where(F.col("is_dir"))
            .select(F.col("prefix").alias("path"), "total_bytes", "n_files"))


def small_files_per_location(kept: DataFrame, files: DataFrame,
                             max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Files and files below one block under each kept location that holds any."""
    roll = location_rollup(kept, files, max_broadcast_rows)
    return roll.where(F.col("n_files") > 0).select("location", "n_files", "n_small")


def file_inventory(kept: DataFrame, files: DataFrame,
                   max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Every listed path at or below each distinct kept location.

    A path below nested locations appears once per location.
    """
    locs = (kept.select("location").where(F.col("location").isNotNull()).distinct()
            .withColumn("prefix", paths.strip_trailing_slashes("location")))
    small, lo, hi = key_side(locs, "prefix", max_broadcast_rows)
    exploded = paths.explode_prefixes(files.select("path", "is_dir", "length"), "path", "prefix", lo, hi)
    if small:
        locs = F.broadcast(locs)
    return exploded.join(locs, "prefix").select("location", "path", "is_dir", "length")


def outside_of(rows: DataFrame, keys: DataFrame,
               max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """The rows whose ``path`` neither equals a ``key`` nor lies below one.

    ``rows`` (unique) are read once: each is expanded into its prefixes, which look for
    a key, and stays if none found one. A null path is below no key.
    """
    keys = keys.select("key").where(F.col("key").isNotNull()).distinct()
    small, lo, hi = key_side(keys, "key", max_broadcast_rows)
    keys = keys.withColumn("found", F.lit(True))
    tried = paths.explode_prefixes(rows, "path", "key", lo, hi).join(
        F.broadcast(keys) if small else keys, "key", "left")
    return tried.groupBy(*rows.columns).agg(F.count("found").alias("found")).where("found = 0").drop("found")


def missing_locations(kept: DataFrame, files: DataFrame) -> DataFrame:
    """Kept tables whose location (trailing ``/`` removed) is not a listed path."""
    listed = files.select(F.col("path").alias("prefix"))
    return (kept.withColumn("prefix", paths.strip_trailing_slashes("location"))
            .join(listed, "prefix", "left_anti")
            .select("db", "table_name", "location"))


def orphan_storage(kept: DataFrame, files: DataFrame, fs_prefix: str,
                   max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Files on the default file system under no kept location."""
    keys = kept.select(paths.strip_trailing_slashes("location").alias("key"))
    own = files.where(~F.col("is_dir") & F.col("path").startswith(fs_prefix + "/"))
    return outside_of(own.select("path", "length"), keys, max_broadcast_rows)


def top_tables_by_size(existence: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest sized tables, ties by db and table name, ranked from 1."""
    sized = existence.where(F.col("filesize").isNotNull())
    order = [F.desc("filesize"), F.asc("db"), F.asc("table_name")]
    top = sized.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "db", "table_name",
                      "filesize")


def size_quantiles(existence: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per database: tables sized, and approximate median and 90th percentile size.

    ``percentile_approx`` keeps a bounded summary per group, so a database
    with millions of tables costs the same memory as a small one.
    """
    q = F.percentile_approx("filesize", [0.5, 0.9], accuracy)
    return (existence.where(F.col("filesize").isNotNull()).groupBy("db")
            .agg(F.count(F.lit(1)).alias("n_tables"), q.alias("q"))
            .select("db", "n_tables", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def partition_sizes(kept: DataFrame, files: DataFrame,
                    max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Files and bytes per partition directory directly below each kept location.

    A partition is the first directory below a location whose name has the
    ``key=value`` form (``dt=2024-03-01``, ``p=3``); files anywhere below it
    count for it.  Files directly in the location, or below a directory of
    another form, belong to no partition.  Only the locations' own depths are
    generated from each file path, and counts are partially aggregated per
    task, so one huge partition never reaches a reducer as more than a row
    per task.
    """
    locs = (kept.select("location").where(F.col("location").isNotNull()).distinct()
            .withColumn("prefix", paths.strip_trailing_slashes("location")))
    small, lo, hi = key_side(locs, "prefix", max_broadcast_rows)
    own = files.where(~F.col("is_dir")).select("path", "length")
    exploded = paths.explode_prefixes(own, "path", "prefix", lo, hi)
    if small:
        locs = F.broadcast(locs)
    below = (exploded.join(locs, "prefix")
             .where(F.col("path") != F.col("prefix"))
             .withColumn("rest", F.substr(F.col("path"), F.length("prefix") + 2)))
    part = F.call_function("substring_index", F.col("rest"), F.lit("/"), F.lit(1))
    return (below.where(F.col("rest").contains("/"))
            .withColumn("partition", part).where(F.col("partition").contains("="))
            .groupBy("location", "partition")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("length").cast("bigint").alias("total_bytes")))


def retention_candidates(kept: DataFrame, files: DataFrame, before: dt.date,
                         max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Kept tables with more than half of their bytes in ``dt=`` partitions dated before ``before``.

    A file's partition date comes from the first directory below the location named ``dt=`` and a
    valid date, at any depth; files without one are never old. Files are summed per directory
    before the join, so a directory is matched once however many files it holds.
    """
    locs = (kept.select("location").where(F.col("location").isNotNull()).distinct()
            .withColumn("prefix", paths.strip_trailing_slashes("location")))
    small, lo, hi = key_side(locs, "prefix", max_broadcast_rows)
    if small:
        locs = F.broadcast(locs)
    folder = F.regexp_replace("path", "/[^/]*$", "")
    folders = (files.where(~F.col("is_dir")).groupBy(folder.alias("folder"))
               .agg(F.sum("length").alias("length")))
    below = paths.explode_prefixes(folders, "folder", "prefix", lo, hi).join(locs, "prefix")
    day = paths.partition_date(F.substr(F.col("folder"), F.length("prefix") + 2))
    old = F.col("day") < F.lit(before)
    sums = (below.withColumn("day", day).groupBy("location")
            .agg(F.sum("length").cast("bigint").alias("total_bytes"),
                 F.sum(F.when(old, F.col("length"))).cast("bigint").alias("old_bytes"),
                 F.min(F.when(old, F.col("day"))).alias("oldest_date"))
            .where(2 * F.col("old_bytes") > F.col("total_bytes")))
    return kept.select("db", "table_name", "location").join(sums, "location").select(
        "db", "table_name", "location", "total_bytes", "old_bytes", "oldest_date")


def remote_copy_list(kept: DataFrame, files: DataFrame, fs_prefix: str, remote_prefix: str,
                     max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Files to copy or remove so that the remote cluster's mirrored tables match the default one.

    A table is mirrored when its location, moved to the remote prefix, is listed there. Files below
    a mirrored location are paired by the path behind the prefix: ``missing`` ones are only local,
    ``extra`` ones only remote, ``changed`` ones differ in length. Pairs meet by grouping, so
    a file below nested locations still gives one row.
    """
    path = F.col("path")
    local = path.startswith(fs_prefix + "/")
    tail = F.when(local, F.substr(path, F.lit(len(fs_prefix) + 1))).otherwise(F.substr(path, F.lit(len(remote_prefix) + 1)))
    keys = (kept.where(F.col("location").startswith(fs_prefix + "/"))
            .select(paths.log_path_key("location", fs_prefix).alias("key")).distinct())
    remote = (files.where(path.startswith(remote_prefix + "/"))
              .select(F.substr(path, F.lit(len(remote_prefix) + 1)).alias("key")))
    mirrored = keys.join(remote, "key", "left_semi")
    small, lo, hi = key_side(mirrored, "key", max_broadcast_rows)
    own = (files.where(~F.col("is_dir") & (local | path.startswith(remote_prefix + "/")))
           .select(tail.alias("tail"), local.alias("local"), "length"))
    below = paths.explode_prefixes(own, "tail", "key", lo, hi).join(
        F.broadcast(mirrored) if small else mirrored, "key", "left_semi")
    sides = below.groupBy("tail").agg(
        F.bool_or("local").alias("here"), F.bool_or(~F.col("local")).alias("there"),
        F.max(F.when(F.col("local"), F.col("length"))).alias("local_length"),
        F.max(F.when(~F.col("local"), F.col("length"))).alias("remote_length"))
    status = (F.when(~F.col("there"), "missing").when(~F.col("here"), "extra")
              .when(F.col("local_length") != F.col("remote_length"), "changed"))
    return (sides.withColumn("status", status).where(F.col("status").isNotNull())
            .select(F.concat(F.lit(fs_prefix), "tail").alias("path"), "status", "local_length", "remote_length"))


def remote_size_drift(kept: DataFrame, files: DataFrame, fs_prefix: str, remote_prefix: str,
                      max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Each kept table's size on both clusters, from one rollup of all local and remote locations."""
    sides = F.inline(F.array(
        F.struct(F.lit(True).alias("here"), F.col("location").alias("at")),
        F.struct(F.lit(False).alias("here"), paths.remote_location("location", fs_prefix, remote_prefix).alias("at"))))
    places = kept.select("location").distinct().select("location", sides)
    sized = location_sizes(places.select(F.col("at").alias("location")), files, max_broadcast_rows)
    both = places.join(sized.withColumnRenamed("location", "at"), "at", "left").groupBy("location").agg(
        F.max(F.when(F.col("here"), F.col("filesize"))).alias("local_size"),
        F.max(F.when(~F.col("here"), F.col("filesize"))).alias("remote_size"))
    return kept.join(both, "location", "left").select(
        "db", "table_name", "local_size", "remote_size", (F.col("remote_size") - F.col("local_size")).alias("diff"))


def storage_charges(kept: DataFrame, files: DataFrame, fs_prefix: str,
                    max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Files, bytes and disk bytes (replicas included) charged to exactly one table each.

    The table with the innermost location around a file pays; of tables sharing it, the oldest one
    (then the one with the smallest ``tbl_id``, which ``kept`` needs). Files below no table are charged to NULL.
    Files are summed per directory first, so a directory looks for its table once.
    """
    owner = F.min(F.struct("create_time", "tbl_id", "db", "table_name")).alias("owner")
    owners = kept.groupBy(paths.strip_trailing_slashes("location").alias("key")).agg(owner)
    small, lo, hi = key_side(owners.select("key", "owner.db", "owner.table_name"), "key", max_broadcast_rows)
    side = F.broadcast(owners) if small else owners
    own = files.where(~F.col("is_dir") & F.col("path").startswith(fs_prefix + "/"))
    # A location can be a file itself: that file is a place of its own.
    alone = side.select(F.col("key").alias("path"), F.lit(True).alias("alone"))
    place = F.when(F.col("alone"), F.col("path")).otherwise(F.regexp_replace("path", "/[^/]*$", ""))
    places = own.join(F.broadcast(alone) if small else alone, "path", "left").groupBy(place.alias("place")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("logical_bytes"),
        F.sum(F.col("length") * F.col("replication")).alias("disk_bytes"))
    sums = ["n_files", "logical_bytes", "disk_bytes"]
    innermost = F.max_by("owner", F.when(F.col("owner").isNotNull(), F.length("key"))).alias("owner")
    charged = (paths.explode_prefixes(places, "place", "key", lo, hi).join(side, "key", "left")
               .groupBy("place", *sums).agg(innermost))
    return charged.groupBy(F.col("owner.db").alias("db"), F.col("owner.table_name").alias("table_name")).agg(
        *(F.sum(c).cast("bigint").alias(c) for c in sums))


def _fill_groups(batches: Iterator[pd.DataFrame], target: int) -> Iterator[pd.DataFrame]:
    """Numbers the groups of files that come ordered by directory; groups of one file are left out.

    Only the last file of a batch is held back, until the next one tells whether it is alone.
    """
    folder, number, total, held = None, 0, 0, None
    for batch in chain(batches, [None]):
        if batch is not None:
            numbers, opens = [], []
            for name, length in zip(batch["directory"], batch["length"]):
                fits = name == folder and total + length <= target
                if not fits:
                    number, total = number + 1 if name == folder else 1, 0
                folder, total = name, total + length
                numbers.append(number)
                opens.append(not fits)
            batch = batch.assign(group_no=numbers, opens=opens)
        parts = [part for part in (held, batch) if part is not None and len(part)]
        if not parts:
            continue
        rows = pd.concat(parts)
        done = rows if batch is None else rows[:-1]
        alone = rows["opens"] & rows["opens"].shift(-1, fill_value=True)
        yield done[~alone[:len(done)].to_numpy()][["directory", "group_no", "path", "length"]]
        held = rows[-1:]


def file_compaction_plan(kept: DataFrame, files: DataFrame, target: int = BLOCK_BYTES,
                         max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Which small files of each table directory to merge: groups of up to ``target`` bytes, in path order.

    Files and directories whose names start with ``_`` or ``.`` are left alone. Directories are dealt out over tasks, and each task reads its
    files in order, holding one batch at a time: the longest run is one directory, whose entries the file system limits.
    """
    keys = kept.select(paths.strip_trailing_slashes("location").alias("key")).distinct()
    small, lo, hi = key_side(keys, "key", max_broadcast_rows)
    directory = F.regexp_replace("path", "/[^/]*$", "")
    light = files.where(~F.col("is_dir") & (F.col("length") < target)).select(directory.alias("directory"), "path", "length")
    below = (paths.explode_prefixes(light, "directory", "key", lo, hi)
             .join(F.broadcast(keys) if small else keys, "key")
             .where(~F.substr(F.col("path"), F.length("key") + 1).rlike("/[_.]")))
    # Dealt out by directory once; a file below nested locations meets itself there.
    dealt = below.select("directory", "path", "length").repartition("directory").distinct().sortWithinPartitions("directory", "path")
    return dealt.mapInPandas(lambda batches: _fill_groups(batches, target), "directory string, group_no bigint, path string, length bigint")
