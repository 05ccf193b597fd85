"""The warehouse catalog: which tables exist, where they live, which to watch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions import paths
from lakewatch.schemas import CATALOG_COLUMNS
from lakewatch.session import key_side
from lakewatch.settings import DEFAULT, Settings


def catalog_join(tbls: DataFrame, dbs: DataFrame, sds: DataFrame, serdes: DataFrame,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per table with its database, storage descriptor and SerDe, and the columns ``carry`` of ``tbls``.

    Inner equi-joins on ``db_id``, ``sd_id`` and ``serde_id``; only the columns
    the jobs need are read, so the metastore scans are pruned.
    """
    t = tbls.select("db_id", F.col("tbl_name").alias("table_name"), "sd_id", "tbl_type",
                    "create_time", *carry)
    d = dbs.select("db_id", F.col("name").alias("db"))
    s = sds.select("sd_id", "serde_id", "location")
    r = serdes.select("serde_id", "slib")
    return (t.join(d, "db_id").join(s, "sd_id").join(r, "serde_id")
            .select(*CATALOG_COLUMNS, *carry))


def serde_filter(catalog: DataFrame, marker: str = DEFAULT.hbase_marker) -> DataFrame:
    """Drop HBase-backed tables and, as SQL ``NOT LIKE`` does, tables without a SerDe."""
    slib = F.col("slib")
    return catalog.where(slib.isNotNull() & ~slib.contains(marker))


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """Add ``reject_reason``: why the daily job cannot process a table, or NULL."""
    loc = F.col("location")
    reason = F.when(loc.isNull(), "null_location").when(loc == "", "empty_location")
    return catalog.withColumn("reject_reason", reason)


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` rows of :func:`catalog_validation`."""
    bad = F.col("reject_reason").isNotNull()
    return validated.where(~bad).drop("reject_reason"), validated.where(bad)


def kept_catalog(tbls, dbs, sds, serdes, settings: Settings = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tables the daily job watches: SerDe kept and a non-empty location."""
    valid, _ = split_valid(catalog_validation(
        serde_filter(catalog_join(tbls, dbs, sds, serdes, carry), settings.hbase_marker)))
    return valid


def table_database_join(tbls: DataFrame, dbs: DataFrame) -> DataFrame:
    """Tables with their database's root URI."""
    t = tbls.select("db_id", F.col("tbl_name").alias("table_name"), "sd_id", "tbl_type")
    d = dbs.select("db_id", F.col("name").alias("db"), "db_location_uri")
    return t.join(d, "db_id").select("db", "table_name", "sd_id", "tbl_type", "db_location_uri")


def table_name_search(tables: DataFrame, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose ``table_name`` contains ``pattern`` (a plain substring)."""
    name = F.col("table_name")
    if ignore_case:
        return tables.where(F.lower(name).contains(pattern.lower()))
    return tables.where(name.contains(pattern))


def flatten_tables(listing: DataFrame) -> DataFrame:
    """One ``(db, table_name)`` row per listed table; empty lists give none."""
    return listing.select("db", F.explode("tables").alias("table_name"))


def catalog_table_list(listing: DataFrame, tbls: DataFrame, dbs: DataFrame) -> DataFrame:
    """Distinct listed tables that the metastore knows.

    A listed name with no metastore table in that database is a session
    temporary view and is left out.  The semi-join keeps the listing side
    unchanged and never multiplies rows.
    """
    known = (tbls.select("db_id", F.col("tbl_name").alias("table_name"))
             .join(dbs.select("db_id", F.col("name").alias("db")), "db_id")
             .select("db", "table_name"))
    return flatten_tables(listing).join(known, ["db", "table_name"], "left_semi").distinct()


def location_match_keys(catalog: DataFrame, fs_prefix: str) -> DataFrame:
    """Each table's stored match key ``src``: the location with its prefix replaced."""
    return (catalog.where(F.col("location").isNotNull())
            .select("db", "table_name", "location",
                    paths.location_match_key("location", fs_prefix).alias("src")))


def remote_locations(catalog: DataFrame, fs_prefix: str, remote_prefix: str) -> DataFrame:
    """Each table's location pointed at the remote cluster, for sizing there."""
    return (catalog.where(F.col("location").isNotNull())
            .select("db", "table_name", "location",
                    paths.remote_location("location", fs_prefix, remote_prefix)
                    .alias("remote_location")))


def shared_locations(kept: DataFrame) -> DataFrame:
    """Locations (trailing ``/`` removed) held by two or more tables."""
    return (kept.select(paths.strip_trailing_slashes("location").alias("location"),
                        F.concat_ws(".", "db", "table_name").alias("qualified"))
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("n_tables"),
                 F.sort_array(F.collect_list("qualified")).alias("tables"))
            .where(F.col("n_tables") >= 2))


def nested_location_pairs(kept: DataFrame, max_broadcast_rows: int = DEFAULT.broadcast_rows
                          ) -> DataFrame:
    """Pairs (outer, inner) where inner's location lies strictly inside outer's.

    Each inner location is expanded into its proper ancestors, which are
    equi-joined with the outer locations: no pairwise comparison of tables.
    """
    base = kept.select("db", "table_name",
                       paths.strip_trailing_slashes("location").alias("key"))
    small, lo, hi = key_side(base, "key", max_broadcast_rows)
    inner = (paths.explode_prefixes(
        base.select(F.col("db").alias("inner_db"), F.col("table_name").alias("inner_table"), "key"),
        "key", "ancestor", lo, hi).where(F.col("ancestor") != F.col("key")))
    outer = base.select(F.col("db").alias("outer_db"), F.col("table_name").alias("outer_table"),
                        F.col("key").alias("ancestor"))
    if small:
        outer = F.broadcast(outer)
    return (inner.join(outer, "ancestor")
            .select("outer_db", "outer_table", "inner_db", "inner_table"))
