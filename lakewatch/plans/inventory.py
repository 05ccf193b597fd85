"""Size inventory of every table the SQL catalog lists.

Table names come from per-database catalog listings (no metastore
credentials needed), locations from exported create statements, sizes from
the file system listing.  The key is ``(db, table_name)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import ddl as fddl
from lakewatch.operators import catalog as cat
from lakewatch.operators.storage import location_sizes
from lakewatch.settings import DEFAULT


def catalog_size_inventory(spark: SparkSession, listing: DataFrame, tbls: DataFrame,
                           dbs: DataFrame, table_ddl: DataFrame, files: DataFrame, out_path: str,
                           max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Write and return ``db, table_name, location, filesize`` for every listed table."""
    listed = cat.catalog_table_list(listing, tbls, dbs)
    # Exported definitions may hold exact copies of a table's row.
    locations = table_ddl.select("db", "table_name",
                                 fddl.ddl_location("ddl").alias("location")).distinct()
    inv = listed.join(locations, ["db", "table_name"], "left")
    sizes = location_sizes(inv.select("location").distinct(), files, max_broadcast_rows)
    out = inv.join(sizes, "location", "left").select("db", "table_name", "location", "filesize")
    out.write.parquet(out_path)
    return spark.read.parquet(out_path)


def session_size_inventory(spark: SparkSession, out_path: str, databases=None,
                           files: DataFrame | None = None,
                           max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """The same inventory from live sources: the session's SQL catalog and file system.

    Tables and their locations come from the catalog (one ``SHOW TABLE
    EXTENDED`` per database, on the driver), sizes from ``files`` or, when it
    is not given, from a parallel listing of the tables' locations.
    """
    from functools import reduce

    from lakewatch.sources.catalog import session_catalog_listing, session_table_locations
    from lakewatch.sources.listing import list_file_system

    listing = session_catalog_listing(spark)
    names = databases or [r["db"] for r in listing.select("db").collect()]
    located = reduce(lambda a, b: a.unionByName(b),
                     [session_table_locations(spark, db) for db in names])
    inv = (cat.flatten_tables(listing).join(located, ["db", "table_name"], "left")
           .select("db", "table_name", "location").distinct())
    if files is None:
        roots = inv.select(F.col("location").alias("root")).where(F.col("root").isNotNull())
        files = list_file_system(spark, roots)
    sizes = location_sizes(inv.select("location").distinct(), files, max_broadcast_rows)
    out = inv.join(sizes, "location", "left").select("db", "table_name", "location", "filesize")
    out.write.parquet(out_path)
    return spark.read.parquet(out_path)
