"""Small hand-built inputs.  All names, paths, users and addresses are made up for the tests."""

from __future__ import annotations

from lakewatch.schemas import AUDIT_LINES, FS_FILES, META_DBS, META_SDS, META_SERDES, META_TBLS

ORC = "org.apache.hadoop.hive.ql.io.orc.OrcSerde"
HBASE = "org.apache.hadoop.hive.hbase.HBaseSerDe"


def audit_line(cmd, src, date="2024-01-01", proxy=False, allowed="true", dst="null", tail=""):
    """A made-up HDFS audit line: 13 tokens, or 16 for a proxy call."""
    ugi = "ugi=u2 (auth:PROXY) via hive (auth:SIMPLE)" if proxy else "ugi=u1 (auth:SIMPLE)"
    return (f"{date} 08:00:00,000 INFO FSNamesystem.audit: allowed={allowed}\t{ugi}\t"
            f"ip=/192.0.2.1\tcmd={cmd}\tsrc={src}\tdst={dst}\tperm=null\tproto=rpc{tail}")


def metastore(spark, tables):
    """``tables``: (name, location, slib, tbl_type) rows in database ``sales``."""
    dbs = spark.createDataFrame([(1, "sales", "hdfs://nn1/w", None, None, None)], META_DBS)
    tbls, sds, serdes = [], [], []
    for i, (name, location, slib, kind) in enumerate(tables, start=1):
        tbls.append((i, 1700000000, 1, 0, "o", 0, 100 + i, name, kind, None))
        sds.append((100 + i, 1, None, None, False, location, -1, 200 + i))
        serdes.append((200 + i, None, slib))
    return (spark.createDataFrame(tbls, META_TBLS), dbs, spark.createDataFrame(sds, META_SDS),
            spark.createDataFrame(serdes, META_SERDES))


def listing(spark, rows):
    """``rows``: (path, is_dir, length)."""
    full = [(p, d, n, 0 if d else 3, None, "hdfs", "rw-r--r--") for p, d, n in rows]
    return spark.createDataFrame(full, FS_FILES)


def lines(spark, rows):
    """``rows``: (file_name, value)."""
    return spark.createDataFrame(rows, AUDIT_LINES)
