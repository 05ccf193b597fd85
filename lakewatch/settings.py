"""Run settings shared by the jobs.

The values describe the warehouse being watched, as a deployment would
keep them in a properties file: the default file system's
URI prefix, the remote cluster that mirrors some tables, the six audited
commands, and the tuning bounds used when deciding whether a side of a join
may be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

# The commands whose audit events are counted, exactly as they appear after
# "cmd=" in the file system audit log.
TRACKED_COMMANDS = ("open", "create", "append", "delete", "mkdirs", "rename")

# One HDFS block; files below it are "small files".
BLOCK_BYTES = 134217728


@dataclass(frozen=True)
class Settings:
    """Parameters of one deployment."""

    fs_prefix: str = "hdfs://nn1"
    remote_prefix: str = "hdfs://dmnn"
    commands: tuple[str, ...] = TRACKED_COMMANDS
    # Largest row count of a join side that may be broadcast to every
    # executor.  Each such side is counted (bounded by this value plus one)
    # before it is broadcast; above it the join shuffles instead.
    broadcast_rows: int = 1_000_000
    # Serde classes matching this case-sensitive substring are HBase-backed
    # and have no files of their own to size.
    hbase_marker: str = "hbase"


DEFAULT = Settings()
