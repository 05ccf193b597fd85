"""Path and location expressions.

Locations in the metastore are full URIs (``hdfs://nn1/warehouse/x.db/t``);
paths in the audit log carry no file system prefix (``/warehouse/x.db/t/f``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_slashes(location) -> Column:
    """``x/`` and ``x//`` become ``x``; other values are unchanged."""
    return F.regexp_replace(_col(location), "/+$", "")


def replace_prefix(location, prefix: str, replacement: str) -> Column:
    """Replace every literal occurrence of ``prefix``; unchanged when absent."""
    return F.replace(_col(location), F.lit(prefix), F.lit(replacement))


def location_match_key(location, fs_prefix: str) -> Column:
    """The stored ``src`` value: the location with ``fs_prefix`` replaced by ``src=``."""
    return replace_prefix(location, fs_prefix, "src=")


def remote_location(location, fs_prefix: str, remote_prefix: str) -> Column:
    """The same location on the remote cluster, used for sizing only."""
    return replace_prefix(location, fs_prefix, remote_prefix)


def log_path_key(location, fs_prefix: str) -> Column:
    """The key an audit-log path is compared with.

    Only locations on the default file system (starting with ``fs_prefix``)
    get a key: the location without that prefix and without trailing ``/``.
    Others give NULL and so never match an audit event.
    """
    loc = _col(location)
    return F.when(
        loc.startswith(fs_prefix),
        strip_trailing_slashes(F.substr(loc, F.lit(len(fs_prefix) + 1))),
    )


def segment_count(path) -> Column:
    """Number of ``/``-separated segments: one more than the number of slashes."""
    p = _col(path)
    return F.length(p) - F.length(F.replace(p, F.lit("/"), F.lit(""))) + 1


def prefix_at(path, depth) -> Column:
    """The prefix of ``path`` made of its first ``depth`` segments."""
    return F.call_function("substring_index", _col(path), F.lit("/"), _col(depth))


def partition_date(below) -> Column:
    """The date of the first segment that reads ``dt=`` and a valid ``yyyy-MM-dd`` date, else NULL.

    ``below`` is the part of a path behind a table's location and the ``/`` after it.
    """
    names = F.filter(F.split(_col(below), "/"), lambda n: n.rlike("^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    dates = F.transform(names, lambda n: F.try_to_date(F.substr(n, F.lit(4)), "yyyy-MM-dd"))
    return F.get(F.filter(dates, lambda d: d.isNotNull()), 0)


def explode_prefixes(df: DataFrame, path: str, alias: str = "prefix",
                     min_segments: int = 1, max_segments: int | None = None) -> DataFrame:
    """One row per (row of ``df``, prefix of its ``path``), the prefix in ``alias``.

    ``/w/a/b`` gives ``""``, ``/w``, ``/w/a`` and ``/w/a/b``: exactly the strings ``L`` for
    which ``path == L`` or ``path`` starts with ``L + "/"``, so containment becomes an
    equi-join. They are generated as a sequence of depths and cut with ``substring_index``:
    both are compiled expressions, so the explosion stays inside whole-stage code generation.  Prefixes of
    fewer than ``min_segments`` or more than ``max_segments`` segments are
    not generated (a path shorter than ``min_segments`` yields itself).
    """
    depth = "__prefix_depth"
    n = F.greatest(segment_count(path), F.lit(min_segments))
    if max_segments is not None:
        n = F.least(n, F.lit(max(max_segments, min_segments)))
    return (df.select("*", F.explode(F.sequence(F.lit(min_segments), n)).alias(depth))
            .withColumn(alias, prefix_at(path, depth)).drop(depth))
