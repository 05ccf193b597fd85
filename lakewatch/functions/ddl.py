"""Expressions over exported ``CREATE TABLE`` texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line whose first word is LOCATION, then only blanks or line breaks, then
# a quoted string.  (?m) makes ^ match after LF, CR and CRLF alike, so a word
# LOCATION inside a column comment or a name like geo_location never matches.
LOCATION_CLAUSE = r"(?m)^[ \t]*LOCATION\s*'([^']*)'"


def ddl_location(ddl) -> Column:
    """The location of a create statement; NULL when it has no LOCATION clause."""
    d = F.col(ddl) if isinstance(ddl, str) else ddl
    return F.when(d.rlike(LOCATION_CLAUSE), F.regexp_extract(d, LOCATION_CLAUSE, 1))


def is_view(ddl) -> Column:
    d = F.col(ddl) if isinstance(ddl, str) else ddl
    return d.startswith("CREATE VIEW")


def is_external(ddl) -> Column:
    d = F.col(ddl) if isinstance(ddl, str) else ddl
    return d.startswith("CREATE EXTERNAL TABLE")
