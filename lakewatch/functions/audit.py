"""Expressions over HDFS audit-log lines.

A line looks like (``⇥`` is a tab)::

    2024-03-01 08:00:00,000 INFO FSNamesystem.audit: allowed=true⇥ugi=u (auth:SIMPLE)⇥
    ip=/10.0.0.1⇥cmd=open⇥src=/w/t/f⇥dst=null⇥perm=null⇥proto=rpc

Tabs become spaces, trailing spaces are dropped and the line is split on
single spaces, so inner empty tokens count.  A direct call has 13 tokens; a
proxy call (``ugi=u (auth:PROXY) via hive (auth:SIMPLE)``) has 16.  Any other
count is a layout the parser does not accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token positions (0-based) of the date, command and path in each layout.
LAYOUTS = {13: (0, 8, 9), 16: (0, 11, 12)}

# Position of the ``ugi=`` token, the same in both layouts.  For a proxy
# call it names the user on whose behalf the proxy acted.
USER_POSITION = 5

# Positions of the time of day and of the ``allowed=`` token, the same in both layouts.
TIME_POSITION, ALLOWED_POSITION = 1, 4
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{3}$"
# Position of the ``ip=/<address>`` token in each layout.
IP_POSITIONS = {13: 7, 16: 10}

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def audit_tokens(value) -> Column:
    """Split a line into tokens as described in the module docstring."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(F.translate(v, "\t", " ")), " ")


def _pick(tokens: Column, n: Column, slot: int) -> Column:
    expr = None
    for count, positions in LAYOUTS.items():
        token = F.get(tokens, positions[slot])
        expr = F.when(n == count, token) if expr is None else expr.when(n == count, token)
    return expr


def strip_prefix(token: Column, prefix: str) -> Column:
    """The token without ``prefix``; NULL when the token does not start with it."""
    return F.when(token.startswith(prefix), F.substr(token, F.lit(len(prefix) + 1)))


def parse_date(token: Column) -> Column:
    """A ``yyyy-MM-dd`` token as a date; NULL for any other text."""
    return F.when(token.rlike(DATE_PATTERN), F.try_to_date(token, "yyyy-MM-dd"))


def parsed_fields(tokens: Column) -> dict[str, Column]:
    """``n_tokens``, ``date``, ``cmd`` and ``path`` columns computed from ``tokens``."""
    n = F.size(tokens)
    return {
        "n_tokens": n,
        "date": parse_date(_pick(tokens, n, 0)),
        "cmd": strip_prefix(_pick(tokens, n, 1), "cmd="),
        "path": strip_prefix(_pick(tokens, n, 2), "src="),
    }


def user_name(tokens: Column) -> Column:
    """The calling user (``ugi=`` without its prefix) of an accepted layout, else NULL."""
    n = F.size(tokens)
    return F.when(n.isin(*LAYOUTS), strip_prefix(F.get(tokens, USER_POSITION), "ugi="))


def client_address(tokens: Column) -> Column:
    """The client address (``ip=/`` removed) of an accepted layout, else NULL."""
    n = F.size(tokens)
    expr = None
    for count, pos in IP_POSITIONS.items():
        token = F.get(tokens, pos)
        expr = F.when(n == count, token) if expr is None else expr.when(n == count, token)
    return F.regexp_replace(strip_prefix(expr, "ip="), "^/", "")


def log_day(file_name) -> Column:
    """The ``yyyyMMdd`` directory holding a log file, as a date."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    day = F.regexp_extract(f, r"/([0-9]{8})/[^/]*$", 1)
    return F.when(day != "", F.try_to_date(day, "yyyyMMdd"))


def is_unfinished_log(file_name) -> Column:
    """Log files still being written end in ``tmp`` (``x.log.tmp``, ``xtmp``)."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return f.endswith("tmp")
