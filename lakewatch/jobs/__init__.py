"""Ready-made reports over an exported tables folder.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
relations of one export folder (see :mod:`lakewatch.sources.tables`) and
runs the operators with this warehouse's settings.  Next to each job is a
DuckDB query that states the same result in plain SQL over the same
relations; the test suite checks the two against each other.
"""
