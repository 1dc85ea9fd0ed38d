"""clickflow: a PySpark engine for shop clickstream events.

It reads raw events under a declared schema, cleans them (timestamp parsing,
validation, key deduplication, price filling, UTC date parts), rebuilds
sessions from inactivity gaps, computes session, funnel, daily and category
metrics, checks data quality, and publishes results to partitioned Parquet or
JDBC tables through idempotent upserts, in one batch or file by file.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions; only sinks, loads and whole jobs run actions.
"""

__version__ = "0.1.0"
