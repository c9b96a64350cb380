"""Delivering Gold tables to an external SQL warehouse over JDBC.

Connection settings never come from code. A warehouse chosen by name has them in the
environment (for ``reports``: TRIPYARD_WAREHOUSE_REPORTS_URL and _DRIVER, optionally
_USER and _PASSWORD). Otherwise they come from the session configuration:

    spark.tripyard.warehouse.url       JDBC URL of the warehouse
    spark.tripyard.warehouse.user      optional
    spark.tripyard.warehouse.password  optional
    spark.tripyard.warehouse.driver    optional JDBC driver class

When no URL is configured, a local session's export goes to an embedded, in-memory Derby
database inside the application's own JVM (bundled with Spark): it opens no
port and only this process sees it, which is what local runs and tests need. On a
cluster a missing URL is an error.

Every task writes its rows in parallel, in batches, to a table of incoming rows. Each row
carries a delivery key, which names the task and the row's place in it: rows that a
retried task sends again have the same keys and count once. When all keys are there, one
transaction puts the rows in place of the old ones, so a failed export leaves the old rows
and a repeated one leaves one copy. Rows never come back to Spark to be counted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "spark.tripyard.warehouse."
_EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@dataclass(frozen=True)
class WarehouseTarget:
    url: str
    properties: dict = field(default_factory=dict)

    @staticmethod
    def from_conf(spark: SparkSession) -> "WarehouseTarget":
        url = spark.conf.get(_PREFIX + "url", None)
        props = {}
        for key in ("user", "password", "driver"):
            value = spark.conf.get(_PREFIX + key, None)
            if value:
                props[key] = value
        if not url and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_PREFIX}url to the warehouse's JDBC URL")
        if not url:
            # embedded in-process database, named per application run
            name = f"tripyard_{uuid.uuid4().hex[:8]}"
            url = f"jdbc:derby:memory:{name};create=true"
            props.setdefault("driver", _EMBEDDED_DRIVER)
            spark.conf.set(_PREFIX + "url", url)
            spark.conf.set(_PREFIX + "driver", _EMBEDDED_DRIVER)
        return WarehouseTarget(url, props)


    @staticmethod
    def from_environment(name: str) -> "WarehouseTarget":
        """The warehouse called ``name``; a missing setting is an error that names it."""
        prefix = f"TRIPYARD_WAREHOUSE_{name.upper()}_"
        missing = [prefix + key for key in ("URL", "DRIVER") if not os.environ.get(prefix + key)]
        if missing:
            raise ValueError(f"warehouse {name} needs {' and '.join(missing)} in the environment")
        optional = {key: os.environ.get(prefix + key.upper()) for key in ("driver", "user", "password")}
        return WarehouseTarget(os.environ[prefix + "URL"], {key: value for key, value in optional.items() if value})


_KEY = ("delivery_task", "delivery_row")
#: When a row was sent. It tells the attempts of a retried task apart.
_SENT = "delivery_time"


def export_table(df: DataFrame, target: WarehouseTarget, table: str, *, mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write the rows of ``df`` to ``table`` in the warehouse, as Spark's writer does."""
    df.write.mode(mode).option("batchsize", str(batch_size)).jdbc(target.url, table, properties=dict(target.properties))


def with_delivery_key(df: DataFrame) -> DataFrame:
    """Number the rows by task and place. ``df`` must be read from files, so that a retried task has the same rows."""
    sent = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    return df.withColumns(dict(zip(_KEY, (F.spark_partition_id(), F.monotonically_increasing_id())))).withColumn(_SENT, sent)


def replace_table(df: DataFrame, target: WarehouseTarget, table: str) -> None:
    """Put the rows of ``df``, read from files, in place of all rows of ``table``, or leave it as it was."""
    incoming = f"{table}_incoming"
    export_table(with_delivery_key(df), target, incoming)
    export_table(df.limit(0), target, table, mode="append")  # Creates it if missing.
    take_delivery(df.sparkSession, target, table, df.columns, df.count())


def take_delivery(spark: SparkSession, target: WarehouseTarget, table: str, columns: list[str], sent: int) -> None:
    """Replace the rows of ``table`` by those that arrived for it, each delivery key once."""
    jvm = spark._jvm
    quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url).quoteIdentifier
    names, keys = (", ".join(map(quote, some)) for some in (columns, _KEY))
    once = f"SELECT {keys}, MIN({quote(_SENT)}) AS {quote(_SENT)} FROM {table}_incoming GROUP BY {keys}"
    same = " AND ".join(f"arrived.{name} = once.{name}" for name in map(quote, (*_KEY, _SENT)))
    incoming = f"{table}_incoming"
    properties = jvm.java.util.Properties()
    for key, value in target.properties.items():
        properties.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(target.url, properties)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        counted = statement.executeQuery(f"SELECT COUNT(*), SUM(times) FROM (SELECT {keys}, COUNT(*) AS times FROM {incoming} GROUP BY {keys}) delivered")
        counted.next()
        arrived, copies = counted.getLong(1), counted.getLong(2)
        counted.close()
        if arrived != sent:
            raise RuntimeError(f"{arrived} of {sent} rows arrived in {incoming}; {table} is unchanged")
        statement.executeUpdate(f"DELETE FROM {table}")
        taken = ", ".join(f"arrived.{quote(name)}" for name in columns)
        repeats = ""
        if copies > arrived:  # Only a retried task costs this join, which needs an index where the warehouse can't hash.
            statement.executeUpdate(f"CREATE INDEX {incoming}_keys ON {incoming} ({keys})")
            repeats = f" JOIN ({once}) once ON {same}"
        statement.executeUpdate(f"INSERT INTO {table} ({names}) SELECT {taken} FROM {incoming} arrived{repeats}")
        connection.commit()
        statement.executeUpdate(f"DROP TABLE {incoming}")
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


def read_table(
    spark: SparkSession, target: WarehouseTarget, table: str, columns=None, *, split_by: str | None = None, values: Iterable[int] = ()
) -> DataFrame:
    """Read a warehouse table back; timestamps come back zoneless.

    With ``split_by``, one task reads the rows of each of its ``values``, and one more reads
    all others, NULL included. Otherwise a single task reads the table.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    if split_by is None:
        df = reader.jdbc(target.url, table, properties=dict(target.properties))
    else:
        name = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url).quoteIdentifier(split_by)
        values = sorted(set(values))
        others = f"{name} NOT IN ({', '.join(map(str, values))}) OR {name} IS NULL"
        df = reader.jdbc(target.url, table, predicates=[*(f"{name} = {value}" for value in values), others], properties=dict(target.properties))
    return df.select(*columns) if columns else df
