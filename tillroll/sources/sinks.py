"""Writing results: tables, CSV exports, JSON reports and relational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import CLEAN_SCHEMA

# CSV dialect of the clean export: RFC 4180 quoting (quotes doubled), spaces kept,
# zone-less times as yyyy-MM-dd HH:mm:ss, multi-line values allowed on read.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# Stands for empty text while a CSV export is read; no text holds it.
_EMPTY = "\x00empty\x00"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job is complete once its _SUCCESS marker exists; the
    marker is written at job commit, after every task's files."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV export at ``path`` (a folder of part files with a header row)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a CSV export, empty text and missing values told apart."""
    reader = spark.read.schema(CLEAN_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true")
    rows = reader.option("emptyValue", _EMPTY).csv(path)
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def write_json_report(df: DataFrame, path: str) -> None:
    """Replace a report folder with one JSON document (one line) per row; nulls are kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``.

    They are loaded into a second table, named with the suffix ``_loading``, which then takes the
    name in one transaction. So a load that stops half-way leaves the old table whole, and
    readers never see a part of the new one.
    """
    loading = f"{table}_loading"
    df.write.mode("overwrite").option("truncate", "false").jdbc(url, loading, properties=dict(properties or {}))
    _take_name(df.sparkSession, url, loading, table, properties or {})


def _take_name(spark: SparkSession, url: str, new: str, table: str, properties: dict) -> None:
    """Drop ``table``, if it exists, and give its name to the table ``new``."""
    jvm = spark.sparkContext._jvm
    jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
    options = jdbc.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap({**properties, "url": url, "dbtable": table}))
    connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
    try:
        exists = jdbc.JdbcUtils.tableExists(connection, options)
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        if exists:
            statement.executeUpdate(f"DROP TABLE {table}")
        name = table.rsplit(".", 1)[-1]
        derby = url.startswith("jdbc:derby:")
        statement.executeUpdate(f"RENAME TABLE {new} TO {name}" if derby else f"ALTER TABLE {new} RENAME TO {name}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              row_ids: tuple[int, int] | None = None, connections: int = 8) -> DataFrame:
    """A database table; with the smallest and largest ``row_ids`` it is read in ranges of
    row_id over several connections instead of by a single task."""
    reader = spark.read.option("preferTimestampNTZ", "true")
    props = dict(properties or {})
    if row_ids is None:
        return reader.jdbc(url, table, properties=props)
    return reader.jdbc(url, table, column="row_id", lowerBound=row_ids[0], upperBound=row_ids[1] + 1,
                       numPartitions=connections, properties=props)


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
