"""Continuous validation of arriving invoice lines, with running monthly and customer totals.

One Structured Streaming query reads invoice line files as they land. Which lines and invoices
have been seen before is kept in Spark's state store, by two streaming ``dropDuplicates``; they
emit a key only when it is new, however long ago it came first. Each micro-batch is then handled
in ``foreachBatch``:

* lines failing the customer, date, quantity or price check go to a quarantine table;
* among lines equal in the dedup key the first to arrive (loaded_at, then row_id) is
  accepted if the key is new, and the others go to quarantine too;
* the accepted lines go to a table in ``batch=<id>`` folders;
* the month and customer totals of the batch are added to those of the batch before, as a new
  version of each table.

Every write of batch N replaces only what an earlier try of batch N wrote, so a batch replayed
after a stop gives the same rows: nothing is lost or counted twice. The streaming checkpoint
records which input files each batch consumed, and the seen keys as of each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import month_start, parse_invoice_time
from tillroll.functions.text import standardize_country
from tillroll.operators.cleaning import DEDUP_KEYS
from tillroll.sources.sinks import is_complete, path_exists

STREAM_SCHEMA = (
    "row_id bigint, InvoiceNo string, StockCode string, Description string, Quantity double, "
    "InvoiceDate string, UnitPrice double, CustomerID double, Country string, loaded_at timestamp_ntz"
)

ACCEPTED_COLUMNS = ["row_id", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                    "UnitPrice", "CustomerID", "Country", "LineTotal"]


# Declared, since batches without an accepted line leave no file to infer it from.
ACCEPTED_SCHEMA = (
    "row_id bigint, InvoiceNo string, StockCode string, Description string, Quantity double, "
    "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID bigint, Country string, LineTotal double, "
    "loaded_at timestamp_ntz, batch bigint"
)


@dataclass(frozen=True)
class Totals:
    """A table of running totals: every batch writes a version that holds all batches so far."""

    name: str
    schema: str
    add: Callable[[DataFrame], DataFrame]

    def path(self, out: str, version: int) -> str:
        return f"{out}/{self.name}/version={version}"

    def read(self, spark: SparkSession, out: str, version: int | None) -> DataFrame:
        if version is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path(out, version))

    def update(self, out: str, version: int, before: int | None, rows: DataFrame) -> None:
        earlier = self.read(rows.sparkSession, out, before)
        self.add(earlier.unionByName(rows)).write.mode("overwrite").parquet(self.path(out, version))


def _sum_months(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month_start").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))


def _sum_customers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("CustomerID").agg(
        F.sum("revenue").alias("revenue"), F.sum("invoices").alias("invoices"), F.sum("lines").alias("lines"),
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"))


MONTHS = Totals("months", "month_start date, revenue double, lines bigint", _sum_months)
# Written last: a batch counts as taken in once its version of this table is complete.
CUSTOMERS = Totals(
    "customers", "CustomerID bigint, revenue double, invoices bigint, lines bigint, first_purchase timestamp_ntz, "
    "last_purchase timestamp_ntz", _sum_customers)


def _line_reason(ts) -> F.Column:
    q, p = F.col("Quantity"), F.col("UnitPrice")
    return (
        F.when(F.col("CustomerID").isNull() | F.isnan("CustomerID"), F.lit("missing_customer_id"))
        .when(F.col("InvoiceDate").isNull(), F.lit("missing_invoice_date"))
        .when(ts.isNull(), F.lit("bad_invoice_date"))
        .when(q.isNull() | F.isnan(q), F.lit("missing_quantity"))
        .when(q <= 0, F.lit("negative_or_zero_quantity"))
        .when(p.isNull() | F.isnan(p), F.lit("missing_price"))
        .when(p <= 0, F.lit("negative_or_zero_price"))
    )


def with_new_keys(lines: DataFrame) -> DataFrame:
    """The streamed lines with their parsed time and ``reason`` for rejection (``event`` is
    ``line``), and one more row for every dedup key (``new line``) and every customer's invoice
    (``new invoice``) that no earlier valid line had."""
    ts = parse_invoice_time(F.col("InvoiceDate"))
    checked = lines.withColumns({"sold_at": ts, "reason": _line_reason(ts), "event": F.lit("line")})
    valid = checked.where(F.col("reason").isNull())
    keys = valid.select(*SEEN_KEYS).dropDuplicates().withColumn("event", F.lit("new line"))
    invoices = valid.where(F.col("InvoiceNo").isNotNull()).select("CustomerID", "InvoiceNo").dropDuplicates()
    return (checked.unionByName(keys, allowMissingColumns=True)
            .unionByName(invoices.withColumn("event", F.lit("new invoice")), allowMissingColumns=True))


SEEN_KEYS = [{"InvoiceDate": "sold_at"}.get(k, k) for k in DEDUP_KEYS]


class LineBatchWriter:
    """The ``foreachBatch`` handler for the rows of :func:`with_new_keys`; ``out_dir`` holds the
    tables it maintains."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")
        self._versions: list[int] = []  # of the totals, written by this run and still there

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.out}/{table}/batch={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Stored rather than cached: every task over a cached batch would also report to the driver
        # on each partition of the seen keys, though only the tasks that look them up have news.
        spark, incoming = batch.sparkSession, self.path("incoming", batch_id)
        batch.write.mode("overwrite").parquet(incoming)
        try:
            self._write_batch(spark.read.schema(batch.schema).parquet(incoming), batch_id)
        finally:
            _delete(spark, incoming)
        self._forget_versions(spark, batch_id)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("event") == "line")
        valid = lines.where(F.col("reason").isNull())
        # An aggregate rather than a window: a line repeated very often is cut to one row per task.
        firsts = valid.unionByName(batch.where(F.col("event") == "new line")).groupBy(*SEEN_KEYS).agg(
            F.min(F.when(F.col("event") == "line", F.struct("loaded_at", "row_id")))["row_id"].alias("row_id"),
            F.bool_or(F.col("event") == "new line").alias("new")).where("new").select("row_id").persist()
        # As many as there are new lines: never to be broadcast, however small their files are.
        chosen = firsts.hint("merge")
        accepted = valid.join(chosen, "row_id", "left_semi").select(
            "row_id", "InvoiceNo", "StockCode", "Description", "Quantity", F.col("sold_at").alias("InvoiceDate"),
            "UnitPrice", F.col("CustomerID").cast("bigint").alias("CustomerID"),
            standardize_country(F.col("Country")).alias("Country"),
            (F.col("Quantity") * F.col("UnitPrice")).alias("LineTotal"), "loaded_at",
        ).persist()
        try:
            duplicates = valid.join(chosen, "row_id", "left_anti").withColumn("reason", F.lit("duplicate"))
            rejected = lines.where(F.col("reason").isNotNull()).unionByName(duplicates).drop("sold_at", "event")
            rejected.write.mode("overwrite").parquet(self.path("quarantine", batch_id))
            accepted.write.mode("overwrite").parquet(self.path("accepted", batch_id))
            self._write_totals(batch.where(F.col("event") == "new invoice"), accepted, batch_id)
        finally:
            accepted.unpersist()
            firsts.unpersist()

    def _write_totals(self, invoices: DataFrame, accepted: DataFrame, batch_id: int) -> None:
        before = latest_version(accepted.sparkSession, self.out, batch_id)
        one, none, value = F.lit(1).cast("bigint"), F.lit(0).cast("bigint"), F.col("LineTotal").alias("revenue")
        MONTHS.update(self.out, batch_id, before, accepted.select(
            month_start(F.col("InvoiceDate")).alias("month_start"), value, one.alias("lines")))
        sold = F.col("InvoiceDate")
        customers = accepted.select("CustomerID", value, none.alias("invoices"), one.alias("lines"),
                                    sold.alias("first_purchase"), sold.alias("last_purchase"))
        new = invoices.select(F.col("CustomerID").cast("bigint").alias("CustomerID"), F.lit(0.0).alias("revenue"),
                              one.alias("invoices"), none.alias("lines"))
        CUSTOMERS.update(self.out, batch_id, before, customers.unionByName(new, allowMissingColumns=True))

    def _forget_versions(self, spark: SparkSession, batch_id: int) -> None:
        """Remove totals that this run wrote, but for the last two versions: the newest, and the
        one that a reader may still be at."""
        self._versions.append(batch_id)
        while len(self._versions) > 2:
            old = self._versions.pop(0)
            for table in (CUSTOMERS, MONTHS):
                _delete(spark, table.path(self.out, old))


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_line_stream(spark: SparkSession, source: str, out_dir: str,
                      checkpoint: str | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 20 * 2**30,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over the invoice line files at ``source`` (a folder, or one file).

    A backlog is worked off in batches of ``max_files_per_trigger`` files, or else of about
    ``max_bytes_per_trigger``. The keys seen so far lie in RocksDB on the executors' disks, unless
    the session names another state store.
    """
    for name, value in STATE_STORE.items():
        if spark.conf.get(name, None) in (None, DEFAULT_STATE_STORE, "false"):
            spark.conf.set(name, value)
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if _is_file(spark, source):
        # One file: watch its folder for files of that name only.
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    lines = reader.parquet(source)
    writer = LineBatchWriter(out_dir)
    w = (with_new_keys(lines).writeStream.foreachBatch(writer)
         .option("checkpointLocation", checkpoint or f"{out_dir.rstrip('/')}/_checkpoint"))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_dir(root: str, source: str) -> str:
    """A folder for the stream over ``source``, so different sources never share state."""
    return f"{root.rstrip('/')}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def run_available(spark: SparkSession, source: str, out_dir: str) -> None:
    """Process every line file currently at ``source`` and stop."""
    q = start_line_stream(spark, source, out_dir)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def accepted_lines(spark: SparkSession, out_dir: str, with_load_time: bool = False) -> DataFrame:
    """All lines accepted so far, if asked for with the time when each was loaded."""
    path = f"{out_dir.rstrip('/')}/accepted"
    stored = spark.read.schema(ACCEPTED_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ACCEPTED_SCHEMA)
    return stored.select(*ACCEPTED_COLUMNS, *["loaded_at"] * with_load_time)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_all(spark, f"{out_dir.rstrip('/')}/quarantine", "row_id bigint, reason string")


def latest_version(spark: SparkSession, out_dir: str, before: int | None = None) -> int | None:
    """The last batch, if any (and below ``before`` if given), that the totals fully hold."""
    out = out_dir.rstrip("/")
    if not path_exists(spark, f"{out}/{CUSTOMERS.name}"):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/{CUSTOMERS.name}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [int(f.getPath().getName().removeprefix("version=")) for f in fs.listStatus(folder)]
    return max((v for v in versions if (before is None or v < before) and is_complete(spark, CUSTOMERS.path(out, v))), default=None)


def monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current revenue and lines of every month."""
    return MONTHS.read(spark, out_dir.rstrip("/"), latest_version(spark, out_dir))


def customer_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals of every customer."""
    return CUSTOMERS.read(spark, out_dir.rstrip("/"), latest_version(spark, out_dir))
