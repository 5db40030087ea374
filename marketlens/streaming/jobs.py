"""Structured Streaming jobs over folders where raw table files land.

Every job reads its tables with ``readStream`` (declared schema, files taken
in arrival order), keeps its progress in a checkpoint folder, and is run
with ``availableNow`` so that one call consumes what has landed and stops; a
later call with the same checkpoint continues where it stopped.

Daily order counts add up: every micro-batch is counted by purchase date and
its counts are kept under its id, so late rows count in their own date and a
replayed micro-batch changes nothing. The multi-table jobs send all their streams
through one query (a row is wrapped in the column of its table) and maintain
their results in ``foreachBatch`` with the incremental stores, which
recompute only the orders, months or records a micro-batch touches. A
micro-batch takes all files that have landed, so that the number of these
updates follows the calls and not the number of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.clean import clean_orders
from marketlens.plans.incremental import (FactOrdersStore, IssueLogStore, MonthlyKpiStore,
                                          PaymentReconciliationStore, batch_key)
from marketlens.sources.store import read_markers, write_once
from marketlens.sources.tables import RAW_SCHEMAS

DAILY_SCHEMA = ("purchase_date date, order_count bigint, delivered_orders bigint, "
                "late_orders bigint")


def table_stream(spark: SparkSession, landing_root: str, name: str) -> DataFrame:
    """Rows of ``name`` as they land in ``<landing_root>/<name>/``."""
    return (spark.readStream.schema(RAW_SCHEMAS[name])
            .option("recursiveFileLookup", "true")
            .parquet(f"{landing_root.rstrip('/')}/{name}"))


def envelope_stream(spark: SparkSession, landing_root: str, names: Sequence[str],
                    kept: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One stream from several table streams, with a column per table that holds its rows.

    ``kept`` names the columns that are read of a table, if not all.
    """
    parts = [table_stream(spark, landing_root, n).select(F.struct(*(kept or {}).get(n, RAW_SCHEMAS[n].fieldNames())).alias(n))
             for n in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def open_envelope(batch: DataFrame, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: batch.filter(F.col(n).isNotNull()).select(f"{n}.*") for n in names}


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_order_counts(spark: SparkSession, landing_root: str, state_root: str) -> DataFrame:
    """Orders, delivered and late orders per purchase date, kept current."""
    root = state_root.rstrip("/")
    orders = clean_orders(table_stream(spark, landing_root, "order_headers")).select(
        "purchase_date", "is_delivered", "is_late_delivery")

    def sink(batch: DataFrame, epoch: int) -> None:
        write_once(batch.groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if("is_delivered").alias("delivered_orders"),
            F.count_if("is_late_delivery").alias("late_orders")), root, "daily_counts", batch_key(epoch))

    _run(orders.writeStream.foreachBatch(sink), f"{root}/daily-checkpoint")
    paths = [path for path, _ in read_markers(spark, root, "daily_counts").values()]
    counts = spark.read.schema(DAILY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], DAILY_SCHEMA)
    return counts.groupBy("purchase_date").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])


def _store_stream(spark: SparkSession, store, names: Sequence[str], landing_root: str,
                  state_root: str) -> DataFrame:
    stream = envelope_stream(spark, landing_root, names, store.acc.kept)

    def sink(batch: DataFrame, epoch: int) -> None:
        # Each table is taken out of the same rows, which would otherwise be read again for each.
        batch.persist()
        store.apply(epoch, open_envelope(batch, names))
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(sink), f"{state_root.rstrip('/')}/checkpoint")
    return store.current()


def monthly_kpis(spark: SparkSession, landing_root: str, state_root: str,
                 static_dir: str) -> DataFrame:
    """The monthly KPI table over orders, lines, payments and reviews streams."""
    store = MonthlyKpiStore(spark, f"{state_root.rstrip('/')}/store", static_dir)
    return _store_stream(spark, store, sorted(MonthlyKpiStore.STREAMED), landing_root, state_root)


def issue_log(spark: SparkSession, landing_root: str, state_root: str,
              static_dir: str) -> DataFrame:
    """Current rule violations over orders, lines, payments and products streams."""
    store = IssueLogStore(spark, f"{state_root.rstrip('/')}/store", static_dir)
    return _store_stream(spark, store, sorted(IssueLogStore.STREAMED), landing_root, state_root)


def payment_reconciliation(spark: SparkSession, landing_root: str, state_root: str,
                           static_dir: str) -> DataFrame:
    """Orders whose arrived payments do not reconcile to their arrived lines."""
    store = PaymentReconciliationStore(spark, f"{state_root.rstrip('/')}/store", static_dir)
    return _store_stream(spark, store, sorted(PaymentReconciliationStore.STREAMED),
                         landing_root, state_root)


def fact_orders_upsert(spark: SparkSession, batches, store_root: str,
                       static_dir: str) -> DataFrame:
    """Apply numbered batches (id, tables) to the stored order fact."""
    store = FactOrdersStore(spark, store_root, static_dir)
    for batch_id, tables in batches:
        store.apply(batch_id, tables)
    return store.current()


def monthly_kpi_incremental_merge(spark: SparkSession, batches, store_root: str,
                                  static_dir: str) -> DataFrame:
    """Apply numbered batches (id, tables) to the stored monthly KPI table."""
    store = MonthlyKpiStore(spark, store_root, static_dir)
    for batch_id, tables in batches:
        store.apply(batch_id, tables)
    return store.current()
