"""Incremental maintenance of curated tables as new raw rows arrive.

New rows are appended, batch by batch, to an accumulating raw store. After
each batch only the affected keys (orders, months, records) are recomputed
from the accumulated data with the ordinary batch operators, and written to
a keyed change log. Reading a table takes, for every key, the rows of the
latest batch that touched it (merge on read), so a key whose rows vanish is
retracted by its touch alone. Every write is once per batch id, so replaying
a batch after a stop changes nothing.

Raw rows lie in folders by a hash of their order or product id. A batch reads
only the folders of the ids it names, so a small late batch costs little
however much has been received before. A batch is read once, when its rows
are stored; all later steps start from the stored rows. Of earlier batches,
only the rows of records that the batch names again are taken, so a batch of
new records moves its own rows and no others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketlens.operators import clean, kpi, model, quality
from marketlens.sources.store import read_markers, read_partitioned, write_marker, write_once
from marketlens.sources.tables import RAW_SCHEMAS, read_raw_table

EPOCH = "_batch"


def batch_key(batch_id: int) -> str:
    return f"{int(batch_id):012d}"


class KeyedLog:
    """Rows of a table keyed by ``keys``, replaced per key by later batches."""

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str]):
        self.spark, self.root, self.name, self.keys = spark, root.rstrip("/"), name, list(keys)

    def append(self, batch_id: int, touched: DataFrame, rows: DataFrame) -> None:
        key = batch_key(batch_id)
        # Rows first: a reader between the two writes still sees the rows of the batch before.
        write_once(rows.withColumn(EPOCH, F.lit(key)), self.root, f"{self.name}-rows", key)
        write_once(touched.select(*self.keys).withColumn(EPOCH, F.lit(key)),
                   self.root, f"{self.name}-touched", key)

    def _union(self, group: str) -> DataFrame | None:
        paths = [p for p, _ in read_markers(self.spark, self.root, group).values()]
        return self.spark.read.parquet(*paths) if paths else None

    def current(self, schema: str | None = None) -> DataFrame:
        rows = self._union(f"{self.name}-rows")
        touched = self._union(f"{self.name}-touched")
        if rows is None or touched is None:
            if schema is None:
                raise FileNotFoundError(f"{self.name} has no batches yet")
            return self.spark.createDataFrame([], schema)
        latest = touched.groupBy(*self.keys).agg(F.max(EPOCH).alias("_latest"))
        renamed = latest.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys], "_latest")
        cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"_k_{k}"])
                                           for k in self.keys])
        joined = rows.join(renamed, cond & (rows[EPOCH] == renamed["_latest"]), "inner")
        return joined.drop(*[f"_k_{k}" for k in self.keys], "_latest", EPOCH)


#: A later batch replaces earlier rows with the same key. Reviews repeat on purpose and only add up.
ROW_KEYS = {
    "order_headers": ["order_id"], "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"], "products": ["product_id"],
}

#: Folders that the rows of a batch are dealt to. Fixed for the life of a store.
BUCKETS = 64
BUCKET = "_bucket"


def _bucket(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int")


class Keys(NamedTuple):
    """Record ids, and the buckets that hold all their rows.

    Ids named by a stored ``batch`` own all its rows. Then ``known`` are those that other batches name too, and
    the buckets are theirs.
    """

    ids: DataFrame
    column: str
    buckets: list[int]
    known: DataFrame
    batch: str | None = None

    @staticmethod
    def of(rows: DataFrame, column: str) -> Keys:
        ids = rows.select(column).distinct()
        return Keys(ids, column, _buckets(ids, column), ids)


def _buckets(ids: DataFrame, column: str) -> list[int]:
    return sorted(r[0] for r in ids.select(_bucket(column)).distinct().collect())


class RawAccumulator:
    """Raw rows received so far, one write-once folder per table and batch, divided by bucket.

    ``kept`` names the columns that are stored of a table, if not all; the others read as null.
    """

    def __init__(self, spark: SparkSession, root: str, static_dir: str | None = None,
                 kept: Mapping[str, Sequence[str]] | None = None):
        self.spark, self.root, self.static_dir, self.kept = spark, root.rstrip("/"), static_dir, kept or {}
        # Stored parts per table, listed again after each batch.
        self._listed: dict[str, dict[str, tuple[str, str]]] = {}

    def _stored(self, name: str) -> dict[str, tuple[str, str]]:
        if name not in self._listed:
            self._listed[name] = read_markers(self.spark, self.root, f"raw-{name}")
        return self._listed[name]

    def add(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        for name, df in tables.items():
            key, id_col = batch_key(batch_id), "product_id" if name == "products" else "order_id"
            rows = df.select(*self.kept.get(name, RAW_SCHEMAS[name].fieldNames()), F.lit(key).alias(EPOCH), _bucket(id_col).alias(BUCKET))
            # Rebalancing gives small buckets one file each and splits those of a large batch.
            write_once(rows.hint("rebalance", F.col(BUCKET)), self.root, f"raw-{name}", key, partition_by=[BUCKET])
        self._listed.clear()

    def touched(self, batch_id: int, names: Sequence[str], column: str) -> Keys:
        """The records that stored rows of this batch name, kept so that no later step gathers them again."""
        key, group = batch_key(batch_id), f"records-{column}"
        done = read_markers(self.spark, self.root, group)
        if key not in done:
            # A batch that stopped before its records were kept has only its rows to name them.
            others = [path for k, (path, _) in done.items()] + [
                path for n in names for k, (path, _) in self._stored(n).items() if k != key and k not in done]
            named = [self._ids([self._stored(n)[key][0] for n in names], column).select(column, F.lit(False).alias("_other"))]
            if others:
                named.append(self._ids(others, column).select(column, F.lit(True).alias("_other")))
            ids = reduce(DataFrame.union, named).groupBy(column).agg(
                F.bool_or("_other").alias("_known"), F.bool_and("_other").alias("_elsewhere")).filter("not _elsewhere")
            write_once(ids.select(column, "_known"), self.root, group, key, partition_by=["_known"], committed=done)
        path = done[key][0]
        ids = self._ids([path], column)
        known = self.spark.read.schema(f"{column} string, _known boolean").parquet(path).filter("_known").select(column)
        buckets = _buckets(known, column)
        # Read from its own folder, a short list of ids is seen to be short and is joined without moving the rows.
        return Keys(ids, column, buckets, self._ids([f"{path}/_known=true"], column) if buckets else known, key)

    def _ids(self, paths: Sequence[str], column: str) -> DataFrame:
        return reduce(DataFrame.union, (self.spark.read.schema(f"{column} string").parquet(p).select(column) for p in paths))

    def _rows(self, name: str, parts: Mapping[str, tuple[str, str]]) -> DataFrame:
        schema = StructType([*RAW_SCHEMAS[name].fields, StructField(EPOCH, StringType()), StructField(BUCKET, IntegerType())])
        return read_partitioned(self.spark, self.root, f"raw-{name}", schema, parts)

    def received(self, name: str, keys: Keys, only: bool = False) -> DataFrame:
        """Every row received in the buckets of these records, or ``only`` theirs, with the batch that brought it."""
        stored = self._stored(name)
        own = {k: part for k, part in stored.items() if k == keys.batch}
        rows = self._rows(name, {k: part for k, part in stored.items() if k not in own}).filter(F.col(BUCKET).isin(keys.buckets))
        if only:
            rows = _semi(rows, keys.known, keys.column)
        if own:
            rows = self._rows(name, own).union(rows) if keys.buckets else self._rows(name, own)
        return rows.drop(BUCKET)

    def versions(self, name: str, keys: Keys) -> DataFrame:
        """Every row received for these records, with the batch that brought it."""
        return self.received(name, keys, only=True)

    def table(self, name: str, keys: Keys) -> DataFrame:
        """The current rows of these records."""
        rows = self.versions(name, keys)
        if name in ROW_KEYS:
            newest = F.max(EPOCH).over(Window.partitionBy(*ROW_KEYS[name]))
            rows = rows.withColumn("_newest", newest).filter(F.col(EPOCH) == F.col("_newest")).drop("_newest")
        return rows.drop(EPOCH)

    def static(self, name: str) -> DataFrame:
        """A table that does not arrive in batches."""
        return read_raw_table(self.spark, self.static_dir, name)

    def applied(self, batch_id: int) -> bool:
        return batch_key(batch_id) in read_markers(self.spark, self.root, "applied")

    def mark_applied(self, batch_id: int) -> None:
        write_marker(self.spark, self.root, "applied", batch_key(batch_id), "", "batch")


def _touched_orders(acc: RawAccumulator, batch_id: int, batch: Mapping[str, DataFrame]) -> Keys:
    """Orders named by any row of the batch."""
    return acc.touched(batch_id, [name for name in batch if name != "products"], "order_id")


def _semi(df: DataFrame, ids: DataFrame, key: str = "order_id") -> DataFrame:
    right = ids.select(F.col(key).alias("_sid"))
    return df.join(right, df[key] == right["_sid"], "left_semi")


def _order_facts(acc: RawAccumulator, keys: Keys, streamed: frozenset[str], columns: Sequence[str],
                 line_columns: Sequence[str] = ("order_id",)) -> tuple[DataFrame, DataFrame]:
    """These columns of fact_orders and fact_order_items, restricted to these orders.

    Only the parents that hold a column are joined.
    """
    def raw(name):
        if name in streamed:
            return acc.table(name, keys)
        rows = acc.static(name)
        return _semi(rows, keys.ids) if "order_id" in rows.columns else rows
    # Reviews only add up, so their texts need not be moved: each order's are counted where they are read, and
    # those of other orders then meet no order.
    reviews = acc.received("order_reviews", keys) if "order_reviews" in streamed else acc.static("order_reviews")
    orders = clean.clean_orders(raw("order_headers"))
    items = clean.clean_order_items(raw("order_items"))
    customers = clean.clean_customers(acc.static("customers"))
    products = clean.clean_products(acc.static("products"), acc.static("category_translation"))
    inputs = [i for i in model.ROLLUP_INPUTS if i != "missing_product_category_flag"
              or "missing_product_category_count" in columns]
    totalled, fitems = (model.fact_order_items(items, orders, customers, products, clean.clean_sellers(acc.static("sellers")), c)
                        for c in (inputs, line_columns))
    forders = model.fact_orders(orders, customers, totalled, clean.clean_payments(raw("order_payments")),
                                clean.clean_reviews(reviews), columns)
    return forders, fitems


class MonthlyKpiStore:
    """The monthly KPI table kept current by replacing touched months.

    What an order adds to its month is kept in a folder per month. A batch recomputes the orders it names
    and then reads the months they are in or have left, and no other.
    """

    STREAMED = frozenset({"order_headers", "order_items", "order_payments", "order_reviews"})

    def __init__(self, spark: SparkSession, root: str, static_dir: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.acc = RawAccumulator(spark, f"{self.root}/raw", static_dir)
        self.log = KeyedLog(spark, root, "monthly_kpi_summary", ["purchase_month"])

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        if self.acc.applied(batch_id):
            return
        self.acc.add(batch_id, batch)
        touched = _touched_orders(self.acc, batch_id, batch)
        shares = self._shares(touched).withColumn(EPOCH, F.lit(batch_key(batch_id)))
        write_once(shares.hint("rebalance", F.col("purchase_month")), self.root, "order_shares", batch_key(batch_id),
                   partition_by=["purchase_month"])
        stored = read_partitioned(self.spark, self.root, "order_shares", shares.schema)
        months = stored.filter(F.col(EPOCH) == batch_key(batch_id)).select("purchase_month").distinct()
        # One value per calendar month at most.
        self.log.append(batch_id, months, self._summary(stored, [r[0] for r in months.collect()]))
        self.acc.mark_applied(batch_id)

    def _shares(self, touched: Keys) -> DataFrame:
        """What each touched order adds to its month, and an empty share for the months it has left.

        Lines whose order has not arrived count in the null month until it does.
        """
        forders, fitems = _order_facts(self.acc, touched, self.STREAMED, kpi.MONTHLY_ORDER_INPUTS,
                                       ("order_id", "purchase_month", "seller_id"))
        sellers = fitems.groupBy(F.col("order_id").alias("_order"), F.col("purchase_month").alias("_month")).agg(
            F.collect_set("seller_id").alias("sellers"))
        fact = forders.select("order_id", "purchase_month", F.struct(*kpi.MONTHLY_ORDER_INPUTS).alias("fact"))
        headers, lines = (self.acc.versions(name, touched) for name in ("order_headers", "order_items"))
        arrival = headers.groupBy(F.col("order_id").alias("_header")).agg(F.min(EPOCH).alias("_arrived"))
        early = lines.join(arrival, F.col("order_id") == F.col("_header"), "left").filter(
            F.col("_arrived").isNull() | (F.col(EPOCH) < F.col("_arrived"))).select("order_id", F.lit(None).cast("string"))
        places = clean.clean_orders(headers).select("order_id", "purchase_month").union(early).distinct()
        same = places["order_id"].eqNullSafe(fact["order_id"]) & places["purchase_month"].eqNullSafe(fact["purchase_month"])
        held = places["order_id"].eqNullSafe(F.col("_order")) & places["purchase_month"].eqNullSafe(F.col("_month"))
        return places.join(fact, same, "left").join(sellers, held, "left").select(
            places["order_id"], "fact", "sellers", places["purchase_month"])

    def _summary(self, shares: DataFrame, months: list[str | None]) -> DataFrame:
        month = F.col("purchase_month")
        wanted = month.isin([m for m in months if m is not None])
        shares = shares.filter(wanted | month.isNull() if None in months else wanted)
        newest = F.max(EPOCH).over(Window.partitionBy("purchase_month", "order_id"))
        shares = shares.withColumn("_newest", newest).filter(F.col(EPOCH) == F.col("_newest"))
        return kpi.monthly_kpi_summary(shares.filter("fact is not null").select("fact.*"),
                                       shares.select("purchase_month", F.explode("sellers").alias("seller_id")))

    def current(self) -> DataFrame:
        return self.log.current().select(*kpi.MONTHLY_KPI_COLUMNS).orderBy(
            F.col("purchase_month").asc_nulls_first())


class FactOrdersStore:
    """The order fact upserted by order id as orders and children arrive.

    Customers do not arrive in batches. They are joined when the fact is read, once for all batches.
    """

    STREAMED = frozenset({"order_headers", "order_items", "order_payments", "order_reviews"})
    STORED = tuple(c for c in model.FACT_ORDERS_COLUMNS if c not in model.FROM_CUSTOMERS)

    def __init__(self, spark: SparkSession, root: str, static_dir: str):
        self.spark = spark
        self.acc = RawAccumulator(spark, f"{root}/raw", static_dir)
        self.log = KeyedLog(spark, root, "fact_orders", ["order_id"])

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        if self.acc.applied(batch_id):
            return
        self.acc.add(batch_id, batch)
        touched = _touched_orders(self.acc, batch_id, batch)
        forders, _ = _order_facts(self.acc, touched, self.STREAMED, self.STORED)
        self.log.append(batch_id, touched.ids, forders)
        self.acc.mark_applied(batch_id)

    def current(self) -> DataFrame:
        customers = clean.clean_customers(self.acc.static("customers"))
        return model.with_customer(self.log.current().select(*self.STORED), customers, model.FACT_ORDERS_COLUMNS).select(
            *model.FACT_ORDERS_COLUMNS)


#: Columns that tell what an order costs and what was paid for it.
PAID_AND_DUE = {"order_items": ("order_id", "order_item_id", "price", "freight_value"),
                "order_payments": ("order_id", "payment_sequential", "payment_value")}


class IssueLogStore:
    """Unnumbered rule violations kept current per record.

    Orders, lines, payments and products are streamed; the other tables are
    read as they are. A record (order or product) touched by a batch gets its
    issue rows recomputed; an empty recomputation retracts earlier rows.
    """

    #: What the rules read of the streamed tables.
    KEPT = {"order_headers": ("order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date"),
            **PAID_AND_DUE, "products": ("product_id", "product_category_name")}
    STREAMED = frozenset(KEPT)

    def __init__(self, spark: SparkSession, root: str, static_dir: str):
        self.spark = spark
        self.acc = RawAccumulator(spark, f"{root}/raw", static_dir, self.KEPT)
        self.log = KeyedLog(spark, root, "rule_violations", ["source_table", "record_id"])

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        if self.acc.applied(batch_id):
            return
        self.acc.add(batch_id, batch)
        acc = self.acc
        frames = []
        touched = []
        order_batch = {k: v for k, v in batch.items() if k != "products"}
        if order_batch:
            orders = _touched_orders(acc, batch_id, order_batch)
            forders, _ = _order_facts(acc, orders, self.STREAMED, quality.ORDER_RULE_INPUTS)
            frames.append(quality.order_rules(forders))
            touched.append(orders.ids.select(F.lit("orders").alias("source_table"),
                                      F.col("order_id").alias("record_id")))
        if "products" in batch:
            products = acc.touched(batch_id, ["products"], "product_id")
            prods = clean.clean_products(acc.table("products", products), acc.static("category_translation"))
            frames.append(quality.dq_missing_category(prods))
            touched.append(products.ids.select(F.lit("products").alias("source_table"),
                                       F.col("product_id").alias("record_id")))
        if batch_id == 0 or not read_markers(self.spark, acc.root, "geolocation-done"):
            geo = clean.clean_geolocation(acc.static("geolocation"))
            frames.append(quality.dq_duplicate_geolocation(geo))
            touched.append(self.spark.createDataFrame(
                [("geolocation", "table_summary")], "source_table string, record_id string"))
        rows = reduce(lambda a, b: a.unionByName(b), frames)
        keys = reduce(lambda a, b: a.unionByName(b), touched)
        self.log.append(batch_id, keys, rows)
        if not read_markers(self.spark, acc.root, "geolocation-done"):
            write_marker(self.spark, acc.root, "geolocation-done", "geolocation", "", "flag")
        acc.mark_applied(batch_id)

    def current(self) -> DataFrame:
        return self.log.current().select(*quality.ISSUE_COLUMNS)


class PaymentReconciliationStore:
    """Orders whose payments miss price plus freight, kept current per order."""

    KEPT = {"order_headers": ("order_id",), **PAID_AND_DUE}
    STREAMED = frozenset(KEPT)
    COLUMNS = ("order_id", "total_revenue", "payment_total", "payment_order_variance", "payment_variance_abs",
               "has_payment_variance_flag")

    def __init__(self, spark: SparkSession, root: str, static_dir: str):
        self.spark = spark
        self.acc = RawAccumulator(spark, f"{root}/raw", static_dir, self.KEPT)
        self.log = KeyedLog(spark, root, "order_payment_variance", ["order_id"])

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        if self.acc.applied(batch_id):
            return
        self.acc.add(batch_id, batch)
        touched = _touched_orders(self.acc, batch_id, batch)
        forders, _ = _order_facts(self.acc, touched, self.STREAMED, self.COLUMNS)
        self.log.append(batch_id, touched.ids, model.order_payment_variance(forders))
        self.acc.mark_applied(batch_id)

    def current(self) -> DataFrame:
        return self.log.current().select("order_id", "total_revenue", "payment_total",
                                         "payment_order_variance", "payment_variance_abs")
