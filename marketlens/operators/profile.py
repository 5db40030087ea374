"""Profiling and constraint checks that work on any mapping of tables.

Each report stacks per-table results into one DataFrame with ``unionByName``,
so the whole report is one Spark job. Per-column statistics are computed by
turning a table into (column, value) pairs and aggregating by (column, value)
first: repeated values collapse map-side, and a wide table costs one shuffle
instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.numbers import rounded_quotient
from marketlens.functions.parse import parse_timestamp

# Text values a type-inferring loader reads as missing (exact case).
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

INTEGER_PATTERN = r"\A[+-]?\d+\z"
FLOAT_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Declared keys of the raw tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
}

# Declared relationships: (child table, child key, parent table, parent key).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation",
     "product_category_name"),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def file_profile(tables: Mapping[str, DataFrame], suffix: str = ".parquet") -> DataFrame:
    """Rows, columns, column list and exact-duplicate rows of every table."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(
                "duplicate_rows"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(name + suffix).alias("file_name"),
            "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            "duplicate_rows", F.lit(", ".join(df.columns)).alias("columns")))
    return _union(frames)


def _long_values(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, value as text) for every cell of ``df``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value"))
                      for c in df.columns])
    return df.select(F.lit(name).alias("table_name"), F.inline(cells))


def _schema_frame(spark, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, dtype, position) from the schemas alone."""
    rows = [(name, f.name, f.dataType.simpleString(), i)
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, dtype string, position int")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, missing count and share, distinct count, three sample values."""
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    values = _union([_long_values(n, df) for n, df in tables.items()])
    # One row per distinct (column, value), the value's multiplicity attached.
    # Both consumers below read this same frame unfiltered, so Spark reuses
    # its shuffle instead of scanning the tables twice.
    grouped = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    stats = grouped.groupBy(*keys).agg(
        F.sum("n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias(
            "missing_count"),
        F.count("value").alias("unique_count"))
    samples = _smallest_values(grouped, keys, 3)
    schema = _schema_frame(spark, tables)
    out = schema.join(stats, keys, "left").join(samples, keys, "left")
    rows = F.coalesce("_rows", F.lit(0))
    missing = F.coalesce("missing_count", F.lit(0)).cast("bigint")
    share = F.coalesce(rounded_quotient(missing, rows, 4), F.lit(0))
    return out.select(
        "table_name", "column_name", "dtype", missing.alias("missing_count"),
        share.cast("double").alias("missing_pct"),
        F.coalesce("unique_count", F.lit(0)).cast("bigint").alias("unique_count"),
        F.coalesce("sample_values", F.lit("")).alias("sample_values"))


def _smallest_values(grouped: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` smallest non-null values per key with repeats, joined by `` | ``.

    A ``row_number() <= k`` filter over a window is planned as a group limit
    that first keeps the ``k`` smallest values per key inside every task, so
    at most ``k`` rows per key and task cross the shuffle and no task sorts a
    whole column. The final list per key has at most ``k`` entries.
    """
    ranked = Window.partitionBy(*keys).orderBy("value")
    best = (grouped.filter(F.col("value").isNotNull())
            .withColumn("_r", F.row_number().over(ranked)).filter(F.col("_r") <= k))
    picked = best.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("value", "n"))).alias("_picks"))
    repeated = F.flatten(F.transform(
        "_picks", lambda p: F.array_repeat(p["value"], F.least(p["n"], F.lit(k)).cast("int"))))
    return picked.select(*keys, F.array_join(F.slice(repeated, 1, k), " | ").alias(
        "sample_values"))


def is_date_column(name: str) -> bool:
    return "date" in name or "timestamp" in name or name.endswith("_at")


def date_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Valid, invalid-or-missing, earliest and latest of date-like columns."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if is_date_column(c)]
        if not cols:
            continue
        aggs = []
        for c in cols:
            ts = parse_timestamp(F.col(c).cast("string"))
            aggs += [F.count(ts).alias(f"{c}__valid"), F.min(ts).alias(f"{c}__min"),
                     F.max(ts).alias(f"{c}__max")]
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        cells = F.array(*[F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__valid").alias("valid_date_count"),
            (F.col("_rows") - F.col(f"{c}__valid")).alias("invalid_or_missing_count"),
            F.col(f"{c}__min").alias("min_date"),
            F.col(f"{c}__max").alias("max_date")) for c in cols])
        frames.append(wide.select(F.lit(name).alias("table_name"), F.inline(cells)))
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, "
                                         "valid_date_count bigint, invalid_or_missing_count bigint, "
                                         "min_date timestamp_ntz, max_date timestamp_ntz")
    return _union(frames)


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin(*MISSING_TOKENS)


def _column_stats(name: str, df: DataFrame) -> DataFrame:
    """Per column: inferred type and numeric statistics, in one aggregate.

    Numeric statistics are computed for every column and kept only where the
    inferred type is numeric, so no second pass depends on the inference.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            present = ~_missing(c)
            aggs += [
                F.count_if(present).alias(f"{f.name}__present"),
                F.coalesce(F.bool_and(~present | c.rlike(INTEGER_PATTERN)), F.lit(True)).alias(
                    f"{f.name}__int"),
                F.coalesce(F.bool_and(~present | c.rlike(FLOAT_PATTERN)), F.lit(True)).alias(
                    f"{f.name}__float")]
            num = F.when(present & c.rlike(FLOAT_PATTERN), c.try_cast("double"))
        else:
            num = c.cast("double")
        num = F.when(~F.isnan(num), num)
        aggs += [F.min(num).alias(f"{f.name}__min"), F.max(num).alias(f"{f.name}__max"),
                 F.avg(num).alias(f"{f.name}__mean"),
                 F.count_if(num == 0).alias(f"{f.name}__zero"),
                 F.count_if(num < 0).alias(f"{f.name}__neg")]
    wide = df.agg(*aggs)
    cells = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            kind = (F.when(F.col(f"{f.name}__present") == 0, F.lit("string"))
                    .when(F.col(f"{f.name}__int"), F.lit("bigint"))
                    .when(F.col(f"{f.name}__float"), F.lit("double"))
                    .otherwise(F.lit("string")))
        elif isinstance(f.dataType, T.IntegralType):
            kind = F.lit("bigint")
        elif isinstance(f.dataType, (T.FractionalType,)):
            kind = F.lit("double")
        else:
            kind = F.lit("string")
        cells.append(F.struct(
            F.lit(f.name).alias("column_name"), kind.alias("inferred_type"),
            F.col(f"{f.name}__min").alias("min_value"),
            F.col(f"{f.name}__max").alias("max_value"),
            F.col(f"{f.name}__mean").alias("mean_value"),
            F.col(f"{f.name}__zero").alias("zero_count"),
            F.col(f"{f.name}__neg").alias("negative_count")))
    return wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))


def _all_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([_column_stats(n, df) for n, df in tables.items()])


def column_type_inference(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Integer, decimal or text for every column, as a type-inferring loader."""
    return _all_column_stats(tables).select("table_name", "column_name", "inferred_type")


def numeric_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Min, max, mean, zeros and negatives of every numeric column."""
    stats = _all_column_stats(tables).filter(
        F.col("inferred_type").isin("bigint", "double"))
    return stats.select("table_name", "column_name", "min_value", "max_value",
                        "mean_value", F.col("zero_count").cast("bigint"),
                        F.col("negative_count").cast("bigint"))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast the text columns of ``df`` to their inferred numeric types.

    A column stays text if one of its numbers does not fit the type, as whole
    numbers beyond ``bigint`` do. Both passes give one value per column, so
    collecting them is bounded by the schema width.
    """
    kinds = {r["column_name"]: r["inferred_type"]
             for r in _column_stats("t", df).select("column_name", "inferred_type").collect()}
    cast = {f.name: F.when(~_missing(F.col(f.name)), F.col(f.name).try_cast(kinds[f.name]))
            for f in df.schema.fields if isinstance(f.dataType, T.StringType) and kinds[f.name] != "string"}
    if cast:
        lost = df.agg(*(F.count_if(~_missing(F.col(c)) & number.isNull()).alias(c) for c, number in cast.items())).first()
        cast = {c: number for c, number in cast.items() if not lost[c]}
    return df.withColumns(cast)


def check_primary_keys(tables: Mapping[str, DataFrame],
                       keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS) -> DataFrame:
    """Duplicate and null key counts per table, with Pass or Review."""
    frames = []
    for name, key in keys.items():
        if name not in tables:
            continue
        df = tables[name]
        absent = [k for k in key if k not in df.columns]
        label = F.lit(", ".join(key)).alias("key_columns")
        if absent:
            frames.append(df.sparkSession.range(1).select(
                F.lit(name).alias("table_name"), label,
                *[F.lit(None).cast("bigint").alias(c) for c in (
                    "row_count", "distinct_key_count", "duplicate_key_count",
                    "missing_key_rows")],
                F.lit("Missing columns: " + ", ".join(absent)).alias("status")))
            continue
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        per_key = df.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(any_null).alias("_null_rows"))
        summary = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_key_count"),
            F.coalesce(F.sum("_null_rows"), F.lit(0)).cast("bigint").alias("missing_key_rows"))
        dup = (F.col("row_count") - F.col("distinct_key_count")).alias("duplicate_key_count")
        frames.append(summary.select(
            F.lit(name).alias("table_name"), label, "row_count", "distinct_key_count",
            dup, "missing_key_rows").withColumn(
            "status", F.when((F.col("duplicate_key_count") == 0)
                             & (F.col("missing_key_rows") == 0), F.lit("Pass"))
            .otherwise(F.lit("Review"))))
    return _union(frames)


def check_relationships(tables: Mapping[str, DataFrame],
                        relations=RELATIONSHIPS) -> DataFrame:
    """Non-null child keys and orphan child rows per relationship.

    Child keys are counted per value before they meet the parents, so a key
    value repeated on a third of the child rows is one row in the shuffle.
    """
    frames = []
    for child, ckey, parent, pkey in relations:
        parents = tables[parent].select(F.col(pkey).alias("_parent_key")).distinct()
        keys = (tables[child].filter(F.col(ckey).isNotNull())
                .groupBy(F.col(ckey).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")))
        orphan_rows = F.when(F.col("_parent_key").isNull(), F.col("_rows"))
        counts = keys.join(parents, keys["_key"] == parents["_parent_key"], "left").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_non_null_keys"),
            F.coalesce(F.sum(orphan_rows), F.lit(0)).cast("bigint").alias("orphan_key_count"))
        frames.append(counts.select(
            F.lit(child).alias("child_table"), F.lit(ckey).alias("child_key"),
            F.lit(parent).alias("parent_table"), F.lit(pkey).alias("parent_key"),
            "child_non_null_keys", "orphan_key_count",
            F.when(F.col("orphan_key_count") == 0, F.lit("Pass"))
            .otherwise(F.lit("Review")).alias("status")))
    return _union(frames)


def orphan_child_rows(tables: Mapping[str, DataFrame], relations=RELATIONSHIPS) -> DataFrame:
    """Every child row whose non-null key has no parent, with the key value."""
    frames = []
    for child, ckey, parent, pkey in relations:
        rows = tables[child].filter(F.col(ckey).isNotNull()).select(F.col(ckey).alias("_key"))
        parents = tables[parent].select(F.col(pkey).alias("_parent_key"))
        frames.append(rows.join(parents, rows["_key"] == parents["_parent_key"], "left_anti")
                      .select(F.lit(child).alias("child_table"), F.lit(ckey).alias("child_key"),
                              F.lit(parent).alias("parent_table"),
                              F.col("_key").cast("string").alias("key_value")))
    return _union(frames)


def table_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("bigint").alias("column_count"))
        for name, df in tables.items()])
