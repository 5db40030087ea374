"""Where customers live: dated address versions and demand per city."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dated_addresses(clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Each order with the person and postal prefix of its customer record, null where there is none."""
    people = clean_customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    return clean_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(people, "customer_id", "left")


def address_history(dated: DataFrame) -> DataFrame:
    """Postal prefixes of each person as numbered versions with the time from and to which they hold.

    A version is an unbroken run of orders with one prefix (null equals null), by purchase time and then
    order id. So a person who moves back gets a new version. Orders without a purchase time or a person
    belong to `undated_orders`.
    """
    person = Window.partitionBy("customer_unique_id")
    by_time = person.orderBy("order_purchase_timestamp", "order_id")
    prefix = F.struct(F.col("customer_zip_code_prefix").alias("prefix"))  # never null itself, so the first order differs
    runs = (dated.filter("order_purchase_timestamp is not null and customer_unique_id is not null")
            .withColumn("_moved", (~prefix.eqNullSafe(F.lag(prefix).over(by_time))).cast("long"))
            .withColumn("version_no", F.sum("_moved").over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    versions = runs.groupBy("customer_unique_id", "version_no").agg(
        F.first("customer_zip_code_prefix").alias("zip_code_prefix"), F.min("order_purchase_timestamp").alias("valid_from"),
        F.count(F.lit(1)).alias("order_count"))
    until = F.lead("valid_from").over(person.orderBy("version_no"))
    return versions.withColumn("valid_to", until).select(
        "customer_unique_id", "version_no", "zip_code_prefix", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "order_count")


def undated_orders(dated: DataFrame) -> DataFrame:
    """Orders that date no address, with the reason."""
    unknown = F.col("customer_unique_id").isNull()
    return dated.filter(unknown | F.col("order_purchase_timestamp").isNull()).select(
        "order_id", "customer_id", F.when(unknown, "no customer").otherwise("no purchase time").alias("reason"))


def _unaccented() -> dict[str, str]:
    """Every composed letter whose canonical decomposition is one letter and combining marks, with that letter."""
    letters = {}
    for letter in filter(str.isalpha, map(chr, range(128, sys.maxunicode + 1))):
        plain = [c for c in unicodedata.normalize("NFD", letter) if not unicodedata.category(c).startswith("M")]
        if len(plain) == 1 and plain[0] != letter:
            letters[letter] = plain[0]
    return letters


def without_accents(text: Column) -> Column:
    """Text without combining marks after canonical decomposition: `são` gives `sao`, `ø` stays.

    Composed Korean syllables stay composed, as they hold no marks.
    """
    letters = _unaccented()
    return F.regexp_replace(F.translate(text, "".join(letters), "".join(letters.values())), r"\p{M}+", "")


def city_demand(fact_orders: DataFrame, clean_customers: DataFrame, clean_geolocation: DataFrame) -> DataFrame:
    """Orders and revenue per customer city; spellings that differ only in accents count as one city.

    The city is named by the spelling that most customer and geolocation rows of its state have.
    """
    orders = fact_orders.groupBy(F.col("customer_state").alias("state"), F.col("customer_city").alias("name")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_revenue").alias("revenue"), F.lit(0).cast("long").alias("uses"))
    places = clean_customers.select("customer_state", "customer_city").union(
        clean_geolocation.select("geolocation_state", "geolocation_city")).toDF("state", "name")
    uses = places.groupBy("state", "name").agg(F.lit(0).cast("long").alias("orders"), F.lit(None).cast("decimal(38,2)").alias("revenue"),
                                               F.count(F.lit(1)).alias("uses"))
    spellings = orders.union(uses).groupBy("state", "name").agg(
        *(F.sum(c).alias(c) for c in ("orders", "revenue", "uses")))
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("uses"), "name")))["name"]
    return spellings.groupBy("state", without_accents(F.col("name")).alias("_folded")).agg(
        commonest.alias("city"), F.sum("orders").alias("order_count"), F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.count_if((F.col("orders") > 0) & F.col("name").isNotNull()).alias("spelling_count")).filter("order_count > 0").select(
        F.col("state").alias("customer_state"), "city", "order_count", "total_revenue", "spelling_count")
