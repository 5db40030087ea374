"""Postal-prefix geography: join-safe centroids, distances and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def zip_centroids(clean_geo: DataFrame) -> DataFrame:
    """Mean of the distinct points of each prefix that has any."""
    prefix = "geolocation_zip_code_prefix"
    return (clean_geo.filter(F.col("geolocation_lat").isNotNull()
                             & F.col("geolocation_lng").isNotNull())
            .select(prefix, "geolocation_lat", "geolocation_lng").distinct()
            .groupBy(F.col(prefix).alias("zip_code_prefix")).agg(
                F.count(F.lit(1)).alias("point_count"),
                F.avg("geolocation_lat").alias("lat"),
                F.avg("geolocation_lng").alias("lng")))


def geolocation_by_zip(clean_geo: DataFrame) -> DataFrame:
    """One row per prefix: mean of distinct points and commonest city/state.

    Repeated rows are folded by grouping before any per-prefix work, so a
    prefix holding a tenth of all rows reaches the final step as a handful
    of distinct (city, state) and (lat, lng) rows.
    """
    prefix = "geolocation_zip_code_prefix"
    points = zip_centroids(clean_geo).withColumnRenamed("zip_code_prefix", "_p")
    names = clean_geo.groupBy(prefix, "geolocation_city", "geolocation_state").agg(
        F.count(F.lit(1)).alias("_n"))
    pick = Window.partitionBy(prefix).orderBy(
        F.col("_n").desc(), F.col("geolocation_city").asc_nulls_last(),
        F.col("geolocation_state").asc_nulls_last())
    named = names.withColumn("_rank", F.row_number().over(pick)).withColumn(
        "row_count", F.sum("_n").over(Window.partitionBy(prefix))).filter(
        F.col("_rank") == 1)
    joined = named.join(points, named[prefix].eqNullSafe(points["_p"]), "left")
    return joined.select(
        F.col(prefix).alias("zip_code_prefix"), "lat", "lng",
        F.coalesce("point_count", F.lit(0)).cast("bigint").alias("point_count"),
        F.col("row_count").cast("bigint"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"))


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance on a sphere of radius 6371 km (null-propagating)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def order_line_distance(clean_items: DataFrame, clean_orders: DataFrame,
                        clean_customers: DataFrame, clean_sellers: DataFrame,
                        zip_points: DataFrame) -> DataFrame:
    """Seller-to-customer distance of every order line via prefix centroids.

    Sellers and customers get their points first, so the much longer line
    table is joined only by its order and its seller. ``zip_points`` has one
    row per prefix, so no lookup changes the number of rows.
    """
    def placed(people: DataFrame, prefix: str, lat: str, lng: str) -> DataFrame:
        points = zip_points.select(F.col("zip_code_prefix").alias("_zip"),
                                   F.col("lat").alias(lat), F.col("lng").alias(lng))
        return people.join(points, F.col(prefix) == F.col("_zip"), "left").drop("_zip")

    customers = placed(clean_customers.select(F.col("customer_id").alias("_cid"),
                                              "customer_zip_code_prefix"),
                       "customer_zip_code_prefix", "_clat", "_clng")
    sellers = placed(clean_sellers.select(F.col("seller_id").alias("_sid"),
                                          "seller_zip_code_prefix"),
                     "seller_zip_code_prefix", "_slat", "_slng")
    orders = clean_orders.select(F.col("order_id").alias("_oid"), "customer_id").join(
        customers, F.col("customer_id") == F.col("_cid"), "left")
    lines = (clean_items.select("order_id", "order_item_id", "seller_id", "freight_value")
             .join(sellers, F.col("seller_id") == F.col("_sid"), "left")
             .join(orders, F.col("order_id") == F.col("_oid"), "left"))
    return lines.select(
        "order_id", "order_item_id", "seller_id", "customer_zip_code_prefix",
        "seller_zip_code_prefix",
        haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng")).alias(
            "distance_km"),
        "freight_value")


def _nearest(centers: list[tuple[float, float]]):
    """Index of the nearest center for each point (centers as literals)."""
    arr = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b"))
                    for a, b in centers])
    dists = F.transform(arr, lambda c, i: F.struct(
        (F.pow(F.col("_x") - c["a"], 2) + F.pow(F.col("_y") - c["b"], 2)).alias("d"),
        i.alias("i")))
    return F.array_min(dists)["i"]


def _square_distance(centers: list[tuple[float, float]], index):
    """Squared distance of each point to the center with this index."""
    arr = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in centers])
    center = F.get(arr, index)
    return F.pow(F.col("_x") - center["a"], 2) + F.pow(F.col("_y") - center["b"], 2)


def zip_region_clustering(zip_points: DataFrame, k: int = 27, seed: int = 7) -> DataFrame:
    """Cluster prefix centroids into ``k`` regions until assignments are stable.

    Spark ML's k-means|| gives the starting centers; Lloyd steps then run as
    DataFrame passes until no point has a center that is strictly nearer than
    its own, which makes the result a fixed point: every center is the mean of
    its members and every member is nearest to its own center. Fewer than
    ``k`` distinct points raise a ``ValueError``. The centers (``k`` rows) are the
    only data brought to the driver between passes; the assignment of a
    point to its nearest center is a projection, not a join.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from marketlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(zip_points.sparkSession)
    points = (zip_points.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
              .select("zip_code_prefix", F.col("lat").alias("_x"), F.col("lng").alias("_y"))
              .checkpoint(eager=True))
    distinct = points.select("_x", "_y").distinct().limit(k).count()
    if distinct < k:
        raise ValueError(f"{k} regions need as many distinct points; there are {distinct}")
    vectors = VectorAssembler(inputCols=["_x", "_y"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vectors)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(centers[-1])
    while True:
        assigned = points.withColumn("_c", _nearest(centers))
        means = {r["_c"]: (r["mx"], r["my"]) for r in assigned.groupBy("_c").agg(
            F.avg("_x").alias("mx"), F.avg("_y").alias("my")).collect()}
        empty = [i for i in range(k) if i not in means]
        if empty:
            # Reseed each empty cluster with the point farthest from its center.
            far = (assigned.withColumn("_d", F.element_at(F.transform(
                F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in centers]),
                lambda c: F.pow(F.col("_x") - c["a"], 2) + F.pow(F.col("_y") - c["b"], 2)),
                F.col("_c") + 1)).orderBy(F.col("_d").desc(), "zip_code_prefix")
                .limit(len(empty)).collect())
            for i, row in zip(empty, far):
                means[i] = (row["_x"], row["_y"])
        new_centers = [means.get(i, centers[i]) for i in range(k)]
        nearer = (_square_distance(new_centers, _nearest(new_centers))
                  < _square_distance(new_centers, _nearest(centers)) * (1 - 1e-12))
        if not empty and points.filter(nearer).limit(1).count() == 0:
            break
        centers = new_centers
    assigned = points.withColumn("cluster_id", _nearest(centers).cast("int"))
    lookup = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in new_centers])
    return assigned.select(
        "zip_code_prefix", "cluster_id",
        F.element_at(lookup, F.col("cluster_id") + 1)["a"].alias("center_lat"),
        F.element_at(lookup, F.col("cluster_id") + 1)["b"].alias("center_lng"))


# Distance bands in km: [0, 100), [100, 500), [500, 1000), [1000, 2000), 2000 and over.
DISTANCE_BAND_EDGES = (100.0, 500.0, 1000.0, 2000.0)


def distance_band(km):
    expr = F.lit(f"{int(DISTANCE_BAND_EDGES[-1])}+")
    lows = (0.0, *DISTANCE_BAND_EDGES[:-1])
    for low, high in reversed(list(zip(lows, DISTANCE_BAND_EDGES))):
        expr = F.when(km < high, F.lit(f"{int(low)}-{int(high)}")).otherwise(expr)
    return F.when(km.isNotNull(), expr)


def delivery_by_distance_band(fact_orders: DataFrame, line_distance: DataFrame) -> DataFrame:
    """Delivered orders, late share and mean delivery days per distance band.

    An order's distance is the longest seller-to-customer distance among its
    lines; orders without a located line form the null band.
    """
    from marketlens.operators.kpi import exact_mean, ratio

    far = line_distance.groupBy(F.col("order_id").alias("_oid")).agg(
        F.max("distance_km").alias("_km"))
    delivered = fact_orders.filter(F.col("is_delivered"))
    joined = delivered.join(far, delivered["order_id"] == far["_oid"], "left")
    return joined.groupBy(distance_band(F.col("_km")).alias("distance_band")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("is_late_delivery").alias("late_orders"),
        exact_mean("delivery_days").alias("avg_delivery_days"),
        exact_mean(F.col("freight_total").cast("double")).alias("avg_freight_total"),
    ).withColumn("late_delivery_rate", ratio("late_orders", "delivered_orders")).select(
        "distance_band", "delivered_orders", "late_orders", "late_delivery_rate",
        "avg_delivery_days", "avg_freight_total")
