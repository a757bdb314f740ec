"""Centroid clustering of embeddings in whole numbers, with Spark's own expressions.

Components are scaled and floored to integers, so every distance and every sum is exact and
reruns agree on any cluster.  A round compares each vector with the centroids, which stand as
literal arrays in the plan, and adds up the columns of each cluster before anything is shuffled:
only one row per cluster and task travels, and one row per cluster reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.tables import read_table

WIDTH = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
LARGEST = 1 << 27  # distances of 64 such components still fit 64 bits
LARGEST_LONG = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """(``vec_id``, ``v`` array<bigint>): components times ``scale``, floored.

    Vectors that are null, of another width or hold null or non-finite components are left out.
    Components beyond +-2^27 count as that bound.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    bounded = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))
    return rows.where((F.size("v") == width) & finite).select("vec_id", F.transform("v", lambda x: F.floor(bounded(x))).alias("v"))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct of squared ``distance`` and ``cluster`` of the nearest centroid; ties go to the smaller number."""

    def distance(centroid: list[int]) -> Column:
        there = F.lit(centroid).cast("array<bigint>")
        return F.aggregate(F.zip_with(vector, there, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes.  Rows with equal ids follow by content, null ids come last."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return [r.v for r in whole.orderBy(order.asc_nulls_last(), "v").limit(clusters).select("v").collect()]


def moved_centroids(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floored mean of its vectors; one without vectors stays."""
    width = len(centroids[0])
    columns = whole.select(nearest(F.col("v"), centroids)["cluster"].alias("cluster"), *[F.col("v")[i].alias(f"c{i}") for i in range(width)])
    sums = columns.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(width)]).collect()
    out = list(centroids)
    for row in sums:
        out[row["cluster"]] = [row[f"c{i}"] // row["n"] for i in range(width)]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE) -> tuple[DataFrame, list[list[int]]]:
    """(``vec_id``, ``cluster``, ``distance``) of every usable row of ``vectors`` (``vec_id``,
    ``embedding``), and the centroids in whole numbers.

    See ``whole_vectors`` for what is usable.  Repeated rows count as often as they stand there;
    other columns are ignored.  Without usable rows the result is empty and so is the list.
    """
    whole = whole_vectors(vectors, width, scale)
    centroids = first_centroids(whole, clusters)
    if not centroids:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    found = whole.select("vec_id", nearest(F.col("v"), centroids).alias("near"))
    return found.select("vec_id", "near.cluster", "near.distance"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the summed distances of its cluster and of all (null beyond
    64 bits) and a hash of the centroid."""
    found, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    if not centroids:
        return found.selectExpr("*", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    rows = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()
    totals = {r["cluster"]: int(r["total"]) for r in rows}
    fitting = lambda total: total if total <= LARGEST_LONG else None
    by_cluster = lambda values, kind: F.array(*[F.lit(v).cast(kind) for v in values])[F.col("cluster")]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        by_cluster([fitting(totals.get(i, 0)) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(fitting(sum(totals.values()))).cast("long").alias("inertia"),
        by_cluster(hashes, "string").alias("centroid_sha256"),
    )
