"""Poster similarity search and clustering based on colour histograms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, count, lit, sqrt, zip_with

from reelmart.imaging.frames import compute_colour_histograms
from reelmart.operators.nearest import nearest_items
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Output, Warehouse


def approx_similar_posters(
    spark: SparkSession, data_dir: str, *, places: int = 5, searched_cells: int = 10
) -> DataFrame:
    """Find the catalogue posters nearest in colour to each readable upload. More ``searched_cells`` improve recall."""
    exports = Exports(spark, data_dir)
    uploads = compute_colour_histograms(
        exports.images("poster_uploads"), "upload_id"
    ).toDF("probe", "vector")
    posters = compute_colour_histograms(exports.images("poster_files"), "url").toDF(
        "item", "vector"
    )
    return nearest_items(uploads, posters, places, searched_cells).select(
        col("probe").alias("upload_id"), "place", col("item").alias("url"), "distance"
    )


def poster_style_clusters(
    spark: SparkSession, data_dir: str, output: Output = None, *, styles: int = 20
) -> DataFrame:
    """Cluster the readable posters into colour styles with k-means and write the centroids to ``PosterStyles``.

    Each centroid is the exact mean of its final members. ``distance`` is a poster's Euclidean distance to its centroid.
    """
    histograms = materialize(
        compute_colour_histograms(
            Exports(spark, data_dir).images("poster_files"), "url"
        )
    )
    features = histograms.withColumn("features", array_to_vector("profile"))
    if histograms.isEmpty():
        assignments = features.withColumn("cluster", lit(0))
    else:
        # Spark's default solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=styles, predictionCol="cluster", solver="row", seed=0, maxIter=10
        )
        assignments = k_means.fit(features).transform(features)
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
    )
    centroids = Warehouse.at(spark, output).write("PosterStyles", centroids)
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "url", "cluster", "cluster_size", distance.alias("distance")
    )
