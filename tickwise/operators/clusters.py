"""Cluster tickers by how their daily returns behave.

Each ticker is described by a few statistics of its return history, all
single-pass Spark aggregates: mean and deviation of daily returns, their
skewness and kurtosis, the share of zero returns (carried-forward or flat
days), and the correlation and slope against the market's average return
of the same date.  The features are standardized and grouped by MLlib's
k-means, which runs distributed over the per-ticker table.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.plans.locations import saved

FEATURES = ("mean_return", "std_return", "skewness", "kurtosis", "zero_share", "market_corr", "market_beta")


def return_features(returns: DataFrame, averages: DataFrame) -> DataFrame:
    """One row per ticker with a return.

    A measure that a short or constant history does not define, such as the
    deviation of one return or the correlation with a flat market, is 0.
    """
    joined = returns.select("ticker", "date", "daily_return").join(
        averages.select("date", "average_return"), "date", "left"
    )
    r = F.col("daily_return")
    both = r.isNotNull() & F.col("average_return").isNotNull()
    x = F.when(both, F.col("average_return"))
    y = F.when(both, r)
    stats = joined.groupBy("ticker").agg(
        F.count(r).alias("returns"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("std_return"),
        F.skewness(r).alias("skewness"),
        F.kurtosis(r).alias("kurtosis"),
        F.avg(F.when(r.isNotNull(), (r == 0).cast("double"))).alias("zero_share"),
        F.covar_pop(x, y).alias("_xy"),
        F.var_pop(x).alias("_xx"),
        F.var_pop(F.when(x.isNotNull(), y)).alias("_yy"),
    )
    stats = stats.withColumns({
        "market_corr": F.try_divide(F.col("_xy"), F.sqrt(F.col("_xx") * F.col("_yy"))),
        "market_beta": F.try_divide(F.col("_xy"), F.col("_xx")),
    }).drop("_xy", "_xx", "_yy")
    defined = {f: F.coalesce(F.nanvl(F.col(f), F.lit(0.0)), F.lit(0.0)) for f in FEATURES}
    return stats.where(F.col("returns") > 0).withColumns(defined)


def cluster_tickers(features: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Assign each ticker to one of at most ``k`` clusters of standardized features.

    Returns ticker, cluster and distance (Euclidean, in standardized units,
    to the cluster's centre).
    """
    features = saved(features, "return-features")  # scaling, fitting and assigning each read it
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(features)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    centres = model.clusterCenters()
    spark = features.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, _centre array<double>"
    )
    with_centre = assigned.join(F.broadcast(centre_rows), "cluster")
    diff = F.zip_with(vector_to_array("_features"), F.col("_centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return with_centre.select("ticker", F.col("cluster").cast("int").alias("cluster"), distance.alias("distance"))
