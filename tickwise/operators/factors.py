"""Common factors behind the daily returns of many listings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.risk import with_growth
from tickwise.plans.locations import saved

#: Up to so many listings their products, 32 MB, are gathered in one pass; more take some passes over their returns.
DENSE_LISTINGS = 2000
#: Directions that one pass follows at a time, and the relative error at which passes end.
WIDTH = 32
PRECISE = 1e-4


def factors_by_date(rows: DataFrame, days: np.ndarray, factors: int) -> tuple[np.ndarray, np.ndarray]:
    """Strengths of the strongest factors and their course over ``days``, as columns of length 1.

    ``rows`` has the days and standardized returns z of one listing each.  A
    pass multiplies some directions in the space of dates by all returns, so its
    work grows with the returns and what it adds up with the dates alone.  Each
    pass adds directions until the factors within them are exact enough.
    """

    def through_returns(directions: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(directions.shape)
            for batch in batches:
                for at, z in zip(batch["days"], batch["z"]):
                    at = np.searchsorted(days, at)
                    sums[at] += np.outer(z, z @ directions[at])
            yield pd.DataFrame({"sums": [sums.tobytes()]})

        parts = rows.mapInPandas(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"]))
        return parts.treeReduce(np.add).reshape(directions.shape)

    basis = images = np.zeros((len(days), 0))
    new = np.random.default_rng(1).normal(size=(len(days), min(WIDTH, len(days))))
    while True:
        size = np.linalg.norm(new)
        new = new - basis @ (basis.T @ new)
        directions, lengths, _ = np.linalg.svd(new, full_matrices=False)
        directions = directions[:, lengths > 1e-9 * size]
        directions = np.linalg.qr(directions - basis @ (basis.T @ directions))[0]
        if directions.shape[1]:
            new = through_returns(directions)
            basis, images = np.hstack([basis, directions]), np.hstack([images, new])
        strengths, turns = np.linalg.eigh(basis.T @ images)
        strengths, turns = strengths[::-1][:factors], turns[:, ::-1][:, :factors]
        real = strengths > 1e-9 * strengths[0]
        strengths, turns = strengths[real], turns[:, real]
        courses = basis @ turns
        error = np.linalg.norm(images @ turns - courses * strengths, axis=0)
        if not directions.shape[1] or (error * np.sqrt(strengths[0] / strengths) <= PRECISE * strengths).all():
            return strengths, courses


def loadings_by_date(returns: DataFrame, members: DataFrame, total: int, factors: int) -> DataFrame:
    """factor, share, listing_id and loading, for any number of listings."""
    z = ((F.col("r") - F.col("mean")) / F.col("deviation")).alias("z")
    series = F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), z))).alias("_s")
    rows = returns.join(members, "listing_id").groupBy("listing_id").agg(series)
    rows = saved(rows.select("listing_id", F.col("_s.day").alias("days"), F.col("_s.z").alias("z")), "standardized-returns")
    days = np.array(sorted(r[0] for r in rows.select(F.explode("days")).distinct().collect()))
    strengths, courses = factors_by_date(rows, days, factors)
    courses = courses / np.sqrt(strengths)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = [z @ courses[np.searchsorted(days, at)] for at, z in zip(batch["days"], batch["z"])]
            for k, strength in enumerate(strengths):
                yield pd.DataFrame({"factor": k + 1, "share": strength / total, "listing_id": batch["listing_id"], "loading": [v[k] for v in loadings]})

    return rows.mapInPandas(follow, "factor int, share double, listing_id bigint, loading double")


def return_factors(history: DataFrame, factors: int = 5, fewest: int = 250) -> DataFrame:
    """The strongest ``factors`` of standardized returns, their share of all movement and each listing's loading.

    Listings with fewer than ``fewest`` returns or equal ones take no part.  The
    factors are singular vectors of the matrix of dates and listings, whose rows
    stay distributed; the driver holds a few numbers for each date, or for each
    two of few listings.
    """
    returns = with_growth(history).where("growth is not null").select("listing_id", "date", (F.col("growth") - 1).alias("r"))
    returns = saved(returns, "returns")
    members = returns.groupBy("listing_id").agg(
        F.count("*").alias("n"), F.avg("r").alias("mean"), F.stddev_samp("r").alias("deviation"), (F.max("r") > F.min("r")).alias("moves")
    )
    # one row a listing
    place = F.row_number().over(Window.orderBy("listing_id")) - 1
    members = saved(members.where((F.col("n") >= fewest) & F.col("moves")).withColumn("place", place), "members")
    size, total = members.agg(F.count("*"), F.sum(F.col("n") - 1)).first()
    if size > DENSE_LISTINGS:
        return loadings_by_date(returns, members, total, factors)
    schema = "factor int, share double, place int, loading double"
    found = []
    if size:
        z = (F.col("r") - F.col("mean")) / F.col("deviation")
        entries = F.sort_array(F.collect_list(F.struct("place", z.alias("z")))).alias("e")
        dates = returns.join(members, "listing_id").groupBy("date").agg(entries).select("e.place", "e.z")
        rows = dates.rdd.map(lambda row: Vectors.sparse(size, row["place"], row["z"])).cache()
        matrix = RowMatrix(rows, numCols=size)
        strengths, loadings = np.linalg.eigh(matrix.computeGramianMatrix().toArray())
        strengths, loadings = strengths[::-1][:factors], loadings[:, ::-1]
        for k, strength in enumerate(strengths.tolist()):
            found += [(k + 1, strength / total, i, v) for i, v in enumerate(loadings[:, k].tolist())]
        rows.unpersist()
    loadings = history.sparkSession.createDataFrame(found, schema)
    return loadings.join(members.select("place", "listing_id"), "place").select("factor", "share", "listing_id", "loading")
