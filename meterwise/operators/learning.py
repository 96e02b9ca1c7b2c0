"""Models over processed trips: drop-off hotspots, fare, duration and tip regressions, anomalies.

Training uses Spark ML's distributed estimators (k-means||, gradient-boosted
trees); evaluation and baselines are plain aggregates.  Fitted models are
saved under a caller-given path.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.session import materialize

from meterwise.operators.outliers import exact_quantile

# ---- k-means ---------------------------------------------------------------


def _nearest(centers: list[tuple[float, float]], lat: Column, lon: Column) -> Column:
    """Index of the nearest center (squared Euclidean distance; ties to the lower index)."""
    dists = [
        F.struct(((lat - F.lit(a)) ** 2 + (lon - F.lit(b)) ** 2).alias("d"), F.lit(i).alias("i"))
        for i, (a, b) in enumerate(centers)
    ]
    return F.least(*dists)["i"]


def kmeans_hotspots(
    points: DataFrame, k: int = 8, seed: int = 7, max_refine: int = 200, tol: float = 1e-9
) -> DataFrame:
    """A converged k-means solution over (lat, lon) points: cluster_id, center, points.

    Spark ML's k-means|| seeds and runs Lloyd iterations; a final Lloyd loop
    expressed as one grouped aggregate per step (k groups, combined map side)
    runs until the centers move less than ``tol``, so every returned center is
    the mean of the points nearest to it.
    """
    points = materialize(points, "hotspot-points")  # every step reads them again
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features")
    data = vec.transform(points)
    model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6, initMode="k-means||").fit(data)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    lat, lon = F.col("lat"), F.col("lon")
    for _ in range(max_refine):
        stats = points.groupBy(_nearest(centers, lat, lon).alias("cluster_id")).agg(
            F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon"), F.count(F.lit(1)).alias("points")
        ).collect()
        by_id = {r["cluster_id"]: r for r in stats}
        new = [
            (by_id[i]["c_lat"], by_id[i]["c_lon"]) if i in by_id else centers[i]
            for i in range(len(centers))
        ]
        moved = max(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(new, centers))
        centers = new
        if moved < tol and len(by_id) == len(centers):
            break
    else:
        warnings.warn(f"k-means still moved by {moved:g} after {max_refine} steps", stacklevel=2)
    spark = points.sparkSession
    assigned = points.groupBy(_nearest(centers, lat, lon).alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("points")
    )
    table = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(centers)],
        "cluster_id int, center_latitude double, center_longitude double",
    )
    return table.join(assigned, "cluster_id", "left").select(
        "cluster_id", "center_latitude", "center_longitude",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
    )


def dropoff_points(valid: DataFrame) -> DataFrame:
    """Drop-off coordinates of valid trips, both present and not both zero."""
    la, lo = F.col("dropoff_latitude"), F.col("dropoff_longitude")
    return valid.where(la.isNotNull() & lo.isNotNull() & ~((la == 0.0) & (lo == 0.0))).select(
        la.alias("lat"), lo.alias("lon")
    )


# ---- regressions -------------------------------------------------------------

NUMERIC_FEATURES = (
    "trip_distance", "trip_duration_minutes", "pickup_hour", "pickup_day_of_week",
    "is_weekend", "is_shared_ride", "tip_percentage", "fare_amount", "pickup_day_of_month",
)
CATEGORICAL_FEATURES = ("trip_type", "trip_category", "payment_type_desc")


def split_by_month(rows: DataFrame, train_months=(1, 2), test_months=(3,), year: int = 2024):
    """Train on pickups in ``train_months``, test on ``test_months`` of ``year``."""
    ts = F.col("pickup_datetime")
    dated = rows.where(ts.isNotNull() & (F.year(ts) == year))
    return dated.where(F.month(ts).isin(*train_months)), dated.where(F.month(ts).isin(*test_months))


def regression_pipeline(
    label: str, numeric: list[str], categorical: list[str], loss: str = "squared",
    max_iter: int = 30, max_depth: int = 4, seed: int = 11, min_rows_per_leaf: int = 50,
    step: float = 0.1, subsample: float = 0.8,
) -> Pipeline:
    """Impute, index and one-hot the features, then regularized gradient-boosted trees.

    Shallow trees, a minimum leaf size and row subsampling keep the model from
    fitting noise in small training sets (tips are noisy).
    """
    stages = []
    num_in = [f"{c}_d" for c in numeric]
    num_out = [f"{c}_i" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=num_in, outputCols=num_out, strategy="median"))
    idx = [f"{c}_idx" for c in categorical]
    hot = [f"{c}_vec" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=num_out + hot, outputCol="features", handleInvalid="keep"))
    stages.append(GBTRegressor(labelCol=label, featuresCol="features", lossType=loss,
                               maxIter=max_iter, maxDepth=max_depth, seed=seed,
                               minInstancesPerNode=min_rows_per_leaf, stepSize=step,
                               subsamplingRate=subsample))
    return Pipeline(stages=stages)


def _prepare(rows: DataFrame, label: str, numeric: list[str]) -> DataFrame:
    """Numeric features as doubles with NaN and infinities turned into NULL (imputed later)."""
    cols = {}
    for c in numeric:
        v = F.col(c).cast("double")
        cols[f"{c}_d"] = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return rows.withColumns(cols).withColumn(label, F.col(label).cast("double"))


def fit_and_score(
    rows: DataFrame, label: str, numeric: list[str], categorical: list[str], model_path: str,
    metric: str = "rmse", baseline: str = "mean",
) -> DataFrame:
    """Fit on January-February, score on March; one row with counts, model and baseline error."""
    spark = rows.sparkSession
    prepared = _prepare(rows, label, numeric)
    train, test = split_by_month(prepared)
    train = train.persist()
    n_train, n_test = train.count(), test.count()
    loss = "absolute" if metric == "mae" else "squared"
    model = regression_pipeline(label, numeric, categorical, loss=loss).fit(train)
    model.write().overwrite().save(model_path)
    if baseline == "mean":
        center = train.agg(F.avg(label)).first()[0]
    else:
        # the lower median: the value at rank ceil(n / 2), found without one-task sorting
        center = exact_quantile(train, label, 0.5)[1]
    train.unpersist()
    scored = PipelineModel.load(model_path).transform(test)
    err = F.col("prediction") - F.col(label)
    base_err = F.lit(center) - F.col(label)
    if metric == "mae":
        agg = scored.agg(F.avg(F.abs(err)).alias("m"), F.avg(F.abs(base_err)).alias("b")).first()
    else:
        agg = scored.agg(F.sqrt(F.avg(err * err)).alias("m"),
                         F.sqrt(F.avg(base_err * base_err)).alias("b")).first()
    names = ("mae", "baseline_mae") if metric == "mae" else ("rmse", "baseline_rmse")
    return spark.createDataFrame(
        [(n_train, n_test, agg["m"], agg["b"])],
        f"train_rows bigint, test_rows bigint, {names[0]} double, {names[1]} double",
    )


def fare_amount_model(p: DataFrame, model_path: str) -> DataFrame:
    """Predict the fare from distance, duration, time, drop-off type and the other trip features."""
    rows = p.where(~F.isnan("trip_distance"))
    numeric = [c for c in NUMERIC_FEATURES if c != "fare_amount"]
    return fit_and_score(rows, "fare_amount", numeric, list(CATEGORICAL_FEATURES), model_path)


def trip_duration_model(p: DataFrame, model_path: str) -> DataFrame:
    """Predict the duration in minutes from distance and pickup time (absolute loss, MAE)."""
    rows = p.where(F.col("trip_duration_minutes").isNotNull() & ~F.isnan("trip_distance"))
    numeric = ["trip_distance", "pickup_hour", "pickup_day_of_week", "is_weekend"]
    return fit_and_score(rows, "trip_duration_minutes", numeric, ["trip_type", "trip_category"],
                         model_path, metric="mae", baseline="median")


def tip_percentage_model(p: DataFrame, model_path: str) -> DataFrame:
    """Predict the tip percentage of card-paid trips."""
    rows = p.where(
        (F.col("payment_type_desc") == "Credit Card") & (F.col("fare_amount") > 0)
        & F.col("tip_percentage").isNotNull()
    )
    numeric = [c for c in NUMERIC_FEATURES if c != "tip_percentage"]
    return fit_and_score(rows, "tip_percentage", numeric, ["trip_type", "trip_category"], model_path)
