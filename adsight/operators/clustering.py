"""K-means clustering of users and reviews with Spark MLlib.

Fitting is iterative, so the input is first put into a fixed layout (hash
partitioned on a stable key into a fixed number of partitions, sorted inside
each), checkpointed to the shared checkpoint folder to cut its lineage, and
persisted for the iterations.  With the layout fixed, the seeded k-means||
initialisation and the per-iteration sums are reproducible.  Cluster ids
returned by MLlib depend on the initialisation order, so every fitted model is
read through ``centre_order``: clusters are renumbered 0, 1, ... in ascending
lexicographic order of their centre vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.session import reliable_checkpoint

K = 4
SEED = 42
MAX_ITER = 20
TOL = 1e-4


def assembler(columns: list[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Pack numeric columns into one vector; ``handle_invalid='skip'`` drops bad rows."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid=handle_invalid)


def scaler(input_col: str = "features", output_col: str = "scaled") -> StandardScaler:
    """Divide each component by its sample standard deviation, without centring.

    A constant component (standard deviation 0) becomes 0.
    """
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True, withMean=False)


def kmeans(features_col: str, k: int = K, seed: int = SEED, max_iter: int = MAX_ITER,
           tol: float = TOL, prediction_col: str = "prediction") -> KMeans:
    """Euclidean K-means with k-means|| seeding (two steps)."""
    return KMeans(featuresCol=features_col, predictionCol=prediction_col, k=k, seed=seed,
                  maxIter=max_iter, tol=tol, initMode="k-means||", initSteps=2,
                  distanceMeasure="euclidean")


def fit_layout(df: DataFrame, key: str, partitions: int | None = None, from_files: bool = False) -> DataFrame:
    """Fixed, reproducible layout for iterative fitting, with lineage cut.

    Rows are hash partitioned on ``key`` into ``partitions`` (default: the
    session's shuffle partition count), sorted by ``key`` inside each
    partition, checkpointed reliably and persisted.  Call ``unpersist`` when
    done.

    With ``from_files``, ``df`` only reads columns of stored files.  These are as
    safe as a checkpoint and much smaller, so none is written.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartition(n, key).sortWithinPartitions(key)
    return (laid if from_files else reliable_checkpoint(laid)).persist(StorageLevel.MEMORY_AND_DISK)


def as_array(col: str | Column) -> Column:
    """Vector column as ``array<double>`` for output and comparison."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col)


@dataclass
class FittedClusters:
    """A fitted pipeline plus the renumbering of its clusters by centre order."""

    model: PipelineModel
    order: list[int]          # order[mllib_id] = stable cluster id
    centres: list[list[float]]  # stable id -> centre, in the space the model clusters in
    cost: float
    prediction_col: str = "prediction"

    @property
    def kmeans_model(self) -> KMeansModel:
        return self.model.stages[-1]

    def label(self, df: DataFrame, output: str | None = None) -> DataFrame:
        """Apply the pipeline and replace MLlib ids with the stable ids."""
        out = output or self.prediction_col
        scored = self.model.transform(df)
        mapping = F.array(*[F.lit(i) for i in self.order])
        return scored.withColumn(out, F.element_at(mapping, F.col(self.prediction_col) + 1).cast("int"))


def centre_order(model: KMeansModel) -> tuple[list[int], list[list[float]]]:
    """Renumbering that sorts the (at most k) centres lexicographically."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    ranked = sorted(range(len(centres)), key=lambda i: centres[i])
    order = [0] * len(centres)
    for stable, mllib_id in enumerate(ranked):
        order[mllib_id] = stable
    return order, [centres[i] for i in ranked]


def fit_pipeline(df: DataFrame, columns: list[str], scale: bool, k: int = K, seed: int = SEED,
                 max_iter: int = MAX_ITER, tol: float = TOL, handle_invalid: str = "error") -> FittedClusters:
    """Fit assembler -> optional scaler -> K-means as one PipelineModel."""
    stages = [assembler(columns, "features_raw" if scale else "features", handle_invalid)]
    if scale:
        stages.append(scaler("features_raw", "features"))
    stages.append(kmeans("features", k, seed, max_iter, tol))
    if df.select(*columns).distinct().limit(k).count() < k:
        # The block-wise solver expects k centres; fewer distinct points than that give fewer.
        stages[-1].setSolver("row")
    model = Pipeline(stages=stages).fit(df)
    km: KMeansModel = model.stages[-1]
    order, centres = centre_order(km)
    return FittedClusters(model, order, centres, float(km.summary.trainingCost))


def exact_cost(fitted: FittedClusters, df: DataFrame) -> float:
    """Sum of squared distances to the nearest final centre, in the model's space.

    MLlib's summary cost is accumulated before the last centre update; this
    pass measures the returned centres themselves.
    """
    vectors = fitted.model.transform(df).select(as_array("features").alias("_v"))
    row = cost_to_centres(vectors, "_v", fitted.centres).collect()[0]
    return float(row["cost"] or 0.0)


def load_clusters(path: str) -> FittedClusters:
    """Load a saved pipeline; the renumbering is recomputed from its centres."""
    model = PipelineModel.load(path)
    km: KMeansModel = model.stages[-1]
    order, centres = centre_order(km)
    return FittedClusters(model, order, centres, float("nan"))


def save_clusters(fitted: FittedClusters, path: str) -> None:
    """Save the fitted pipeline, overwriting an earlier copy."""
    fitted.model.write().overwrite().save(path)


def _squared_distances(vec: Column, centres: list[list[float]]) -> list[Column]:
    out = []
    for centre in centres:
        terms = [(F.element_at(vec, i + 1) - F.lit(float(c))) ** 2 for i, c in enumerate(centre)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total)
    return out


def nearest_centre(vec: Column, centres: list[list[float]]) -> Column:
    """Struct ``(d2, idx)`` of the nearest centre; the lower index wins exact ties."""
    options = [F.struct(d.alias("d2"), F.lit(i).alias("idx"))
               for i, d in enumerate(_squared_distances(vec, centres))]
    return F.least(*options) if len(options) > 1 else options[0]


def assign_to_centres(df: DataFrame, vector_col: str, centres: list[list[float]]) -> DataFrame:
    """Label rows with the nearest given centre and the Euclidean distance to it."""
    best = nearest_centre(F.col(vector_col), centres)
    return (df.withColumn("_best", best)
            .withColumn("prediction", F.col("_best.idx").cast("int"))
            .withColumn("distance", F.sqrt(F.col("_best.d2")))
            .drop("_best"))


def cost_to_centres(df: DataFrame, vector_col: str, centres: list[list[float]]) -> DataFrame:
    """Sum of squared distances to the nearest centre, and the number of rows."""
    best = nearest_centre(F.col(vector_col), centres)
    return df.agg(F.sum(best["d2"]).alias("cost"), F.count(F.lit(1)).alias("users"))


def silhouette(df: DataFrame, features_col: str, label_col: str) -> float:
    """Mean silhouette on squared Euclidean distance; NaN when all rows share one cluster.

    MLlib's evaluator aggregates per-cluster sums (one small row per cluster)
    and scores every point against them, so the cost is linear in the rows.
    """
    if df.select(label_col).distinct().limit(2).count() < 2:
        return float("nan")
    evaluator = ClusteringEvaluator(featuresCol=features_col, predictionCol=label_col,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(df))


def elbow_costs(df: DataFrame, features_col: str, ks: range = range(2, 11), seed: int = SEED,
                max_iter: int = MAX_ITER, tol: float = TOL, parallelism: int = 3) -> list[tuple[int, float]]:
    """Cost of the final centres for each k on one laid-out, persisted input.

    The fits are independent, so up to ``parallelism`` of them are submitted
    at once from driver threads; each fit is itself a distributed job, and
    running several keeps the cluster busy during the small per-iteration
    jobs of K-means.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    points = df.select(as_array(features_col)).distinct().limit(max(ks)).count()

    @inheritable_thread_target(df.sparkSession)
    def fit(k: int) -> tuple[int, float]:
        estimator = kmeans(features_col, k, seed, max_iter, tol)
        model = (estimator.setSolver("row") if points < k else estimator).fit(df)
        # The summary's cost precedes the last update of the centres.
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        vectors = df.select(as_array(features_col).alias("_v"))
        return k, float(cost_to_centres(vectors, "_v", centres).first()["cost"] or 0.0)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fit, list(ks)))
