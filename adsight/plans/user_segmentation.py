"""User segmentation jobs: feature tables, K-means training, labelling and reports.

Outputs go to ``output_dir`` when given, else to a fresh folder from
``adsight.session.work_folder`` (under the session's shared checkpoint folder
unless ``adsight.output.dir`` is set).
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.operators import clustering, segments, users
from adsight.plans.user_reports import _displays, _impressions
from adsight.session import work_folder
from adsight.sources.sinks import write_csv, write_parquet
from adsight.sources.tables import read_csv, read_parquet, read_table

FEATURES = users.FEATURE_COLUMNS


def _out(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir if output_dir else work_folder(spark, name)


def user_features_job(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Write the display-grain user features table with a feature vector column.

    Returns the table as written, with the vector shown as ``array<double>``.
    """
    out = os.path.join(_out(spark, "user-features", output_dir), "user_features")
    displays = read_table(spark, tables, "displays", ["display_id", "uuid"], verify=True)
    impressions = read_table(spark, tables, "impressions", ["display_id", "clicked"], verify=True)
    features = users.user_features_by_display(displays, impressions)
    with_vector = clustering.assembler(FEATURES, "features").transform(features)
    write_parquet(with_vector, out)
    written = read_parquet(spark, out)
    return written.select("uuid", *FEATURES, clustering.as_array("features").alias("features"))


def display_facts_job(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-display facts table that every per-user report can start from."""
    out = os.path.join(_out(spark, "display-facts", output_dir), "display_facts")
    displays = read_table(spark, tables, "displays", ["display_id", "uuid"], verify=True)
    impressions = read_table(spark, tables, "impressions", ["display_id", "clicked"], verify=True)
    write_parquet(users.display_facts(displays, impressions), out)
    return read_parquet(spark, out)


def user_features_from_table(spark: SparkSession, facts_path: str, grain: str = "display") -> DataFrame:
    """Per-user features from a facts table written by ``display_facts_job``.

    Daily reports can share one facts table and skip re-reading the
    impressions; only the per-user roll-up (one shuffle on uuid) remains.
    """
    return users.user_features_from_facts(read_parquet(spark, facts_path), grain)


def user_features_by_impression_job(spark: SparkSession, tables: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Write the impression-grain user features table and return it."""
    out = os.path.join(_out(spark, "user-features-impression", output_dir), "user_features")
    features = users.user_features_by_impression(_displays(spark, tables), _impressions(spark, tables))
    write_parquet(features, out)
    return read_parquet(spark, out).select("uuid", *FEATURES)


def _cluster_report(fitted: clustering.FittedClusters, labelled: DataFrame, cost: float) -> DataFrame:
    spark = labelled.sparkSession
    sizes = labelled.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"))
    # At most k rows: the fitted centres.
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(fitted.centres)],
        "cluster int, center_ads_seen double, center_clicks double, center_ctr double")
    return (centres.join(sizes.withColumnRenamed("prediction", "cluster"), "cluster", "left")
            .select("cluster", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
                    "center_ads_seen", "center_clicks", "center_ctr",
                    F.lit(cost).alias("cost")))


def export_segment_summary(features: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Write the per-segment summary of labelled users as one CSV with a header.

    Raises when the features or the labels lack their columns.  The summary
    has one row per segment, so a single output file stays small.
    """
    summary = segments.segment_summary(features, labels)
    write_csv(summary, path, single_file=True)
    return read_csv(summary.sparkSession, path, schema=summary.schema)


def export_final_user_report(features: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Write the per-user features with their segment label as CSV with a header."""
    report = segments.final_user_report(features, labels)
    write_csv(report, path)
    return read_csv(report.sparkSession, path, schema=report.schema)


def segment_users(features: DataFrame, out: str, scale: bool = True, k: int = clustering.K,
                  seed: int = clustering.SEED) -> tuple[clustering.FittedClusters, DataFrame]:
    """Cluster users on seen / clicks / rate and save the pipeline under ``out/model``.

    Returns the fitted clusters and the reproducibly laid-out, checkpointed
    and persisted features they were fitted on (release with ``unpersist``).
    """
    laid = clustering.fit_layout(features, "uuid")
    fitted = clustering.fit_pipeline(laid, FEATURES, scale=scale, k=k, seed=seed)
    clustering.save_clusters(fitted, os.path.join(out, "model"))
    return fitted, laid


def user_segment_training(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Fit K-means (k=4) on unscaled display-grain features, save it, report centres.

    One row per returned centre with its size and the training cost.
    """
    out = _out(spark, "user-segment-training", output_dir)
    features = users.user_features(_displays(spark, tables), _impressions(spark, tables), "display")
    fitted, laid = segment_users(features, out, scale=False)
    labelled = fitted.label(laid)
    report = _cluster_report(fitted, labelled, clustering.exact_cost(fitted, laid))
    # The layout stays readable from its checkpoint once the cached copy is released.
    laid.unpersist()
    return report


def user_segmentation(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Impression-grain features -> scaling -> K-means (k=4) -> labels and summary.

    Writes the per-user segments table ``(uuid, prediction)``, the per-segment
    summary as one CSV, and the fitted pipeline.  Returns every clustered user
    with unscaled features and label.
    """
    out = _out(spark, "user-segmentation", output_dir)
    features = users.user_features(_displays(spark, tables), _impressions(spark, tables), "impression")
    fitted, laid = segment_users(features, out, scale=True)
    labelled = fitted.label(laid).select("uuid", *FEATURES, "prediction")
    store_segments(laid, labelled, out)
    labels = read_parquet(spark, os.path.join(out, "customer_segments"))
    export_segment_summary(laid, labels, os.path.join(out, "segment_summary"))
    laid.unpersist()
    return laid.select("uuid", *FEATURES).join(labels, "uuid")


def model_save_reload(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and label users with the reloaded model.

    Raises when any user's label differs between the fitted and the reloaded
    model.
    """
    out = _out(spark, "user-model", output_dir)
    features = users.user_features(_displays(spark, tables), _impressions(spark, tables), "display")
    fitted, laid = segment_users(features, out, scale=False)
    path = os.path.join(out, "model")
    reloaded = clustering.load_clusters(path)
    before = fitted.label(laid, "before").select("uuid", "before")
    after = reloaded.label(laid, "prediction").select("uuid", "prediction")
    changed = before.join(after, "uuid").where(~F.col("before").eqNullSafe(F.col("prediction"))).count()
    laid.unpersist()
    if changed:
        raise RuntimeError(f"{changed} users changed label after the model round trip")
    return after


def scale_user_features(spark: SparkSession, tables: str) -> DataFrame:
    """Impression-grain features divided by their sample standard deviations."""
    features = users.user_features_by_impression(_displays(spark, tables), _impressions(spark, tables))
    vec = clustering.assembler(FEATURES, "features_raw").transform(features)
    scaled = clustering.scaler("features_raw", "scaled").fit(vec).transform(vec)
    return scaled.select("uuid", clustering.as_array("scaled").alias("scaled"))


def elbow_sweep(spark: SparkSession, tables: str, ks: range = range(2, 11)) -> DataFrame:
    """Training cost of K-means on the scaled impression-grain features for each k."""
    features = users.user_features_by_impression(_displays(spark, tables), _impressions(spark, tables))
    vec = clustering.assembler(FEATURES, "features_raw").transform(features)
    scaled = clustering.scaler("features_raw", "features").fit(vec).transform(vec).select("uuid", "features")
    laid = clustering.fit_layout(scaled, "uuid")
    costs = clustering.elbow_costs(laid, "features", ks)
    laid.unpersist()
    return spark.createDataFrame(costs, "k int, cost double")


SUMMARY_SCHEMA = "prediction int, num_users bigint, avg_ads_seen double, avg_clicks double, avg_ctr double"


def user_segment_summary(spark: SparkSession, tables: str, output_dir: str | None = None,
                         earlier_run: str | None = None) -> DataFrame:
    """The per-segment summary that a user segmentation exports.

    ``earlier_run`` is the output folder of a finished segmentation, whose
    summary is then read; without it, users are segmented now.
    """
    out = earlier_run or _out(spark, "user-segment-summary", output_dir)
    if not earlier_run:
        user_segmentation(spark, tables, out)
    return read_csv(spark, os.path.join(out, "segment_summary"), schema=SUMMARY_SCHEMA)


def user_segment_kpis(spark: SparkSession, tables: str, output_dir: str | None = None,
                      earlier_run: str | None = None) -> DataFrame:
    """Headline numbers (users, segments, pooled rate) of a user segmentation, an earlier one if given."""
    return segments.segment_kpis(user_segment_summary(spark, tables, output_dir, earlier_run))


def segment_ad_report(spark: SparkSession, tables: str, earlier_run: str, since: datetime) -> DataFrame:
    """Which ads work in which segment, over displays from ``since`` on.

    Takes the labels that a finished segmentation stored in its output folder
    and fits nothing; fails when they are missing.
    """
    labels = read_parquet(spark, os.path.join(earlier_run, "customer_segments"))
    displays = read_table(spark, tables, "displays", ["display_id", "uuid", "ts"]).where(F.col("ts") >= F.lit(since))
    impressions = read_table(spark, tables, "impressions", ["display_id", "ad_id", "clicked"])
    return segments.segment_ads(displays, impressions, labels)


def store_segments(features: DataFrame, labels: DataFrame, run: str) -> None:
    """Keep a run's user features and ``(uuid, prediction)`` labels in its folder, for later reports."""
    write_parquet(features.select("uuid", *FEATURES), os.path.join(run, "user_features"))
    write_parquet(labels.select("uuid", "prediction"), os.path.join(run, "customer_segments"))


def segment_migration(spark: SparkSession, before: str, after: str) -> DataFrame:
    """How users moved between the segments of two stored runs; fits nothing and fails where a run lacks its tables."""
    def run(folder: str) -> DataFrame:
        return segments.label_users(read_parquet(spark, os.path.join(folder, "user_features")),
                                    read_parquet(spark, os.path.join(folder, "customer_segments")))

    return segments.segment_migration(run(before), run(after))


# Impression-grain features divided by their sample standard deviations (0 when undefined or 0).
SCALE_USER_FEATURES_SQL = """
WITH f AS (
  SELECT d.uuid, CAST(COUNT(*) AS DOUBLE) AS a, CAST(SUM(COALESCE(i.clicked, 0)) AS DOUBLE) AS c,
         CAST(SUM(COALESCE(i.clicked, 0)) AS DOUBLE) / (COUNT(*) + 0.000001) AS r
  FROM displays d JOIN impressions i ON i.display_id = d.display_id
  WHERE d.uuid IS NOT NULL GROUP BY d.uuid),
     s AS (SELECT STDDEV_SAMP(a) AS sa, STDDEV_SAMP(c) AS sc, STDDEV_SAMP(r) AS sr FROM f)
SELECT uuid, [CASE WHEN sa > 0 THEN a / sa ELSE 0 END, CASE WHEN sc > 0 THEN c / sc ELSE 0 END,
              CASE WHEN sr > 0 THEN r / sr ELSE 0 END] AS scaled
FROM f, s
"""


SEGMENT_TABLE_COLUMNS = "uuid VARCHAR(255) NOT NULL, prediction INTEGER"


def load_segment_table(spark: SparkSession, labels: DataFrame, url: str, table: str = "customer_segments",
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the serving table's rows with ``(uuid, prediction)`` and read them back.

    The table is meant to be created beforehand with ``uuid`` as its primary
    key; the overwrite truncates it, keeping that definition, so a repeated
    uuid fails the load instead of producing two rows.  A table that does
    not exist yet is created with ``SEGMENT_TABLE_COLUMNS`` (Spark cannot
    declare the key itself).  Every write error propagates to the caller.
    """
    from adsight.sources.sinks import write_jdbc
    write_jdbc(labels.select("uuid", "prediction"), url, table, properties, SEGMENT_TABLE_COLUMNS)
    return spark.read.jdbc(url, table, properties=properties or {})
