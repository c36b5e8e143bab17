"""Review segmentation: features -> scaling -> K-means -> labelled reviews and reports.

Statistics (median price, top departments, per-user counts) are taken over
all rows; incomplete rows are then dropped and counted; the remaining rows
are laid out reproducibly, checkpointed and clustered.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.operators import clustering, profiles
from adsight.operators import reviews as rv
from adsight.operators.review_model import COMPLETENESS_FEATURES, ReviewFeaturizer
from adsight.session import work_folder
from adsight.sources.sinks import write_csv, write_parquet
from adsight.sources.tables import read_csv, read_parquet, read_table

LABELLED_COLUMNS = ["user_id", "parent_asin", "rating", "cluster", "text"]
PROFILE_SCHEMA = ("cluster int, size bigint, avg_rating double, avg_upvote double, avg_review_length double, "
                  "verified_ratio double, avg_price double, std_rating double")
PROFILE_INPUT = ["review_id", "user_id", "parent_asin", "rating", "cluster", "text", "helpful_vote",
                 "verified_purchase", "price"]
EXTRACT_COLUMNS = ["review_id", "user_id", "parent_asin", "rating", "text"]
LABELLED_SCHEMA = "user_id string, parent_asin string, rating double, cluster int, text string"
EXTRACT_SCHEMA = "review_id bigint, user_id string, parent_asin string, rating double, text string, cluster int"


def complete_filter() -> SQLTransformer:
    """Pipeline stage dropping rows with a missing model feature."""
    cond = " AND ".join(f"{c} IS NOT NULL" for c in COMPLETENESS_FEATURES)
    return SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {cond}")


def drop_report(scored: DataFrame) -> DataFrame:
    """Rows in total, with complete features, dropped, and without a usable price."""
    complete = F.lit(True)
    for c in COMPLETENESS_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return (scored.agg(F.count(F.lit(1)).alias("rows_total"), F.count_if(complete).alias("rows_complete"),
                       F.count_if(F.col("log_price").isNull()).alias("rows_no_price"))
            .select("rows_total", "rows_complete", (F.col("rows_total") - F.col("rows_complete")).alias("rows_dropped"),
                    "rows_no_price"))


def export_labelled_reviews(labelled: DataFrame, path: str) -> None:
    """Write every labelled review as CSV that reads back to the same rows."""
    write_csv(labelled.select(*LABELLED_COLUMNS), path)


def export_cluster_extracts(labelled: DataFrame, path: str, cluster: int | None = None) -> None:
    """Write one UTF-8 CSV extract per cluster (``path/cluster=<c>/``).

    With ``cluster`` only that cluster's extract is written, as a plain CSV
    folder at ``path``.
    """
    if cluster is None:
        write_csv(labelled.select("cluster", *EXTRACT_COLUMNS), path, partition_by=["cluster"])
    else:
        write_csv(labelled.where(F.col("cluster") == F.lit(cluster)).select(*EXTRACT_COLUMNS), path)


def read_cluster_extracts(spark: SparkSession, path: str, cluster: int | None = None) -> DataFrame:
    """Read all extracts, or only the one of ``cluster``."""
    if cluster is None:
        df = read_csv(spark, path, schema=EXTRACT_SCHEMA, multiline=True)
    else:
        one = EXTRACT_SCHEMA.rsplit(",", 1)[0]
        df = read_csv(spark, os.path.join(path, f"cluster={cluster}"), schema=one, multiline=True) \
            .withColumn("cluster", F.lit(cluster))
    return df.select("cluster", *EXTRACT_COLUMNS)


def read_labelled_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled reviews written by ``export_labelled_reviews``."""
    return read_csv(spark, path, schema=LABELLED_SCHEMA, multiline=True)


def segment_reviews(reviews: DataFrame, out: str, k: int = clustering.K, repair_prices: bool = False) -> DataFrame:
    """Cluster reviews and write the reports; returns the labelled complete rows.

    Without complete rows there is nothing to fit: only the drop report is written.

    With ``repair_prices`` free-text prices are repaired before they are
    coerced, so reviews listing '$12.50' keep a price instead of dropping out.
    """
    spark = reviews.sparkSession
    featurizer = ReviewFeaturizer(repairPrices=repair_prices).fit(reviews)
    # Features are computed once (one pass with the per-author join) and kept
    # as a table; the reports and the fit read only the columns they need.
    scored_path = os.path.join(out, "featured_reviews")
    write_parquet(featurizer.transform(reviews), scored_path)
    scored = read_parquet(spark, scored_path)
    write_csv(drop_report(scored), os.path.join(out, "dropped_rows"), single_file=True)
    keep = complete_filter()
    featured = keep.transform(scored)

    if featured.isEmpty():
        none = featured.withColumn("cluster", F.lit(None).cast("int"))
        return none.select("review_id", "user_id", "parent_asin", "rating", "cluster", "text")

    feature_cols = featurizer.feature_columns()
    # Only the key and the numeric features are laid out and cached for the
    # iterations; the wide rows (with their text) are labelled afterwards by
    # applying the fitted stages to the feature table.
    laid = clustering.fit_layout(featured.select("review_id", *feature_cols), "review_id", from_files=True)
    fitted = clustering.fit_pipeline(laid, feature_cols, scale=True, k=k, handle_invalid="skip")
    model = PipelineModel(stages=[featurizer, keep, *fitted.model.stages])
    model.write().overwrite().save(os.path.join(out, "model"))

    score = clustering.silhouette(fitted.label(laid, "cluster"), "features", "cluster")
    labelled = fitted.label(featured, "cluster").select(*PROFILE_INPUT)
    spark.createDataFrame([(score, clustering.exact_cost(fitted, laid), len(fitted.centres))],
                          "silhouette double, training_cost double, clusters int") \
        .write.mode("overwrite").option("header", True).csv(os.path.join(out, "scores"))
    profile_path = os.path.join(out, "cluster_profiles")
    write_csv(profiles.cluster_profiles(labelled).orderBy("cluster"), profile_path, single_file=True)
    # Personas come from the written profile table (one row per cluster).
    profile = read_csv(spark, profile_path, schema=PROFILE_SCHEMA)
    write_csv(profiles.persona_report(profiles.traits_from_profiles(profile)).orderBy("cluster"),
              os.path.join(out, "cluster_personas"), single_file=True)
    result = labelled.select("review_id", "user_id", "parent_asin", "rating", "cluster", "text")
    export_labelled_reviews(result, os.path.join(out, "clustered_reviews"))
    laid.unpersist()
    return result


def review_segmentation(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end review segmentation over the reviews feed (k = 4)."""
    out = output_dir or work_folder(spark, "review-segmentation")
    return segment_reviews(read_table(spark, tables, "reviews"), out)


PERSONA_SCHEMA = ("cluster int, cluster_name string, avg_rating double, avg_length double, avg_upvote double, "
                  "verified_pct double")


def review_cluster_personas(spark: SparkSession, tables: str, output_dir: str | None = None,
                            earlier_run: str | None = None) -> DataFrame:
    """The persona report of a review segmentation: that in the folder ``earlier_run``, else a new one."""
    out = earlier_run or output_dir or work_folder(spark, "review-personas")
    if not earlier_run:
        segment_reviews(read_table(spark, tables, "reviews"), out)
    return read_csv(spark, os.path.join(out, "cluster_personas"), schema=PERSONA_SCHEMA)


def review_cluster_profiles(spark: SparkSession, tables: str, output_dir: str | None = None,
                            earlier_run: str | None = None) -> DataFrame:
    """The profile of each cluster of a review segmentation: that in the folder ``earlier_run``, else a new one."""
    out = earlier_run or output_dir or work_folder(spark, "review-profiles")
    if not earlier_run:
        segment_reviews(read_table(spark, tables, "reviews"), out)
    return read_csv(spark, os.path.join(out, "cluster_profiles"), schema=PROFILE_SCHEMA)


def reviewer_personas(labelled: DataFrame, earlier_run: str) -> DataFrame:
    """One persona per author of ``labelled``, named by the persona report stored in ``earlier_run``."""
    personas = read_csv(labelled.sparkSession, os.path.join(earlier_run, "cluster_personas"), schema=PERSONA_SCHEMA)
    return profiles.reviewer_personas(labelled, personas)


#: Reviews from 2025-01-01 UTC on (epoch milliseconds) are newer than the model that the scoring job trains where it is given none.
TRAINED_UNTIL = 1_735_689_600_000


def score_reviews(arrived: DataFrame, everything: DataFrame, earlier_run: str) -> DataFrame:
    """Price band and cluster of every complete review in ``arrived``, by the model stored in ``earlier_run``.

    Nothing is fitted: median price, departments, deviations and centres stay as
    stored.  Only the authors' review counts are taken anew, over ``everything``.
    """
    stored = clustering.load_clusters(os.path.join(earlier_run, "model"))
    counted = rv.user_review_counts(arrived.where(rv.complete_rows() & ~F.isnan("rating")), everything)
    return stored.label(counted, "cluster").select("review_id", "price_category", "cluster")


def review_model_scoring(spark: SparkSession, tables: str, output_dir: str | None = None, earlier_run: str | None = None,
                         since: int = TRAINED_UNTIL) -> DataFrame:
    """Label the reviews from ``since`` on with the model of an earlier run, or of one over all older reviews."""
    reviews = read_table(spark, tables, "reviews")
    out = output_dir or work_folder(spark, "review-scoring")
    if not earlier_run:
        earlier_run = os.path.join(out, "training")
        segment_reviews(reviews.where(F.col("timestamp") < since), earlier_run)
    path = os.path.join(out, "scored_reviews")
    write_parquet(score_reviews(reviews.where(F.col("timestamp") >= since), reviews, earlier_run), path)
    return read_parquet(spark, path)
