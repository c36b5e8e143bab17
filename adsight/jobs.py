"""Catalogue of the table-level jobs, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adsight.plans import (ad_reports, ad_stats_etl, price_reports, review_reports, review_segmentation,
                           streaming_jobs, user_reports, user_segmentation)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "ad_stats": ad_reports.ad_stats,
    "ads_min_views": ad_reports.ads_min_views,
    "ad_kpis": ad_reports.ad_kpis,
    "click_split": ad_reports.click_split,
    "ad_filter_coverage": ad_reports.ad_filter_coverage,
    "ctr_histogram": ad_reports.ctr_histogram,
    "ads_by_clicks": ad_reports.ads_by_clicks,
    "top_ads": ad_reports.top_ads,
    "best_ad": ad_reports.best_ad,
    "ad_dashboard_summary": ad_reports.ad_dashboard_summary,
    "ad_stats_etl": ad_stats_etl.ad_stats_etl,
    "displays_per_user": user_reports.displays_per_user,
    "clicks_per_user": user_reports.clicks_per_user,
    "attribute_clicks": user_reports.attribute_clicks,
    "impression_log": user_reports.impression_log,
    "display_facts": user_segmentation.display_facts_job,
    "user_features": user_segmentation.user_features_job,
    "user_features_by_impression": user_segmentation.user_features_by_impression_job,
    "user_vectors": user_reports.user_vectors,
    "scale_user_features": user_segmentation.scale_user_features,
    "user_segment_training": user_segmentation.user_segment_training,
    "user_segmentation": user_segmentation.user_segmentation,
    "user_segment_summary": user_segmentation.user_segment_summary,
    "model_save_reload": user_segmentation.model_save_reload,
    "elbow_sweep": user_segmentation.elbow_sweep,
    "ad_stats_streaming": streaming_jobs.ad_stats_streaming,
    "user_features_streaming": streaming_jobs.user_features_streaming,
    "ad_traffic_monitor": streaming_jobs.ad_traffic_monitor,
    "clean_price": review_reports.clean_price,
    "coerce_review_numbers": review_reports.coerce_review_numbers,
    "has_price_listed": review_reports.has_price_listed,
    "median_price": review_reports.median_price,
    "median_price_approx": review_reports.median_price_approx,
    "price_category": review_reports.price_category,
    "price_one_hot": review_reports.price_one_hot,
    "text_lengths": review_reports.text_lengths,
    "log_features": review_reports.log_features,
    "rating_deviation": review_reports.rating_deviation,
    "simple_sentiment": review_reports.simple_sentiment,
    "user_review_counts": review_reports.user_review_counts,
    "top_categories": review_reports.top_categories,
    "category_one_hot": review_reports.category_one_hot,
    "tokenize_reviews": review_reports.tokenize_reviews,
    "top_words": review_reports.top_words,
    "feature_drop_report": review_reports.feature_drop_report,
    "rating_bounds": review_reports.rating_bounds,
    "rating_distribution": review_reports.rating_distribution,
    "rating_histogram": review_reports.rating_histogram,
    "rating_range_reviews": review_reports.rating_range_reviews,
    "keyword_reviews": review_reports.keyword_reviews,
    "head_rows": review_reports.head_rows,
    "price_repair_status": price_reports.price_repair_status,
    "price_cleaning_audit": price_reports.price_cleaning_audit,
    "review_price_repair": price_reports.review_price_repair,
    "review_line_scan": price_reports.review_line_scan,
    "review_features": review_reports.review_features,
    "review_segmentation": review_segmentation.review_segmentation,
    "review_model_scoring": review_segmentation.review_model_scoring,
    "review_cluster_personas": review_segmentation.review_cluster_personas,
    "review_cluster_profiles": review_segmentation.review_cluster_profiles,
    "user_segment_kpis": user_segmentation.user_segment_kpis,
}
