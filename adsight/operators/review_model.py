"""A fitted featurizer for reviews, usable as the first stage of a saved pipeline.

Fitting computes the two data-dependent constants of the review features --
the lower median price and the most frequent departments -- from all rows,
before incomplete rows are dropped.  The fitted model stores them as params,
so a saved and reloaded pipeline scores new rows with the training-time
bands and department columns.  Per-user review counts are taken over the rows
being scored, unless these already carry a ``user_review_number``.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.numbers import repair_price_text, strict_decimal
from adsight.operators import reviews as rv

BASE_FEATURES = [
    "review_length", "review_word_count", "title_length", "verified_purchase_int", "log_upvote",
    "log_product_reviews", "log_price", "rating_deviation", "user_review_number", "is_extreme_rating",
    "has_price_listed", "price_cat_no_price", "price_cat_low", "price_cat_medium", "price_cat_high",
]

# Features that are NULL exactly when a row is incomplete.
COMPLETENESS_FEATURES = ["review_length", "review_word_count", "title_length", "verified_purchase_int",
                         "log_upvote", "log_product_reviews", "log_price", "rating_deviation"]


class _FeatureParams(Params):
    topCategories = Param(Params._dummy(), "topCategories", "number of departments to flag",
                          typeConverter=TypeConverters.toInt)
    medianPrice = Param(Params._dummy(), "medianPrice", "lower median of usable prices (NaN when none)",
                        typeConverter=TypeConverters.toFloat)
    categoryValues = Param(Params._dummy(), "categoryValues", "flagged department values",
                           typeConverter=TypeConverters.toListString)
    categoryNames = Param(Params._dummy(), "categoryNames", "indicator column names, by rank: values may differ in case only",
                          typeConverter=TypeConverters.toListString)
    repairPrices = Param(Params._dummy(), "repairPrices",
                         "repair free-text prices (keep digits and the first dot) before coercion",
                         typeConverter=TypeConverters.toBoolean)


def repaired_price_text(dataset: DataFrame) -> DataFrame:
    """Replace ``price`` by its lossy repair, written as plain decimal text."""
    as_decimal = repair_price_text("price").try_cast("decimal(38,10)")
    return dataset.withColumn("price", as_decimal.cast("string"))


class ReviewFeaturizer(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of the review feature constants."""

    def __init__(self, topCategories: int = rv.TOP_CATEGORIES, repairPrices: bool = False):
        super().__init__()
        self._setDefault(topCategories=rv.TOP_CATEGORIES, repairPrices=False)
        self._set(topCategories=topCategories, repairPrices=repairPrices)

    def _fit(self, dataset: DataFrame) -> "ReviewFeatureModel":
        repair = self.getOrDefault(self.repairPrices)
        if repair:
            dataset = repaired_price_text(dataset)
        median = rv.median_price(dataset).collect()[0]["median_price"]
        cats = rv.fit_categories(dataset, self.getOrDefault(self.topCategories))
        model = ReviewFeatureModel()
        model._set(medianPrice=float("nan") if median is None else float(median),
                   categoryValues=[v for _, v, _ in cats], categoryNames=[f"category_{rank}" for rank, _, _ in cats],
                   topCategories=self.getOrDefault(self.topCategories), repairPrices=repair)
        return model


class ReviewFeatureModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the review feature columns; see ``feature_columns`` for their order."""

    def __init__(self):
        super().__init__()
        self._setDefault(repairPrices=False)

    def feature_columns(self) -> list[str]:
        return BASE_FEATURES + list(self.getOrDefault(self.categoryNames))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        median = self.getOrDefault(self.medianPrice)
        m = F.lit(None).cast("double") if math.isnan(median) else F.lit(median)
        if self.getOrDefault(self.repairPrices):
            dataset = repaired_price_text(dataset)
        df = rv.text_lengths(dataset)
        df = rv.log_features(df)
        df = rv.rating_deviation(df)
        if "user_review_number" not in df.columns:
            df = rv.user_review_counts(df)
        df = df.withColumns({
            "verified_purchase_int": F.col("verified_purchase").cast("int"),
            "has_price_listed": rv.has_price_listed("price"),
            "price_category": rv.price_band(strict_decimal("price"), m),
        })
        df = df.withColumns(rv.price_one_hot("price_category"))
        cats = [(0, v, n) for v, n in zip(self.getOrDefault(self.categoryValues),
                                          self.getOrDefault(self.categoryNames))]
        return df.withColumns(rv.category_flags(cats)) if cats else df


def feature_table(reviews: DataFrame) -> DataFrame:
    """The features that reviews are clustered on, one row per complete review.

    The median price, the departments and the authors' review counts come from
    all rows.  ``category_flags`` holds one flag per department kept, in rank order.
    """
    model = ReviewFeaturizer().fit(reviews)
    flags = [F.col(c) for c in model.getOrDefault(model.categoryNames)]
    complete = model.transform(reviews.where(rv.complete_rows() & ~F.isnan("rating")).transform(rv.user_review_counts, reviews))
    return complete.select("review_id", *BASE_FEATURES, (F.array(*flags) if flags else F.array().cast("array<int>")).alias("category_flags"))
