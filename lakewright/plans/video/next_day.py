"""Predict a trending video's next-day views with linear regression on log growth."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    tanh,
    try_divide,
    when,
)

from lakewright.functions.conversion import parse_utc_timestamp
from lakewright.functions.numbers import zero_if_null
from lakewright.plans.video.statistics import get_trending_entries
from lakewright.runtime.workspace import materialize

_OBSERVATION_KEY = ["region", "video_id", "trending_day"]


def build_observations(statistics: DataFrame) -> DataFrame:
    """Return each video's daily ``views``, point-in-time ``features``, and ``next_views`` if it trends the next day."""
    daily_views = (
        get_trending_entries(statistics.where(col("views") > 0))
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            F.max("views").alias("views"),
            F.min(parse_utc_timestamp(col("publish_time")))
            .cast("date")
            .alias("published"),
        )
    )
    window = Window.partitionBy("region", "video_id").orderBy("trending_day")
    day, views = col("trending_day"), col("views")
    age_days = when(day > col("published"), datediff(day, "published"))
    trending_age_days = datediff(day, F.min(day).over(window)) + 1
    prev_log_growth = log(views / lag(views).over(window)) / datediff(
        day, lag(day).over(window)
    )
    features = array(
        *_impute_with_null_indicator(_power_law_log_growth(age_days)),
        _power_law_log_growth(trending_age_days),
        *_impute_with_null_indicator(tanh(prev_log_growth))
    )
    next_views = when(
        lead(day).over(window) == date_add(day, 1), lead(views).over(window)
    )
    return daily_views.select(
        *_OBSERVATION_KEY,
        "views",
        next_views.alias("next_views"),
        features.alias("features")
    )


def train_and_predict(statistics: DataFrame, train_before: date | str) -> DataFrame:
    """Train on labels dated before ``train_before``, then predict next-day views for every labelled observation."""
    split = when(
        date_add("trending_day", 1) < lit(train_before).cast("date"), "train"
    ).otherwise("test")
    observations = materialize(
        build_observations(statistics)
        .dropna(subset="next_views")
        .withColumn("split", split),
        "steps",
    )
    train_df = observations.where(col("split") == "train")

    log_growth = lit(0.0)
    if not train_df.isEmpty():
        # A corrupt count can look like a millionfold jump; clip the label so outliers don't distort the fit.
        label = greatest(
            least(log(col("next_views") / col("views")), lit(2.0)), lit(-0.5)
        )
        examples = train_df.select(
            array_to_vector(col("features")).alias("features"), label.alias("label")
        )
        model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
        terms = [
            col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        ]
        log_growth = sum(terms, lit(model.intercept))
    predicted_views = (col("views") * exp(log_growth)).alias("predicted_views")
    return observations.select(
        *_OBSERVATION_KEY, "split", "views", "next_views", predicted_views
    )


def _power_law_log_growth(age_days: Column) -> Column:
    """Return ``log(1 + 1 / age_days)``, proportional to the daily log growth of a total that follows a power law."""
    return log1p(try_divide(lit(1), age_days))


def _impute_with_null_indicator(feature: Column) -> list[Column]:
    return [zero_if_null(feature), feature.isNull().cast("double")]
