"""Predict a video's category from its title and tags with multinomial naive Bayes."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, regexp_extract_all, when

from lakewright.plans.video.statistics import get_trending_entries
from lakewright.runtime.workspace import materialize

# Feature hashing keeps the model size independent of the vocabulary size.
_HASH_BUCKETS = 1 << 14


def build_labelled_videos(statistics: DataFrame, train_before: date | str) -> DataFrame:
    """Return one row per video with a single version of its title and tags, its ``category_id`` and its ``split``."""
    videos = (
        get_trending_entries(statistics)
        .groupBy("video_id")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("category_id", "trending_day", "title", "tags")
            ]
        )
    )
    split = (
        when(col("category_id").isNull(), "unlabelled")
        .when(col("trending_day") < lit(train_before).cast("date"), "train")
        .otherwise("test")
    )
    return videos.select(
        "video_id", split.alias("split"), "category_id", "title", "tags"
    )


def train(videos: DataFrame, model_path: str) -> None:
    """Fit the model on labelled videos and save it to ``model_path``, which must not already exist."""
    label_indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(videos)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    Pipeline(stages=stages).fit(
        label_indexer.transform(videos).withColumn("words", _tokenize_text())
    ).save(model_path)


def predict(videos: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_category_id`` using the saved model. Videos without text get the majority class."""
    predictions = PipelineModel.load(model_path).transform(
        videos.withColumn("words", _tokenize_text())
    )
    return predictions.select(
        *videos.columns, col("predicted").cast("bigint").alias("predicted_category_id")
    )


def train_and_predict(
    statistics: DataFrame, train_before: date | str, model_path: str
) -> DataFrame:
    """Train on videos that first trended before ``train_before``, then predict a category for every video."""
    videos = materialize(build_labelled_videos(statistics, train_before), "videos")
    train_df = videos.where(col("split") == "train")
    if train_df.isEmpty():
        predictions = videos.withColumn(
            "predicted_category_id", lit(None).cast("bigint")
        )
    else:
        train(train_df, model_path)
        predictions = predict(videos, model_path)
    return predictions.drop("title", "tags")


def _tokenize_text() -> Column:
    return regexp_extract_all(
        lower(concat_ws(" ", "title", "tags")), lit(r"[\p{L}\p{N}]+"), 0
    )
