"""Predict whether group requests are confirmed, using logistic regression on features known at request time."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, lit, log2, struct, when

from lakewright.functions.times import timestamp_ntz_lit
from lakewright.plans.booking.datasets import CONFIRMED, LOST_STATUSES
from lakewright.runtime.workspace import checkpoint, materialize

_REQUEST_TIME_COLUMNS = (
    "request_date",
    "seats",
    "flight_date",
    "office_type",
    "airport_origin",
)
_HASH_BUCKETS = 4096


def label_requests(requests: DataFrame, train_before: datetime | str) -> DataFrame:
    """Return the earliest version of each curated request, with its ``label`` and ``split`` (train, test or open)."""
    status = col("request_status")
    per_request = requests.groupBy("id_request").agg(
        F.max(when(status == CONFIRMED, 1).when(status.isin(*LOST_STATUSES), 0)).alias(
            "label"
        ),
        F.min(struct(*_REQUEST_TIME_COLUMNS)).alias("first"),
    )
    split = (
        when(col("label").isNull(), "open")
        .when(col("first.request_date") < timestamp_ntz_lit(train_before), "train")
        .otherwise("test")
    )
    return per_request.select("id_request", split.alias("split"), "label", "first.*")


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model on labeled requests and save it to ``model_path``, which must not already exist."""
    features = _build_features()
    # Collapse identical examples into one weighted row, so the cost of each iteration doesn't grow with the data.
    weighted_examples = checkpoint(
        examples.withColumns(features).groupBy("label", *features).count()
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    # With standardization disabled, regularization keeps the coefficients of rare values near 0.
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    Pipeline(stages=[hasher, regression]).fit(weighted_examples).save(model_path)


def score(requests: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` of confirmation. Null and unseen feature values are scored too."""
    scored = PipelineModel.load(model_path).transform(
        requests.withColumns(_build_features())
    )
    return scored.select(
        *requests.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def train_and_score(
    requests: DataFrame, train_before: datetime | str, model_path: str
) -> DataFrame:
    """Train on labeled requests made before ``train_before`` and score all requests (0.5 without training data)."""
    examples = materialize(label_requests(requests, train_before), "examples")
    train_df = examples.where(col("split") == "train")
    if train_df.isEmpty():
        scored = examples.withColumn("probability", lit(0.5))
    else:
        train(train_df, model_path)
        scored = score(examples, model_path)
    return scored.select("id_request", "split", "label", "probability")


def _build_features() -> dict[str, Column]:
    """Build features, bucketing group size and lead time so sentinel values such as 999 seats can't distort the fit."""
    lead_months = floor(datediff("flight_date", col("request_date").cast("date")) / 30)
    return {
        "office": col("office_type"),
        "origin": col("airport_origin"),
        "size_band": floor(2 * log2(col("seats") + 1.0)).cast("string"),
        "lead_band": when(lead_months < 0, -1)
        .when(lead_months > 9, 9)
        .otherwise(lead_months)
        .cast("string"),
    }
