"""Predict an item's department (top-level category) from its text fields."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.items import get_latest_items
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import materialize, new_workspace, write_table

logger = logging.getLogger(__name__)

_TEXT_FIELDS = ["name", "ShortDescription", "Description"]

# Every task gets a copy of the model, which has one weight per department and hash bucket.
WORD_BUCKETS = 1 << 15
MAX_DEPARTMENTS = 1024

# Most buckets are empty, so stronger smoothing would dominate the term counts of small departments.
_SMOOTHING = 0.01


def build_labeled_texts(item_rows: DataFrame) -> DataFrame:
    """Return the ``words``, ``department`` and ``role`` of each current item without a parent.

    Tokens are deduplicated per field, so a long description does not outweigh the name. Items
    without a department are ``unlabeled``. The rest are split 80/20 into a ``train`` set and a
    ``holdout`` set for evaluation.
    """
    department = "nullif(trim(regexp_extract(Categories, '^[^>,]*', 0)), '')"
    split_expr = (
        "IF(department IS NULL, 'unlabeled', IF(row_id % 5 = 0, 'holdout', 'train'))"
    )
    texts = (F.lower(F.coalesce(name, F.lit(""))) for name in _TEXT_FIELDS)
    tokens = [F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0) for text in texts]
    return (
        get_latest_items(item_rows, ["Parent", "Categories", *_TEXT_FIELDS])
        .filter("Parent IS NULL")
        .withColumn("department", F.expr(department))
        .select(
            "_id",
            F.expr(split_expr).alias("role"),
            "department",
            F.concat(*map(F.array_distinct, tokens)).alias("words"),
        )
    )


def predict_departments(
    item_rows: DataFrame, max_departments: int = MAX_DEPARTMENTS
) -> DataFrame:
    """Return each item's ``predicted`` department and ``confidence`` (null without training data).

    Trains a naive Bayes classifier in one pass, hashing tokens to ``WORD_BUCKETS`` features
    regardless of input size. The model uses 256 KiB per department, so a ``ValueError`` is raised
    if there are more than ``max_departments``.
    """
    items = materialize(build_labeled_texts(item_rows))
    train_df = items.filter("role = 'train'")
    num_departments = train_df.select("department").distinct().count()
    base_cols = ["_id", "role", "department"]
    if not num_departments:
        return items.selectExpr(
            *base_cols, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    if num_departments > max_departments:
        raise ValueError(
            f"{num_departments} departments exceed max_departments = {max_departments}."
        )

    indexer = StringIndexer(inputCol="department", outputCol="label").fit(train_df)
    model = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
            NaiveBayes(smoothing=_SMOOTHING),
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
    ).fit(indexer.transform(train_df))
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(items).select(*base_cols, "predicted", confidence)


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout set's size (``items``) and prediction ``accuracy``."""
    holdout = predictions.filter("role = 'holdout'")
    return holdout.selectExpr(
        "count(*) AS items", "avg(int(predicted = department)) AS accuracy"
    )


def predict_item_department(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_departments: int = MAX_DEPARTMENTS,
) -> DataFrame:
    """Predict a department for every product and write the predictions to a table.

    The holdout accuracy is logged and written alongside the predictions.
    """
    output = output or new_workspace(spark, "departments")
    scored = predict_departments(
        read_table(spark, data_dir, "item_rows"), max_departments
    )
    predictions = write_table(scored, f"{output}/predictions")
    holdout_size, accuracy = write_table(
        compute_holdout_accuracy(predictions), f"{output}/accuracy"
    ).first()
    logger.info("Department accuracy on %d holdout items: %s", holdout_size, accuracy)
    return predictions
