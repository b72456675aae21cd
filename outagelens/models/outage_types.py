"""Predict a permit's outage type from its other columns, to fill the dashboard's Unknown slice."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    get,
    isnotnull,
    lit,
    trim,
    upper,
    when,
)

from outagelens.models.features import (
    UNLIMITED_ITERATIONS,
    categorical_terms,
    build_term_hasher,
    words,
)
from outagelens.operators.prepare import prepare_permits
from outagelens.plans.reuse import materialize
from outagelens.reports import SOURCE_ORDER_COLUMNS


def predict_outage_types(raw_permits: DataFrame, cutoff: date) -> DataFrame:
    """Predict the type of every unlabelled permit, and of all permits on or after ``cutoff``.

    Fits a multinomial logistic regression on work description words and a few categorical columns.
    Permits with identical inputs and label are aggregated into one weighted training example.
    """
    categorical_columns = ["shift", "isolation_type", "area_type"]
    terms = concat(
        words("work_description"), categorical_terms(*categorical_columns)
    ).alias("terms")
    label = upper(trim("outage_type"))
    permits = prepare_permits(
        raw_permits, keep=["work_description", "area_type"]
    ).withColumn("label", when(~label.isin("", "UNKNOWN"), label))
    is_training = isnotnull("label") & (col("report_date") < cutoff)
    example_counts = (
        permits.filter(is_training)
        .groupBy("label", "work_description", *categorical_columns)
        .count()
    )
    train_df = materialize(
        example_counts.select(col("label").alias("known_type"), terms, "count")
    )
    inference_df = permits.filter(~is_training).select(
        *SOURCE_ORDER_COLUMNS, "label", terms
    )
    if train_df.isEmpty():
        return inference_df.selectExpr(
            *SOURCE_ORDER_COLUMNS,
            "label",
            "string(NULL) AS predicted_type",
            "double(NULL) AS confidence",
        )

    indexer = StringIndexer(inputCol="known_type", outputCol="type_index").fit(train_df)
    classifier = LogisticRegression(
        labelCol="type_index",
        weightCol="count",
        regParam=0.01,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[build_term_hasher(), classifier]).fit(
        indexer.transform(train_df)
    )
    return model.transform(inference_df).select(
        *SOURCE_ORDER_COLUMNS,
        "label",
        get(lit(indexer.labels), col("prediction").cast("int")).alias("predicted_type"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
