"""Discover recurring fault topics in the free-text remarks of trips.

Remarks are short and cover a single subject, so they are hard-clustered instead of modelled as
topic mixtures. Many words describe the crew's location rather than the fault. These words are
about equally frequent across recorded causes, which is used to identify and down-weight them.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    expr,
    lit,
    md5,
    split,
)

from outagelens.functions.text import or_unknown
from outagelens.models.features import TERM_BUCKETS, words
from outagelens.operators.prepare import prepare_trips
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import materialize
from outagelens.reports import SOURCE_ORDER_COLUMNS

# A word is fault-related if it raises some cause's probability by this much, beyond sampling error.
_MIN_LIFT = 0.1
# Term weight of fault-related words. All other words have weight 1.
_FAULT_WORD_WEIGHT = 10
_WORDS_PER_TOPIC = 3
_TOPIC_COLUMN_TYPES = {
    "topic": "int",
    "topic_words": "string",
    "typical_remark": "string",
}


def trip_remark_topics(
    raw_trips: DataFrame, themes: int = 24, seed: int = 0, buckets: int = TERM_BUCKETS
) -> DataFrame:
    """Assign each prepared trip to one of at most ``themes`` topics.

    ``topic`` is a zero-based index in descending order of frequency. ``topic_words`` holds the
    topic's top words and ``typical_remark`` its most frequent remark. All three are null if a remark
    is empty or has only stop words. All other words are hashed into ``buckets`` features.
    """
    trips = prepare_trips(raw_trips, keep=["cause", "remarks"])
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    # Crews repeat stock phrases, so train on distinct remarks weighted by frequency.
    remark_counts = materialize(
        trips.groupBy(or_unknown("cause"), "remarks")
        .agg(count("*").alias("uses"))
        .withColumn("words", array_except(words("remarks"), stop_words))
    )
    documents = materialize(_build_weighted_terms(remark_counts))
    if documents.isEmpty():
        null_columns = (
            lit(None).cast(dtype).alias(name)
            for name, dtype in _TOPIC_COLUMN_TYPES.items()
        )
        return trips.select(*SOURCE_ORDER_COLUMNS, *null_columns)

    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=buckets)
    vectorizer = PipelineModel(
        [hashing_tf, Normalizer(inputCol="counts", outputCol="features")]
    )
    vectorized = vectorizer.transform(documents)
    # Only the row solver handles fewer distinct remarks than clusters.
    model = KMeans(k=themes, weightCol="uses", seed=seed, solver="row").fit(vectorized)
    clustered = materialize(
        model.transform(vectorized).select(*documents.columns, "prediction")
    )

    topic_lookup = clustered.select("wording", "prediction").join(
        _summarize_topics(clustered, themes), "prediction"
    )
    keyed_trips = trips.select(*SOURCE_ORDER_COLUMNS, md5("remarks").alias("wording"))
    return keyed_trips.join(materialize(topic_lookup), "wording", "left").select(
        *SOURCE_ORDER_COLUMNS, *_TOPIC_COLUMN_TYPES
    )


def _build_weighted_terms(remark_counts: DataFrame) -> DataFrame:
    """Return each distinct remark with its count (``uses``) and words repeated by weight (``terms``)."""
    distinct_remarks = remark_counts.groupBy("remarks", "words").agg(
        F.sum("uses").alias("uses")
    )
    distinct_remarks = distinct_remarks.withColumn("wording", md5("remarks"))
    terms = (
        distinct_remarks.select("wording", explode("words").alias("word"))
        .join(materialize(_compute_word_weights(remark_counts)), "word")
        .groupBy("wording")
        .agg(expr("flatten(collect_list(array_repeat(word, weight))) AS terms"))
    )
    return (
        distinct_remarks.drop("words")
        .join(terms, "wording")
        .sortWithinPartitions("wording")
    )


def _compute_word_weights(remark_counts: DataFrame) -> DataFrame:
    """Compute each word's ``weight``, which is higher for words that predict a cause."""
    cause_counts = remark_counts.groupBy("cause").agg(F.sum("uses").alias("with_cause"))
    base_rate = col("with_cause") / cause_counts.agg(F.sum("with_cause")).scalar()
    return (
        remark_counts.select("cause", "uses", explode("words").alias("word"))
        .groupBy("word", "cause")
        .agg(F.sum("uses").alias("together"))
        .join(cause_counts.withColumn("usual_share", base_rate), "cause")
        .withColumn("uses", F.sum("together").over(Window.partitionBy("word")))
        .groupBy("word", "uses")
        .agg(expr("max(together / uses - usual_share) - 1.5 / sqrt(uses) AS lift"))
        .selectExpr(
            "word", f"if(lift >= {_MIN_LIFT}, {_FAULT_WORD_WEIGHT}, 1) AS weight"
        )
    )


def _summarize_topics(clustered: DataFrame, themes: int) -> DataFrame:
    """Return the topic index, top words and most frequent remark of each cluster."""
    cluster_sizes = clustered.groupBy("prediction").agg(
        F.sum("uses").alias("uses"),
        expr("max_by(remarks, (uses, remarks)) AS typical_remark"),
    )
    ranked_clusters = top_k(cluster_sizes, [], [-col("uses"), "typical_remark"], themes)
    word_scores = (
        clustered.select("prediction", "uses", explode("terms").alias("word"))
        .groupBy("prediction", "word")
        .agg(F.sum("uses").alias("say"))
    )
    dominant_words_sql = "filter(best, entry -> 2 * entry.say >= best[0].say).word"
    top_words = (
        top_k(word_scores, ["prediction"], [-col("say"), "word"], _WORDS_PER_TOPIC)
        .groupBy("prediction")
        .agg(expr("sort_array(collect_list(struct(rank, word, say))) AS best"))
        .selectExpr(
            "prediction", f"array_join({dominant_words_sql}, ' ') AS topic_words"
        )
    )
    return ranked_clusters.withColumn("topic", col("rank") - 1).join(
        top_words, "prediction"
    )
