"""Unsupervised topic clustering of headlines."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from newsdesk.functions.text import STOP_WORDS
from newsdesk.operators.terms import StopWords, top_terms, with_words
from newsdesk.scratch import materialize, materialize_in_chunks

log = logging.getLogger(__name__)

HASH_BUCKETS = 1 << 14
MAX_ITERATIONS = 12
MAX_TOPIC_SHARE = 0.5
MIN_SHARE_OF_TOPICS_USED = 0.5
TOP_WORDS_PER_TOPIC = 10
EXAMPLES_PER_TASK = 200_000

# Orders headlines by the MinHash of their words, which keeps similar ones close together.
_POSITION_EXPR = (
    "shiftleft(bigint(array_min(transform(words, w -> hash(w)))), 32) ^ hash(words)"
)


def headline_topics(
    articles: DataFrame,
    words_dir: str,
    stop_words: StopWords = STOP_WORDS,
    num_topics: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Assign a `topic` to each article with headline tokens, and write each topic's top words.

    Headlines are too short for a topic mixture, so this uses spherical k-means on hashed tokens.
    The model size is independent of the vocabulary, and inference needs no shuffle.

    Clusters are then split until at least half of the topics are used and none holds over half
    of the rows. Logs a warning if there are too few distinct headlines to achieve that.
    """
    tokenized = with_words(articles, stop_words=stop_words).filter("size(words) > 0")
    headline_counts = materialize(tokenized.groupBy("words").count())
    model = (
        None if headline_counts.isEmpty() else _fit(headline_counts, num_topics, seed)
    )
    clustered = materialize(_assign_clusters(headline_counts, model))
    reassignments = _plan_topic_rebalance(clustered, num_topics)

    occurrences = _reassign_topics(clustered, reassignments).withColumn(
        "word", explode("words")
    )
    term_counts = occurrences.groupBy("topic", "word").agg(F.sum("count").alias("n"))
    top_terms(term_counts, ["topic"], TOP_WORDS_PER_TOPIC).write.parquet(words_dir)
    return _reassign_topics(_assign_clusters(tokenized, model), reassignments).select(
        *articles.columns, "topic"
    )


def _hash_features(rows: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    ).transform(rows)


def _fit(headline_counts: DataFrame, num_topics: int, seed: int) -> KMeansModel:
    word_sets = headline_counts.groupBy(
        array_sort(array_distinct("words")).alias("words")
    )
    weighted = word_sets.agg(F.sum("count").alias("count"))
    # K-means scans its cached vectors every iteration, and they are far larger than the stored words.
    examples = materialize_in_chunks(weighted, EXAMPLES_PER_TASK)
    return KMeans(
        k=num_topics,
        distanceMeasure="cosine",
        maxIter=MAX_ITERATIONS,
        seed=seed,
        weightCol="count",
        predictionCol="topic",
    ).fit(_hash_features(examples))


def _assign_clusters(rows: DataFrame, model: KMeansModel | None) -> DataFrame:
    rows = (
        model.transform(_hash_features(rows))
        if model
        else rows.withColumn("topic", lit(0))
    )
    return rows.drop("features").withColumn("position", expr(_POSITION_EXPR))


def _plan_topic_rebalance(clustered: DataFrame, num_topics: int) -> list[Column]:
    """Return reassignments that split large topics in two, merging small ones to free topic IDs."""
    topic, reassignments = col("topic"), []
    while True:
        topic_stats = (
            _reassign_topics(clustered, reassignments)
            .groupBy("topic")
            .agg(
                F.sum("count").alias("rows"),
                F.min("position").alias("first"),
                F.max("position").alias("last"),
            )
        )
        clusters = topic_stats.orderBy("rows", "topic").take(num_topics)
        max_rows = MAX_TOPIC_SHARE * sum(cluster.rows for cluster in clusters)
        too_few_topics = len(clusters) < MIN_SHARE_OF_TOPICS_USED * num_topics
        candidates = [
            cluster for cluster in clusters if too_few_topics or cluster.rows > max_rows
        ]
        splittable = [cluster for cluster in candidates if cluster.first < cluster.last]
        all_ids_used = len(clusters) == num_topics
        if not splittable or (
            all_ids_used and clusters[0].rows + clusters[1].rows > max_rows
        ):
            if candidates:
                log.warning(
                    "The headlines are too much alike to balance %d topics", num_topics
                )
            return reassignments
        if all_ids_used:
            reassignments.append(
                when(topic == clusters.pop(0).topic, clusters[0].topic)
            )
        free_id = min(set(range(num_topics)) - {cluster.topic for cluster in clusters})
        largest = splittable[-1]
        upper_half = col("position") > (largest.first + largest.last) // 2
        reassignments.append(when((topic == largest.topic) & upper_half, free_id))


def _reassign_topics(rows: DataFrame, reassignments: list[Column]) -> DataFrame:
    for reassignment in reassignments:
        rows = rows.withColumn("topic", coalesce(reassignment, "topic"))
    return rows
