"""Impute missing desks from headlines, so those rows need not be dropped during cleaning."""

import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    isnull,
    length,
    lit,
    md5,
    struct,
    unhex,
)

from newsdesk.functions.text import normalize_text, normalize_name, split_words
from newsdesk.models.ballots import tally_votes
from newsdesk.models.holdout import TEST_FROM, Predictions, report, split_by_time
from newsdesk.operators.filters import drop_null_rows
from newsdesk.operators.groups import with_group_stats
from newsdesk.operators.terms import explode_words, term_frequencies
from newsdesk.scratch import materialize

SMOOTHING = 3
MAX_BROADCAST_VOTES = 1_000_000


def predict_missing_desk(
    articles: DataFrame,
    test_from: datetime.date = TEST_FROM,
    max_broadcast_votes: int = MAX_BROADCAST_VOTES,
) -> Predictions:
    """Predict the lowercased, trimmed desk for test-period rows and rows with no desk.

    Each word of a headline votes for the desks that used it. Headlines with no known words fall
    back to the most frequent desk, which is also the baseline. `max_broadcast_votes` only controls
    which votes are broadcast and which are joined; it does not affect the predictions.
    """
    headlines = drop_null_rows(articles, ["headline_main"])
    # Use a fingerprint as the join key to avoid shuffling the full headline with every word.
    label = normalize_name("news_desk")
    fingerprint = unhex(md5("headline_main"))
    labelled = headlines.withColumns({"label": label, "fingerprint": fingerprint})
    train_df, predict_df = split_by_time(labelled, isnull("label"), test_from)
    most_frequent = (
        train_df.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    fallback = lit(most_frequent.label if most_frequent else None).cast("string")

    classified = _predict_by_vote(
        predict_df, fit_word_votes(train_df), max_broadcast_votes
    )
    predicted_desk = coalesce("desk", fallback).alias("predicted_desk")
    predictions = materialize(
        classified.select("id", "headline_main", "role", "label", predicted_desk)
    )
    metrics = predictions.filter("role = 'test'").agg(
        _accuracy(predictions.predicted_desk), _accuracy(fallback)
    )
    return report(predictions, "Accuracy", *metrics.first())


def fit_word_votes(train_df: DataFrame) -> DataFrame:
    """Compute each word's `vote` for a `desk`: the desk's smoothed share of the word, squared.

    Squaring lets a word specific to one desk outweigh several that all desks use.
    Votes are scaled to integers so that their sums do not depend on row order.
    """
    counts = materialize(term_frequencies(train_df, ["label"]))
    word_stats = with_group_stats(counts, "word", spread_by="label", total=(F.sum, "n"))
    vote = f"bigint(1e9 * pow(n / (total + {SMOOTHING}), 2)) AS vote"
    return materialize(
        word_stats.selectExpr("word", "label AS desk", vote, "total AS uses")
    )


def _predict_by_vote(
    df: DataFrame, votes: DataFrame, max_broadcast_votes: int
) -> DataFrame:
    """Add each headline's highest-scoring `desk` without shuffling a row per headline and desk.

    Common words vote for nearly every desk, so their votes are broadcast. Rare words occur in
    few desks, so their votes are joined to the headlines.
    """
    vote_list = collect_list(struct("desk", "vote")).alias("ballots")
    votes_by_word = materialize(votes.groupBy("word", "uses").agg(vote_list))
    is_common = col("uses") >= _common_word_threshold(votes, max_broadcast_votes)
    common_votes = votes_by_word.filter(is_common)
    rare_votes = votes_by_word.filter(~is_common)

    headlines = df.select("fingerprint", "headline_main").distinct()
    rare_words = explode_words(headlines).join(
        broadcast(common_votes.select("word")), "word", "left_anti"
    )
    merged_votes = flatten(collect_list("ballots")).alias("ballots")
    headline_votes = materialize(
        rare_words.join(rare_votes, "word").groupBy("fingerprint").agg(merged_votes)
    )
    broadcast_votes = df.sparkSession.sparkContext.broadcast(
        common_votes.select("word", "ballots").toArrow()
    )

    @arrow_udf("string")
    def predict_desk(words: pa.Array, row_votes: pa.Array) -> pa.Array:
        return tally_votes(words, row_votes, broadcast_votes.value)

    desk = predict_desk(
        split_words(normalize_text("headline_main")), coalesce("ballots", array())
    )
    return df.join(headline_votes, "fingerprint", "left").withColumn("desk", desk)


def _common_word_threshold(votes: DataFrame, max_votes: int) -> int:
    """Return the smallest power-of-two word frequency cutoff selecting at most `max_votes` rows."""
    histogram = votes.groupBy(length(F.bin("uses")).alias("bits")).count()
    for bits, count in sorted(histogram.collect(), reverse=True):
        max_votes -= count
        if max_votes < 0:
            return 1 << bits
    return 1


def _accuracy(prediction: Column) -> Column:
    return avg((col("label") == prediction).cast("int"))
