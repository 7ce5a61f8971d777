"""Test models against naive baselines on held-out data, and on degenerate inputs."""

import datetime
import math
import random
from collections import Counter
from itertools import permutations, product
from string import ascii_lowercase

import pandas as pd
import pytest

from newsdesk.models import ballots
from newsdesk.models.desk import predict_missing_desk
from newsdesk.models.forecast import forecast_desk_volume
from newsdesk.models.front_page import predict_front_page
from newsdesk.models.length import predict_word_count
from newsdesk.models.topics import headline_topics
from newsdesk.sources.tables import read_articles
from tests.support import make_articles_df, collect_sorted_rows

EARLY = "2023-12-31T23:59:59Z"
LATE = "2023-12-31T19:00:00-0500"


@pytest.fixture(scope="module")
def articles(spark, sample_dir):
    return read_articles(spark, sample_dir)


def test_desk_prediction_beats_majority_class_baseline(articles):
    predictions = predict_missing_desk(articles)
    rows = predictions.rows.toPandas()
    test_rows = rows[rows.role == "test"]
    assert predictions.score == pytest.approx(
        (test_rows.label == test_rows.predicted_desk).mean()
    )
    assert predictions.score > max(0.6, 3 * predictions.baseline)
    assert rows.groupby("headline_main").predicted_desk.nunique().eq(1).all()


def test_desk_prediction_trains_only_on_rows_before_cutoff(spark):
    rows = [
        ("1", EARLY, " SPORTS", "Goal"),
        ("2", EARLY, "", "Quiz"),
        ("3", EARLY, "", "Quiz"),
        ("4", LATE, "Unseen", "Goal"),
        ("5", None, None, "1984"),
        ("6", "unknown", "Sports", "Goal"),
        ("7", LATE, None, None),
    ]
    columns = ("id", "pub_date", "news_desk", "headline_main")
    articles = make_articles_df(spark, [dict(zip(columns, row)) for row in rows])
    assert collect_sorted_rows(predict_missing_desk(articles).rows) == [
        ("4", "Goal", "test", "unseen", "sports"),
        ("5", "1984", "missing", None, ""),
    ]
    untrained = predict_missing_desk(articles.where("id > '3'"))
    assert collect_sorted_rows(untrained.rows, "predicted_desk") == [(None,), (None,)]


@pytest.mark.parametrize("max_broadcast_votes", [0, 60, 10_000])
def test_desk_prediction_matches_reference_for_any_broadcast_threshold(
    spark, monkeypatch, max_broadcast_votes
):
    monkeypatch.setattr(ballots, "TALLIES_AT_ONCE", 20)
    rng = random.Random(1)
    desks = ["", "arts", "metro", "zoo", "économie"]
    words = ["word" + "".join(letters) for letters in product("abcdefghij", repeat=2)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    headlines = [rng.choices(words, weights, k=rng.randrange(7)) for _ in range(400)]
    training = [(rng.choice(desks), tokens) for tokens in headlines[:100]]
    word_counts = Counter(word for _, tokens in training for word in tokens)
    word_desk_counts = Counter(
        (word, desk) for desk, tokens in training for word in tokens
    )

    def compute_expected_desk(tokens):
        if not any(word_counts[word] for word in tokens):
            return max(desks, key=[desk for desk, _ in training].count)
        shares = {
            desk: [
                word_desk_counts[word, desk] / (word_counts[word] + 3)
                for word in tokens
            ]
            for desk in desks
        }
        return max(
            desks, key=lambda desk: sum(int(1e9 * share**2) for share in shares[desk])
        )

    rows = [
        {"news_desk": desk, "headline_main": " ".join(tokens), "pub_date": EARLY}
        for desk, tokens in [*training, *((None, tokens) for tokens in headlines)]
    ]
    result = predict_missing_desk(
        make_articles_df(spark, rows), max_broadcast_votes=max_broadcast_votes
    )
    assert collect_sorted_rows(
        result.rows, "headline_main", "predicted_desk"
    ) == sorted(
        (" ".join(tokens), compute_expected_desk(tokens)) for tokens in headlines
    )


def test_length_prediction_beats_median_baseline(articles):
    predictions = predict_word_count(articles)
    rows = predictions.rows.toPandas()
    assert predictions.score == pytest.approx(
        (rows.word_count - rows.predicted_words).abs().mean()
    )
    assert predictions.score <= 0.9 * predictions.baseline
    assert rows.predicted_words.between(0, math.inf, inclusive="neither").all()


def test_length_prediction_trains_only_on_positive_word_counts_before_cutoff(spark):
    rows = [
        {"pub_date": EARLY, "word_count": 500},
        {"pub_date": EARLY, "word_count": 0},
        {"pub_date": LATE, "word_count": -1},
        {"pub_date": LATE, "word_count": 9000, "news_desk": "Unseen"},
        {},
    ]
    trained = predict_word_count(make_articles_df(spark, rows)).rows
    expected = pytest.approx(500)
    assert collect_sorted_rows(trained, "role", "predicted_words") == [
        ("missing", expected),
        ("test", expected),
    ]
    untrained = predict_word_count(make_articles_df(spark, rows[1:])).rows
    assert collect_sorted_rows(untrained, "predicted_words") == [(None,), (None,)]


def test_front_page_scores_separate_the_classes(articles):
    predictions = predict_front_page(articles)
    rows = predictions.rows.toPandas()
    pos_scores, neg_scores = (
        rows.score[rows.front_page == label].to_numpy() for label in (True, False)
    )
    exact_auc = (pos_scores[:, None] > neg_scores).mean() + (
        pos_scores[:, None] == neg_scores
    ).mean() / 2
    assert predictions.score == pytest.approx(exact_auc, abs=0.001)
    assert exact_auc >= 0.7 and rows.score.between(0, 1).all()


@pytest.mark.parametrize(
    ("pages", "score"), [([], None), (["1"], 1), (["1", "01", "2", "3"], 0.25)]
)
def test_front_page_score_without_any_signal_is_the_base_rate(spark, pages, score):
    rows = [
        {"pub_date": EARLY, "print_section": "A", "print_page": page} for page in pages
    ]
    rows += [
        {"pub_date": LATE, "print_section": "A", "print_page": page}
        for page in ("1", "")
    ]
    scored = predict_front_page(make_articles_df(spark, rows)).rows
    assert collect_sorted_rows(scored) == [(None, True, pytest.approx(score, abs=0.01))]


def test_forecast_learns_seasonality_without_data_leakage(spark):
    rows = [
        {
            "news_desk": "Garden",
            "pub_date": str(datetime.date(2022 + x // 12, x % 12 + 1, 1)),
        }
        for x in range(35)
        for _ in range(int(40 + x / 2 + 20 * math.sin(x * math.pi / 6)))
    ]
    forecast = forecast_desk_volume(make_articles_df(spark, rows)).toPandas()
    assert list(forecast.month) == [
        datetime.date(2024, month, 1) for month in range(7, 12)
    ]
    errors = forecast[["forecast", "baseline"]].sub(forecast.actual, axis=0).abs().sum()
    assert errors.forecast < 0.9 * errors.baseline

    holdout_rows = [
        {"news_desk": desk, "pub_date": "2024-08-01"} for desk in ("Garden", "New")
    ] * 900
    perturbed = forecast_desk_volume(
        make_articles_df(spark, [*rows, *holdout_rows, {}])
    ).toPandas()
    assert list(perturbed.forecast) == list(forecast.forecast)


def test_forecast_of_noisy_counts_is_within_tolerance_of_mean_baseline(articles):
    forecast = forecast_desk_volume(articles).toPandas()
    errors = forecast[["forecast", "baseline"]].sub(forecast.actual, axis=0).abs().sum()
    assert len(forecast) == 50 and errors.forecast < 1.1 * errors.baseline


def test_topics_correlate_with_sections(spark, articles, tmp_path):
    words_dir = str(tmp_path / "words")
    rows = headline_topics(
        articles.select("headline_main", "section_name"), words_dir
    ).toPandas()
    sizes = rows.topic.value_counts()
    by_section = pd.crosstab(rows.topic, rows.section_name)
    assert len(sizes) >= 10 and sizes.max() <= len(rows) / 2
    assert by_section.max(axis=1).sum() >= 2 * by_section.sum().max()
    assert rows.groupby("headline_main").topic.nunique().eq(1).all()
    top_word_counts = spark.read.parquet(words_dir).groupBy("topic").count()
    assert collect_sorted_rows(top_word_counts) == [
        (topic, 10) for topic in sorted(sizes.index)
    ]


def test_topic_model_handles_fewer_headlines_than_topics(spark, tmp_path):
    rows = [
        {"headline_main": text}
        for text in ("Storm warning", "STORM WARNING!", "of", None)
    ]
    topics = collect_sorted_rows(
        headline_topics(make_articles_df(spark, rows), str(tmp_path / "words")), "topic"
    )
    assert topics == [(0,), (0,)]


def test_desk_prediction_learns_from_words_shared_by_many_desks(spark):
    rows = [
        {
            "news_desk": x + y,
            "headline_main": f"region{x} topic{y}",
            "pub_date": f"{year}-06-01",
        }
        for x, y in product(ascii_lowercase[:21], repeat=2)
        for year in (2022, 2023, 2024)
    ]
    assert predict_missing_desk(make_articles_df(spark, rows)).score == 1


def make_reordered_headlines():
    stories = ([f"{story}word{letter}" for letter in "abcdef"] for story in "xyz")
    reordered = [
        " ".join(permutation)
        for words in stories
        for permutation in permutations(words)
    ]
    return reordered + [f"other{letter}" for letter in ascii_lowercase] * 100


@pytest.mark.parametrize(
    "headlines",
    [
        make_reordered_headlines(),
        make_reordered_headlines()[:720],
        ["unrelated" + "".join(letters) for letters in product("abcdefgh", repeat=3)],
    ],
    ids=["three stories in all orders", "one story in all orders", "no word in common"],
)
def test_topic_model_avoids_cluster_collapse(spark, tmp_path, headlines):
    articles = make_articles_df(spark, [{"headline_main": text} for text in headlines])
    sizes = (
        headline_topics(articles, str(tmp_path / "words"))
        .toPandas()
        .topic.value_counts()
    )
    assert sizes.sum() == len(headlines) and set(sizes.index) <= set(range(20))
    assert len(sizes) >= 10 and sizes.max() <= len(headlines) / 2
