"""Run the four standard analyses and write their results."""

import logging

from pyspark.sql import DataFrame

from newsdesk.analyses import headlines, length, volume
from newsdesk.functions.text import STOP_WORDS
from newsdesk.jobs.clean import (
    CLEAN_TABLE,
    DEFAULT_RULES,
    CleaningRules,
    clean_articles,
)
from newsdesk.jobs.load import ARTICLES_TABLE
from newsdesk.operators.terms import StopWords, top_term
from newsdesk.scratch import materialize
from newsdesk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def analyse_articles(
    articles: DataFrame,
    output_dir: str,
    stop_words: StopWords = STOP_WORDS,
    min_headlines: int = headlines.MIN_HEADLINES,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Write each analysis as Parquet to `<output_dir>/<name>` and return the saved results.

    Existing results are never overwritten, so each run needs its own output folder.
    """
    word_clouds = materialize(
        headlines.word_clouds(articles, stop_words, min_headlines)
    )
    results = {
        "top_word_per_desk": top_term(word_clouds),
        "desk_word_weights": headlines.sample_word_clouds(word_clouds, seed=seed),
        "desk_volume_matrix": volume.desk_volume_matrix(articles),
        "desk_length_trend": length.desk_length_trend(articles),
    }
    saved_results = {}
    for name, result in results.items():
        result_dir = f"{output_dir}/{name}"
        result.write.parquet(result_dir)
        saved_results[name] = articles.sparkSession.read.schema(result.schema).parquet(
            result_dir
        )
        log.info("Wrote %s", result_dir)
    return saved_results


def clean_and_analyse(
    warehouse: Warehouse,
    output_dir: str,
    source: str | DataFrame = ARTICLES_TABLE,
    rules: CleaningRules = DEFAULT_RULES,
    stop_words: StopWords = STOP_WORDS,
) -> dict[str, DataFrame]:
    """Clean the articles and run the four analyses on the cleaned table."""
    clean_articles(warehouse, source, CLEAN_TABLE, rules)
    return analyse_articles(warehouse.table(CLEAN_TABLE), output_dir, stop_words)
