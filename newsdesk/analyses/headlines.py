"""Analyses of desk topics based on headline term frequencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    ln,
    when,
)

from newsdesk.functions.text import STOP_WORDS, normalize_text, split_words
from newsdesk.operators import terms
from newsdesk.operators.filters import select_complete
from newsdesk.operators.groups import (
    groups_with_min_rows,
    sample_groups,
    top_per_group,
    with_group_stats,
)
from newsdesk.operators.series import with_month
from newsdesk.operators.similarity import cosine_similarities
from newsdesk.operators.terms import StopWords
from newsdesk.scratch import materialize, try_materialize

MIN_HEADLINES = 1000
CLOUD_DESKS = 3
CLOUD_WORDS = 60


def top_word_per_desk(
    articles: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    min_headlines: int = MIN_HEADLINES,
) -> DataFrame:
    """Return the most frequent word for each desk with at least `min_headlines` headlines.

    Headlines with no words count toward the threshold.
    """
    return terms.top_terms_for_large_groups(
        articles, 1, min_headlines, stop_words=stop_words
    )


def desk_word_weights(
    articles: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    min_headlines: int = MIN_HEADLINES,
    desks: int = CLOUD_DESKS,
    seed: int = 42,
) -> DataFrame:
    """Return word cloud data for a random sample of large desks, or no rows if too few qualify."""
    return sample_word_clouds(
        word_clouds(articles, stop_words, min_headlines), desks, seed
    )


def word_clouds(
    articles: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    min_headlines: int = MIN_HEADLINES,
    max_words: int = CLOUD_WORDS,
) -> DataFrame:
    """Return the top words with counts, ranks and weights for each desk meeting `min_headlines`."""
    top_words = terms.top_terms_for_large_groups(
        articles, max_words, min_headlines, stop_words=stop_words
    )
    return terms.top_term_weights(top_words, k=max_words)


def sample_word_clouds(
    clouds: DataFrame, desks: int = CLOUD_DESKS, seed: int = 42
) -> DataFrame:
    """Filter word cloud data to a seeded random sample of desks."""
    return clouds.join(
        broadcast(sample_groups(clouds, "news_desk", desks, seed)), "news_desk"
    )


def headline_tokens(
    articles: DataFrame, stop_words: StopWords = STOP_WORDS
) -> DataFrame:
    """Tokenize each headline, removing and counting short tokens and stop words."""
    tokens = split_words(normalize_text("headline_main")).alias("pieces")
    headlines = articles.select("id", "headline_main", tokens)
    return terms.filter_word_lists(
        headlines, "pieces", stop_words, output="words"
    ).selectExpr(
        "id",
        "headline_main",
        "words",
        "bigint(size(pieces) - size(words)) AS n_dropped",
    )


def desk_term_frequencies(
    articles: DataFrame, stop_words: StopWords = STOP_WORDS
) -> DataFrame:
    """Return each word's occurrence count, headline count and relative frequency per desk."""
    counts = try_materialize(
        terms.term_and_text_frequencies(articles, stop_words=stop_words)
    )
    return with_group_stats(
        counts, "news_desk", spread_by="word", total=(F.sum, "n")
    ).selectExpr("news_desk", "word", "n", "texts AS headlines", "n / total AS share")


def top_words_per_desk_month(
    articles: DataFrame, stop_words: StopWords = STOP_WORDS, k: int = 5
) -> DataFrame:
    """Return the top `k` headline words per desk and publication month."""
    keys = ["news_desk", "month"]
    headlines = with_month(articles, "news_desk", "headline_main")
    return terms.top_terms(
        terms.term_frequencies(headlines, keys, stop_words=stop_words), keys, k
    )


def distinctive_desk_words(
    articles: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    k: int = 10,
    min_count: int = 5,
) -> DataFrame:
    """Rank each desk's words by their frequency relative to all other desks.

    `lift` is the word's share within the desk divided by its smoothed share in the other desks.
    """
    counts = try_materialize(terms.term_frequencies(articles, stop_words=stop_words))
    frequent_words = counts.filter(col("n") >= min_count)
    stats = with_group_stats(
        frequent_words, "word", spread_by="news_desk", source=counts, n_all=(F.sum, "n")
    ).withColumn("n_other", expr("n_all - n"))
    top_words = top_per_group(
        stats, ["news_desk"], [expr("n / (n_other + 1)").desc(), "word"], k
    )

    total_words = counts.agg(F.sum("n")).scalar()
    desk_totals = counts.groupBy("news_desk").agg(F.sum("n").alias("own"))
    desk_totals = desk_totals.withColumn("others", total_words - col("own"))
    return top_words.join(desk_totals, "news_desk").selectExpr(
        "news_desk",
        "rank",
        "word",
        "n",
        "n_other",
        "(n / own) / ((n_other + 1) / (others + 1)) AS lift",
    )


def rising_words_by_month(
    articles: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    k: int = 10,
    min_count: int = 3,
) -> DataFrame:
    """Rank words by the growth of their smoothed count over the previous calendar month."""
    headlines = with_month(articles, "headline_main")
    counts = terms.term_frequencies(headlines, ["month"], stop_words=stop_words)
    window = Window.partitionBy("word").orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    rising_words = (
        counts.withColumn(
            "n_before", when(is_consecutive, lag("n").over(window)).otherwise(0)
        )
        .filter((col("n") >= min_count) & expr("n > n_before"))
        .withColumn("rise", expr("(n + 1) / (n_before + 1)"))
    )
    top_words = top_per_group(rising_words, ["month"], [desc("rise"), "word"], k)
    return top_words.select("month", "rank", "word", "n", "n_before", "rise")


def headline_phrases(
    articles: DataFrame, stop_words: StopWords = STOP_WORDS, min_count: int = 5
) -> DataFrame:
    """Return frequent headline bigrams with their pointwise mutual information (PMI)."""
    headlines = terms.with_words(
        articles.select("headline_main"), stop_words=stop_words
    )
    bigrams = headlines.selectExpr(
        "words", "posexplode(words) AS (pos, first_word)"
    ).selectExpr("first_word", "get(words, pos + 1) AS second_word")
    by_bigram = bigrams.filter("second_word IS NOT NULL").groupBy(
        "first_word", "second_word"
    )
    counts = try_materialize(by_bigram.agg(count("*").alias("n")))

    phrases = counts.filter(col("n") >= min_count)
    phrases = with_group_stats(
        phrases,
        "first_word",
        spread_by="second_word",
        source=counts,
        n_first=(F.sum, "n"),
    )
    phrases = with_group_stats(
        phrases,
        "second_word",
        spread_by="first_word",
        source=counts,
        n_second=(F.sum, "n"),
    )
    total_bigrams = counts.agg(F.sum("n")).scalar()
    pmi = ln(expr("double(n)") * total_bigrams / expr("double(n_first) * n_second"))
    return phrases.select("first_word", "second_word", "n", pmi.alias("pmi"))


def desk_vocabulary_similarity(
    articles: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    min_headlines: int = MIN_HEADLINES,
) -> DataFrame:
    """Compute pairwise cosine similarity of term frequencies for desks meeting `min_headlines`."""
    headlines = select_complete(articles, ["news_desk", "headline_main"])
    large_desks = materialize(
        groups_with_min_rows(headlines, "news_desk", min_headlines)
    )
    frequencies = terms.term_frequencies(headlines, stop_words=stop_words)
    similarities = cosine_similarities(
        frequencies.join(large_desks, "news_desk", "left_semi")
    )
    return similarities.toDF("desk_a", "desk_b", "shared_words", "cosine")


def print_headline_rewrites(
    articles: DataFrame, stop_words: StopWords = STOP_WORDS
) -> DataFrame:
    """Compare web and print headlines per desk by exact matches and mean Jaccard similarity."""
    pairs = articles.select("news_desk", "headline_main", "headline_print").filter(
        "news_desk IS NOT NULL AND headline_main != '' AND headline_print != ''"
    )
    pairs = terms.with_words(pairs, "headline_main", stop_words, output="web")
    pairs = terms.with_words(pairs, "headline_print", stop_words, output="paper")
    jaccard = expr(
        "try_divide(size(array_intersect(web, paper)), size(array_union(web, paper)))"
    )
    return pairs.groupBy("news_desk").agg(
        count("*").alias("pairs"),
        expr("count_if(headline_main = headline_print) AS identical"),
        avg(jaccard).alias("avg_overlap"),
    )
