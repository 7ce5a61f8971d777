"""Tokenisation, stop word removal and term frequencies."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from newsdesk.functions.text import (
    STOP_WORDS,
    is_meaningful,
    meaningful_words,
    normalize_text,
    split_words,
)
from newsdesk.operators.filters import select_complete
from newsdesk.operators.groups import top_per_group
from newsdesk.scratch import materialize

# A small collection is inlined as a filter; a DataFrame of any size is anti-joined on `word`.
StopWords = Collection[str] | DataFrame

# Normalised tokens contain only letters, so none can collide with this sentinel.
_DOC_COUNT_SENTINEL = "<one text>"


def explode_words(
    df: DataFrame, text: str = "headline_main", stop_words: StopWords = STOP_WORDS
) -> DataFrame:
    """Explode text into one row per `word`, skipping short and stop words; keep all columns."""
    # Filtering after the explode preserves codegen; a higher-order array filter would not.
    tokens = df.withColumn("word", explode(split_words(normalize_text(text))))
    return _filter_tokens(tokens, stop_words)


def with_words(
    df: DataFrame,
    text: str = "headline_main",
    stop_words: StopWords = STOP_WORDS,
    output: str = "words",
) -> DataFrame:
    """Add an array of each text's filtered tokens, in order; null text yields an empty array."""
    tokenized = df.withColumn("_pieces", split_words(normalize_text(text)))
    return filter_word_lists(tokenized, "_pieces", stop_words, output).drop("_pieces")


def filter_word_lists(
    df: DataFrame, tokens_col: str, stop_words: StopWords, output: str
) -> DataFrame:
    """Add a copy of a normalised token array with short words and stop words removed."""
    if not isinstance(stop_words, DataFrame):
        return df.withColumn(output, meaningful_words(tokens_col, stop_words))
    exploded = (
        df.select(tokens_col)
        .distinct()
        .select("*", posexplode(tokens_col).alias("pos", "word"))
    )
    ordered_words = sort_array(collect_list(struct("pos", "word")))["word"].alias(
        output
    )
    word_lists = materialize(
        _filter_tokens(exploded, stop_words).groupBy(tokens_col).agg(ordered_words)
    )
    words_or_empty = coalesce(output, array()).alias(output)
    return df.join(word_lists, tokens_col, "left").select(*df.columns, words_or_empty)


def term_frequencies(
    df: DataFrame,
    keys: Sequence[str] = ("news_desk",),
    text: str = "headline_main",
    stop_words: StopWords = STOP_WORDS,
) -> DataFrame:
    """Compute the frequency `n` of each `word` per group, including repeats within a text."""
    words = explode_words(select_complete(df, [*keys, text]), text, stop_words)
    return words.groupBy(*keys, "word").agg(count("*").alias("n"))


def term_and_text_frequencies(
    df: DataFrame,
    keys: Sequence[str] = ("news_desk",),
    text: str = "headline_main",
    stop_words: StopWords = STOP_WORDS,
) -> DataFrame:
    """Like `term_frequencies`, but also return each word's document frequency as `texts`."""
    # Sorting a text's tokens makes duplicates adjacent, avoiding a row id and a second shuffle.
    tokenized = select_complete(df, [*keys, text]).select(
        *keys, sort_array(split_words(normalize_text(text))).alias("pieces")
    )
    tokens = tokenized.select(
        "*", posexplode("pieces").alias("pos", "word")
    ).selectExpr(*keys, "word", "NOT word <=> get(pieces, pos - 1) AS is_first")
    grouped = _filter_tokens(tokens, stop_words).groupBy(*keys, "word")
    return grouped.agg(count("*").alias("n"), count_if("is_first").alias("texts"))


def top_terms_for_large_groups(
    df: DataFrame,
    k: int,
    min_texts: int,
    key: str = "news_desk",
    text: str = "headline_main",
    stop_words: StopWords = STOP_WORDS,
) -> DataFrame:
    """Count the top `k` words of each group with at least `min_texts` texts, in a single scan.

    A sentinel token is appended to every text, even an empty one. It is counted like a word and
    ranked first, which provides the group size without a second scan or a join.
    """
    with_sentinel = array_append(split_words(normalize_text(text)), _DOC_COUNT_SENTINEL)
    tokens = select_complete(df, [key, text]).select(
        key, explode(with_sentinel).alias("word")
    )
    counts = (
        _filter_tokens(tokens, stop_words)
        .groupBy(key, "word")
        .agg(count("*").alias("n"))
    )
    is_word = col("word") != _DOC_COUNT_SENTINEL
    ranked = top_per_group(counts, [key], [is_word, desc("n"), "word"], k + 1)
    group_size = min_by("n", "rank").over(Window.partitionBy(key))
    with_group_size = ranked.withColumn("texts", group_size)
    return with_group_size.filter(is_word & (col("texts") >= min_texts)).select(
        counts.columns
    )


def top_terms(frequencies: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Rank each group's `k` most frequent words, breaking ties alphabetically."""
    ranked = top_per_group(frequencies, keys, [desc("n"), "word"], k)
    return ranked.select(*keys, "rank", "word", "n")


def top_term(frequencies: DataFrame, key: str = "news_desk") -> DataFrame:
    """Return each group's most frequent word and its count."""
    return top_terms(frequencies, [key], 1).drop("rank")


def top_term_weights(
    frequencies: DataFrame, key: str = "news_desk", k: int = 60
) -> DataFrame:
    """Return each group's top `k` words with a `weight`: count divided by the group maximum."""
    weight = col("n") / F.max("n").over(Window.partitionBy(key))
    return top_terms(frequencies, [key], k).select(
        key, "word", "n", "rank", weight.alias("weight")
    )


def _filter_tokens(tokens: DataFrame, stop_words: StopWords) -> DataFrame:
    if isinstance(stop_words, DataFrame):
        return tokens.filter(is_meaningful(col("word"), ())).join(
            stop_words, "word", "left_anti"
        )
    return tokens.filter(is_meaningful(col("word"), stop_words))
