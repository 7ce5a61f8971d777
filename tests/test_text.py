import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from newsdesk.functions import text
from newsdesk.operators import terms
from newsdesk.sources.tables import read_articles, read_stop_words
from tests.support import (
    make_articles_df,
    evaluate_column_function,
    make_df,
    collect_sorted_rows,
    tags,
)


@pytest.mark.parametrize(
    ("headline", "words"),
    [
        ("Mayor’s U.S.-China Covid-19 Plan", ["mayors", "uschina", "covid", "plan"]),
        ("Café São Paulo", ["caf", "paulo"]),
        ("Who's We're", ["whos"]),
        ("vote vote VOTE", ["vote", "vote", "vote"]),
        ("İzmir \N{KELVIN SIGN}elvin", ["izmir", "kelvin"]),
        ("It's the New Year", []),
        ("", []),
        (None, []),
    ],
)
def test_tokenize(spark, headline, words):
    assert evaluate_column_function(spark, text.tokenize, [headline]) == [words]


def test_word_delimiters_match_python_whitespace(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode // 16)
        if not 0xD800 <= code <= 0xDFFF
    ]
    token_lists = evaluate_column_function(
        spark,
        lambda column: text.split_words(text.normalize_text(column)),
        [f"a{character}b" for character in characters],
    )
    delimiters = {
        character
        for character, tokens in zip(characters, token_lists)
        if len(tokens) == 2
    }
    assert delimiters == set(filter(str.isspace, characters))


@given(st.lists(st.text("tThHeEaz é\t\n\xa0\u200b'-9ß"), min_size=20))
def test_tokenize_matches_split_then_clean_reference(spark, headlines):
    def tokenize_in_python(headline):
        tokens = [
            "".join(c for c in token if "a" <= c <= "z")
            for token in headline.lower().split()
        ]
        return [
            token
            for token in tokens
            if len(token) >= 3 and token not in text.STOP_WORDS
        ]

    assert evaluate_column_function(spark, text.tokenize, headlines) == list(
        map(tokenize_in_python, headlines)
    )


def test_default_stop_words_match_stop_words_table(spark, tiny_dir):
    assert sorted(read_stop_words(spark, tiny_dir)) == list(text.STOP_WORDS)


def test_stop_word_join_matches_inline_filter(spark, awkward_dir):
    articles_df = read_articles(spark, awkward_dir).select("news_desk", "headline_main")
    inline_words, stop_words_df = (
        read_stop_words(spark, awkward_dir, limit) for limit in (3, 2)
    )
    assert isinstance(stop_words_df, DataFrame) and not isinstance(
        inline_words, DataFrame
    )
    for operator in (
        terms.with_words,
        terms.term_frequencies,
        terms.term_and_text_frequencies,
    ):
        joined_df, filtered_df = (
            operator(articles_df, stop_words=words)
            for words in (stop_words_df, inline_words)
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(filtered_df)


def test_term_frequencies_do_not_truncate_long_text(spark):
    headlines_df = make_df(
        spark,
        [("A", "vote " * 200_000 + "last")],
        "news_desk string, headline_main string",
    )
    counts_df = terms.term_and_text_frequencies(headlines_df)
    assert collect_sorted_rows(counts_df) == [
        ("A", "last", 1, 1),
        ("A", "vote", 200_000, 1),
    ]


@pytest.mark.parametrize(
    ("byline", "authors"),
    [
        ("By Ana Bo, Cy and Di", ["ana bo", "cy", "di"]),
        ("  BY  Ana   Bo, and ana bo ", ["ana bo"]),
        ("Sandy Anderson and Éva", ["sandy anderson", "éva"]),
        ("By By Gus", ["by gus"]),
        ("By ", ["by"]),
        (" , ", []),
        (None, []),
    ],
)
def test_byline_authors(spark, byline, authors):
    assert evaluate_column_function(spark, text.byline_authors, [byline]) == [authors]


def test_duplicate_and_incomplete_tags_are_dropped(spark):
    keywords = [*tags("Rain", "Rain", "rain", "", None), *tags("Rain", name=""), None]
    articles_df = make_articles_df(spark, [{"keywords_raw": keywords}, {}])
    tags_df = articles_df.select(
        explode(text.distinct_tags(articles_df.keywords_raw)).alias("tag")
    )
    complete_tags_df = tags_df.filter(text.is_complete_tag(tags_df.tag)).select("tag.*")
    assert collect_sorted_rows(complete_tags_df) == [
        ("subject", "Rain"),
        ("subject", "rain"),
    ]
