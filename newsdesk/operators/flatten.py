"""Flatten nested article documents into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import StructType

from newsdesk import schema
from newsdesk.functions import json_text
from newsdesk.functions.numbers import integer_or_null

# Read leaf fields as strings, which accept any JSON value, so type drift never drops a document.
_DOCUMENT_SCHEMA = """
    _id string, web_url string, source string, document_type string, type_of_material string,
    pub_date string, news_desk string, section_name string, subsection_name string,
    headline struct<main string, print_headline string, seo string>,
    snippet string, lead_paragraph string, word_count string, byline struct<original string>,
    keywords string, print_page string, print_section string, multimedia string, language string
"""


def flatten_articles(
    documents: DataFrame, keyword: StructType = schema.KEYWORD
) -> DataFrame:
    """Replace the `document` column from `explode_documents` with the 22 article columns.

    Returns one row per input row. Missing fields and fields whose parent is not an object become
    null, except for `keywords` and `multimedia_count`, which default to `[]` and 0.
    """
    fields = from_json(json_text.protect_numbers("document"), _DOCUMENT_SCHEMA)
    parsed = documents.withColumn("_doc", fields).withColumns(
        {
            "_keywords": _nested_json("keywords"),
            "_multimedia": _nested_json("multimedia"),
        }
    )
    keywords = col("_keywords")
    derived = {
        "id": _text("_id"),
        "headline_main": _text("headline.main"),
        "headline_print": _text("headline.print_headline"),
        "headline_seo": _text("headline.seo"),
        "word_count": integer_or_null("_doc.word_count"),
        "byline_original": _text("byline.original"),
        "keywords_raw": json_text.keyword_list(keywords, keyword),
        "keywords": json_text.keywords_text(keywords),
        "multimedia_count": json_text.multimedia_count("_multimedia"),
    }
    article_columns = [
        (derived[name] if name in derived else _text(name)).alias(name)
        for name in schema.ARTICLE_COLUMNS
    ]
    passthrough_columns = [name for name in documents.columns if name != "document"]
    return parsed.select(*passthrough_columns, *article_columns)


def _text(path: str) -> Column:
    return json_text.restore_numbers(col(f"_doc.{path}"))


def _nested_json(field: str) -> Column:
    """Return a field's JSON text if it is an array or object, not a string that encodes one."""
    is_nested = json_text.is_array_or_object("document", field, col(f"_doc.{field}"))
    return when(is_nested, _text(field))
