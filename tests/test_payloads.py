"""Test payload validation and flattening. All payloads, valid or corrupt, are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from newsdesk import schema
from newsdesk.analyses.ingest_health import payload_schema_drift
from newsdesk.functions.json_text import is_json_object, nested_field
from newsdesk.operators.flatten import flatten_articles
from newsdesk.operators.manifests import manifest_entries
from newsdesk.operators.payloads import explode_documents, validate_payloads
from tests.support import (
    evaluate_column_function,
    make_df,
    payload,
    raw_file,
    collect_sorted_rows,
)

VALIDATION_CASES = {
    payload({"_id": "a"}, None, 5): (None, 3),
    '{"response": 1, "response": {"docs": [{"a": 1, "a": 2}]}}': (None, 1),
    '{"status": "x"}': ("missing_response", 0),
    '{"response": null}': ("missing_response", 0),
    '{"response": {}}': ("missing_docs", 0),
    '{"response": {"docs": {"a": 1}}}': ("missing_docs", 0),
    '{"response": {"docs": []}}': ("empty", 0),
    '{"response": {"docs": [NaN]}}': ("malformed", 0),
    '{"response": {"docs": [{},]}}': ("malformed", 0),
    '{"note": "raw\ttab", "response": {"docs": [{}]}}': ("malformed", 0),
    payload({}) + "}": ("malformed", 0),
    payload({}) + "," + payload({}): ("malformed", 0),
    payload({}) + payload({}): ("malformed", 0),
    payload({}) + ',{"_end_of_text":true}]} <html>': ("malformed", 0),
    None: ("malformed", 0),
}

ambiguous_strings = st.sampled_from(["", "7", "{}", "[1]", 'é"'])
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | ambiguous_strings,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["main", "name", "rank", "x"]), children, max_size=3
    ),
    max_leaves=6,
)


def flatten(spark, *documents, **options):
    payloads = make_df(spark, [(payload(*documents),)], "body string")
    return (
        flatten_articles(explode_documents(payloads), **options)
        .orderBy("pos")
        .collect()
    )


def test_validation_reports_first_matching_failure_reason(spark):
    payloads = make_df(spark, [(body,) for body in VALIDATION_CASES], "body string")
    results = collect_sorted_rows(
        validate_payloads(payloads), "body", "reason", "doc_count"
    )
    assert {body: tuple(result) for body, *result in results} == VALIDATION_CASES


def test_validation_matches_stdlib_json_for_corruption_at_any_position(spark):
    body = payload({"_id": 'a"\\', "keywords": [{"rank": -1.5e3}, None, True]}, {})
    corrupted = [body[:end] for end in range(len(body))]
    corrupted += [
        body[:i] + char + body[i + 1 :] for i in range(len(body)) for char in '}]",: x'
    ]

    def is_well_formed(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    assert evaluate_column_function(spark, is_json_object, corrupted) == list(
        map(is_well_formed, corrupted)
    )
    validated = validate_payloads(
        make_df(spark, [(text,) for text in corrupted], "body string")
    )
    for text, reason in collect_sorted_rows(validated, "body", "reason"):
        assert (reason != "malformed") == is_well_formed(text), text


def test_empty_document_flattens_to_nulls_and_defaults(spark):
    (row,) = flatten(spark, {})
    assert list(row.asDict()) == ["pos", *schema.ARTICLE_COLUMNS]
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == {"pos": 0, "keywords": "[]", "multimedia_count": 0}


def test_word_count_accepts_only_integers_and_integer_strings(spark):
    raw_values = [
        12,
        "12",
        -1,
        12.0,
        "12.0",
        " 12",
        "12\n",
        "n/a",
        "",
        True,
        [12],
        10**30,
    ]
    rows = flatten(spark, *({"word_count": value} for value in raw_values))
    assert [row.word_count for row in rows] == [12, 12, -1, *[None] * 9]


@given(
    st.lists(
        st.fixed_dictionaries(
            dict.fromkeys(["headline", "byline", "keywords", "multimedia"], json_values)
        ),
        min_size=25,
    )
)
def test_nested_field_type_does_not_affect_other_fields(spark, documents):
    rows = flatten(spark, *({**document, "language": "en"} for document in documents))
    for document, row in zip(documents, rows, strict=True):
        headline, keywords, media = (
            document[key] for key in ("headline", "keywords", "multimedia")
        )
        assert row.language == "en"
        assert row.multimedia_count == (
            len(media) if isinstance(media, list | dict) else 0
        )
        main = headline.get("main") if isinstance(headline, dict) else None
        assert (row.headline_main is None) == (main is None)
        if isinstance(keywords, list):
            assert json.loads(row.keywords) == keywords
            is_tag = [isinstance(keyword, dict) for keyword in keywords]
            assert [tag is not None for tag in row.keywords_raw] == is_tag
        else:
            assert (row.keywords, row.keywords_raw) == ("[]", None)


def test_keyword_schema_is_configurable(spark):
    keyword_schema = StructType.fromDDL("value string, weight double")
    (row,) = flatten(
        spark, {"keywords": [{"value": "Rain", "weight": 0.5}]}, keyword=keyword_schema
    )
    assert row.keywords_raw == [("Rain", 0.5)]


@pytest.mark.parametrize(
    ("parent", "child"),
    [
        ('{"main": "x"}', "x"),
        ('{"main": 3}', "3"),
        ("{}", None),
        ("[]", None),
        (None, None),
    ],
)
def test_nested_field(spark, parent, child):
    assert evaluate_column_function(
        spark, lambda column: nested_field(column, "main"), [parent]
    ) == [child]


def test_schema_drift_reports_fields_with_duplicate_keys(spark):
    body = '{"response": {"docs": [{"a": {"x": 1, "x": 2}, "b": 1, "b": 1}, {}]}}'
    drift = payload_schema_drift(
        make_df(spark, [raw_file("2022/01.json", body)], schema.RAW_FILE)
    )
    assert collect_sorted_rows(drift.drop("period")) == [
        ("a", "object", 1, 0.5),
        ("b", "number", 1, 0.5),
    ]


def test_manifest_keeps_last_entry_for_duplicate_period(spark):
    body = '{"completed": {"2022-01": "failed", "2022-01": "success"}}'
    entries = manifest_entries(make_df(spark, [(1, body)], schema.MANIFEST))
    assert collect_sorted_rows(entries) == [(1, "2022-01", "success")]


def flatten_json_documents(spark, *documents):
    body = '{"response": {"docs": [%s]}}' % ", ".join(documents)
    payloads = make_df(spark, [(body,)], "body string")
    return flatten_articles(explode_documents(payloads)).orderBy("pos").collect()


def test_json_embedded_in_strings_is_not_parsed(spark):
    rows = flatten_json_documents(
        spark,
        '{"keywords": "[oops", "x": {"keywords": []}}',
        '{"multimedia": "[1,2]", "x": {"multimedia": []}}',
        r'{"keywords": [], "keywords": "\u005b1]", "multimedia": " [1]"}',
        r'" {\"_id\":\"ghost\"}"',
        r'"{\"_id\":\"ghost\"}"',
        r'"\u007b\"_id\":\"ghost\"}"',
    )
    actual = {
        (row.id, row.keywords, row.keywords_raw, row.multimedia_count) for row in rows
    }
    assert len(rows) == 6 and actual == {(None, "[]", None, 0)}


def test_json_like_strings_do_not_affect_array_parsing(spark):
    document = '{"snippet": "{x", "keywords": ["["], "multimedia": {"multimedia": "[", "keywords": ""}}'
    (row,) = flatten_json_documents(spark, document)
    assert (row.snippet, row.keywords, row.multimedia_count) == ("{x", '["["]', 2)


def test_numbers_in_string_columns_preserve_original_formatting(spark):
    numbers = [
        "12345678.0",
        "1.50",
        "-0.10",
        "1e3",
        "2E-7",
        "0.12345678901234567890123",
        "7",
    ]
    template = (
        '{"snippet": "a: 1.50, \\"b\\": 2.0", "print_page" : N, "word_count": N, "x": [N, N],'
        ' "headline": {"main":N}, "keywords": [{"value":N,"rank":1}]}'
    )
    rows = flatten_json_documents(
        spark, *(template.replace("N", number) for number in numbers)
    )
    for number, row in zip(numbers, rows, strict=True):
        assert (
            row.print_page == row.headline_main == row.keywords_raw[0].value == number
        )
        assert row.keywords == '[{"value":%s,"rank":1}]' % number
        assert (row.snippet, row.word_count) == (
            'a: 1.50, "b": 2.0',
            7 if number == "7" else None,
        )


def test_preserving_number_formatting_does_not_make_malformed_payloads_valid(spark):
    malformed_fragments = [
        "{1.5: 2}",
        "[1.]",
        "[01.5]",
        "[1.5.5]",
        "[1.5e]",
        "[1.5 2.5]",
    ]
    bodies = [
        ('{"response": {"docs": [{"b": 0.5}, %s]}}' % fragment,)
        for fragment in malformed_fragments
    ]
    assert explode_documents(make_df(spark, bodies, "body string")).isEmpty()
