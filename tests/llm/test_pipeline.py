"""Pipeline integration tests. The languages and the toxic term in the corpus are synthetic."""

from random import Random

import pandas as pd
import pytest

import corpus_pipeline
from newsdesk.llm.queries import WORD_TOKENIZER
from newsdesk.scratch import materialize
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
    unpack_ids,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a data directory and its rows. Stage N must drop the rows with doc_id // 100 == N."""
    random = Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    alphabets = {"low": "abcdefgh", "high": "pqrstuvw"}
    rows = [
        (n, random_text(random, 40, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 40)
    ]
    long_text = random_text(random, 6_000, alphabets["low"])
    rows += [(80, long_text, "low"), (100, None, "low"), (101, "12 34", None)]
    rows += [
        (n, f"{random_text(random, 40, alphabets['low'])} zorblat", "low")
        for n in range(200, 220)
    ]
    rows += [
        (300, rows[0][1].replace(" ", "", 3), "low"),
        (400, f"{long_text} a", "low"),
    ]
    docs = pd.DataFrame(rows, columns=["doc_id", "text", "lang"])
    docs.to_parquet(data_dir / "documents.parquet")
    labels = docs[["doc_id"]].assign(toxic=docs.doc_id.between(200, 299).astype(int))
    labels.to_parquet(data_dir / "labels.parquet")
    return str(data_dir), rows


def test_each_stage_drops_expected_rows_and_handles_edge_cases(spark, planted):
    data_dir, rows = planted
    edge_cases = [
        (None if doc_id is None else doc_id + 900, text)
        for doc_id, text in edge_case_rows()
    ]
    docs = documents(spark, [*rows, rows[5], *edge_cases])
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        result = materialize(stage(spark, docs, data_dir))
        remaining_ids = [
            doc_id
            for (doc_id,) in collect_sorted_rows(result.where("doc_id < 900"), "doc_id")
        ]
        assert set(remaining_ids) == {
            doc_id for doc_id, *_ in rows if not 1 <= doc_id // 100 <= stage_number
        }
        assert remaining_ids.count(5) == (2 if stage_number < 3 else 1)
        assert (result.dtypes == docs.dtypes) == (stage_number < 5)
        docs = result


def test_pipeline_outputs_tokens_of_clean_documents(spark, planted):
    data_dir, rows = planted
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    )
    expected = reference_token_ids(WORD_TOKENIZER, [text for _, text, _ in rows[:81]])
    tokens = unpack_ids(b"".join(ids for *_, ids in pieces))
    assert tokens == [token for ids in expected for token in (*ids, 1)]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_preserves_explicitly_configured_batch_size(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(corpus_pipeline.BATCH_SETTING, "32m")
    for session, expected in (default_session, corpus_pipeline.BATCH_SIZE), (
        configured_session,
        "32m",
    ):
        corpus_pipeline.configure_arrow_batch_size(session)
        assert session.conf.get(corpus_pipeline.BATCH_SETTING) == expected
