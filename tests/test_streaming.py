"""Tests for streaming queries across stops, crashes and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from newsdesk import schema
from newsdesk.jobs.convert import convert_archive
from newsdesk.sources.monthly import scan_converted
from newsdesk.sources.raw_zone import read_raw
from newsdesk.sources.tables import read_articles
from newsdesk.sources.versioned import VersionedTable
from newsdesk.streaming import articles, ingest
from newsdesk.streaming.replay import replay
from newsdesk.streaming.runtime import read_inbox
from tests.support import (
    article,
    list_parquet_files,
    delivery,
    make_df,
    log_entry,
    payload,
    raw_file,
    collect_sorted_rows,
    write_files,
    write_parquet,
)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed_with_crash(spark, tmp_path, output_dir, monkeypatch):
    """Run a job on one batch, crash it right after the next batch's first write, and restart it."""
    original_upsert = VersionedTable.upsert

    def upsert_then_crash(table, df):
        original_upsert(table, df)
        raise OSError("made-up crash")

    def run_with_crash(start_query, input_schema, first_batch, second_batch):
        def run_stream():
            stream_df = read_inbox(spark, str(tmp_path / "inbox"), input_schema)
            start_query(stream_df, output_dir).awaitTermination()

        write_parquet(tmp_path / "inbox" / "first.parquet", first_batch, input_schema)
        run_stream()
        write_parquet(tmp_path / "inbox" / "second.parquet", second_batch, input_schema)
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "upsert", upsert_then_crash)
            with pytest.raises(StreamingQueryException, match="made-up"):
                run_stream()
        run_stream()

    return run_with_crash


def test_desk_months_count_late_rows_exactly_once(spark, output_dir, feed_with_crash):
    def make_row(pub_date, word_count):
        return article(news_desk="Metro", pub_date=pub_date, word_count=word_count)

    first_batch = [make_row("2022-01-01", 100), make_row("2024-12-01", None)]
    late_batch = [make_row("2022-01-02", 300)]
    feed_with_crash(
        articles.start_desk_months, schema.PARTITIONED_ARTICLE, first_batch, late_batch
    )
    stats_df = articles.read_desk_months(spark, output_dir)
    assert collect_sorted_rows(stats_df, "article_count", "avg_word_count") == [
        (1, None),
        (2, 200),
    ]


def test_later_batch_updates_top_word(spark, output_dir, feed_with_crash):
    first_batch, second_batch = (
        [article(news_desk="", headline_main=text)]
        for text in ("win win tie", "tie tie")
    )
    feed_with_crash(
        articles.start_desk_terms, schema.PARTITIONED_ARTICLE, first_batch, second_batch
    )
    assert collect_sorted_rows(
        articles.read_desk_top_words(spark, output_dir, k=1)
    ) == [("", 1, "tie", 3)]


def test_stale_duplicate_is_counted_without_replacing_latest_record(
    spark, output_dir, feed_with_crash
):
    first_batch = [
        article(id="a", pub_date="2022-01-02", snippet="newer"),
        article(id="b"),
        article(),
    ]
    second_batch = [
        article(id=key, pub_date="2022-01-01", snippet="late") for key in "ab"
    ]
    feed_with_crash(
        articles.start_latest_articles,
        schema.PARTITIONED_ARTICLE,
        first_batch,
        second_batch,
    )
    latest_df = articles.read_latest_articles(spark, output_dir)
    assert collect_sorted_rows(latest_df, "id", "snippet", "copies") == [
        ("a", "newer", 2),
        ("b", "late", 2),
    ]


def test_micro_batch_does_not_read_stored_articles(spark, tmp_path, output_dir):
    def run_batch(name, rows):
        write_parquet(
            tmp_path / "inbox" / f"{name}.parquet", rows, schema.PARTITIONED_ARTICLE
        )
        stream_df = read_inbox(
            spark, str(tmp_path / "inbox"), schema.PARTITIONED_ARTICLE
        )
        articles.start_latest_articles(stream_df, output_dir).awaitTermination()
        return list_parquet_files(output_dir)

    existing_files = run_batch(
        "many", [article(id=str(number)) for number in range(100)]
    )
    for file in existing_files:
        # Corrupt the file so the next batch fails if it reads it.
        file.write_text("not Parquet")
    new_files = run_batch("one", [article(id="7")]) - existing_files
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, new_files)), "id", "copies"
    ) == [("7", 2)]


def test_desk_months_do_not_overflow_on_large_word_counts(
    spark, output_dir, feed_with_crash
):
    rows = [article(news_desk="Metro", pub_date="2022-01-01", word_count=2**62)] * 2
    feed_with_crash(articles.start_desk_months, schema.PARTITIONED_ARTICLE, rows, rows)
    assert collect_sorted_rows(
        articles.read_desk_months(spark, output_dir), "avg_word_count"
    ) == [(2.0**62,)]


def test_invalid_or_stale_delivery_does_not_overwrite_valid_one(
    spark, output_dir, feed_with_crash
):
    old_body, new_body = payload({}), payload({}, {})
    first_batch = [
        delivery(1, "2022-01", new_body, "2025-01-10"),
        delivery(2, "2022-02", old_body, "2025-01-10"),
    ]
    second_batch = [
        delivery(3, "2022-01", old_body, "2025-01-09"),
        delivery(4, "2022-01", "{}", "2025-01-11"),
        delivery(5, "2022-02", new_body, "2025-01-10"),
    ]
    feed_with_crash(
        ingest.start_delivery_ingest, schema.DELIVERY, first_batch, second_batch
    )
    assert collect_sorted_rows(ingest.read_delivery_outcomes(spark, output_dir)) == [
        (1, "2022-01", 3, 1, "success", 1, 2),
        (1, "2022-02", 2, 0, "success", 5, 2),
    ]
    raw_df = read_raw(spark, f"{output_dir}/raw")
    expected = [(1, "2022-01", 1, new_body), (1, "2022-02", 5, new_body)]
    assert (
        collect_sorted_rows(raw_df, "feed_id", "period", "delivery_id", "body")
        == expected
    )


def test_log_entries_are_deduplicated_across_restarts(
    spark, output_dir, feed_with_crash
):
    first_batch = [log_entry(1, "2022-01", "success", "2025-01-10")]
    second_batch = [*first_batch, log_entry(2, "2022-01", "failed", "2020-01-01")]
    feed_with_crash(
        ingest.start_manifest_state, schema.LOG_ENTRY, first_batch, second_batch
    )
    state_df = ingest.read_manifest_state(spark, output_dir)
    assert collect_sorted_rows(state_df.drop("last_logged_at")) == [(1, 1, 1, 1, 0)]


def test_skewed_log_entries_are_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = [log_entry(1, "2022-01", "success", "2025-01-10")] * 30_000
    entries = [*duplicates, log_entry(2, "2022-02", "failed", "2025-01-11")]
    inbox_dir = str(tmp_path / "flooded")
    output_dir = str(tmp_path / "state")
    make_df(spark, entries, schema.LOG_ENTRY).coalesce(1).write.parquet(inbox_dir)
    query = ingest.start_manifest_state(
        read_inbox(spark, inbox_dir, schema.LOG_ENTRY), output_dir
    )
    query.awaitTermination()

    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert (
        0
        < sum(
            op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
        )
        < 10
    )
    state_df = ingest.read_manifest_state(spark, output_dir)
    assert collect_sorted_rows(state_df.drop("last_logged_at")) == [(1, 1, 1, 1, 1)]


def test_each_file_is_converted_once_regardless_of_age(spark, tmp_path, output_dir):
    def run_ingest(files):
        json_dir = write_files(tmp_path / "json", files)
        ingest.ingest_new_files(spark, json_dir, output_dir).awaitTermination()
        return list_parquet_files(output_dir)

    initial_files = run_ingest(
        {"1/2022/01.json": payload({"_id": "a"}), "1/2022/02.json": "{"}
    )
    assert run_ingest({}) == initial_files
    write_files(tmp_path / "json", {"2/2022/01.json": payload({"_id": "b"})})
    os.utime(tmp_path / "json/2/2022/01.json", (1e9, 1e9))
    assert run_ingest({}) > initial_files
    stored_df = scan_converted(spark, output_dir)
    assert collect_sorted_rows(stored_df, "feed_id", "id", "keywords") == [
        (1, "a", "[]"),
        (2, "b", "[]"),
    ]

    run_ingest({"1/2022/01.json": payload({"_id": "rewritten"})})
    assert collect_sorted_rows(scan_converted(spark, output_dir), "id") == [
        ("b",),
        ("rewritten",),
    ]


def test_streaming_and_batch_jobs_reject_each_others_output_dirs(
    spark, tmp_path, output_dir
):
    json_dir = write_files(tmp_path / "json", {"1/2022/01.json": payload({})})
    files = [raw_file("2022/01.json", payload({}))]
    write_parquet(tmp_path / "inbox" / "files.parquet", files, schema.RAW_FILE)
    stream_df = read_inbox(spark, str(tmp_path / "inbox"), schema.RAW_FILE)
    ingest.start_conversion(stream_df, output_dir).awaitTermination()
    with pytest.raises(ValueError, match="a stream maintains"):
        convert_archive(spark, json_dir, output_dir)

    convert_archive(spark, json_dir, str(tmp_path / "batch"))
    with pytest.raises(ValueError, match="batch jobs maintain"):
        ingest.start_conversion(stream_df, str(tmp_path / "batch"))


def test_replay_resumes_same_query_across_micro_batches(spark, tiny_dir, output_dir):
    articles_df = read_articles(spark, tiny_dir)
    queries = []

    def start_query(stream_df):
        queries.append(articles.start_desk_terms(stream_df, output_dir))
        return queries[-1]

    replay(articles_df, start_query)
    assert len(queries) == 2 and queries[0].id == queries[1].id
    batch_ids = [
        [progress.batchId for progress in query.recentProgress] for query in queries
    ]
    assert batch_ids == [[0, 1], [2, 3]]
    (state_operator,) = queries[1].lastProgress.stateOperators
    assert state_operator.numShufflePartitions == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
