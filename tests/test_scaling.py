"""Tests for physical plan properties that matter only on large or skewed data."""

import re
from itertools import product
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from newsdesk import scratch
from newsdesk.analyses.placement import section_rollup
from newsdesk.jobs.clean import clean_articles
from newsdesk.models import topics
from newsdesk.models.desk import predict_missing_desk
from newsdesk.operators.flatten import flatten_articles
from newsdesk.operators.groups import with_group_stats
from newsdesk.operators.payloads import explode_documents, repartition_documents
from newsdesk.operators.periods import filter_matching_periods
from newsdesk.plans.catalog import equivalent_sql, named_queries
from newsdesk.sources.monthly import scan_articles, write_monthly_parquet
from newsdesk.sources.warehouse import Warehouse
from tests.support import (
    make_articles_df,
    assert_matches_sql,
    list_parquet_files,
    make_df,
    payload,
    physical_plan,
    collect_sorted_rows,
    shuffled_bytes,
)

QUERIES = named_queries()


@pytest.fixture(scope="module")
def large_scale(spark):
    """Return a session configured to plan small tables as if they were cluster-scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle size in bytes for each Parquet write in the test."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_shuffle(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        shuffle_sizes.append(shuffled_bytes(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffle)
    return shuffle_sizes


def get_executed_plan(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    result_df.collect()
    return physical_plan(result_df)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_word_per_desk", "news_desk,headline_main"),
        ("desk_word_weights", "news_desk,headline_main"),
        ("desk_volume_matrix", "pub_date,news_desk"),
        ("desk_length_trend", "pub_date,news_desk,word_count"),
        ("forecast_desk_volume", "pub_date,news_desk"),
        ("duplicate_id_report", "id"),
        ("approx_frequent_words", "headline_main"),
    ],
)
def test_articles_are_scanned_once_with_column_pruning(
    spark, sample_dir, name, columns
):
    plan = re.sub(r"#\d+L?", "", get_executed_plan(spark, sample_dir, name))
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan) == [columns]


def test_date_is_parsed_once_and_null_filter_is_pushed_down(spark, tiny_dir):
    plan = get_executed_plan(spark, tiny_dir, "desk_volume_matrix")
    assert plan.count("RLIKE") == 1 and "IsNotNull(pub_date)" in plan


def test_fetch_failure_report_prunes_body_column(spark, tiny_dir):
    assert "body" not in get_executed_plan(spark, tiny_dir, "fetch_failure_report")


@pytest.mark.parametrize("name", ["top_word_per_desk", "top_keywords_by_month"])
def test_rankings_apply_window_group_limit_before_shuffle(
    large_scale, sample_dir, name
):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(large_scale, sample_dir, name)
    )


@pytest.mark.parametrize("name", ["dedup_keep_latest", "purge_repeated_ids"])
def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    large_scale, tiny_dir, name
):
    plan = get_executed_plan(large_scale, tiny_dir, name)
    assert plan.count("Exchange") == 1 and "partial_" in plan and "Window" not in plan


def test_streamed_articles_are_read_back_in_one_scan_and_one_shuffle(
    large_scale, tiny_dir
):
    plan = get_executed_plan(large_scale, tiny_dir, "stream_latest_articles")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    ) and "snippet" not in plan


def test_word_sketches_merge_when_most_partitions_are_empty(
    spark, large_scale, tiny_dir
):
    query = QUERIES["approx_frequent_words"]
    assert (
        collect_sorted_rows(query(large_scale, tiny_dir))
        == collect_sorted_rows(query(spark, tiny_dir))
        != []
    )


def test_group_stats_spread_hot_key_across_partitions(large_scale):
    df = large_scale.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    stats_df = with_group_stats(df, "key", spread_by="id", size=(F.sum, lit(1)))
    hot_key_df = stats_df.withColumn("task", spark_partition_id()).where("key = -1")
    partition_stats = collect_sorted_rows(
        hot_key_df.groupBy("task", "size").count(), "size", "count"
    )
    assert {size for size, _ in partition_stats} == {10_000}
    assert max(count for _, count in partition_stats) < 5_000


def make_articles_with_sections(spark, id_expr):
    return spark.range(0, 6_000, 1, 4).selectExpr(
        f"rpad(string({id_expr}), 1000, '.') AS id",
        "string(id % 2) AS section_name",
        "string(id % 5) AS subsection_name",
        "id AS word_count",
    )


@pytest.mark.parametrize(
    ("article_id", "ids"), [("id", 6_000), ("if(id % 3 = 0, id, -1)", 2_001)]
)
def test_section_rollup_shuffles_each_id_about_once(large_scale, article_id, ids):
    rollup_df = section_rollup(make_articles_with_sections(large_scale, article_id))
    assert 0 < shuffled_bytes(rollup_df) < 1.5 * 1_000 * ids
    assert collect_sorted_rows(
        rollup_df.where("depth = 0"), "article_count", "distinct_ids"
    ) == [(6_000, ids)]


def test_desk_prediction_does_not_shuffle_every_headline_desk_pair(
    large_scale, shuffles
):
    rows = [
        {
            "news_desk": f"desk {number:03}",
            "headline_main": "Report",
            "pub_date": "2023-01-01",
        }
        for number in [*range(300), 7]
    ]
    headlines = [
        "Report " + "".join(word) for word in product(ascii_lowercase[:10], repeat=3)
    ]
    rows += [{"headline_main": headline} for headline in headlines]
    predictions_df = predict_missing_desk(make_articles_df(large_scale, rows)).rows
    assert collect_sorted_rows(predictions_df, "predicted_desk") == [
        ("desk 007",)
    ] * len(headlines)
    assert 0 < sum(shuffles) < 1_000 * len(headlines)


def test_cleaning_does_not_shuffle_text_of_unique_articles(large_scale, shuffles):
    fields = {
        "pub_date": "2022-01-01",
        "news_desk": "Arts",
        "headline_main": "x",
        "word_count": 1,
    }
    rows = [
        {"id": str(n % 490), "snippet": "word " * 1_000, **fields} for n in range(500)
    ]
    report = clean_articles(
        Warehouse.scratch(large_scale), make_articles_df(large_scale, rows)
    )
    assert (report.rows_before, report.repeated_ids, report.rows_after) == (
        500,
        10,
        490,
    )
    assert 0 < sum(shuffles) < 0.1 * sum(len(row["snippet"]) for row in rows)


def test_materialized_subset_is_not_coalesced_on_read(large_scale):
    subset_df = scratch.try_materialize_per_task(
        large_scale.range(0, 6_400, 1, 64).where("id % 10 = 0")
    )
    assert (
        collect_sorted_rows(subset_df.groupBy(spark_partition_id()).count(), "count")
        == [(10,)] * 64
    )
    assert subset_df.sparkSession is large_scale


@pytest.mark.parametrize(("count", "files"), [(600, 3), (60_000, 6)])
def test_monthly_write_shuffles_only_to_avoid_small_files(
    spark, tmp_path, shuffles, count, files
):
    df = spark.range(0, count, 1, 2).selectExpr(
        "string(id)", "'2022-0' || (id % 3 + 1) period"
    )
    original_conf = spark.conf.getAll
    for _ in range(2):
        write_monthly_parquet(df, str(tmp_path))
    assert len(list_parquet_files(tmp_path)) == files and any(shuffles) == (files == 3)
    assert collect_sorted_rows(
        scan_articles(spark, str(tmp_path)), "id", "period"
    ) == collect_sorted_rows(df)
    assert spark.conf.getAll == original_conf


def test_monthly_and_warehouse_writes_use_zstd_compression(spark, tmp_path):
    df = make_articles_df(spark, [{}])
    write_monthly_parquet(df, str(tmp_path / "monthly"))
    Warehouse(spark, str(tmp_path / "tables"), database=None).rebuild_table(
        df, "articles"
    )
    footers = [pq.read_metadata(file) for file in list_parquet_files(tmp_path)]
    codecs = [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ]
    assert codecs == ["ZSTD", "ZSTD"]


def test_topic_model_trains_on_all_headlines_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []
    original_fit = KMeans.fit
    partition_id = spark_partition_id()

    def record_sizes_and_fit(estimator, training_df):
        partition_sizes.extend(
            row["count"] for row in training_df.groupBy(partition_id).count().collect()
        )
        return original_fit(estimator, training_df)

    monkeypatch.setattr(KMeans, "fit", record_sizes_and_fit)
    monkeypatch.setattr(topics, "EXAMPLES_PER_TASK", 50, raising=False)
    rows = [
        {"headline_main": f"story{x} place{y}"}
        for x, y in product(ascii_lowercase, repeat=2)
    ]
    topics_df = topics.headline_topics(
        make_articles_df(spark, rows), str(tmp_path / "words")
    )
    topic_sizes = topics_df.toPandas().topic.value_counts()
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) <= 50
    assert (
        topic_sizes.sum() == len(rows)
        and len(topic_sizes) >= 10
        and topic_sizes.max() <= len(rows) / 2
    )


def test_large_payload_is_flattened_across_partitions(large_scale):
    payloads_df = make_df(
        large_scale, [("2022-01", payload(*[{}] * 500))], "period string, body string"
    )
    articles_df = flatten_articles(
        repartition_documents(explode_documents(payloads_df), per_chunk=10)
    )
    partition_sizes = [
        n
        for (n,) in collect_sorted_rows(
            articles_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 500 and max(partition_sizes) < 250


def test_period_filter_prunes_other_partitions(spark, tmp_path):
    write_monthly_parquet(
        make_articles_df(spark, [{}, {"period": "2022-02"}]), str(tmp_path)
    )
    # Add a corrupt file so the scan fails if this partition is read.
    (tmp_path / "period=2022-02" / "part-damaged.parquet").write_text("not Parquet")
    january_df = filter_matching_periods(
        scan_articles(spark, str(tmp_path)), make_articles_df(spark, [{}])
    )
    assert collect_sorted_rows(january_df, "period") == [("2022-01",)]


@pytest.mark.parametrize(
    "name",
    [
        "archive_end_to_end",
        "article_identity_groups",
        "coauthor_groups",
        "distinctive_desk_words",
        "duplicate_conflicts",
        "headline_phrases",
        "keyword_cooccurrence",
        "upsert_refetched_articles",
    ],
)
def test_results_match_sql_with_auto_broadcast_disabled(large_scale, awkward_dir, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(large_scale, awkward_dir), equivalent_sql(query), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "desk_monthly_series",
        "desk_spelling_variants",
        "desk_term_frequencies",
        "distinctive_desk_words",
        "headline_phrases",
        "payload_schema_drift",
    ],
)
def test_simple_reports_do_not_require_checkpoint_dir(
    spark, awkward_dir, monkeypatch, name
):
    def raise_missing_checkpoint_dir(_):
        raise scratch.MissingCheckpointDirError

    monkeypatch.setattr(scratch, "shared_folder", raise_missing_checkpoint_dir)
    query = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), equivalent_sql(query), awkward_dir)
