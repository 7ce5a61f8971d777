"""Schemas of the archive's tables, and constants shared across pipeline stages."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_TIME = TimestampType()


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SUCCESS = "success"
FAILED = "failed"
# The only failure reason that also invalidates the month's earlier successes.
PAYLOAD_LOST = "payload_lost"
HTTP_OK = 200
HTTP_THROTTLED = 429

# One feed's calendar month: the unit that is delivered, landed, converted and retried.
FEED_PERIOD_KEY = ["feed_id", "period"]

KEYWORD = _struct(name=_TEXT, value=_TEXT, rank=_BIGINT, major=_TEXT)

ARTICLE = _struct(
    id=_TEXT,
    web_url=_TEXT,
    source=_TEXT,
    document_type=_TEXT,
    type_of_material=_TEXT,
    pub_date=_TEXT,
    news_desk=_TEXT,
    section_name=_TEXT,
    subsection_name=_TEXT,
    headline_main=_TEXT,
    headline_print=_TEXT,
    headline_seo=_TEXT,
    snippet=_TEXT,
    lead_paragraph=_TEXT,
    word_count=_BIGINT,
    byline_original=_TEXT,
    keywords_raw=ArrayType(KEYWORD),
    keywords=_TEXT,
    print_page=_TEXT,
    print_section=_TEXT,
    multimedia_count=_BIGINT,
    language=_TEXT,
)
ARTICLE_COLUMNS = tuple(ARTICLE.names)

# Columns required by the analyses; cleaning never drops them.
CORE_COLUMNS = ("id", "pub_date", "news_desk", "headline_main", "word_count")

# Tie-breakers for duplicates with the same timestamp; the row with the smallest values is kept.
DEDUP_TIEBREAK_COLUMNS = ("news_desk", "headline_main", "word_count")

# `period` is the article's partition month, which may differ from its publication month.
PARTITIONED_ARTICLE = StructType([*ARTICLE, *_struct(period=_TEXT)])

# Conversion also keeps the feed and the article's position in its payload.
CONVERTED_ARTICLE = StructType(
    [*_struct(feed_id=_BIGINT, pos=_INT), *PARTITIONED_ARTICLE]
)

# Latest record per article: `pub_date` is a timestamp and `copies` counts the records seen.
LATEST_ARTICLE = _struct(
    **{field.name: field.dataType for field in PARTITIONED_ARTICLE}
    | {"pub_date": _TIME},
    copies=_BIGINT
)

DESK_TERM = _struct(news_desk=_TEXT, word=_TEXT, n=_BIGINT)
DESK_MONTH_SUMS = _struct(
    news_desk=_TEXT,
    month=DateType(),
    article_count=_BIGINT,
    measured=_BIGINT,
    total_words=DecimalType(38),
)

FEED = _struct(feed_id=_BIGINT, title=_TEXT, start_year=_INT, end_year=_INT)
MANIFEST = _struct(feed_id=_BIGINT, body=_TEXT)
LOG_ENTRY = _struct(
    entry_id=_BIGINT, feed_id=_BIGINT, period=_TEXT, status=_TEXT, logged_at=_TIME
)
RAW_FILE = _struct(feed_id=_BIGINT, file_path=_TEXT, modified_at=_TIME, body=_TEXT)
STOP_WORD = _struct(word=_TEXT)

DELIVERY = _struct(
    delivery_id=_BIGINT,
    feed_id=_BIGINT,
    archive_year=_INT,
    archive_month=_INT,
    fetched_at=_TIME,
    http_status=_INT,
    body=_TEXT,
)

# For file-sourced payloads, `delivery_id` is null and `fetched_at` is the file's modification time.
LANDED_PAYLOAD = _struct(
    feed_id=_BIGINT, period=_TEXT, delivery_id=_BIGINT, fetched_at=_TIME, body=_TEXT
)

PAYLOAD_VERSION = _struct(
    feed_id=_BIGINT, period=_TEXT, landing=_BIGINT, modified_at=_TIME, body=_TEXT
)

# An entry with a null `period` holds the totals for its run.
CONVERSION_ENTRY = _struct(
    run=_INT,
    feed_id=_BIGINT,
    period=_TEXT,
    landing=_BIGINT,
    modified_at=_TIME,
    status=_TEXT,
    reason=_TEXT,
    rows_written=_BIGINT,
    succeeded=_BIGINT,
    failed=_BIGINT,
)

# The input state an update built its tables from, and its cleaning report as JSON.
BUILD_ENTRY = _struct(state=_TEXT, report=_TEXT)

LEDGER_ENTRY = _struct(
    feed_id=_BIGINT,
    period=_TEXT,
    status=_TEXT,
    logged_at=_TIME,
    entry_id=_BIGINT,
    run=_INT,
    delivery_id=_BIGINT,
    fetched_at=_TIME,
    reason=_TEXT,
    doc_count=_BIGINT,
    successes=_BIGINT,
    failures=_BIGINT,
)

DELIVERY_STATS = _struct(
    feed_id=_BIGINT,
    period=_TEXT,
    received=_BIGINT,
    rejected=_BIGINT,
    winner=_struct(fetched_at=_TIME, delivery_id=_BIGINT, doc_count=_BIGINT),
)

REPORT_STATS = _struct(
    feed_id=_BIGINT,
    period=_TEXT,
    successes=_BIGINT,
    failures=_BIGINT,
    latest=_struct(logged_at=_TIME, entry_id=_BIGINT, status=_TEXT),
)
