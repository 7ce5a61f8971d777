"""A small archive dataset with ties, duplicates, skewed keys and edge-case values.

All data is synthetic, including the deliberately malformed JSON.
"""

import datetime
from random import Random

from tests.support import (
    article,
    delivery,
    log_entry,
    payload,
    raw_file,
    tags,
    write_data_dir,
)

# The last two sort differently by code point than by UTF-16 code unit.
SMALL_DESKS = [
    None,
    "business",
    "BUSINESS",
    "Business ",
    " Foreign",
    "Région",
    "RÉGION",
    "Sports",
]
SMALL_DESKS += ["Arts&Leisure", "Metro", "Ａ", "\U0001f4f0"]
WORDS = "Vote VOTE court U.S.-China We're the Café storm 19 ox zebra apple New Long-Awaited".split()
SEPARATORS = [
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\N{NO-BREAK SPACE}",
    "\x1c",
    "\x85",
    "\N{ZWNJ}",
    "-",
]
PERIODS = [
    "2022-01",
    "2022-02",
    "2022-03",
    "2023-12",
    "2024-01",
    "2022-13",
    "",
    "a/b=c %",
    "007",
]
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "2022-02-30T00:00:00+0000",
    "2022-01-31T24:00:00Z",
    "2022-01-31T23:59:60Z",
    "2022-01-31 23:30:00",
    "2022-01-31T23:30:00.5Z",
    "2022-01-31T23:30",
    "2022-1-3",
    "2022-01-31\n",
    "2022-01-31Z",
    "2022-01-31T23:30:00-0500",
    "2022-02-01T04:30:00",
    "2022-02-01T10:00:00+05:30",
    "2024-01-01T00:30:00+0100",
    "2024-02-29",
    "1969-12-31T23:59:59Z",
]
BYLINES = [
    None,
    "",
    "By ",
    "by",
    " BY  Ana  Bo and  ana bo",
    "By Cy, Di, and Ed",
    "Ed and and Fay",
]
BYLINES += [
    "By Éva,,Sandy and Cy",
    "By By Gus",
    "By The Wire",
    "By The Wire",
    "By Hal\tand Ida",
]
EDGE_CASE_TAGS = [
    None,
    {"name": None, "value": "x"},
    {"name": "", "value": "x"},
    {"name": "place"},
]
INVALID_BODIES = [
    "",
    " ",
    "null",
    "[]",
    "<html>down</html>",
    "{}",
    '{"Response": {"docs": [{}]}}',
    '{"response": null}',
    '{"response": [{"docs": [{}]}]}',
    '{"response": "{\\"docs\\": [{}]}"}',
    '{"response": {}}',
    '{"response": {"docs": {"_id": "a"}}}',
    '{"response": {"docs": "[{}]"}}',
    '{"response": {"docs": []}}',
    '{"response": {"docs": [{"_id": "a"}, {"_i',
    '{"response": {"docs": [{"_id": "a"}]}',
    '{"response": {"docs": [{"_id": "a"}]}} trailing',
    "{'response': {'docs': [{}]}}",
]
EDGE_CASE_DOCUMENTS = [
    {},
    None,
    7,
    [{"_id": "nested"}],
    '{"_id": "quoted"}',
    {"_id": 12, "headline": [], "byline": "", "print_page": 3, "word_count": "12"},
    {
        "headline": '{"main": "x"}',
        "keywords": "[1]",
        "multimedia": "[1, 2]",
        "word_count": 12.0,
    },
    {"headline": [{"main": "x"}], "byline": 5, "word_count": "n/a", "language": "en"},
    {
        "headline": {"main": 1984},
        "multimedia": {"a": 1, "b": None},
        "word_count": " 12",
    },
    {
        "keywords": [None, {"name": "a", "rank": "2", "extra": 1}],
        "multimedia": [None, [], {}],
    },
    {
        "keywords": {"name": "a"},
        "multimedia": 3,
        "word_count": True,
        "_ID": "case",
        "": 1.5,
    },
    {
        "word_count": -3,
        "snippet": 'é "quoted" \\ \U0001f4f0',
        "paywalled": False,
        "a.b": None,
    },
]
MANIFESTS = {
    1: '{"completed": {"2022-01": "success", "2022-02": "failed"}, "success": 1, "failed": 1}',
    2: '{"completed": {"2022-01": "Success", "2022-02": 1, "2022-03": null, "x": "success"}}',
    3: '{"completed": {"2022-01": "success", "2022-0',
    4: '{"completed": [], "success": "3", "failed": 2.0}',
    5: '{"completed": "{\\"2022-01\\": \\"success\\"}", "success": 0, "failed": 0}',
    6: "[]",
    99: '{"failed": 0, "success": 2, "completed": {"2022-01": "success", "2022-02": {"a": 1}}}',
}
FEED_YEARS = [
    (None, None),
    (2022, 2022),
    (2024, 2022),
    (2024, 9999),
    (None, 2022),
    (2026, 2027),
]
RELANDING_DAYS = ["2024-12-31", "2025-01-01", "2025-01-02", "2025-01-02"]
POLLING_TIMES = [
    "2024-11-30T23:59:59",
    "2024-12-01",
    "2024-12-19",
    "2024-12-20",
    "2025-01-01",
]


def write_edge_case_tables(data_dir) -> str:
    random = Random(7)
    stored = [_random_article(random, random.choice(PERIODS)) for _ in range(4600)]
    refetched = [
        _random_article(random, random.choice(["2022-02", "", "2025-01"]))
        for _ in range(500)
    ]
    log_entries = [
        log_entry(
            entry_id,
            random.choice(["2022-01", "2022-02", "2030-01", "x", ""]),
            random.choice(["success", "failed", "Failed"]),
            _random_timestamp(random),
            feed_id=random.choice([1, 1, 2, 3, 50]),
        )
        for entry_id in range(80)
    ]
    paths = [
        "2022/01.json",
        "2022/02.json",
        "2022/03.json",
        "2022/12.json",
        "2022/13.json",
    ]
    paths += [
        "2024/12.json",
        "2022/1.json",
        "old/2022/04.json",
        "2022/04.json\n",
        "2022/04xjson",
    ]
    return write_data_dir(
        data_dir,
        articles=stored + stored[:200],
        refetched_articles=[
            *refetched,
            *[row for row in stored if row["period"] == "2022-02"][::2],
            article(period="2022-03"),
        ],
        feeds=[
            (feed, "Made-up Times", *years) for feed, years in enumerate(FEED_YEARS, 1)
        ],
        manifests=list(MANIFESTS.items()),
        ingest_log=log_entries + log_entries[::7],
        deliveries=[
            _random_delivery(random, delivery_id)
            for delivery_id in random.sample(range(1000), 240)
        ],
        raw_files=[
            raw_file(path, _random_body(random), feed)
            for feed in range(-1, 12)
            for path in paths
        ],
        relanded_files=[
            raw_file(path, _random_body(random), feed, random.choice(RELANDING_DAYS))
            for feed in range(4, 15)
            for path in paths
        ],
        polled_deliveries=[
            _random_polled_delivery(random, delivery_id)
            for delivery_id in random.sample(range(1000), 300)
        ],
        stop_words=[("the",), ("were",), ("storm",)],
    )


def _random_article(random: Random, period: str) -> dict:
    choice = random.choice
    hot_tags = [*tags("Hot", "Hot", "hot"), *tags("Hot", name="place")]
    keywords = [
        choice([*EDGE_CASE_TAGS, *hot_tags, *tags(f"T{random.randrange(30)}")])
        for _ in range(choice([0, 1, 2, 3, 8]))
    ]
    return article(
        id=choice([None, "", "hot", "hot", *[f"id-{random.randrange(2500)}"] * 4]),
        web_url=choice([None, "", f"/story/{random.randrange(1500)}"]),
        source="Made-up Times",
        document_type=choice(["article", "  "]),
        type_of_material=choice([None, "", "News", "Review"]),
        pub_date=_random_date(random),
        news_desk=choice(["Business", "Foreign", ""] * 3 + [choice(SMALL_DESKS)]),
        section_name=choice([None, "", *["World", "City"] * 6]),
        subsection_name=choice([None, "", "Europe"]),
        headline_main=choice([None, *[_random_headline(random)] * 15]),
        headline_print=choice([None, "", _random_headline(random)]),
        word_count=choice([None, 0, 100, 100, 250, 10**9, random.randrange(2000)]),
        byline_original=choice(
            [*BYLINES, f"By A{random.randrange(400)} and A{random.randrange(400)}"]
        ),
        keywords_raw=choice([None, keywords, keywords, keywords]),
        print_page=choice([None, "", "1", "01", "12A"]),
        print_section=choice([None, "", "A", "a"]),
        multimedia_count=choice([0, 0, 1, 5]),
        language=choice([None, *["en"] * 9]),
        period=period,
    )


def _random_headline(random: Random) -> str:
    return "".join(
        random.choice(WORDS) + random.choice(SEPARATORS)
        for _ in range(random.randrange(6))
    )


def _random_date(random: Random) -> str | None:
    day = datetime.date(2021, 12, 1) + datetime.timedelta(random.randrange(200) * 5)
    return random.choice(
        [
            random.choice(EDGE_CASE_DATES),
            *[f"{day}T{random.randrange(24):02}:00:00Z"] * 2,
        ]
    )


def _random_timestamp(random: Random) -> str:
    minute = random.randrange(3)
    second = random.choice(["00", "30", "59.999999"])
    return f"2025-01-{random.choice([10, 11])}T00:0{minute}:{second}"


def _random_body(random: Random) -> str:
    if random.random() < 0.4:
        return random.choice(INVALID_BODIES)
    documents = [
        {
            "_id": f"id-{random.randrange(60)}",
            "pub_date": _random_date(random),
            "news_desk": random.choice(["Foreign", "", None]),
            "headline": {"main": _random_headline(random)},
            "word_count": random.randrange(4),
            "keywords": tags("Hot"),
        }
        for _ in range(random.randrange(5))
    ]
    return random.choice(["", "\n "]) + payload(
        *documents, random.choice(EDGE_CASE_DOCUMENTS)
    )


def _random_delivery(random: Random, delivery_id: int) -> dict:
    return delivery(
        delivery_id,
        random.choice(
            ["2022-01", "2022-02", "2022-03", "2024-12", "2025-01", "2025-02"]
        ),
        random.choice([None, *[_random_body(random)] * 9]),
        at=_random_timestamp(random),
        status=random.choice([200, 200, 200, 200, 429, 500, None]),
        feed_id=random.choice([1, 1, 1, 2, 3, 4, 5, 50]),
    )


def _random_polled_delivery(random: Random, delivery_id: int) -> dict:
    return delivery(
        delivery_id,
        random.choice(["2024-11", "2024-11", "2024-12", "2024-13"]),
        _random_body(random),
        at=random.choice(POLLING_TIMES),
        status=random.choice([200] * 5 + [None]),
        feed_id=random.randrange(30),
    )
