"""All hosts in these tests are synthetic."""

import re
from itertools import product
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from newsdesk.llm import bloom_cascade
from newsdesk.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, physical_plan, collect_sorted_rows

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"
HOSTS = [
    "test",
    "a.test",
    "b.a.test",
    "ba.test",
    "a.test.x",
    "A.Test",
    "É.test",
    "a.test:80",
    "",
]
PATHS = [
    "",
    "/",
    "/x",
    "/x/",
    "/X/1",
    "/x/1?q=/y#z",
    "?/x",
    "#/x",
    "/y/http://a.test/x",
    "/é\n",
]


def reference_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_bloom_cascade_eliminates_false_positives_within_universe(spark):
    universe = spark.range(20_000).selectExpr("string(id) AS key")
    cascade = bloom_cascade.build_cascade(
        universe.where("int(key) % 10 = 0"), universe, 20_000
    )
    key = col("key")
    assert len(cascade.levels) >= 3
    assert universe.where(cascade.levels[0].might_contain(key)).count() > 2_000
    matched_keys = sorted(
        int(key)
        for (key,) in collect_sorted_rows(universe.where(cascade.contains(key)))
    )
    assert matched_keys == list(range(0, 20_000, 10))
    assert sum(level.bits for level in cascade.levels) < 2_000 * 23


@pytest.mark.parametrize("rules_per_pass", [1_000, 6])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = Random(1)
    host_path_pairs = rng.sample(list(product(HOSTS[:4], PATHS[:4])), 10)
    rules = [(rng.choice(["allow", "block"]), *pair) for pair in host_path_pairs]
    rules += [("allow", "a.test", "/y/"), ("block", "a.test", "/y/")]
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "a.test/x",
        "://",
        urls[3],
        "http://" + "b." * 50_000 + "a.test/x/",
    ]
    pages = make_df(spark, list(enumerate(urls)), PAGES)
    pages = with_conflicting_columns(
        pages, ["host", "path", "key", "shape", "best", "rule", "verdict"]
    )
    result_df = apply_url_rules(
        pages, make_df(spark, rules, RULES), rules_per_pass=rules_per_pass
    )
    assert collect_sorted_rows(result_df) == [
        (n, *reference_verdict(url, rules)) for n, url in enumerate(urls)
    ]
    assert not re.search("Join|Python|Arrow|Pandas|Exchange", physical_plan(result_df))


def test_handles_edge_case_rules_and_rows(spark):
    pages = make_df(
        spark, [(None, "x://a.test"), (None, "x://a.test"), (1, "x://b")], PAGES
    )
    host_path_pairs = [("A.TEST", None), (None, "/"), ("", "")]
    rules = make_df(spark, [("allow", *pair) for pair in host_path_pairs], RULES)
    result_df = apply_url_rules(pages, rules, default="block")
    assert collect_sorted_rows(result_df, "rule", "verdict") == [
        (None, "block"),
        *[("a.test", "allow")] * 2,
    ]
    assert (
        collect_sorted_rows(apply_url_rules(pages, rules.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 3
    )
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    with pytest.raises(PySparkException, match="malformed URL rule"):
        apply_url_rules(pages, make_df(spark, [("maybe", "test", "/")], RULES))
