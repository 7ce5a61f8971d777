"""URL allow and block rules, evaluated with Bloom filter cascades in pure Spark SQL."""

import json
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    greatest,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from newsdesk.llm.bloom_cascade import build_cascade
from newsdesk.scratch import materialize

RULES_PER_PASS = 500_000

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host after the first `://` up to `/`, `?` or `#`, lowercasing A-Z; '' if none."""
    return _lower_ascii(coalesce(regexp_extract(url, _AFTER_SCHEME, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host up to `?` or `#`; '' for a null URL or one without `://`."""
    return coalesce(regexp_extract(url, _AFTER_SCHEME, 2), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Match each page's `url` to a rule and return `page_id`, `host`, `path`, `rule` and `verdict`.

    A rule has a `host`, a `path` that is empty or starts with `/`, and a `verdict` of allow or
    block. It matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, then the one with the longer host; if two differ only in verdict,
    block overrides allow. Rules without a host are ignored, and a null path is treated as empty.

    If no rule matches, as for a null or schemeless URL, `rule` is null and the verdict is
    `default`. URLs may be any length. There is one output row per input row, including duplicates
    and null ids, so an empty input produces an empty result. Other columns are ignored.

    `pages` is read twice and must not change between reads. Tasks receive filters for at most about
    `rules_per_pass` rules, at roughly six bytes per rule; larger rule sets take multiple passes.
    """
    rules = _with_rule_keys(rules)
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = urls.withColumns({"shape": _rule_shape("host", "path"), "best": lit(None)})
    num_passes = max(1, math.ceil(rules.count() / rules_per_pass))
    num_pages = pages.count()
    for pass_index in range(num_passes):
        urls = materialize(urls) if pass_index else urls
        rule_batch = rules.filter(pmod(xxhash64("key"), num_passes) == pass_index)
        urls = urls.withColumn(
            "best", greatest("best", _best_matching_rule(urls, num_pages, rule_batch))
        )
    blocked = col("best.blocked")
    verdict = (
        when(blocked, "block")
        .when(~blocked, "allow")
        .otherwise(default)
        .alias("verdict")
    )
    return urls.select(
        "page_id", "host", "path", col("best.key").alias("rule"), verdict
    )


def _with_rule_keys(rules: DataFrame) -> DataFrame:
    """Validate the rules and derive their `key`, `blocked` and `shape` columns."""
    host = _lower_ascii("host")
    path = coalesce("path", lit(""))
    well_formed = col("verdict").isin("allow", "block") & path.rlike(r"\A(/|\z)")
    error = raise_error(
        concat_ws(" ", lit("malformed URL rule:"), "verdict", host, path)
    )
    key = when(well_formed & ~host.contains("/"), concat(host, path)).otherwise(error)
    return rules.filter(host != "").select(
        key.alias("key"),
        (col("verdict") == "block").alias("blocked"),
        _rule_shape(host, path).alias("shape"),
    )


def _rule_shape(host: Column | str, path: Column | str) -> Column:
    """Return an array of the host's label count and the path's length."""
    return array(size(split(host, r"\.")), length(path))


def _best_matching_rule(pages: DataFrame, num_pages: int, rules: DataFrame) -> Column:
    """Build an expression for a page's highest-precedence matching rule; null if none matches."""
    (shapes_json,) = rules.agg(to_json(sort_array(collect_set("shape")))).first()
    page_shape = col("shape")
    candidate_shapes = F.filter(
        from_json(lit(shapes_json), "array<array<int>>"),
        lambda shape: (shape[0] <= page_shape[0]) & (shape[1] <= page_shape[1]),
    )
    # For each candidate shape, a page has exactly one lookup key that a rule could match.
    keys = transform(
        candidate_shapes,
        lambda shape: concat(
            call_function("substring_index", col("host"), lit("."), -shape[0]),
            left("path", shape[1]),
        ),
    )
    universe = pages.select(explode_outer(keys).alias("key"))
    rule_filter = build_cascade(
        rules, universe, num_pages * len(json.loads(shapes_json))
    )
    block_filter = build_cascade(rules.filter("blocked"), rules, rules.count())

    def to_sortable_match(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            block_filter.contains(key).alias("blocked"),
        )

    return array_max(
        transform(
            F.filter(keys, lambda key: rule_filter.contains(key)), to_sortable_match
        )
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
