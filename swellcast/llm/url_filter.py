"""Evaluate URLs against host and path rules and a blocklist of individual pages.

Rules and blocklisted pages are combined into one table, which may be far too large to broadcast.
Each URL is expanded into the few entries that could match it. A Bloom filter built from the table
discards nearly all candidates before the shuffle, and an exact hash join removes the remaining
false positives.

Everything here is built from Spark SQL functions and runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from swellcast.llm.bloom import BlockedBloomFilter
from swellcast.llm.columns import let, null_to_empty
from swellcast.llm.joins import lookup_join, salted_join
from swellcast.llm.urls import canonical_url, lower_ascii, url_host, url_path
from swellcast.runtime import materialize

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_key: float = 16,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``is_listed`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest matching
    rule determines the verdict and is reported in ``rule`` as host plus path. If no rule matches, a
    page is blocked when its canonical URL equals that of a ``url`` in ``blocked_urls``, and allowed
    otherwise.

    Ties in length go to blocking rules, then to the name that sorts last. Rules without a host or
    a valid verdict are ignored, and a null path matches every path. A URL that is null or has no
    ``://`` gets an empty host and path and is allowed. Long URLs are compared in full. Duplicate
    rows get the same result, and null IDs are allowed. Any input table may be empty. Existing
    columns with the output names are overwritten.
    """
    entries = materialize(_build_rule_table(rules, blocked_urls), "url-list")
    bloom = BlockedBloomFilter.build(entries, col("entry"), bits_per_key)
    url = col(url_column)
    probes = pages.select(url.alias("key")).select(
        "key", explode(_candidate_entries(col("key"), entries)).alias("entry")
    )
    candidates = materialize(bloom.possible_hits(probes, col("entry")), "possible-hits")
    matches = salted_join(candidates, entries, "entry", spread=col("key"))
    rule_name = concat("entry.host", "entry.path")
    rule = struct(length(rule_name).alias("length"), "verdict", rule_name.alias("name"))
    matches_by_url = matches.groupBy("key").agg(
        F.max(when(~col("entry.is_page"), rule)).alias("rule"),
        bool_or("entry.is_page").alias("is_listed"),
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        blocklist_verdict = when(match["is_listed"], BLOCK).otherwise(ALLOW)
        return {
            "host": url_host(url),
            "path": url_path(url),
            "rule": match["rule"]["name"],
            "is_listed": coalesce(match["is_listed"], lit(False)),
            "verdict": coalesce(match["rule"]["verdict"], blocklist_verdict),
        }

    return lookup_join(
        pages,
        url,
        materialize(matches_by_url, "url-hits"),
        build_output_columns,
        spread=col(id_column),
    )


def _entry(host: Column, path: Column, is_page: bool = False) -> Column:
    return struct(lit(is_page).alias("is_page"), host.alias("host"), path.alias("path"))


def _page_entry(url: Column) -> Column:
    return _entry(lit(""), canonical_url(url), is_page=True)


def _build_rule_table(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Combine the rules and blocked URLs into a table with one ``verdict`` per ``entry``."""
    entries = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _entry(lower_ascii(col("host")), null_to_empty("path")).alias("entry"),
        "verdict",
    )
    if blocked_urls is not None:
        blocklist = blocked_urls.select(
            _page_entry(col("url")).alias("entry"), lit(BLOCK)
        )
        entries = entries.union(blocklist.filter("entry.path IS NOT NULL"))
    is_blocked = bool_or(col("verdict") == BLOCK)
    return entries.groupBy("entry").agg(
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _candidate_entries(url: Column, entries: DataFrame) -> Column:
    """Return the entries that could match a URL: its page and its (domain, path prefix) pairs.

    Candidates are limited to the rules' path lengths and maximum domain depth, so their number does
    not grow with the length of the URL.
    """
    path_lengths, max_labels = (
        entries.filter("NOT entry.is_page")
        .agg(collect_set(length("entry.path")), F.max(size(split("entry.host", r"\."))))
        .first()
    )

    def expand_path_prefixes(domain: Column) -> Column:
        lengths = lit(sorted(path_lengths)).cast("array<int>")
        return let(
            url_path(url),
            lambda path: transform(lengths, lambda n: _entry(domain, left(path, n))),
        )

    label_counts = sequence(lit(1), lit(max_labels or 1))
    domains = let(
        url_host(url),
        lambda host: transform(
            label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
        ),
    )
    rule_entries = array_distinct(flatten(transform(domains, expand_path_prefixes)))
    return array_append(rule_entries, _page_entry(url))
