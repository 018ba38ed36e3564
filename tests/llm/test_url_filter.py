"""URL filtering with a Bloom filter and an exact join matches a brute-force scan of all rules."""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, lit

from swellcast.llm import queries
from swellcast.llm.bloom import BlockedBloomFilter
from swellcast.llm.url_filter import apply_url_rules
from tests.llm.texts import make_df, uses_python_workers

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
RULE_SCHEMA = pa.schema(
    {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
)
CRAWL_RULES = [tuple(rule.values()) for rule in queries.CRAWL_RULES]


def evaluate_url(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule_name = max(matching_rules, default=(0, "allow", None))
    return host, path, rule_name, verdict


def test_overloaded_bloom_filter_still_gives_exact_verdicts(spark, no_broadcasts):
    rules = [
        *CRAWL_RULES,
        *(("allow", "a.net", "/x"), ("block", "net", "/xyz"), ("allow", "b.net", "")),
        *(
            ("block", "b.net", ""),
            *(("block", f"site{n}.net", "/") for n in range(0, 600, 2)),
        ),
    ]
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://borg/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1",
            "http://example.org/ES/",
            "http://badexample.org/es/",
        ),
        *(
            "http://a.b.example.org/en/17?x#y",
            "http://example.org?/es/",
            "http://x.com#/de/",
        ),
        *(
            "http://É.com/de/",
            "http://x.com:80/de/",
            "x?u=http://y.com/de/",
            "http://a.net/xyz",
        ),
        *(
            "http://b.net",
            "http://x.com/de/\nb",
            f"http://{'a.' * 5000}com/de/{'b' * 50_000}",
        ),
        *(f"https://m.site{n}.net/page" for n in range(200)),
    ]
    rows = [*enumerate(urls), (None, urls[7]), (7, urls[7]), (7, urls[8])]
    pages = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"entry": lit("mine"), "host": lit("old")}
    )
    invalid_rules = [
        ("block", None, "/"),
        ("maybe", "org", "/es/long/enough"),
        (None, "org", "/"),
    ]
    result_df = apply_url_rules(
        pages, make_df(spark, rules + invalid_rules, RULE_SCHEMA), bits_per_key=0.1
    )
    actual = result_df.select(
        "page_id", "entry", "host", "path", "rule", "verdict"
    ).collect()
    expected = [(page_id, "mine", *evaluate_url(url, rules)) for page_id, url in rows]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_blocklist_matches_normalized_urls_and_allow_rules_override_it(spark):
    blocklist = [
        "http://spam.net/a/b?y=2&x=1",
        "https://spam.org/a",
        None,
        "no address",
    ]
    expected = {
        "https://user@WWW.Spam.net:443/a//b/?utm_source=feed&x=1&y=2#top": (
            True,
            "block",
        ),
        "http://spam.net/a/b": (False, "allow"),
        "http://spam.net/a/B?x=1&y=2": (False, "allow"),
        "http://m.spam.net/a/b?x=1&y=2": (False, "allow"),
        "http://spam.org/a/": (True, "allow"),
        "no address": (False, "allow"),
    }
    pages, blocklist_df = (
        make_df(spark, enumerate(urls), PAGE_SCHEMA) for urls in (expected, blocklist)
    )
    actual = queries.crawl_verdicts(pages, blocklist_df).orderBy("page_id").collect()
    assert [(row.is_listed, row.verdict) for row in actual] == list(expected.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(5_000), col("id"))
    hits = bloom.possible_hits(spark.range(105_000), col("id"))
    true_positives, false_positives = hits.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5_000 and false_positives < 400


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_url_rules(
            make_df(spark, [], PAGE_SCHEMA), make_df(spark, [], RULE_SCHEMA)
        ).collect()
        == []
    )


def test_query_applies_crawl_rules_to_stored_pages(spark, data_dir, stored_rows):
    result_df = queries.crawl_verdicts(queries.read_table(spark, data_dir, "pages"))
    pages = stored_rows("pages", "page_id", "url")
    expected = [
        (page_id, *evaluate_url(url, CRAWL_RULES), False) for page_id, url in pages
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert not uses_python_workers(result_df)
