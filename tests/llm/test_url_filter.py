"""Tests for URL rules, lexical features and the boosted tree classifier. All URLs are synthetic."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.building import generate_words
from yieldloom.llm import queries
from yieldloom.llm.url_filter import (
    Rule,
    UrlModel,
    filter_urls,
    label_by_host,
    lexical_features,
    train_url_model,
)


def make_pages_df(spark, urls):
    conflicting_columns = dict.fromkeys(
        ["host", "path", "fit", "features", "domain"], F.lit("mine")
    )
    return spark.createDataFrame(
        enumerate(urls), "page_id long, url string"
    ).withColumns(conflicting_columns)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?a=/b#c",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("://org/", "org", "/", "org/", "allow"),
        ("http://a.org?x=/", "a.org", "", None, "block"),
        ("http://a.org:80/", "a.org:80", "/", None, "block"),
        ("http://É.com/fr/?u=http://a.com/de/", "É.com", "/fr/", "com/fr/", "allow"),
        ("a.org/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    block_all_model = UrlModel(1.0, {}, None)
    result_df = filter_urls(
        make_pages_df(spark, [case[0] for case in cases]),
        queries.URL_RULES,
        block_all_model,
    )
    assert_rows_equal(
        result_df.drop("block_score"), [(n, *case[1:]) for n, case in enumerate(cases)]
    )


@pytest.mark.parametrize(
    ("rules", "verdict"),
    [([], "allow"), ([Rule("allow", "a", "/"), Rule("block", "a", "/")], "block")],
)
def test_allows_by_default_and_blocks_on_tied_rules(spark, rules, verdict):
    result_df = filter_urls(make_pages_df(spark, ["x://a/", "x://a/"]), rules)
    assert_rows_equal(result_df.select("verdict"), [(verdict,)] * 2)


def test_lexical_features_match_expected_values(spark):
    url_df = spark.sql(
        "SELECT 'h://a.a1/b/c?x=%&y#-&' AS url, 'a.a1' AS host, '/b/c' AS path"
    )
    features = url_df.select(*lexical_features().values()).first()
    assert features == pytest.approx([21, 4, 4, 5, 2, 2, 0.25, 0, 1.5, 1.5, 2, 0, 1, 1])


def test_model_classifies_unseen_spam_and_legitimate_urls(spark):
    rng = random.Random(7)

    def generate_url(is_spam):
        site, page = generate_words(rng, 2)
        if not is_spam:
            return f"https://{site}.{rng.choice(['com', 'org'])}/{page}/{rng.randrange(99)}"
        random_host_url = (
            f"https://{rng.getrandbits(40):x}.com/{page}/{rng.randrange(99)}"
        )
        tracking_url = f"https://{site}.org/{page}?a=1&b=2&c={page}"
        return rng.choice(
            [
                random_host_url,
                tracking_url,
                f"https://{site}.zzz/{page}/{rng.randrange(99)}",
            ]
        )

    examples = [(generate_url(n % 3 == 0), n % 3 == 0) for n in range(900)] + [
        (None, False),
        ("x", None),
    ]
    model = train_url_model(
        spark.createDataFrame(examples, "url string, blocked boolean"), trees=8
    )
    test_urls = [generate_url(n % 2) for n in range(300)] + [
        None,
        "",
        "x://" + "é" * 100_000,
    ]
    verdicts = (
        filter_urls(make_pages_df(spark, test_urls), [], model)
        .orderBy("page_id")
        .collect()
    )
    assert all(0 <= row.block_score <= 1 for row in verdicts)
    assert (
        sum((row.verdict == "block") == row.page_id % 2 for row in verdicts[:300])
        >= 290
    )

    input_df = make_pages_df(spark, test_urls[:1]).withColumns(
        dict.fromkeys(["fold", "probability"], F.lit(0))
    )
    assert_rows_equal(model.score(input_df).drop("block_score"), input_df.collect())


def test_labels_hosts_by_whole_word_match(spark):
    urls = ["x://best-CASINO24.com/", "x://alphabets.com/casino", None]
    labels = label_by_host(make_pages_df(spark, urls), queries.SPAM_WORDS).collect()
    assert [row.blocked for row in labels] == [True, False, False]


def test_classifies_held_out_hosts_in_large_sample(spark, data_dir):
    pages_df = queries.read_table(
        spark, str(Path(data_dir).with_name("sf0.1")), "pages"
    )
    labels_df = label_by_host(pages_df, queries.SPAM_WORDS)
    is_held_out = F.crc32(F.split("url", "/")[2]) % 3 == 0
    model = train_url_model(labels_df.filter(~is_held_out))
    held_out_df = labels_df.filter(is_held_out).withColumnRenamed("blocked", "page_id")
    by_label = filter_urls(held_out_df, [], model).groupBy("page_id")
    block_rates = dict(
        by_label.agg(F.avg((F.col("verdict") == "block").cast("int"))).collect()
    )
    assert block_rates[True] >= 0.9 and block_rates[False] <= 0.01


def test_sample_page_verdicts_match_rules(spark, data_dir, corpus):
    urls = dict(corpus.sql("SELECT page_id, url FROM pages").fetchall())
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        host, slash, path = re.split("[?#]", urls[row.page_id].partition("://")[2])[
            0
        ].partition("/")
        assert (row.host, row.path) == (host.lower(), slash + path)
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        spam_matches = set(re.findall("[a-z]+", row.host)) & set(queries.SPAM_WORDS)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if spam_matches else "allow"
        )
