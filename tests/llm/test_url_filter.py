"""URL filter tests. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from mixlens.llm import url_filter
from mixlens.llm.jobs import URL_RULES
from mixlens.llm.url_filter import ALLOW, BLOCK, BoostingConfig, UrlRule
from tests.llm.texts import create_df, with_clashing_columns, random_words
from tests.support import assert_rows_equal


def create_urls_df(spark, urls):
    return with_clashing_columns(create_df(spark, zip(urls), url=pa.string()))


def create_labelled_urls_df(spark, rows):
    return create_df(spark, rows, url=pa.string(), verdict=pa.string())


def generate_synthetic_urls(seed, count):
    """Yield labelled URLs. Blocked ones have digits in the host, many parameters or a .invalid TLD."""
    rng = random.Random(seed)
    for _ in range(count):
        domain, page = random_words(rng, 2)
        yield rng.choice(
            [
                (f"http://{domain}{rng.randrange(10**6, 10**9)}.example/{page}", BLOCK),
                (f"http://{domain}.example/{page}?a=1&b=2&c=3&d=4", BLOCK),
                (f"http://{domain}.invalid/{page}", BLOCK),
                (f"http://{domain}.example/{page}", ALLOW),
                (
                    f"https://www.{domain}.example/{page}/{rng.randrange(999)}?page=2",
                    ALLOW,
                ),
            ]
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_synthetic_urls(1, 600),
        (None, BLOCK),
        ("http://a.example", None),
        ("x", "unsure"),
    ]
    return url_filter.fit(
        create_labelled_urls_df(spark, rows * 2), BoostingConfig(trees=4)
    )


def test_classifies_held_out_urls(spark, model):
    held_out = dict(generate_synthetic_urls(2, 400))
    classified_rows = url_filter.classify_urls(
        create_urls_df(spark, held_out), [], model
    ).collect()
    assert sum(
        row.verdict == held_out[row.url] for row in classified_rows
    ) >= 0.98 * len(held_out)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    long_path = "/en/" + "é/" * 20_000
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
        ("ftp://net/#://example.org/fr/", "net", "/", "net/"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/"),
        ("://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/"),
        (f"http://example.net{long_path}", "example.net", long_path, "example.net/en/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        ("http://planet/", "planet", "/", None),
        *[(url, "", "", None) for url in ("example.net/en/", "", None, None)],
    ]
    classified_rows = url_filter.classify_urls(
        create_urls_df(spark, [row[0] for row in expected]), URL_RULES, model
    ).collect()
    assert_rows_equal(
        [(row.url, row.host, row.path, row.rule) for row in classified_rows], expected
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.score >= 0.5 else ALLOW
        )
        assert 0 <= row.score <= 1 and row.features == row["a.b"] == "extra"


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "a.example")]
    result_df = url_filter.apply_rules(
        create_urls_df(spark, ["http://a.example/"]), rules
    )
    assert result_df.first().verdict == BLOCK


def test_entropy_in_bits(spark):
    expected = [
        ("", 0.0),
        ("aaa", 0.0),
        ("a.a.", 1.0),
        ("aaé\N{MULTIPLE MUSICAL NOTES}", 1.5),
    ]
    entropy_df = create_urls_df(spark, [text for text, _ in expected]).select(
        "url", url_filter.entropy(col("url"))
    )
    assert_rows_equal(entropy_df, expected)


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("http://a.example", BLOCK)], BLOCK)]
)
def test_single_class_labels_give_constant_model(spark, rows, verdict):
    constant_model = url_filter.fit(create_labelled_urls_df(spark, rows))
    classified_df = url_filter.classify_urls(
        create_urls_df(spark, ["http://b.example"]), [], constant_model
    )
    assert classified_df.first().verdict == verdict


def test_empty_input_returns_no_rows(spark, model):
    assert_rows_equal(
        url_filter.classify_urls(create_urls_df(spark, []), URL_RULES, model), []
    )
