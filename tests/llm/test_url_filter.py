import random

import pytest

from isotach.llm.url_filter import Rule, fit_url_model, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

# Vocabulary for generating synthetic URLs.
GOOD = "garden library recipes museum".split()
BAD = "casino jackpot pills betting".split()


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        blocked = rng.random() < 0.3
        words = rng.choices(GOOD, k=2)
        if blocked:
            words[rng.randrange(2)] = rng.choice(BAD)
        host_prefix = "".join(rng.choices("abcdefghij", k=5))
        yield f"https://{host_prefix}{words[0]}.example/{words[1]}/{rng.randrange(999)}", blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 300),
        (None, False),
        ("https://unlabelled.example/", None),
    ]
    return fit_url_model(
        with_conflicting_columns(
            spark.createDataFrame(rows, "url string, blocked boolean")
        )
    )


def test_unseen_hosts_are_classified_by_host_and_path(spark, model):
    urls, labels = zip(*generate_labelled_urls(2, 300))
    predictions = classify_urls(pages(spark, urls), model).collect()
    assert (
        sum((row.verdict == "block") == labels[row.page_id] for row in predictions)
        >= 295
    )


def test_rule_overrides_model_and_edge_case_urls_are_classified(spark, model):
    urls = [
        "http://casino.test/",
        "http://casino.example/",
        None,
        "",
        "x://h/" + "ab" * 100_000,
    ]
    pages_df = pages(spark, urls)
    predictions = sorted(
        classify_urls(
            pages_df.union(pages_df), model, [Rule("allow", "test")]
        ).collect()
    )
    assert [row.verdict for row in predictions[:4]] == [
        "allow",
        "allow",
        "block",
        "block",
    ]
    assert len(predictions) == 10 and all(
        0 <= row.block_probability <= 1 for row in predictions
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule("allow", "org"),
        Rule("block", "example.org", "/es/"),
        Rule("block", "com", "/d"),
    ]
    rules += [Rule("allow", "a.b", "/"), Rule("block", "b", "/xy")]
    cases = {
        "https://W.Example.ORG/es/1?q=/x#y": (
            "w.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://É.com:80/de": ("É.com:80", "/de", None, "allow"),
        "a://com/de://org/\n1": ("com", "/de://org/\n1", "com/d", "block"),
        "a://a.b/xyz": ("a.b", "/xyz", "b/xy", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = classify_urls(pages(spark, cases), None, rules)
    assert_same_rows(
        result_df, [(n, *row, 0.0) for n, row in enumerate(cases.values())]
    )


@pytest.mark.parametrize("rows", [[], [("a://b/", True), ("a://c/", None)]])
def test_fit_returns_none_without_both_classes(spark, rows):
    assert (
        fit_url_model(spark.createDataFrame(rows, "url string, blocked boolean"))
        is None
    )


def test_empty_input_returns_no_rows(spark, model):
    assert classify_urls(pages(spark, []), model).collect() == []
