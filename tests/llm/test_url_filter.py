"""Test the URL filter against a pure-Python reference n-gram model. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from crosscut.llm import jobs, url_filter
from crosscut.llm.url_filter import Rule
from crosscut.sources.tables import from_records
from tests.helpers import to_multiset, get_physical_plan, collect_rows, read_stored_rows
from tests.llm.samples import generate_text, with_conflicting_columns


def pages(spark, urls):
    return with_conflicting_columns(
        from_records(spark, enumerate(urls), "page_id long, url string")
    )


def extract_ngrams(url: str, order: int) -> list[str]:
    padded = "\x02" * (order - 1) + url + "\x03"
    return [padded[start : start + order] for start in range(len(url) + 1)]


def mean_log_likelihood(training_urls: list[str], url: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for training_url in training_urls
        for ngram in extract_ngrams(training_url, order)
    ):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    log_likelihood = 0
    for ngram in extract_ngrams(url, order):
        probability = 1 / 256
        for counts in (
            counts_by_context[ngram[start:-1]] for start in reversed(range(order))
        ):
            if counts.total() >= url_filter.MIN_CONTEXT_COUNT:
                probability = (counts[ngram[-1]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_apply_rules_parses_host_and_path_and_uses_longest_match(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?q=/de/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/10#top",
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://com/fr/a://b.org/", "com", "/fr/a://b.org/", "com/fr/", "allow"),
        ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("http://a.org?next=/", "a.org", "", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("a.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = from_records(spark, [case[:1] for case in cases], "url string")
    assert collect_rows(url_filter.apply_rules(urls_df, jobs.URL_RULES)) == cases


def test_scores_equal_log_likelihood_difference_of_smoothed_models(spark):
    allowed, blocked = (
        [f"http://{generate_text(lang, 1, seed)}.net/" for seed in range(30)]
        for lang in ("north", "south")
    )
    labelled_rows = [
        *((url, "allow") for url in allowed),
        *((url, "block") for url in blocked),
    ]
    urls = [
        allowed[0],
        blocked[0],
        "",
        "\U0001d6d9\n\U0001d6da",
        "http://holmlu.net/new",
    ]
    ngram_counts = url_filter.count_ngrams(
        from_records(spark, labelled_rows, "url string, verdict string"), 3
    )
    scores_df = url_filter.score_urls(
        from_records(spark, zip(urls), "url string"), ngram_counts, 3
    )
    expected = {
        url: mean_log_likelihood(blocked, url, 3) - mean_log_likelihood(allowed, url, 3)
        for url in urls
    }
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-8)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scores_df))


def test_models_generalize_rules_to_unmatched_hosts(spark):
    rng = random.Random(0)

    def generate_url(host: str, is_spam: bool) -> str:
        return f"https://{host}/{generate_text('south' if is_spam else 'north', 4, rng.random()).replace(' ', '-')}"

    unmatched_urls = {
        generate_url("unknown.net", i % 2 == 0): i % 2 == 0 for i in range(200)
    }
    matched_urls = [
        generate_url(host, host == "spam.com")
        for host in ("spam.com", "good.org")
        for _ in range(200)
    ]
    allowlisted_spam_url = generate_url("good.org", True)
    edge_case_urls = [None, None, "", f"https://long.net/{'holm-' * 20_000}"]
    urls = [
        *unmatched_urls,
        *matched_urls,
        allowlisted_spam_url,
        *edge_case_urls,
        *[matched_urls[0]] * 300,
    ]
    results = url_filter.classify_urls(
        pages(spark, urls), [Rule("block", "spam.com"), Rule("allow", "org")]
    ).collect()
    assert to_multiset(
        (row.page_id, row.url, row.key) for row in results
    ) == to_multiset((*row, "mine") for row in enumerate(urls))
    by_url = {row.url: row for row in results}
    assert (
        sum(
            (by_url[url].verdict == "block") == is_spam
            for url, is_spam in unmatched_urls.items()
        )
        >= 195
    )
    assert (
        by_url[allowlisted_spam_url].verdict
        == "allow"
        == by_url[edge_case_urls[-1]].verdict
        and by_url[None].score == by_url[""].score
    )
    assert all(0 <= row.block_probability <= 1 for row in results)


@pytest.mark.parametrize(
    "urls", [[], ["http://a.net/", None], ["http://a.net/de/", "http://a.com/de/"]]
)
def test_falls_back_to_rules_when_a_training_class_is_missing(spark, urls):
    result_df = url_filter.classify_urls(pages(spark, urls), jobs.URL_RULES).select(
        "url", "verdict"
    )
    assert to_multiset(result_df) == to_multiset(
        (url, "block" if url == "http://a.com/de/" else "allow") for url in urls
    )


def test_url_filter_job_classifies_every_page(spark, medium_dir):
    results = jobs.url_filter_decisions(spark, medium_dir).collect()
    assert to_multiset(row[:1] for row in results) == to_multiset(
        read_stored_rows(medium_dir, "pages", "page_id")
    )
    assert {row.verdict for row in results if row.rule is None} == {"allow", "block"}
    matched_rules = {(row.rule, row.verdict) for row in results if row.rule}
    assert matched_rules == {(rule.name, rule.verdict) for rule in jobs.URL_RULES}
