"""Tests that the glob automaton agrees with regexes and the longest rule takes precedence."""

import random
import re

import pyarrow as pa

from catchment.llm.queries import URL_RULES, url_verdicts
from catchment.llm.url_filter import ALLOW, BLOCK, GlobAutomaton, Rule, classify_urls
from catchment.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_sorted


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    )
    verdicts_df = classify_urls(pages_df, rules, **options)
    return collect_sorted(verdicts_df, "host", "path", "rule", "verdict", key="page_id")


def test_glob_automaton_matches_regex_across_bitset_words():
    rng = random.Random(1)
    wildcard_to_regex = {"*": "[^/]*", "**": ".*", "?": "[^/]"}
    for _ in range(20):
        tokens = ["a", "b", "é", "/", "?", "*a", "**b", "*/", "*?"]
        globs = ["".join(rng.choices(tokens, k=rng.randint(2, 7))) for _ in range(60)]
        globs += ["a" * 150 + "*", "", "b**"]
        texts = [
            "".join(rng.choices("abé/😀", k=rng.randint(0, 8))) for _ in range(300)
        ]
        texts += ["a" * 149, "a" * 151]
        patterns = [
            re.sub(r"\*+|\?", lambda m: wildcard_to_regex[m[0]], glob) for glob in globs
        ]
        expected = [
            next(
                (i for i, p in enumerate(patterns) if re.fullmatch(p, text)), len(globs)
            )
            for text in texts
        ]
        assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == expected


def test_site_rules_on_edge_cases(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?a#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
        "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, ALLOW),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "a://b.com/fr/\n://c.org/": ("b.com", "/fr/\n://c.org/", "com/fr/", ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert collect_url_verdicts(spark, cases, URL_RULES) == list(cases.values())


def test_tied_rules_block_and_unmatched_urls_use_default(spark):
    rules = [Rule("shop", "**shop**", ALLOW), Rule("bets", "*bet?*/**", BLOCK)]
    long_url = "http://a.net/" + "x" * 20_000 + "shop"
    actual = collect_url_verdicts(
        spark, ["http://bets.net/shop", long_url, "x://y/bets/"], rules, default="ask"
    )
    assert [row[2:] for row in actual] == [
        ("bets", BLOCK),
        ("shop", ALLOW),
        (None, "ask"),
    ]
    assert collect_url_verdicts(spark, ["http://a/"], []) == [("a", "/", None, ALLOW)]


def test_query_matches_reference_sql(spark, sample):
    sample.answers.check("url_verdicts", url_verdicts(spark, sample.extracts))
