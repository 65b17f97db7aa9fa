from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import frame, get_query_plan
from tierline.llm import queries
from tierline.llm.texts import TextBuffer
from tierline.llm.url_filter import BLOCK, GlobAutomaton, UrlRule, apply_url_rules

PAGE_SCHEMA = "page_id long, url string"
WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def glob_to_regex(glob: str) -> str:
    tokens = re.findall(r"\\.|\*\*|.", glob)
    return "".join(WILDCARDS.get(token) or re.escape(token[-1]) for token in tokens)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab/é*?\\", max_size=7), min_size=1, max_size=40),
    st.lists(st.text("ab/é*", max_size=20), max_size=12),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            -1,
        )
        for text in texts
    ]
    matches = GlobAutomaton(globs).first_matches(
        TextBuffer.of(pa.array(texts, pa.string()))
    )
    assert matches.tolist() == expected


def test_patterns_can_span_state_bitset_words():
    globs = [f"*.site{number}.test/{'x' * (number % 90)}/**" for number in range(500)]
    texts = [
        f".www.site{number}.test/{'x' * (number % 90)}/page" for number in range(501)
    ]
    matches = GlobAutomaton(globs).first_matches(TextBuffer.of(pa.array(texts)))
    assert matches.tolist() == [*range(500), -1]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # These URLs are synthetic test data.
    long_path = "/es/" + "x" * 500_000
    expected = [
        (
            "https://A.Example.ORG/es/X?q",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://a.net/b.com/de/?u=http://c.org/", "a.net", "/b.com/de/", None, "allow"),
        ("http://com/de/\n1", "com", "/de/\n1", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("http://big-casino.example.net", "big-casino.example.net", "", None, "block"),
        ("http://casino.example.org/", "casino.example.org", "/", "org/", "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = frame(spark, PAGE_SCHEMA, [(None, url) for url, *_ in expected])
    pages = pages.withColumns({"verdict": F.lit(1), "derived": F.lit("own")})
    result = apply_url_rules(pages, queries.URL_RULES).filter("derived = 'own'")
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_site_rules_match_literally_and_first_rule_wins_ties(spark):
    rules = [UrlRule.site(BLOCK, "a.test", "/*"), UrlRule.site("allow", "a.test", "/*")]
    pages = frame(spark, PAGE_SCHEMA, [(1, "http://a.test/*x"), (2, "http://a.test/x")])
    result = apply_url_rules(pages, rules).select("page_id", "verdict")
    assert_same_rows(result, [(1, "block"), (2, "allow")])


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(frame(spark, PAGE_SCHEMA, []), []).isEmpty()


def test_query_matches_reference_sql_without_reading_html_or_shuffling(
    spark, larger_folder
):
    result = queries.url_verdicts(spark, larger_folder)
    assert_matches_sql(result, queries.URL_VERDICTS_SQL, larger_folder)
    assert "html" not in get_query_plan(result) and "Exchange" not in get_query_plan(
        result
    )
