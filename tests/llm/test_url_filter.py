from __future__ import annotations

import random
import re

import numpy as np
import pytest

from scrubline.llm.bloom import build_bloom_cascade, in_cascade
from scrubline.llm.queries import url_verdicts
from scrubline.llm.url_filter import classify_urls
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_input_folder,
    create_df,
    lower_ascii,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples

PAGE_COLUMNS = ("page_id", "url")
RULE_SCHEMA = "verdict string, host string, path string"


def reference_url_filter(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = lower_ascii(host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_longest_matching_default_rule_takes_precedence(spark, tmp_path):
    cases = {
        "https://WWW.Example.com/en/a?b=/c#d": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/x://y": ("net", "/fr/x://y", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = url_verdicts(
        spark, write_input_folder(tmp_path, pages=table(enumerate(cases), PAGE_COLUMNS))
    )
    assert collect_tuples(result_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_rules", [1000, 200])
def test_verdicts_match_reference(spark, max_rules):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "é"], k=rng.randint(2, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4, 5))
        for _ in range(300)
    ]
    urls = [
        *EDGE_CASE_TEXTS,
        *("http://{}{}".format(*generate_host_and_path(5, 7)) for _ in range(2000)),
        f"x://{'a.' * 200_000}b/xy",
    ]
    result_df = classify_urls(
        create_df(spark, enumerate(urls), PAGE_COLUMNS),
        spark.createDataFrame(rules, RULE_SCHEMA),
        max_rules=max_rules,
    )
    assert collect_tuples(result_df.drop("url")) == [
        (page_id, *reference_url_filter(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_handles_malformed_rules_duplicate_pages_and_conflicting_columns(spark):
    rules = [
        ("block", "A.org", None),
        ("block", None, ""),
        (None, "b.org", "/"),
        ("maybe", "b.org", "/"),
    ]
    rows = [(1, "s://a.org"), (1, "s://a.org"), (None, "s://b.org/"), (2, None)]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGE_COLUMNS), "address", "questions", "host", "Verdict"
    )
    assert collect_tuples(
        classify_urls(pages_df, spark.createDataFrame(rules, RULE_SCHEMA)),
        "page_id",
        "rule",
        "verdict",
        "address",
    ) == [
        (None, None, "allow", "theirs"),
        *[(1, "a.org", "block", "theirs")] * 2,
        (2, None, "allow", "theirs"),
    ]
    assert (
        collect_tuples(
            classify_urls(pages_df, spark.createDataFrame([], RULE_SCHEMA), "block"),
            "verdict",
        )
        == [("block",)] * 4
    )
    assert (
        classify_urls(
            create_df(spark, [], PAGE_COLUMNS),
            spark.createDataFrame(rules, RULE_SCHEMA),
        ).count()
        == 0
    )


def test_bloom_cascade_corrects_first_level_false_positives(spark):
    all_keys_df = spark.range(200_000).selectExpr("id AS high", "-id AS low")
    levels = build_bloom_cascade(all_keys_df.filter("high % 10 = 0"), all_keys_df)
    keys = np.arange(200_000)
    assert len(levels) > 2 and levels[0].contains(keys, -keys).sum() > 20_000
    assert np.array_equal(in_cascade(levels, keys, -keys), keys % 10 == 0)
    assert sum(level.words.nbytes for level in levels) < 2 * 20_000
