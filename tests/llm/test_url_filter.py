"""Test URL rules against SQL, features against hand-computed values, and boosted trees on held-out data."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.llm.jobs import URL_RULES, url_filtering
from tallgrove.llm.sql import URL_RULE_MATCHES
from tallgrove.llm.sql_boosting import BoostingConfig, fit_boosted_trees
from tallgrove.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tallgrove.llm.urls import extract_host, lexical_features, extract_path
from tests.llm.support import (
    assert_agrees_with_sql,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support import get_physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"


def test_job_matches_reference_sql_and_runs_in_jvm_without_shuffle(spark, small_tables):
    result_df = url_filtering(spark, small_tables)
    assert_agrees_with_sql(result_df, small_tables, URL_RULE_MATCHES)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "UDF", "Exchange", "RDD")
    )
    for row in result_df.collect():
        assert row.verdict == URL_RULES.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/1?x=/de/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, None),
        "://com/de/http://x.org/": ("com", "/de/http://x.org/", "com/de/", BLOCK),
        "http://É.org:80/\n": ("É.org:80", "/\n", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_df_with_conflicting_columns(
            spark, [(url,) for url in expected], "url string"
        ),
        URL_RULES,
    )
    assert {url: tuple(rest) for url, *rest in result_df.collect()} == expected


def test_lexical_features_for_valid_and_null_urls(spark):
    url, url_col = "http://a-1.b.info/x/y%20.html?p=1&q=22#z", F.col("url")
    features = lexical_features(url_col, extract_host(url_col), extract_path(url_col))
    url_features, null_features = (
        create_local_dataframe(spark, [(url,), (None,)], "url string")
        .withColumns(features)
        .drop("url")
        .collect()
    )
    url_entropy, host_entropy = (
        -sum(
            text.count(char) / len(text) * math.log2(text.count(char) / len(text))
            for char in set(text)
        )
        for text in (url, "a-1.b.info")
    )
    assert list(url_features) == pytest.approx(
        [40, 10, 3, 2, 6 / 40, 1, 1, 1, url_entropy, host_entropy, 2, 4, 4]
    )
    assert set(null_features) == {0}


def test_stump_leaf_values_equal_newton_step(spark):
    train_df = create_local_dataframe(
        spark, [(0, 0, False)] * 6 + [(1, 1, True)] * 6, "x int, twin int, y boolean"
    )
    (tree,) = fit_boosted_trees(
        train_df, ["x", "twin"], "y", BoostingConfig(trees=1, depth=2, learning_rate=1)
    ).trees
    assert tree.splits == {1: ("x", 0.0)}
    assert [tree.values[2], tree.values[3]] == pytest.approx([-3 / 2.5, 3 / 2.5])


def test_trees_learn_feature_interaction(spark):
    rng = random.Random(5)

    def generate_labelled_url(index: int) -> tuple[str, bool]:
        is_deep = rng.random() < 0.6
        has_parameters = rng.random() < 0.4
        tld = rng.choice(["com", "xyz"])
        path = (
            "/".join(generate_text(index, 5 if is_deep else 1).split())
            + "?a=b&c=d&e=f" * has_parameters
        )
        return (
            f"http://site{index}.{tld}/{path}",
            is_deep != has_parameters and tld == "xyz",
        )

    rows = [generate_labelled_url(index) for index in range(1_500)]
    model = fit_url_model(
        make_df_with_conflicting_columns(spark, rows[:1_000], LABELLED_SCHEMA),
        BoostingConfig(trees=6),
        max_fit_rows=600,
    )
    predictions = classify_urls(
        make_df_with_conflicting_columns(spark, rows[1_000:], LABELLED_SCHEMA),
        {},
        model,
        ["blocked"],
    ).collect()
    assert (
        sum(row.blocked == (row.verdict == BLOCK) for row in predictions) / 500 > 0.97
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([(None, True), ("http://a/", None)], BLOCK)]
)
def test_classifies_edge_case_urls_with_empty_or_single_class_labels(
    spark, labels, verdict
):
    model = fit_url_model(
        make_df_with_conflicting_columns(spark, labels, LABELLED_SCHEMA)
    )
    urls_df = make_df_with_conflicting_columns(
        spark, [(None,), ("",), ("",), ("http://a.b/" + "x/" * 100_000,)], "url string"
    )
    assert [row.verdict for row in classify_urls(urls_df, {}, model).collect()] == [
        verdict
    ] * 4
    assert classify_urls(urls_df.limit(0), URL_RULES, model).count() == 0
