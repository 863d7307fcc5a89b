"""Rule-based URL filtering, with a fallback to gradient-boosted trees on lexical features when no rule matches.

All logic, including training, uses DataFrame expressions. Filtering requires no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import cached
from tallgrove.llm.frames import bounded_sample, uniform_hash
from tallgrove.llm.sql_boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from tallgrove.llm.urls import (
    extract_host,
    lexical_features,
    extract_path,
    extract_suffix,
)

ALLOW, BLOCK = "allow", "block"

# Keywords that, as a whole hostname token, usually indicate gambling, adult content, drugs, spam or tracking.
ABUSE_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("cialis", "pills", "viagra"),
    *("phishing", "spam", "warez"),
    *("ads", "adserver", "popunder"),
)

_MAX_SUFFIXES = 200


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the relative frequency and block rate of the most common suffixes in the labelled URLs."""

    trees: BoostedTrees
    suffix_shares: Mapping[str, float]
    suffix_block_rates: Mapping[str, float]
    block_rate: float


def apply_rules(
    urls: DataFrame, rules: Mapping[str, str], key: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``key`` columns, ``url``, ``host``, ``path``, matching ``rule`` and its ``verdict``.

    ``rules`` maps ``host/path`` to 'allow' or 'block'. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match takes precedence, with ties broken by rule order. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is '{ALLOW}' or '{BLOCK}'")
    url = F.col("url").cast("string")
    host = F.col("host")
    path = F.col("path")

    def match_rule(rule: str) -> Column:
        domain, slash, prefix = rule.partition("/")
        return F.when(
            ((host == domain) | host.endswith(f".{domain}"))
            & path.startswith(slash + prefix),
            rule,
        )

    matched_rule = F.coalesce(
        *map(match_rule, sorted(rules, key=len, reverse=True)),
        F.lit(None).cast("string"),
    )
    parsed_df = urls.select(
        *key,
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return parsed_df.withColumn("rule", matched_rule).withColumn(
        "verdict", _lookup_or_default(rules, F.col("rule"), None).cast("string")
    )


def generate_weak_labels(
    urls: DataFrame, rules: Mapping[str, str], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate heuristic training labels for unlabelled URLs, returning ``url`` and ``blocked``.

    A URL is labelled blocked if its host contains a token in ``abuse_words``, and otherwise not blocked if a rule
    allows it. URLs blocked only by a rule are excluded, because a section of a site may be unwanted regardless of
    its lexical features.
    """
    host_tokens = F.split("host", "[^a-z]+")
    is_abusive = F.arrays_overlap(
        host_tokens, F.lit(list(abuse_words)).cast("array<string>")
    )
    labelled_df = apply_rules(urls, rules).withColumn("blocked", is_abusive)
    return labelled_df.filter(F.col("blocked") | (F.col("verdict") == ALLOW)).select(
        "url", "blocked"
    )


def fit_url_model(
    labelled_df: DataFrame,
    boosting_config: BoostingConfig = BoostingConfig(),
    max_fit_rows: int = 200_000,
    seed: int = 42,
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked`` label, using a seeded sample of at most ``max_fit_rows`` rows.

    Unlabelled rows are dropped and the rest are deduplicated. With no training rows, the model allows every URL.
    """
    url = F.col("url").cast("string")
    deduped_df = (
        labelled_df.select(url.alias("url"), F.col("blocked").cast("boolean"))
        .dropna(subset="blocked")
        .distinct()
    )
    sample_df = bounded_sample(
        deduped_df, uniform_hash(seed, "url", "blocked"), max_fit_rows
    )
    with cached(
        sample_df.withColumns({"host": extract_host(url), "path": extract_path(url)})
    ) as train_df:
        count_exprs = F.count("*").alias("n_rows"), F.count_if("blocked")
        n_rows, n_blocked = train_df.select(*count_exprs).first()
        suffix_counts_df = train_df.groupBy(
            extract_suffix(F.col("host")).alias("suffix")
        ).agg(*count_exprs)
        top_suffixes = (
            suffix_counts_df.orderBy(F.desc("n_rows"), "suffix")
            .limit(_MAX_SUFFIXES)
            .collect()
        )
        block_rate = n_blocked / max(n_rows, 1)
        suffix_stats = (
            {suffix: count / n_rows for suffix, count, _ in top_suffixes},
            # Smooth towards the overall rate with a pseudocount of 20 to limit target leakage for rare suffixes.
            {
                suffix: (blocked + 20 * block_rate) / (count + 20)
                for suffix, count, blocked in top_suffixes
            },
            block_rate,
        )
        features = _build_features(*suffix_stats)
        return UrlModel(
            fit_boosted_trees(
                train_df.withColumns(features), [*features], "blocked", boosting_config
            ),
            *suffix_stats,
        )


def classify_urls(
    urls: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    key: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the columns of :func:`apply_rules` plus the model's ``block_probability``, with a verdict for every row.

    If no rule matches, a URL is blocked when its probability is strictly greater than ``threshold``. A URL that is
    null or has no ``://`` has an empty host and path and is classified by the model. Long URLs are not truncated,
    duplicate rows get identical results, and empty input produces empty output.
    """
    rule_matches_df = apply_rules(urls, rules, key)
    features = _build_features(
        model.suffix_shares, model.suffix_block_rates, model.block_rate
    )
    scored_df = rule_matches_df.withColumns(features).select(
        *rule_matches_df.columns, model.trees.probability().alias("block_probability")
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _build_features(
    suffix_shares: Mapping[str, float],
    suffix_block_rates: Mapping[str, float],
    block_rate: float,
) -> dict[str, Column]:
    suffix = extract_suffix(F.col("host"))
    return {
        **lexical_features(F.col("url"), F.col("host"), F.col("path")),
        "suffix_share": _lookup_or_default(suffix_shares, suffix, 0.0),
        "suffix_block_rate": _lookup_or_default(suffix_block_rates, suffix, block_rate),
    }


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))
