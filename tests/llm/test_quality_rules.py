"""Tests for text metrics against a reference implementation, and for cutoffs against exact binomial tails."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import pytest

from reelreach.llm import quality_rules as rules
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def binomial_cdf(trials, successes, p):
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(successes + 1)
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A ", "\n", "\r\n", "#é ", "🎬", "a b c d e "]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(300)]
    texts.append(" ".join([*"abcde", *map(str, range(40)), *"abcde"]))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = check_and_drop_conflicting_columns(
        rules.with_text_metrics(
            add_conflicting_columns(make_documents_df(spark, rows), "n_words")
        )
    ).to_pylist()
    assert len(actual) == len(rows)
    for row in actual:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row["text"] or ""
        )


def test_binomial_tails_are_exact_when_leading_terms_underflow(spark):
    tails_df = rules.binomial_tails(
        spark.createDataFrame([(0,), (7,), (900,), (10**6,)], "trials long"), 0.02
    )
    actual = {(trials, successes): p for trials, successes, p in sorted_rows(tails_df)}
    for trials, successes in [(0, 0), (7, 0), *[(900, k) for k in range(19)]]:
        assert actual[trials, successes] == pytest.approx(
            binomial_cdf(trials, successes, 0.02), rel=1e-9
        )
    assert actual[10**6, 20_000] == pytest.approx(0.502, abs=0.001)


def test_cutoffs_are_calibrated_per_stratum_and_generalize_to_unlabelled_documents(
    spark,
):
    rng = random.Random(1)

    def make_text(symbol_baseline, is_good):
        n_symbols = int(
            symbol_baseline * rng.uniform(0, 3)
            + (0 if is_good else 2 * symbol_baseline)
        )
        return f"{prose(rng, 30)} {'#' * n_symbols}"

    # Symbol counts overlap between good and bad documents, and code has many more symbols than prose.
    symbol_baselines = {None: 10, "code": 150, "rare": 10}
    doc_specs = [
        (lang, n % 4 > 0)
        for lang, count in ((None, 2400), ("code", 2400), ("rare", 80))
        for n in range(count)
    ]
    rows = [
        (n, make_text(symbol_baselines[lang], is_good), lang)
        for n, (lang, is_good) in enumerate(doc_specs)
    ]
    labels = [
        (n, int(is_good)) for n, (_, is_good) in enumerate(doc_specs) if n % 8 < 4
    ]
    metrics_df = spark.createDataFrame(
        rules.with_text_metrics(make_documents_df(spark, rows + rows[:50])).toArrow()
    )
    cutoffs_df = rules.calibrate_cutoffs(
        metrics_df, make_labels_df(spark, labels + labels[:50]), worth_of_good=0
    )

    cutoff_rows = cutoffs_df.collect()
    assert {(row.stratum, row.rule) for row in cutoff_rows} == set(
        product([None, "code"], rules.RULES)
    )
    for row in cutoff_rows:
        assert row.n_good == 900
        assert row.p_value == pytest.approx(binomial_cdf(900, row.good_rejected, 0.02))
        assert row.p_value <= 0.05 / (3 * len(rules.RULES))

    failed_rules_by_doc = dict(
        rules.with_rule_results(metrics_df, cutoffs_df)
        .select("doc_id", "failed_rules")
        .collect()
    )
    for row in (row for row in cutoff_rows if row.rule == "symbols"):
        rejected_counts = Counter(
            (doc_specs[n], n % 8 < 4)
            for n, failed in failed_rules_by_doc.items()
            if "symbols" in failed
        )
        assert rejected_counts[(row.stratum, True), True] == row.good_rejected
        assert rejected_counts[(row.stratum, True), False] <= 0.02 * 900
        assert rejected_counts[(row.stratum, False), False] > 0.3 * 300
    assert not any(
        failed for n, failed in failed_rules_by_doc.items() if doc_specs[n][0] == "rare"
    )


def test_filter_matches_rule_results_and_computes_metrics_once(spark):
    rng = random.Random(2)
    rows = [
        (n, prose(rng, 30) + " ###" * (n % 7 == 0) * 4, "north") for n in range(1200)
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows()).repartition(2)
    labels_df = make_labels_df(spark, [(n, int(n % 7 > 0)) for n in range(0, 1200, 2)])
    metrics_df = spark.createDataFrame(rules.with_text_metrics(docs_df).toArrow())
    rule_results_df = rules.with_rule_results(
        metrics_df, rules.calibrate_cutoffs(metrics_df, labels_df)
    )

    filtered_df = rules.filter_by_quality_rules(docs_df, labels_df)
    actual = sorted_rows(filtered_df)
    assert actual == sorted_rows(rule_results_df.filter("kept").select(docs_df.columns))
    assert len(actual) > 1000 and not any("#" in text for _, text, _, _ in actual)
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count(rules._WINDOW_PATTERN)
        == 1
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_falls_back_to_base_rules_with_insufficient_labels(spark, rows):
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "kept", "n_words")
    actual = check_and_drop_conflicting_columns(
        rules.filter_by_quality_rules(
            docs_df, make_labels_df(spark, [(-8, 1), (-8, None), (None, 0)])
        )
    )
    expected = [
        (*row, "kept", "n_words")
        for row in rows
        if not compute_expected_metrics(row[1] or "")[-1]
    ]
    assert Counter(sorted_rows(actual)) == Counter(expected)
