"""Quality rules whose cutoffs carry a statistical guarantee on the false rejection rate.

`with_text_metrics` computes the metrics, `calibrate_cutoffs` selects a cutoff per rule and stratum from
labelled documents, and `with_rule_results` applies the cutoffs. Calibration follows "Learn then Test"
(Angelopoulos et al., 2021). Only built-in Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelreach.llm.frames import (
    WORD_PATTERN,
    unique_column_name,
    checkpoint_and_release,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Extracts overlapping n-grams from single-spaced text: captures one in a lookahead, then advances by one word.
_WINDOW_PATTERN = rf"\G(?=({'[^ ]+ ' * REPEAT_WINDOW}))[^ ]+ "
# Each rule is a ratio of two metrics, and rejects documents whose ratio exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}
# The candidate cutoffs are fixed before any label is seen: a log2 grid with this many steps per doubling.
_STEPS_PER_DOUBLING = 32
_LOWEST_CUTOFF = 2**-5


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed over the full text. All counts are 0 for a null or blank text.

    - ``n_words`` and ``word_chars``: words, split on ASCII whitespace, and the code points in them.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_non_letters`` and ``n_capitals``: counted among those code points.
    - ``n_lines`` and ``n_dup_lines``: lines that contain a word, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a duplicated 5-gram, including its first occurrence.
    - ``base_failed``: true if there are fewer than 10 words, or more than 20% of them are in duplicated 5-grams.
    """
    (
        normalised_col,
        other_chars_col,
        lines_col,
        ngrams_col,
        sorted_ngrams_col,
        dup_starts_col,
    ) = temp_cols = [unique_column_name(docs, f"part_{n}") for n in range(6)]
    text = coalesce("text", lit(""))
    # Each intermediate gets its own column so it is evaluated once, and uses codegen unless it contains a lambda.
    intermediates = {
        normalised_col: _normalize_whitespace(text),
        other_chars_col: regexp_replace(normalised_col, "[a-z ]+", ""),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        ngrams_col: regexp_extract_all(normalised_col, lit(_WINDOW_PATTERN), 1),
        sorted_ngrams_col: _sort_windows_if_duplicated(col(ngrams_col)),
        dup_starts_col: _duplicate_window_starts(col(sorted_ngrams_col)),
    }
    for name, expr in intermediates.items():
        docs = docs.withColumn(name, expr)
    word_chars = length(replace(normalised_col, lit(" ")))
    counts = {
        "n_words": length(normalised_col) - word_chars,
        "word_chars": word_chars,
        "n_symbols": regexp_count(other_chars_col, lit(r"[#*$%&|<>]")),
        "n_non_letters": length(regexp_replace(other_chars_col, r"[\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(other_chars_col, lit(r"\p{Lu}")),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": coalesce(_count_covered_words(col(dup_starts_col)), lit(0)),
    }
    doc_metrics = docs.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return doc_metrics.drop(*temp_cols).withColumn("base_failed", base_failed)


def calibrate_cutoffs(
    doc_metrics: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.02,
    error_probability: float = 0.05,
    worth_of_good: float = 10,
) -> DataFrame:
    """Return ``stratum, rule, cutoff, n_good, good_rejected, bad_rejected, p_value`` for each certifiable rule.

    With probability ``1 - error_probability``, jointly over all strata and rules, no cutoff rejects more
    than the fraction ``max_false_rejection`` of its stratum's good documents that pass the base rules. All
    documents in ``labels`` (``doc_id, quality``; 1 is good) form the holdout set. Each cutoff gets an exact
    binomial test, with the significance level divided by the number of (stratum, rule) pairs (Bonferroni).
    Within a rule the risk is monotone, so its cutoffs form a fixed-sequence test that needs no further
    correction. The selected cutoff is the certified one that maximises
    ``bad_rejected - worth_of_good * good_rejected``, with ties going to the most permissive.

    A stratum with too few good labels gets no row, and null is treated as a regular stratum. Null labels are
    ignored. A duplicated document counts once per stratum, at its highest ratio, and is bad if any label is bad.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
        .filter(col("good").isNotNull())
    )
    passing_by_doc = doc_metrics.filter(~col("base_failed")).groupBy(
        "doc_id", _null_safe_key(stratum_col).alias("stratum")
    )
    cutoff_indices = passing_by_doc.agg(
        *[F.max(_cutoff_index(rule)).alias(rule) for rule in RULES]
    )
    holdout = cutoff_indices.join(doc_labels, "doc_id").unpivot(
        ["stratum", "good"], list(RULES), "rule", "level"
    )
    label_counts = [count_if("good").alias("good"), count_if(~col("good")).alias("bad")]
    histogram = checkpoint_and_release(
        holdout.groupBy("stratum", "rule", "level").agg(*label_counts), "histogram"
    )
    n_tests = max(histogram.select("stratum", "rule").distinct().count(), 1)

    rule_window = Window.partitionBy("stratum", "rule")
    above_cutoff_window = rule_window.orderBy("level").rowsBetween(
        1, Window.unboundedFollowing
    )
    candidates = histogram.withColumns(
        {
            "n_good": F.sum("good").over(rule_window),
            "good_rejected": coalesce(F.sum("good").over(above_cutoff_window), lit(0)),
            "bad_rejected": coalesce(F.sum("bad").over(above_cutoff_window), lit(0)),
        }
    )
    p_values = binomial_tails(
        candidates.select(col("n_good").alias("trials")).distinct(), max_false_rejection
    )
    certified = candidates.join(
        p_values.toDF("n_good", "good_rejected", "p_value"), ["n_good", "good_rejected"]
    ).filter(col("p_value") <= error_probability / n_tests)
    ranking_window = rule_window.orderBy(
        worth_of_good * col("good_rejected") - col("bad_rejected"), desc("level")
    )
    best = certified.withColumn("choice", row_number().over(ranking_window)).filter(
        col("choice") == 1
    )
    cutoff = F.pow(2.0, col("level") / _STEPS_PER_DOUBLING).alias("cutoff")
    stat_cols = ["n_good", "good_rejected", "bad_rejected", "p_value"]
    return checkpoint_and_release(
        best.select(col("stratum.value").alias("stratum"), "rule", cutoff, *stat_cols),
        "cutoffs",
    )


def with_rule_results(
    doc_metrics: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``failed_rules``, the rules whose cutoff a document exceeds, and the ``kept`` flag.

    ``kept`` is true if ``failed_rules`` is empty and ``base_failed`` is false. A ratio equal to its cutoff
    passes. In a stratum without cutoffs only the base rules apply.
    """
    join_key = unique_column_name(doc_metrics, "stratum")
    cutoffs_col = unique_column_name(doc_metrics, "limits")
    cutoffs_by_rule = struct(
        *[F.max(when(col("rule") == rule, col("cutoff"))).alias(rule) for rule in RULES]
    )
    # Checkpointing gives the table a known size, so Spark broadcasts it unless there are too many strata.
    stratum_cutoffs = checkpoint_and_release(
        cutoffs.groupBy(_null_safe_key("stratum").alias(join_key)).agg(
            cutoffs_by_rule.alias(cutoffs_col)
        ),
        "limits",
    )
    violations = [
        when(_rule_ratio(rule) > col(cutoffs_col)[rule], lit(rule)) for rule in RULES
    ]
    return (
        doc_metrics.withColumn(join_key, _null_safe_key(stratum_col))
        .join(stratum_cutoffs, join_key, "left")
        .withColumn("failed_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(join_key, cutoffs_col)
    )


def filter_by_quality_rules(
    docs: DataFrame, labels: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return the rows of ``docs`` that pass the rules calibrated on ``labels``, with their columns unchanged.

    Metrics for the labelled documents are computed first, so the corpus is filtered as it is scanned and
    is never materialised.
    """
    wrapped = docs.select(
        "doc_id", "text", col(stratum_col).alias("stratum"), struct("*").alias("row")
    )
    labelled_ids = checkpoint_and_release(
        labels.filter(col("quality").isNotNull()).select("doc_id").distinct(),
        "labelled",
    )
    holdout = checkpoint_and_release(
        with_text_metrics(wrapped.join(labelled_ids, "doc_id", "left_semi")).drop(
            "text", "row"
        ),
        "holdout",
    )
    rule_results = with_rule_results(
        with_text_metrics(wrapped),
        calibrate_cutoffs(holdout, labels, "stratum"),
        "stratum",
    )
    # Avoid a filter: predicate pushdown would move it below the metrics and recompute each intermediate per use.
    return rule_results.select(inline(when(col("kept"), array("row"))))


def binomial_tails(trials: DataFrame, probability: float) -> DataFrame:
    """Return ``trials, successes, p_value``: the exact binomial CDF, up to the expected number of successes.

    Each term is derived from the previous one by a ratio, and the ratios are accumulated in log space.
    """
    n, k = col("trials"), col("successes")
    terms = trials.select(
        "trials", explode(sequence(lit(0), floor(n * probability))).alias("successes")
    )
    log_first_term = n * math.log1p(-probability)
    odds = probability / (1 - probability)
    cumulative_window = Window.partitionBy("trials").orderBy("successes")
    log_pmf = F.sum(
        when(k == 0, log_first_term).otherwise(log((n - k + 1) / k * odds))
    ).over(cumulative_window)
    return terms.withColumn("term", exp(log_pmf)).select(
        n, k, F.sum("term").over(cumulative_window).alias("p_value")
    )


def _null_safe_key(col_name: str) -> Column:
    """Wrap the column in a struct so that nulls compare equal in joins."""
    return struct(col(col_name).alias("value"))


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(denominator, lit(1))


def _cutoff_index(rule: str) -> Column:
    """Return the grid index of the lowest candidate cutoff that the document passes."""
    nearest = F.round(
        _STEPS_PER_DOUBLING * log2(greatest(_rule_ratio(rule), lit(_LOWEST_CUTOFF)))
    )
    return (
        nearest
        + (_rule_ratio(rule) > F.pow(2.0, nearest / _STEPS_PER_DOUBLING)).cast("int")
    ).cast("int")


def _normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace so that every word is followed by exactly one space."""
    for separator in "\t\n\v\f\r":
        text = replace(text, lit(separator), lit(" "))
    return ltrim(regexp_replace(concat(text, lit(" ")), "  +", " "))


def _sort_windows_if_duplicated(ngrams: Column) -> Column:
    """Return ``window, start`` structs sorted by n-gram text, or null in the common case of no duplicates."""
    indexed = arrays_zip(
        ngrams.alias("window"), sequence(lit(1), size(ngrams)).alias("start")
    )
    return when(size(array_distinct(ngrams)) < size(ngrams), sort_array(indexed))


def _duplicate_window_starts(sorted_ngrams: Column) -> Column:
    """Return the ascending start positions of the n-grams that equal a neighbour in sorted order."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_ngram, next_ngram = (
            get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

    return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)
