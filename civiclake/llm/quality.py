"""Document quality filters with a statistical guarantee on the false rejection rate.

Two fixed rules reject documents that are too short or too repetitive. Cutoffs for the other rules
are calibrated per stratum on labelled documents using Learn-then-Test (Angelopoulos et al., 2021):
every combination of cutoffs in a predefined grid is checked with an exact binomial test. The
guarantee holds simultaneously for all combinations that pass, so selecting the most accurate one
does not weaken it.

The error budget is split equally across strata. Half of each stratum's budget covers all
combinations with a Bonferroni correction. The other half covers the combinations that tighten all
rules in lockstep: their rejection sets are nested, so they form a fixed-sequence test that needs no
further correction and certifies cutoffs with fewer than half as many labels.

Only built-in Spark expressions are used, and signals are computed without shuffling any text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.llm.corpus import saved

MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 10, 20, 5

# SQL metric for each tunable rule. A document violates the rule if the metric exceeds its cutoff.
QUALITY_METRICS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}

# Candidate cutoffs for each rule. Calibration may also leave a rule disabled.
CUTOFF_GRID = {
    "symbols_per_word": (1.0, 0.3, 0.1),
    "repeated_line_share": (0.7, 0.5, 0.3),
    "mean_word_length": (20.0, 14.0, 10.0),
    "capital_share": (0.6, 0.4, 0.2),
    "digit_share": (0.6, 0.4, 0.2),
}


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: the false rejection guarantee and the grid of candidate cutoffs.

    With probability ``confidence`` over the labelled sample, the calibrated rules together reject
    at most ``max_false_rejection`` of the good documents that pass the fixed rules, in every
    stratum. This assumes the labelled documents are a random sample of their stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    grid: Mapping[str, Sequence[float]] = field(default_factory=CUTOFF_GRID.copy)


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the quality signals, ``broken_rules`` and ``kept`` flag for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, which is 1 for a good document and 0 for a bad one.
    Null or blank text has no words and is rejected; long text is not truncated. Null is treated as
    a separate stratum. A metric equal to its cutoff passes. Duplicate rows and rows with a null id
    are evaluated normally. Other columns are ignored, and empty input returns no rows.
    """
    signals = saved(compute_quality_signals(docs, stratum)).rows
    return apply_cutoffs(signals, calibrate_cutoffs(signals, labels, risk))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    labelled_docs = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    cutoffs = calibrate_cutoffs(
        compute_quality_signals(labelled_docs, stratum), labels, risk
    )
    signals = compute_quality_signals(docs, stratum, struct("*").alias("row"))
    return apply_cutoffs(signals, cutoffs).filter("kept").select("row.*")


def compute_quality_signals(
    docs: DataFrame, stratum: str = "lang", *extra_cols: Column
) -> DataFrame:
    """Compute per-document quality signals, and flag fixed-rule failures as ``base_failed``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` is the
    number of words covered by 5-grams that occur more than once in the text.
    """
    text = coalesce("text", lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit(r"\d")),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    # The generator blocks predicate pushdown, which would otherwise compute the counts twice.
    count_cols = inline(zip_with(array(words), array(lines), compute_counts))
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    signals = docs.select(
        "doc_id", col(stratum).alias("stratum"), *extra_cols, count_cols
    )
    return signals.withColumn("base_failed", expr(failed_expr))


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Select ``cutoffs`` for each ``stratum`` and return them with calibration statistics.

    The statistics are ``good`` (documents labelled good), ``tolerated`` (false rejections the test
    allows), ``good_rejected`` and ``bad_rejected``. The certified candidate with the fewest
    misclassifications is selected, with ties broken by fewest enabled rules, then by strictness.
    A stratum with too few labels to certify any candidate is omitted and uses only the fixed rules.
    Null labels are ignored, and a document with multiple labels is good if any of them is good.
    """
    grid = {rule: sorted(cutoffs, reverse=True) for rule, cutoffs in risk.grid.items()}
    n_candidates = prod(len(cutoffs) + 1 for cutoffs in grid.values())
    cell_counts = saved(_count_labels_by_cell(signals, labels, grid)).rows
    strata = cell_counts.groupBy("stratum").agg(F.sum("good").alias("good"))
    alpha = (1 - risk.confidence) / (2 * max(strata.count(), 1))
    error_limits = strata.select(
        col("stratum").alias("tested"),
        "good",
        *aliased_exprs(
            on_ladder=max_allowed_errors(col("good"), risk.max_false_rejection, alpha),
            elsewhere=max_allowed_errors(
                col("good"), risk.max_false_rejection, alpha / n_candidates
            ),
        ),
    )

    # `choice` is a mixed-radix candidate id: each digit is one rule's strictness (0 = disabled).
    digits, place_value = {}, 1
    for rule, cutoffs in grid.items():
        digits[rule] = f"int(choice div {place_value} % {len(cutoffs) + 1})"
        place_value *= len(cutoffs) + 1
    is_rejected = " OR ".join(f"{digits[rule]} > {rule}" for rule in grid)
    n_enabled_rules = " + ".join(f"sign({digit})" for digit in digits.values())
    max_strictness = f"greatest(0, {', '.join(digits.values())})"
    in_fixed_sequence = " AND ".join(
        f"{digits[rule]} = least({max_strictness}, {len(grid[rule])})" for rule in grid
    )
    cutoff_entries = ", ".join(
        f"{literal(rule)}, get(array({', '.join(map(literal, cutoffs))}), {digits[rule]} - 1)"
        for rule, cutoffs in grid.items()
    )
    result_struct = f"struct(map({cutoff_entries}) AS cutoffs, good, tolerated, good_rejected, bad_rejected)"
    sort_key = f"struct(good_rejected - bad_rejected, {n_enabled_rules}, -choice)"
    best_candidates = (
        cell_counts.selectExpr(
            "*", f"explode(sequence(0, {n_candidates - 1})) AS choice"
        )
        .groupBy("stratum", "choice")
        .agg(
            *aliased_exprs(
                good_rejected=f"sum(if({is_rejected}, good, 0))",
                bad_rejected=f"sum(if({is_rejected}, bad, 0))",
            )
        )
        .join(error_limits, expr("stratum <=> tested"))
        .withColumn("tolerated", expr(f"if({in_fixed_sequence}, on_ladder, elsewhere)"))
        .filter("good_rejected <= tolerated")
        .groupBy("stratum")
        .agg(*aliased_exprs(best=f"min_by({result_struct}, {sort_key})"))
    )
    return saved(best_candidates.select("stratum", "best.*")).rows


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``broken_rules`` and ``kept`` to ``signals`` using cutoffs from ``calibrate_cutoffs``."""
    rule_checks = ", ".join(
        f"if({metric} > cutoffs[{literal(rule)}], {literal(rule)}, NULL)"
        for rule, metric in QUALITY_METRICS.items()
    )
    stratum_cutoffs = cutoffs.selectExpr("stratum AS tuned", "cutoffs")
    return (
        signals.join(stratum_cutoffs, expr("stratum <=> tuned"), "left")
        .withColumn("broken_rules", expr(f"concat_ws(',', {rule_checks})"))
        .withColumn("kept", expr("NOT base_failed AND broken_rules = ''"))
        .drop("tuned", "cutoffs")
    )


def max_allowed_errors(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    With up to k errors, the exact (Clopper-Pearson) upper bound on the error rate is at most
    ``rate``. Terms are summed in log space because the leading ones underflow for large samples.
    """

    def make_state(log_pmf: Column, log_cdf: Column, errors: Column) -> Column:
        return struct(
            log_pmf.alias("term"),
            log_cdf.alias("tail"),
            errors.cast("long").alias("errors"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + F.log((trials - k) / (k + 1) * rate / (1 - rate))
        log_cdf = greatest(log_pmf, acc.tail) + log1p(exp(-F.abs(log_pmf - acc.tail)))
        return make_state(
            log_pmf, log_cdf, when(acc.tail <= log(alpha), k).otherwise(acc.errors)
        )

    log_p_zero = trials * log(1 - rate)
    k_values = sequence(lit(0).cast("long"), floor(trials * rate))
    return aggregate(
        k_values,
        make_state(log_p_zero, log_p_zero, lit(-1)),
        update_state,
        lambda acc: acc.errors,
    )


def _count_labels_by_cell(
    signals: DataFrame, labels: DataFrame, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Count good and bad documents by stratum and by the number of cutoffs passed per rule."""
    doc_labels = labels.groupBy("doc_id").agg(
        *aliased_exprs(is_good="max(int(quality)) > 0")
    )
    pass_counts = {
        rule: " + ".join(
            f"int({QUALITY_METRICS[rule]} <= {literal(cutoff)})" for cutoff in cutoffs
        )
        for rule, cutoffs in grid.items()
    }
    return (
        signals.filter("NOT base_failed")
        .select("doc_id", "stratum", *aliased_exprs(**pass_counts))
        .join(doc_labels, "doc_id")
        .distinct()
        .groupBy("stratum", *grid)
        .agg(*aliased_exprs(good="count_if(is_good)", bad="count_if(NOT is_good)"))
    )


def _count_repeated_words(words: Column) -> Column:
    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(WINDOW))

        return aggregate(
            transform(starts, non_overlapping_length), lit(0), lambda acc, n: acc + n
        )

    n_ngrams = size(words) - WINDOW + 1
    starts = sequence(lit(0), n_ngrams - 1)
    # Distinct hashes imply distinct n-grams, so most documents can skip the sort.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    all_distinct = (n_ngrams < 2) | (size(array_distinct(hashes)) == n_ngrams)
    sorted_ngrams = sort_array(transform(starts, to_ngram_struct))
    return when(all_distinct, 0).otherwise(
        _evaluate_once(
            _evaluate_once(sorted_ngrams, find_duplicate_starts), count_covered_words
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once rather than per array element."""
    return transform(array(value), func)[0]
