"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule divides a text metric by its conventional limit, and a document's *severity* is the
largest of these ratios. The severity cutoff is then calibrated per stratum on labelled documents
("Learn then Test", Angelopoulos et al., 2021). The rules and candidate cutoffs are fixed in
advance, so all labels can be used as holdout data. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.llm import frames
from scorewright.llm.binomial import lower_tail
from scorewright.operators.lookup import lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# SQL expressions over the ``text_statistics`` columns, mapped to their conventional upper limits.
RULES = {
    "try_divide(n_symbols, n_words)": 0.1,
    "try_divide(n_dup_lines, n_lines)": 0.3,
    "try_divide(n_repeat_words, n_words)": 0.3,
    "try_divide(n_capitals, word_chars)": 0.3,
    "try_divide(word_chars, n_words)": 10.0,
}

# Candidate cutoffs, from 0.25 to 64 times the conventional limits.
CUTOFFS = tuple(2 ** (step / 4) for step in range(-8, 25))

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class RiskTolerance:
    """The maximum false rejection rate and the confidence level at which it is guaranteed.

    With probability ``confidence``, no stratum rejects more than ``false_rejection`` of its good
    documents. This assumes the labelled documents are a random sample of their stratum, and applies
    only to documents that pass the fixed base rule.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise InputError(
                "false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    risk: RiskTolerance = RiskTolerance(),
    rules: Mapping[str, float] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Return ``doc_id``, text statistics, and the filter decision and its inputs for each row.

    ``base_failed`` flags texts that are null, empty, too short or mostly repetition. Any other text
    is ``kept`` unless its ``severity`` exceeds its stratum's ``cutoff``. A stratum with too few
    labels to certify a cutoff gets a null cutoff and rejects nothing on severity.

    Label 1 is good and 0 is bad; other values and labels with a null id are ignored, and conflicts
    resolve to good. Null is treated as its own stratum. Duplicate rows each get a decision but
    count as one observation during calibration. Other columns are ignored.
    """
    stats = docs.select(
        frames.as_column(id_col).alias("doc_id"),
        F.struct(frames.as_column(stratum).alias("name")).alias("stratum"),
        F.inline(F.array(text_statistics(text_col))),
    )
    num_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    severity = F.greatest(
        F.lit(0.0), *[F.expr(rule) / limit for rule, limit in rules.items()]
    )
    stats = runtime.materialize_as_parquet(stats).withColumns(
        {"base_failed": (num_words < MIN_WORDS) | is_repetitive, "severity": severity}
    )

    label = frames.as_column(label_col).try_cast("double")
    labels_by_doc = labels.filter(label.isin(0, 1)).groupBy(
        frames.as_column(id_col).alias("doc_id")
    )
    holdout = (
        stats.filter(~F.col("base_failed"))
        .join(labels_by_doc.agg(F.bool_or(label == 1).alias("good")), "doc_id")
        .select("doc_id", "stratum", "severity", "good")
        .distinct()
    )
    cutoffs = runtime.materialize_as_parquet(
        choose_cutoffs(certify_cutoffs(holdout, risk))
    )
    exceeds_cutoff = F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False))
    return lookup(
        stats, cutoffs, ["stratum"], frames.estimate_size_bytes(cutoffs)
    ).withColumns(
        {
            "kept": ~F.col("base_failed") & ~exceeds_cutoff,
            "stratum": F.col("stratum.name"),
        }
    )


def certify_cutoffs(
    holdout: DataFrame, risk: RiskTolerance = RiskTolerance()
) -> DataFrame:
    """Test every candidate cutoff per stratum, given holdout rows of (stratum, severity, good).

    ``p_value`` is the exact binomial probability of at most the observed false rejections if their
    true rate were at the limit; it is significant exactly when the Clopper-Pearson upper bound is
    below the limit. The significance level is split equally across strata (Bonferroni). Within a
    stratum, fixed-sequence testing from lenient to strict needs no further correction: a cutoff is
    ``certified`` if it and all preceding cutoffs pass.
    """
    is_good, cutoff = F.col("good"), F.col("cutoff")
    candidates = F.lit(list(CUTOFFS))
    max_exceeded = F.array_max(
        F.filter(candidates, lambda value: value < F.col("severity"))
    )
    histogram = holdout.groupBy(
        "stratum", "good", max_exceeded.alias("exceeded")
    ).count()
    histogram = runtime.materialize_as_parquet(histogram)
    num_strata = histogram.select("stratum").distinct().count()

    def count_documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_rejected = F.col("exceeded") >= cutoff
    outcomes = (
        histogram.withColumn("cutoff", F.explode(candidates))
        .groupBy("stratum", "cutoff")
        .agg(
            count_documents(is_good).alias("n_good"),
            count_documents(is_good & is_rejected).alias("good_rejected"),
            count_documents(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    p_value = lower_tail(F.col("good_rejected"), F.col("n_good"), risk.false_rejection)
    cumulative_window = Window.partitionBy("stratum").orderBy(cutoff.desc())
    alpha = (1 - risk.confidence) / max(num_strata, 1)
    test_results = outcomes.withColumn("p_value", p_value)
    return test_results.withColumn(
        "certified", F.max("p_value").over(cumulative_window) <= alpha
    )


def choose_cutoffs(test_results: DataFrame) -> DataFrame:
    """Select each stratum's certified cutoff with the fewest holdout errors, or the median of ties.

    The guarantee holds for all certified cutoffs simultaneously, so it need not be the strictest.
    """
    gain = F.col("bad_rejected") - F.col("good_rejected")
    gain_rank = F.rank().over(Window.partitionBy("stratum").orderBy(gain.desc()))
    best = (
        test_results.filter("certified")
        .withColumn("place", gain_rank)
        .filter("place = 1")
    )
    return best.groupBy("stratum").agg(
        F.percentile_approx("cutoff", 0.5).alias("cutoff")
    )


def text_statistics(text: str | Column) -> Column:
    """Return a struct of word, line and character counts, all 0 for null text.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    word trigram that occurs more than once.
    """

    def compute_counts(parsed: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(parsed.text, f"[^{char_class}]+", ""))

        counts = {
            "n_words": F.size(parsed.words),
            "word_chars": F.length(F.concat_ws("", parsed.words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
            "n_lines": F.size(parsed.lines),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    valid_text = frames.to_valid_text(text)
    words = F.array_remove(F.split(valid_text, f"[{_SPACE}]+"), "")
    lines = F.filter(F.split(valid_text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return _let(
        F.struct(valid_text.alias("text"), words.alias("words"), lines.alias("lines")),
        compute_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams.

    Sorting a text's trigrams makes duplicates adjacent, which avoids a shuffle or a nested scan.
    """

    def build_trigram(start: Column) -> Column:
        content = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(content.alias("content"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            previous = F.get(trigrams, idx - 1)
            following = F.get(trigrams, idx + 1)
            return (trigram.content == previous.content) | (
                trigram.content == following.content
            )

        duplicates = F.filter(trigrams, is_duplicate)
        positions = F.transform(
            duplicates, lambda trigram: F.sequence(trigram.start, trigram.start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(
        F.size(words) > 3, _let(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per lambda call."""
    return F.transform(F.array(value), body)[0]
