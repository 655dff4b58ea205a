"""DuckDB reference SQL for the evaluation queries, using standard window functions."""

from scorewright.config import DATASETS, METRICS
from scorewright.queries.tables_sql import (
    ROUNDED_KS,
    decile_cdf_gaps,
    equal_count_deciles,
    metrics,
    roc_auc_by_group,
)

_GROUP_KEYS = "build_id, model_type, dataset"
_VALID_SCORES = "(FROM scored_rows WHERE actual IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"
_DECILES = equal_count_deciles(_VALID_SCORES, _GROUP_KEYS)

_QUANTILE_DECILES = f"""(
    SELECT *, row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY score, row_id) AS rising_rank,
        count(*) OVER (PARTITION BY {_GROUP_KEYS}) AS size,
        if(size = 1, 10, 11 - greatest(1, ceil(10 * (rising_rank - 1) / (size - 1))))::INT AS decile
    FROM {_VALID_SCORES}
)"""

_THRESHOLDS = f"""(
    SELECT DISTINCT {_GROUP_KEYS}, score AS threshold,
        (sum(actual) OVER so_far)::BIGINT AS true_pos,
        (sum(1 - actual) OVER so_far)::BIGINT AS false_pos,
        nullif(sum(actual) OVER whole, 0) AS positives,
        nullif(sum(1 - actual) OVER whole, 0) AS negatives
    FROM {_VALID_SCORES}
    WINDOW whole AS (PARTITION BY {_GROUP_KEYS}), so_far AS (PARTITION BY {_GROUP_KEYS} ORDER BY score DESC)
)"""

CONFUSION_COUNTS = f"""
SELECT {_GROUP_KEYS},
    count(*) FILTER (actual = 1 AND prediction = 1) AS true_pos,
    count(*) FILTER (actual = 0 AND prediction = 1) AS false_pos,
    count(*) FILTER (actual = 1 AND prediction = 0) AS false_neg,
    count(*) FILTER (actual = 0 AND prediction = 0) AS true_neg,
    avg((actual = prediction)::INT) AS accuracy
FROM scored_rows WHERE actual IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL
"""

_PRECISION_AND_RECALL = """
    coalesce(true_pos / nullif(true_pos + false_pos, 0), 0) AS precision_score,
    coalesce(true_pos / nullif(true_pos + false_neg, 0), 0) AS recall_score,
    coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1_score
"""


def _ks_table(deciles_sql: str, gap_expr: str) -> str:
    return f"""
    SELECT {_GROUP_KEYS}, decile, total, target, non_target, 100 * target / total AS pct_target,
        cum_target, cum_non_target, 100 * cum_target / nullif(positives, 0) AS dist_target,
        100 * cum_non_target / nullif(negatives, 0) AS dist_non_target,
        100 * {gap_expr} / pairs AS spread,
        pairs IS NOT NULL AND {gap_expr} = max({gap_expr}) OVER (PARTITION BY {_GROUP_KEYS}) AS is_ks
    FROM {decile_cdf_gaps(deciles_sql, _GROUP_KEYS)}
    """


def _ks_statistic(deciles_sql: str, gap_expr: str, ks_expr: str) -> str:
    max_gap_clause = f"ORDER BY {gap_expr} DESC, decile) FILTER (pairs IS NOT NULL"
    return f"""
    SELECT {_GROUP_KEYS}, {ks_expr} AS ks, first(decile {max_gap_clause}) AS ks_decile,
        first(lowest_score {max_gap_clause}) AS cutoff_score
    FROM {decile_cdf_gaps(deciles_sql, _GROUP_KEYS)} GROUP BY {_GROUP_KEYS}
    """


ROC_AUC = f"FROM {roc_auc_by_group(_VALID_SCORES, _GROUP_KEYS)}"

ROC_CURVE = f"""
SELECT {_GROUP_KEYS}, threshold, true_pos, false_pos,
    true_pos / positives AS tpr, false_pos / negatives AS fpr
FROM (FROM {_THRESHOLDS} UNION SELECT {_GROUP_KEYS}, NULL, 0, 0, positives, negatives FROM {_THRESHOLDS})
"""

EXACT_KS = f"""
SELECT {_GROUP_KEYS}, 100 * max(gap) / max(positives * negatives) AS ks,
    first(threshold ORDER BY gap DESC, threshold DESC) FILTER (gap IS NOT NULL) AS threshold
FROM (SELECT *, abs(true_pos * negatives - false_pos * positives) AS gap FROM {_THRESHOLDS})
GROUP BY {_GROUP_KEYS}
"""

ACCOUNT_LEVEL_AUC = f"""
WITH accounts AS (
    SELECT {_GROUP_KEYS}, account_id, max(score) AS score, max(actual) AS actual, count(*) AS size
    FROM {_VALID_SCORES} WHERE account_id IS NOT NULL GROUP BY {_GROUP_KEYS}, account_id
)
SELECT {_GROUP_KEYS}, positives + negatives AS accounts, positives AS positive_accounts,
    largest_account_rows, roc
FROM {roc_auc_by_group("accounts", _GROUP_KEYS)}
JOIN (SELECT {_GROUP_KEYS}, max(size) AS largest_account_rows FROM accounts GROUP BY ALL)
    USING ({_GROUP_KEYS})
"""

CONFUSION_MATRIX = f"""
SELECT {_GROUP_KEYS}, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([true_neg, false_pos, false_neg, true_pos]) AS total
FROM ({CONFUSION_COUNTS})
"""

CLASSIFICATION_METRICS = f"""
SELECT {_GROUP_KEYS}, true_pos + false_pos + false_neg + true_neg AS total, accuracy,
    {_PRECISION_AND_RECALL}
FROM ({CONFUSION_COUNTS})
"""

THRESHOLD_SWEEP = f"""
SELECT *, {_PRECISION_AND_RECALL}
FROM (
    SELECT {_GROUP_KEYS}, threshold_pct,
        count(*) FILTER (actual = 1 AND score > threshold_pct / 100) AS true_pos,
        count(*) FILTER (actual = 0 AND score > threshold_pct / 100) AS false_pos,
        count(*) FILTER (actual = 1 AND score <= threshold_pct / 100) AS false_neg,
        count(*) FILTER (actual = 0 AND score <= threshold_pct / 100) AS true_neg
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {_VALID_SCORES})
    GROUP BY ALL
)
"""

SCORE_DECILES = (
    f"SELECT {_GROUP_KEYS}, score_rank, row_id, score, decile FROM {_DECILES}"
)

QUANTILE_DECILES = (
    f"SELECT {_GROUP_KEYS}, rising_rank, row_id, score, decile FROM {_QUANTILE_DECILES}"
)

KS_TABLE = _ks_table(_DECILES, "abs(gap)")

SIGNED_KS_TABLE = _ks_table(_QUANTILE_DECILES, "gap")

KS_STATISTIC = _ks_statistic(_DECILES, "abs(gap)", ROUNDED_KS)

SIGNED_KS = _ks_statistic(_QUANTILE_DECILES, "gap", "100 * max(gap) / max(pairs)")

DECILE_LIFT = f"""
SELECT {_GROUP_KEYS}, decile, count(*) AS total, avg(score) AS mean_score, avg(actual) AS target_rate,
    avg(actual) / max(overall_rate) AS lift, max(rate_so_far / overall_rate) AS cum_lift
FROM (
    SELECT *, nullif(avg(actual) OVER (PARTITION BY {_GROUP_KEYS}), 0) AS overall_rate,
        avg(actual) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY decile) AS rate_so_far
    FROM {_DECILES}
)
GROUP BY ALL
"""

SEGMENT_METRICS = f"FROM {metrics(_VALID_SCORES, f'{_GROUP_KEYS}, service_region')}"

VALIDATE_MODELS = f"FROM {metrics(_VALID_SCORES, _GROUP_KEYS)}"

_METRIC_COLUMNS = ", ".join(
    f"max({metric}) FILTER (dataset = '{dataset}') AS {metric}_{dataset}"
    for dataset in DATASETS
    for metric in METRICS
)

METRICS_LEADERBOARD = f"""
SELECT build_id, model_type, {_METRIC_COLUMNS} FROM ({VALIDATE_MODELS}) GROUP BY ALL
"""

STABILITY_COUNTER = f"""
WITH measured AS (
    SELECT build_id, model_type, split_part(name, '_', 1) AS metric,
        split_part(name, '_', 2) AS dataset, value
    FROM ({METRICS_LEADERBOARD})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (build_id, model_type))))
)
SELECT build_id, model_type, metric, base.dataset AS baseline_dataset, base.value AS baseline_value,
    count(*) FILTER (
        coalesce(abs(base.value - other.value) > if(metric = 'ks', 3, 0.03::DOUBLE), true)
    )::INT AS counter
FROM measured AS base JOIN measured AS other USING (build_id, model_type, metric)
WHERE base.dataset != other.dataset
GROUP BY ALL
"""

CHAMPION_CHALLENGER = f"""
SELECT build_id, model_type, baseline_value, counter,
    CASE row_number() OVER (
        PARTITION BY build_id ORDER BY counter, baseline_value DESC NULLS LAST, model_type
    ) WHEN 1 THEN 'Champion' WHEN 2 THEN 'Challenger' ELSE '' END AS selected_model
FROM ({STABILITY_COUNTER})
JOIN (
    SELECT build_id, coalesce(nullif(lower(trim(selection_metric)), ''), 'ks') AS metric,
        coalesce(nullif(lower(trim(baseline_dataset)), ''), 'train') AS baseline_dataset
    FROM build_requests
) USING (build_id, metric, baseline_dataset)
"""

DECILE_MIGRATION = f"""
WITH deciled AS (FROM {equal_count_deciles(f"(SELECT DISTINCT * FROM {_VALID_SCORES})", _GROUP_KEYS)})
SELECT build_id, dataset, a.model_type AS model_a, b.model_type AS model_b,
    a.decile AS decile_a, b.decile AS decile_b, count(*) AS total,
    sum(a.actual)::BIGINT AS positives
FROM deciled AS a JOIN deciled AS b USING (build_id, dataset, row_id)
WHERE a.model_type < b.model_type
GROUP BY ALL
"""

TRAIN_CUTOFF_STABILITY = f"""
WITH cutoffs AS (
    SELECT build_id, model_type, list(lowest_score) FILTER (decile < 10) AS cutoffs
    FROM {decile_cdf_gaps(_DECILES, _GROUP_KEYS)} WHERE dataset = 'train'
    GROUP BY ALL HAVING count(*) = 10
),
banded AS (
    SELECT *, (1 + len([cutoff FOR cutoff IN cutoffs IF cutoff > score]))::INT AS band
    FROM {_VALID_SCORES} JOIN cutoffs USING (build_id, model_type)
)
SELECT {_GROUP_KEYS}, band, count(*) AS total,
    count(*) / sum(count(*)) OVER (PARTITION BY {_GROUP_KEYS}) AS row_share, avg(actual) AS target_rate
FROM banded GROUP BY {_GROUP_KEYS}, band
"""

SCORE_STABILITY_INDEX = f"""
WITH bands AS ({TRAIN_CUTOFF_STABILITY}),
shares AS (
    SELECT {_GROUP_KEYS}, band, size, total, coalesce(total, 0.5) / size AS share
    FROM (
        SELECT {_GROUP_KEYS}, sum(total)::BIGINT AS size, unnest(range(1, 11)) AS band
        FROM bands GROUP BY {_GROUP_KEYS}
    ) LEFT JOIN bands USING ({_GROUP_KEYS}, band)
)
SELECT build_id, model_type, later.dataset, later.size AS total,
    sum((later.share - train.share) * ln(later.share / train.share)) AS psi
FROM shares AS later JOIN shares AS train USING (build_id, model_type, band)
WHERE train.dataset = 'train' AND later.dataset != 'train'
    AND coalesce(later.total, train.total) IS NOT NULL
GROUP BY ALL
"""
