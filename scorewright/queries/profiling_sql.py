"""DuckDB reference SQL for the profiling queries."""

from scorewright.queries.tables_sql import (
    DEV_FEATURE_VALUES,
    DEV_LABELS,
    DEV_MISSING_RATES,
    WIDE_CATEGORICAL_VALUES,
    WIDE_NUMERIC_VALUES,
    unpivot_features,
    union_periods,
)

COLUMN_ROLES = """
SELECT table_name, lower(column_name) AS column_name, ordinal_position::INT AS ordinal,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'VARCHAR[]' THEN 'array<string>'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    CASE
        WHEN lower(column_name) = 'churned' THEN 'target'
        WHEN lower(column_name) IN ('row_id', 'account_id') THEN 'identifier'
        WHEN data_type IN ('DATE', 'TIMESTAMP') THEN 'temporal'
        WHEN data_type = 'VARCHAR' THEN 'categorical'
        WHEN data_type = 'BOOLEAN' OR numeric_precision IS NOT NULL THEN 'numeric'
        ELSE 'unsupported'
    END AS column_role
FROM information_schema.columns WHERE table_name IN ('subscriber_dev', 'subscriber_wide')
"""

TARGET_AUDIT = f"""
SELECT dataset, count(*) AS total, count(*) FILTER (churned = 1) AS positives,
    count(*) FILTER (churned = 0) AS negatives, count(*) FILTER (churned IS NULL) AS unlabelled,
    count(*) FILTER (churned NOT IN (0, 1)) AS invalid,
    positives / nullif(positives + negatives, 0) AS target_rate,
    positives > 0 AND negatives > 0 AS is_usable
FROM {union_periods("dev", "oot1", "oot2", labelled=False)} GROUP BY dataset
"""

MISSING_PROFILE = f"""
SELECT variable, count(*) AS total, count(*) FILTER (is_missing) AS missing_count,
    missing_count / total AS missing_rate, missing_rate <= 0.75 AS is_kept
FROM {DEV_FEATURE_VALUES} GROUP BY variable
"""

MISSING_RATE_DRIFT = f"""
SELECT dataset, variable, dev.missing_rate AS dev_missing_rate, later.missing_rate,
    (dev.missing_rate > 0.75) != (later.missing_rate > 0.75) AS decision_changes
FROM (SELECT unnest(['oot1', 'oot2']) AS dataset, * FROM {DEV_MISSING_RATES}) AS dev
LEFT JOIN (
    SELECT dataset, variable, avg(is_missing::INT) AS missing_rate
    FROM {unpivot_features(union_periods("oot1", "oot2"))} GROUP BY ALL
) AS later USING (dataset, variable)
"""

LABEL_DICTIONARY = f"FROM {DEV_LABELS}"

UNSEEN_LABEL_REPORT = f"""
FROM (
    SELECT dataset, variable, label AS category, count(*) AS frequency,
        count(*) / sum(count(*)) OVER (PARTITION BY dataset, variable) AS row_share
    FROM {unpivot_features(union_periods("oot1", "oot2", "feed", labelled=False))}
    GROUP BY dataset, variable, label
) ANTI JOIN {DEV_LABELS} USING (variable, category)
WHERE category IS NOT NULL
"""


def _tokens(field: str) -> str:
    return f"[lower(token) FOR token IN regexp_extract_all(coalesce({field}, ''), '[[:word:]]+')]"


def _rule_matches(rule_type: str) -> str:
    return f"""(
        list_contains({_tokens(f"{rule_type}_vars")}, variable)
        OR len([1 FOR part IN {_tokens(f"{rule_type}_prefix")} IF starts_with(variable, part)]) > 0
        OR len([1 FOR part IN {_tokens(f"{rule_type}_suffix")} IF ends_with(variable, part)]) > 0
    )"""


_INCLUDE_TOKENS = _tokens(
    "concat_ws(' ', include_vars, include_prefix, include_suffix)"
)

COLUMN_RULES = f"""
SELECT build_id, variable, missing_rate, missing_rate <= 0.75 AS is_kept
FROM build_requests JOIN {DEV_MISSING_RATES}
    ON (len({_INCLUDE_TOKENS}) = 0 OR {_rule_matches("include")}) AND NOT {_rule_matches("exclude")}
"""

RESOLVE_VARIABLE_LIST = f"""
SELECT variable, entries,
    CASE
        WHEN variable NOT IN (SELECT column_name FROM (DESCRIBE subscriber_dev)) THEN 'unknown'
        WHEN missing_rate IS NULL THEN 'not_a_feature'
        WHEN missing_rate > 0.75 THEN 'sparse'
        ELSE 'usable'
    END AS verdict,
    missing_rate
FROM (
    SELECT regexp_replace(lower(trim(variable)), '_index$', '') AS variable, count(*) AS entries
    FROM variable_list GROUP BY 1
) LEFT JOIN {DEV_MISSING_RATES} USING (variable)
WHERE variable != ''
"""

SCREEN_WIDE_TABLE = f"""
WITH pooled AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY variable, label)
        < count(*) OVER (PARTITION BY variable) AS is_rare
    FROM {WIDE_CATEGORICAL_VALUES}
),
predictors AS (
    SELECT variable, churned, coalesce(number, 0) AS value FROM {WIDE_NUMERIC_VALUES}
    UNION ALL
    SELECT variable, churned,
        avg(churned) OVER (PARTITION BY variable, is_rare, if(is_rare, NULL, label))
    FROM pooled
)
SELECT *, row_number() OVER (ORDER BY relevance DESC, variable)::INT AS relevance_rank,
    relevance_rank <= 300 AS is_kept
FROM (
    SELECT variable,
        if(min(value) < max(value), round(pow(corr(value, churned), 2), 9), 0) AS relevance
    FROM predictors GROUP BY variable
)
"""
