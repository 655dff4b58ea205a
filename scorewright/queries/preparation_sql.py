"""DuckDB reference SQL for the preparation queries that do not use a random split."""

from scorewright.queries.tables import FEATURE_TYPES
from scorewright.queries.tables_sql import (
    DEV_LABELS,
    DEV_MISSING_RATES,
    LATEST_OUTCOMES,
    WIDE_CATEGORICAL_VALUES,
    WIDE_NUMERIC_VALUES,
    to_nullable_double,
    unpivot_features,
    union_periods,
)

_STRING_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype == "string"]
_NUMERIC_FEATURES = [name for name in FEATURE_TYPES if name not in _STRING_FEATURES]
_IS_DENSE = (
    f"variable IN (SELECT variable FROM {DEV_MISSING_RATES} WHERE missing_rate <= 0.75)"
)


def _encode_features(source_sql: str) -> str:
    return f"""(
        WITH known AS (SELECT variable, category AS label, category_index FROM {DEV_LABELS})
        SELECT *, coalesce(category_index, label_count, number, 0)::DOUBLE AS value
        FROM {unpivot_features(source_sql)}
        LEFT JOIN known USING (variable, label)
        LEFT JOIN (SELECT variable, count(*) AS label_count FROM known GROUP BY 1) USING (variable)
    )"""


_FEATURE_STDDEVS = f"""(
    SELECT place, variable, is_string, if(min(value) < max(value), stddev_samp(value), 0) AS std
    FROM {_encode_features(union_periods("dev"))} GROUP BY ALL
)"""


def _scale_features(source_sql: str, condition: str) -> str:
    return f"""
    SELECT dataset, row_id, churned, list(if(std = 0, 0, value / std) ORDER BY place) AS features
    FROM {_encode_features(source_sql)} JOIN {_FEATURE_STDDEVS} USING (place, variable, is_string)
    WHERE {condition} GROUP BY ALL
    """


LOAD_LABELLED_ROWS = (
    f"SELECT row_id, {', '.join(FEATURE_TYPES)}, churned FROM {union_periods('dev')}"
)

ATTACH_TARGET = f"""
SELECT DISTINCT row_id, account_id, snapshot_date, churned, reported_at
FROM subscriber_feed JOIN {LATEST_OUTCOMES} USING (row_id)
"""

DROP_SPARSE_COLUMNS = f"""
SELECT variable, row_number() OVER (ORDER BY ordinal_position)::INT AS ordinal, present_count
FROM (
    SELECT variable, count(number) AS present_count, count(*) AS total
    FROM {WIDE_NUMERIC_VALUES} GROUP BY ALL
    UNION ALL
    SELECT variable, count(label), count(*) FROM {WIDE_CATEGORICAL_VALUES} GROUP BY ALL
)
JOIN information_schema.columns ON table_name = 'subscriber_wide' AND column_name = variable
WHERE 4 * present_count >= total
"""

_INDEX_COLUMNS = ", ".join(
    f"max(value) FILTER (variable = '{c}') AS {c}" for c in _STRING_FEATURES
)

LABEL_ENCODE = f"""
SELECT dataset, row_id, {_INDEX_COLUMNS}
FROM {_encode_features(union_periods("dev", "oot2", labelled=False))} GROUP BY dataset, row_id
"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({to_nullable_double(c)}, 0) AS {c}" for c in _NUMERIC_FEATURES
)

IMPUTE_CONSTANT = f"SELECT row_id, {_IMPUTED_COLUMNS} FROM subscriber_dev"

SCALE_FEATURES = _scale_features(union_periods("dev", "oot1"), "NOT is_string")

APPLY_PREPARATION = _scale_features(union_periods("oot1", "oot2"), _IS_DENSE)

PREPARE_MODELLING_TABLE = f"""
SELECT row_id, churned, list(value ORDER BY place) AS features
FROM {_encode_features(union_periods("dev"))} WHERE {_IS_DENSE} GROUP BY ALL
"""

BUNDLE_ROUNDTRIP = f"""
SELECT variable, (row_number() OVER (ORDER BY place) - 1)::INT AS slot, categories,
    if(is_string, NULL, 0)::DOUBLE AS fill_value, std
FROM {_FEATURE_STDDEVS}
LEFT JOIN (
    SELECT variable, list(category ORDER BY category_index) AS categories
    FROM {DEV_LABELS} GROUP BY ALL
) USING (variable)
WHERE {_IS_DENSE}
"""
