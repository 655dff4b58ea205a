"""Shared DuckDB subqueries for the ``*_sql`` modules. Each table is a view of the same name."""

from __future__ import annotations

from scorewright.queries.tables import FEATURE_TYPES


def union_periods(*periods: str, labelled: bool = True) -> str:
    """Return SQL to union subscriber tables tagged by ``dataset``; labelled rows by default."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{period}' AS dataset, * FROM subscriber_{period}"
        for period in periods
    )
    return (
        f"(FROM ({union_sql}) WHERE churned IN (0, 1))"
        if labelled
        else f"({union_sql})"
    )


def to_nullable_double(column: str) -> str:
    """Return SQL to cast ``column`` to double, replacing NaN with null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def unpivot_features(relation: str) -> str:
    """Return SQL to unpivot features to long format, with values in ``label`` or ``number``."""
    feature_structs = ", ".join(
        (
            f"{{'place': {ordinal}, 'variable': '{name}', 'is_string': true,"
            f" 'label': {name}, 'number': NULL::DOUBLE}}"
            if data_type == "string"
            else f"{{'place': {ordinal}, 'variable': '{name}', 'is_string': false,"
            f" 'label': NULL::VARCHAR, 'number': {to_nullable_double(name)}}}"
        )
        for ordinal, (name, data_type) in enumerate(FEATURE_TYPES.items())
    )
    return f"""(
        SELECT *, label IS NULL AND number IS NULL AS is_missing
        FROM (
            SELECT * EXCLUDE ({", ".join(FEATURE_TYPES)}), unnest([{feature_structs}], recursive := true)
            FROM {relation}
        )
    )"""


DEV_FEATURE_VALUES = unpivot_features(union_periods("dev"))

DEV_MISSING_RATES = f"""(
    SELECT variable, avg(is_missing::INT) AS missing_rate FROM {DEV_FEATURE_VALUES} GROUP BY ALL
)"""

DEV_LABELS = f"""(
    SELECT variable, label AS category, count(*) AS frequency,
        row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, label) - 1
            AS category_index
    FROM {DEV_FEATURE_VALUES}
    WHERE label IS NOT NULL
    GROUP BY variable, label
)"""

WIDE_NUMERIC_VALUES = f"""(
    SELECT churned, variable, {to_nullable_double("number")} AS number
    FROM (
        SELECT churned, COLUMNS('^(use|bill|care|net|opt)_')::DOUBLE
        FROM subscriber_wide WHERE churned IN (0, 1)
    ) UNPIVOT INCLUDE NULLS (number FOR variable IN (COLUMNS(* EXCLUDE churned)))
)"""

WIDE_CATEGORICAL_VALUES = """(
    FROM (SELECT churned, COLUMNS('^(seg_|order_ref)') FROM subscriber_wide WHERE churned IN (0, 1))
    UNPIVOT INCLUDE NULLS (label FOR variable IN (COLUMNS(* EXCLUDE churned)))
)"""

LATEST_OUTCOMES = """(
    FROM outcome_feed WHERE churned IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, churned DESC) = 1
)"""

MODEL_INPUTS = """(
    SELECT model_type, fill_value, generate_subscripts(inputs, 1) AS slot,
        unnest(inputs, max_depth := 2)
    FROM saved_models
)"""


def score_feature_vectors(relation: str) -> str:
    """Return SQL to score each vector ``x``, keyed by ``model_type``, ``dataset``, ``row_id``."""
    return f"""(
    WITH RECURSIVE vectors AS MATERIALIZED (FROM {relation}),
    nodes AS MATERIALIZED (
        SELECT model_type, tree_no, tree.weight, generate_subscripts(tree.nodes, 1) - 1 AS node,
            unnest(tree.nodes, recursive := true)
        FROM (
            SELECT model_type, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
            FROM saved_models
        )
    ),
    descent AS (
        SELECT model_type, dataset, row_id, x, tree_no, node
        FROM vectors JOIN nodes USING (model_type) WHERE node = 0
        UNION ALL
        SELECT model_type, dataset, row_id, x, tree_no,
            if(x[slot + 1] <= threshold, left_node, right_node)
        FROM descent JOIN nodes USING (model_type, tree_no, node) WHERE leaf_value IS NULL
    ),
    leaves AS (
        SELECT model_type, dataset, row_id, sum(weight * leaf_value ORDER BY tree_no) AS total
        FROM descent JOIN nodes USING (model_type, tree_no, node) GROUP BY ALL
    ),
    layers AS MATERIALIZED (
        SELECT model_type, generate_subscripts(layers, 1) - 1 AS depth,
            unnest(layers, max_depth := 2)
        FROM saved_models
    ),
    signals AS (
        SELECT model_type, dataset, row_id, x, 0 AS depth, len(layers) AS last_depth
        FROM vectors JOIN saved_models USING (model_type) WHERE len(layers) > 0
        UNION ALL
        SELECT model_type, dataset, row_id,
            CASE activation
                WHEN 'relu' THEN [greatest(value, 0) FOR value IN z]
                WHEN 'sigmoid' THEN [1 / (1 + exp(-value)) FOR value IN z]
                ELSE [1 / list_sum([exp(other - value) FOR other IN z]) FOR value IN z]
            END,
            depth + 1, last_depth
        FROM (
            SELECT *, list_transform(weights, lambda w, u: list_dot_product(w, x) + biases[u]) AS z
            FROM signals JOIN layers USING (model_type, depth)
        )
    )
    SELECT *, (score > 0.5)::DOUBLE AS prediction FROM (
        SELECT model_type, dataset, row_id,
            if(model_type = 'gradientBoosting', 1 / (1 + exp(-2 * total)), total) AS score
        FROM leaves
        UNION ALL
        SELECT model_type, dataset, row_id, x[-1] FROM signals WHERE depth = last_depth
    ))"""


def model_input_values(relation: str, model_filter: str) -> str:
    """Return SQL for each row's input slot values, for saved models matching ``model_filter``."""
    return f"""(
        SELECT model_type, dataset, row_id, slot, variable,
            if(std = 0, 0, if(
                is_string,
                coalesce(list_position(categories, label) - 1, len(categories)),
                coalesce(number, fill_value)
            ) / std) AS value
        FROM {unpivot_features(relation)} JOIN {MODEL_INPUTS} USING (variable)
        WHERE model_type IN (SELECT model_type FROM saved_models WHERE {model_filter})
    )"""


def scores(relation: str, model_filter: str = "true") -> str:
    """Return SQL to score deduplicated rows with the saved models matching ``model_filter``."""
    return score_feature_vectors(f"""(
        SELECT model_type, dataset, row_id, list(value ORDER BY slot) AS x
        FROM {model_input_values(f"(SELECT DISTINCT * FROM {relation})", model_filter)} GROUP BY ALL
    )""")


CHAMPION_FEED = f"""(
    FROM (SELECT DISTINCT row_id, account_id, snapshot_date, extracted_at FROM subscriber_feed)
    JOIN {scores(union_periods("feed", labelled=False), "is_champion")} USING (row_id)
)"""


def roc_auc_by_group(relation: str, group_by: str) -> str:
    """Return SQL for class counts and ROC AUC per group, using the rank-sum formula."""
    return f"""(
        SELECT {group_by}, sum(actual)::BIGINT AS positives, count(*) - positives AS negatives,
            (sum(mid_rank * actual) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS roc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {relation}
        )
        GROUP BY {group_by}
    )"""


def equal_count_deciles(relation: str, group_by: str) -> str:
    """Return SQL to add ``score_rank`` and an equal-count ``decile`` within each group."""
    return f"""(
        SELECT *, row_number() OVER best_first AS score_rank,
            (ntile(10) OVER best_first)::INT AS decile
        FROM {relation} WINDOW best_first AS (PARTITION BY {group_by} ORDER BY score DESC, row_id)
    )"""


def decile_cdf_gaps(decile_relation: str, group_by: str) -> str:
    """Return SQL for decile counts and the signed class CDF difference, as ``gap / pairs``."""
    return f"""(
        SELECT *, (sum(target) OVER so_far)::BIGINT AS cum_target,
            (sum(non_target) OVER so_far)::BIGINT AS cum_non_target,
            sum(target) OVER whole AS positives, sum(non_target) OVER whole AS negatives,
            cum_target * negatives - cum_non_target * positives AS gap,
            nullif(positives * negatives, 0) AS pairs
        FROM (
            SELECT {group_by}, decile, count(*) AS total, sum(actual)::BIGINT AS target,
                sum(1 - actual)::BIGINT AS non_target, min(score) AS lowest_score,
                count(*) FILTER (prediction = actual) AS correct
            FROM {decile_relation} GROUP BY ALL
        )
        WINDOW whole AS (PARTITION BY {group_by}), so_far AS (PARTITION BY {group_by} ORDER BY decile)
    )"""


ROUNDED_KS = "((20000 * max(abs(gap)) + max(pairs)) // (2 * max(pairs)))::DOUBLE / 100"


def metrics(relation: str, group_by: str) -> str:
    """Return SQL for row counts, ROC AUC, accuracy and the decile KS statistic per group."""
    return f"""(
        SELECT {group_by}, max(total) AS total, max(positives) AS positives, max(roc) AS roc,
            max(accuracy) AS accuracy, max(ks) AS ks
        FROM (
            FROM {roc_auc_by_group(relation, group_by)}
            UNION ALL BY NAME
            SELECT {group_by}, sum(total)::BIGINT AS total, sum(correct) / sum(total) AS accuracy,
                {ROUNDED_KS} AS ks
            FROM {decile_cdf_gaps(equal_count_deciles(relation, group_by), group_by)} GROUP BY {group_by}
        )
        GROUP BY {group_by}
    )"""


UPLOAD_FIELDS = """(
    WITH split AS (
        SELECT *, [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM upload_lines
    )
    SELECT line.*, [lower(name) FOR name IN head.fields] AS header,
        NOT regexp_matches(line.line_text, '[^[:space:]]') AS is_blank
    FROM split AS line JOIN split AS head USING (file_name)
    WHERE line.line_no > 1 AND head.line_no = 1
)"""

_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

# The regex a field must fully match before it is cast to each data type.
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": f"{_NUMBER_PATTERN}|NaN",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i)true|false",
    "string": "(?s).*",
}


def try_cast_text(expr: str, data_type: str) -> str:
    """Return SQL to cast a string expression to ``data_type``, yielding null for invalid values."""
    return f"if(regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}'), try_cast({expr} AS {data_type}), NULL)"


PREPARED_FIELDS = f"""(
    WITH split AS (SELECT *, string_split(lower(line_text), '|') AS fields FROM prepared_lines)
    SELECT line.dataset, map(head.fields, line.fields) AS field
    FROM split AS line JOIN split AS head USING (file_name)
    WHERE line.line_no > 1 AND head.line_no = 1 AND len(line.fields) = len(head.fields)
        AND list_bool_and([regexp_full_match(text, '{_NUMBER_PATTERN}') FOR text IN line.fields])
)"""
