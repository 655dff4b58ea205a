"""DuckDB reference SQL for the scoring queries, with saved-model inference implemented in SQL."""

from scorewright.queries.tables_sql import (
    CHAMPION_FEED,
    LATEST_OUTCOMES,
    MODEL_INPUTS,
    PREPARED_FIELDS,
    metrics,
    union_periods,
    roc_auc_by_group,
    scores,
    score_feature_vectors,
    model_input_values,
)

SCORE_CHAMPION = f"""
SELECT row_id, account_id, model_type, score, prediction
FROM (SELECT row_id FROM subscriber_feed) JOIN {CHAMPION_FEED} USING (row_id)
"""

SCORE_NAMED_MODELS = f"""
SELECT row_id, model_type, score, prediction
FROM subscriber_feed JOIN {scores(union_periods("feed", labelled=False))} USING (row_id)
"""

DEEP_NETWORK_SCORE = f"""
WITH lines AS MATERIALIZED (
    SELECT model_type, dataset, row_number() OVER () AS row_id, field['row_id']::BIGINT AS line_key,
        [field[input.variable]::DOUBLE FOR input IN inputs] AS x
    FROM {PREPARED_FIELDS}
    JOIN (SELECT 'unlabelled' AS dataset, model_type, inputs FROM saved_models) USING (dataset)
    WHERE model_type = 'deepNetwork'
)
SELECT line_key AS row_id, score, prediction
FROM lines JOIN {score_feature_vectors("lines")} USING (row_id)
"""

_DISTINCT_FEED = f"(SELECT DISTINCT * FROM {union_periods('feed', labelled=False)})"

EXPLAIN_CHAMPION_SCORES = f"""
WITH levels AS (
    SELECT model_type, slot, variable, value, count(*) AS size,
        sum(count(*)) OVER (PARTITION BY slot ORDER BY value) AS so_far,
        sum(count(*)) OVER (PARTITION BY slot) AS in_all
    FROM {model_input_values(union_periods("dev"), "is_champion")} GROUP BY model_type, slot, variable, value
),
typical AS (
    SELECT model_type, slot, variable, if(
        bool_or(categories IS NOT NULL),
        first(value ORDER BY size DESC, value),
        min(value) FILTER (2 * so_far >= in_all)
    ) AS usual
    FROM levels JOIN {MODEL_INPUTS} USING (model_type, slot, variable) GROUP BY ALL
),
changed AS MATERIALIZED (
    SELECT model_type, variable AS dataset, row_id, x[:slot - 1] || [usual] || x[slot + 1:] AS x
    FROM (
        SELECT model_type, row_id, list(value ORDER BY slot) AS x
        FROM {model_input_values(_DISTINCT_FEED, "is_champion")} GROUP BY ALL
    ) JOIN typical USING (model_type)
),
effects AS (
    SELECT row_id, other.dataset AS variable, own.score, own.score - other.score AS effect
    FROM {CHAMPION_FEED} AS own JOIN {score_feature_vectors("changed")} AS other USING (row_id)
)
SELECT row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY round(effect, 9) DESC, variable))::INT
        AS reason_rank,
    variable, score, effect
FROM effects WHERE round(effect, 9) > 0 QUALIFY reason_rank <= 3
"""

TOP_DECILE_LIST = f"""
SELECT row_number() OVER (ORDER BY score DESC, row_id) AS score_rank, row_id, account_id, score
FROM {CHAMPION_FEED} QUALIFY score_rank <= ceil(count(*) OVER () / 10)
"""

_UPSERT_SOURCE_ROWS = union_periods("oot2", "feed", labelled=False)

UPSERT_ACCOUNT_SCORES = f"""
SELECT account_id, row_id, extracted_at, score, dataset AS origin
FROM {_UPSERT_SOURCE_ROWS} JOIN {scores(_UPSERT_SOURCE_ROWS, "is_champion")} USING (dataset, row_id)
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY extracted_at DESC, dataset = 'feed' DESC, row_id DESC
) = 1
"""

_OUT_OF_TIME = union_periods("oot1", "oot2")

REVALIDATE_SAVED_MODELS = f"""
WITH scored AS MATERIALIZED (
    SELECT model_type, dataset, row_id, score, prediction, churned AS actual
    FROM {_OUT_OF_TIME} JOIN {scores(_OUT_OF_TIME)} USING (dataset, row_id)
)
SELECT * EXCLUDE (positives) FROM {metrics("scored", "model_type, dataset")}
"""

CHAMPION_INPUT_DRIFT = f"""
WITH means AS (
    SELECT dataset, variable, avg(value) AS mean
    FROM {model_input_values(union_periods("dev", "oot1", "oot2", "feed", labelled=False), "is_champion")}
    GROUP BY ALL
)
SELECT later.dataset, variable, dev.mean AS dev_mean, later.mean, later.mean - dev.mean AS shift
FROM means AS later JOIN means AS dev USING (variable)
WHERE dev.dataset = 'dev' AND later.dataset != 'dev'
"""

BACKTEST_CHAMPION_BY_MONTH = f"""
WITH feed AS MATERIALIZED (
    SELECT date_trunc('month', snapshot_date)::DATE AS snapshot_month, score, prediction,
        churned AS actual
    FROM {CHAMPION_FEED} LEFT JOIN {LATEST_OUTCOMES} USING (row_id)
)
SELECT feed.snapshot_month, count(*) AS scored, avg(score) AS mean_score, count(actual) AS labelled,
    count(*) FILTER (actual = 1) AS positives, max(roc) AS roc,
    avg((prediction = actual)::INT) AS accuracy
FROM feed LEFT JOIN {roc_auc_by_group("(FROM feed WHERE actual IS NOT NULL)", "snapshot_month")} AS areas
    ON feed.snapshot_month IS NOT DISTINCT FROM areas.snapshot_month
GROUP BY feed.snapshot_month
"""
