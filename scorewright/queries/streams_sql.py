"""DuckDB reference SQL for the streaming jobs' expected output once all input is processed."""

from scorewright.queries.evaluation_sql import CONFUSION_COUNTS
from scorewright.queries.files_sql import READ_DELIMITED
from scorewright.queries.tables_sql import (
    CHAMPION_FEED,
    LATEST_OUTCOMES,
    unpivot_features,
)

STREAM_SCORE_CHAMPION = f"""
SELECT row_id, account_id, extracted_at, score, prediction FROM {CHAMPION_FEED}
"""

STREAM_SCORE_BANDS = f"""
SELECT extracted_at::DATE AS extract_date, least(floor(10 * score), 9)::INT AS band,
    count(*) AS total, avg(score) AS mean_score
FROM {CHAMPION_FEED} GROUP BY ALL
"""

STREAM_MISSING_PROFILE = f"""
SELECT date_trunc('week', extracted_at)::DATE AS week_start, variable, count(*) AS total,
    count(*) FILTER (is_missing) AS missing_count, missing_count / total AS missing_rate,
    missing_rate > 0.75 AS is_sparse
FROM {unpivot_features("subscriber_feed")} GROUP BY week_start, variable
"""

STREAM_CONFUSION_COUNTS = CONFUSION_COUNTS

STREAM_ATTACH_TARGET = f"""
SELECT DISTINCT row_id, account_id, extracted_at, churned, reported_at
FROM subscriber_feed LEFT JOIN {LATEST_OUTCOMES} USING (row_id)
"""

STREAM_INGEST_UPLOADS = f"""
SELECT dataset, snapshot_date, count(*) AS total, count(*) FILTER (churned IN (0, 1)) AS labelled,
    count(*) FILTER (churned = 1) AS positives
FROM ({READ_DELIMITED}) GROUP BY ALL
"""
