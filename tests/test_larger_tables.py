"""Model quality thresholds that hold only for datasets of at least 10,000 rows."""

import math

import pytest
from scorewright.queries import training
from scorewright.queries.files_sql import READ_PREPARED_FILES
from tests.comparing import connect
from tests.rows import values


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.1"


def test_holdout_loss_is_well_below_target_entropy(spark, tables):
    churn_rate_sql = (
        f"SELECT avg(churned) FROM ({READ_PREPARED_FILES}) WHERE dataset = 'train'"
    )
    (churn_rate,) = connect(tables).sql(churn_rate_sql).fetchall()[0]
    entropy = -churn_rate * math.log(churn_rate) - (1 - churn_rate) * math.log(
        1 - churn_rate
    )
    loss_curve_df = training.deep_network_early_stopping(spark, tables)
    assert min(values(loss_curve_df, "holdout_loss")) < (0.9 * entropy,)
