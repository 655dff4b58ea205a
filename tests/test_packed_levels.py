import math

import numpy as np
import pyarrow as pa
import pytest

from scorewright import runtime, validate_models
from scorewright.operators import roc
from tests.rows import values
from tests.test_evaluation import generate_labelled_scores, scored

REPORTS = ("ks_tables", "roc_points", "confusion", "left_out", "metrics")


@pytest.mark.parametrize("signed", [False, True])
def test_large_groups_produce_same_reports_without_window_over_all_scores(
    spark, setting, folder, monkeypatch, signed
):
    def build_reports(output_dir):
        validate_models(df, output_dir, signed=signed, reused={"oot2": "train"})
        tables = {name: spark.read.parquet(f"{output_dir}/{name}") for name in REPORTS}
        return {name: (table.dtypes, values(table)) for name, table in tables.items()}

    scores = {
        f"m{levels}": generate_labelled_scores(1203, levels)
        for levels in (1, 7, 500, 10**9)
    }
    scores["one_class"] = [
        (0, 0.0),
        (0, -0.0),
        (0, 1.0),
        (None, 0.5),
        (1, math.nan),
        (0, None),
    ]
    df = scored(spark, tiny=[(1, 0.5)], **scores).union(
        scored(spark, None, m7=scores["m500"])
    )
    df = df.union(df.filter("row_id % 9 = 0")).replace(1.0, None, "prediction")
    df = runtime.materialize(df.repartition(3))
    expected = build_reports(f"{folder}/plain")
    setting(runtime.SLICE_ROWS_CONF, 40)
    monkeypatch.delattr(roc, "score_levels")
    assert build_reports(f"{folder}/packed") == expected
