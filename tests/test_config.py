import pytest

from scorewright import BuildConfig, ColumnRules, InputError, Roles, Selection, Split

FEATURES = ["amt_x", "x_amt", "bill_day", "bill_amt", "tenure"]


@pytest.mark.parametrize(
    ("rules", "chosen"),
    [
        (ColumnRules(), FEATURES),
        (ColumnRules(include_vars="  ,; "), FEATURES),
        (ColumnRules(include_suffix="AMT"), ["x_amt", "bill_amt"]),
        (
            ColumnRules(include_vars="Tenure\tunknown", include_prefix="amt"),
            ["amt_x", "tenure"],
        ),
        (ColumnRules(include_prefix="bill", exclude_suffix="_amt"), ["bill_day"]),
        (ColumnRules(exclude_vars="tenure,x_amt", exclude_prefix="bill"), ["amt_x"]),
        (ColumnRules(include_prefix="zz"), []),
    ],
)
def test_column_rules(rules, chosen):
    assert rules.choose(FEATURES) == chosen


def test_roles_ignore_case_whitespace_and_empty_names():
    roles = Roles(" Churned", "ROW_ID", ("Account ", "", "row_id"))
    assert (roles.target, roles.id_columns) == ("churned", ["row_id", "account"])


@pytest.mark.parametrize(
    "shares", [(-0.1, 0.3), (0.4, -0.1), (0.8, 0.3), (float("nan"), 0.3)]
)
def test_rejects_invalid_split_fractions(shares):
    with pytest.raises(InputError, match="shares"):
        Split(*shares)


def test_split_allows_empty_test_set():
    assert Split(0.8, 0.2).train == 0.8


def test_selection_parse_normalizes_and_validates_input():
    assert Selection.parse(" ROC\t", "Oot1") == Selection("roc", "oot1")
    assert Selection.parse(None, "  ") == Selection("ks", "train")
    with pytest.raises(InputError, match="unknown selection metric 'lift'"):
        Selection.parse("lift", None)
    with pytest.raises(InputError, match="unknown baseline dataset 'oot3'"):
        Selection.parse("", "oot3")


@pytest.mark.parametrize(
    "choices",
    [
        {"models": ()},
        {"models": ("svm",)},
        {"fit_on": "test"},
        {"max_missing_rate": 75},
        {"max_features": 0},
    ],
)
def test_rejects_invalid_build_config(choices):
    with pytest.raises(InputError):
        BuildConfig(Roles("y"), **choices)
