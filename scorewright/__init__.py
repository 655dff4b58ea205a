"""Train, validate, select and run binary classifiers on Spark."""

from scorewright.config import BuildConfig, ColumnRules, Roles, Selection, Split
from scorewright.errors import InputError
from scorewright.models.bundle import Bundle
from scorewright.plans.scoring import score_table
from scorewright.plans.validation import evaluate, validate_models

__all__ = [
    "BuildConfig",
    "Bundle",
    "ColumnRules",
    "InputError",
    "Roles",
    "Selection",
    "Split",
    "evaluate",
    "score_table",
    "validate_models",
]
