"""Build configuration classes, validated on construction."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from scorewright.errors import InputError

DATASETS = ("train", "valid", "test", "oot1", "oot2")
OUT_OF_TIME = ("oot1", "oot2")
METRICS = ("roc", "accuracy", "ks")
MODEL_TYPES = (
    "logistic",
    "randomForest",
    "gradientBoosting",
    "decisionTree",
    "neuralNetwork",
    "deepNetwork",
)

MAX_MISSING_RATE = 0.75
MAX_CANDIDATES = 300
MAX_FEATURES = 30
SEED = 12345


def require_known(setting: str, values: Iterable[str], allowed: Sequence[str]) -> None:
    """Raise ``InputError`` for the first value that is not in ``allowed``."""
    for value in values:
        if value not in allowed:
            raise InputError(
                f"unknown {setting} {value!r}; choose from {', '.join(allowed)}"
            )


@dataclass(frozen=True)
class Roles:
    """Columns that are never used as features. Names are case-insensitive.

    ``target`` is optional for scoring. ``key`` identifies a row, determines its split and breaks
    ties between scores. ``identifiers`` are passed through to the scored output.
    """

    target: str | None = None
    key: str | None = None
    identifiers: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        normalized_ids = (name.strip().lower() for name in self.identifiers)
        object.__setattr__(
            self, "target", self.target.strip().lower() if self.target else None
        )
        object.__setattr__(self, "key", self.key.strip().lower() if self.key else None)
        object.__setattr__(
            self, "identifiers", tuple(name for name in normalized_ids if name)
        )

    @property
    def key_columns(self) -> list[str]:
        """The key column as a list, or an empty list if there is no key."""
        return [self.key] if self.key else []

    @property
    def id_columns(self) -> list[str]:
        """The key followed by the other identifiers."""
        return list(dict.fromkeys([*self.key_columns, *self.identifiers]))


@dataclass(frozen=True)
class ColumnRules:
    """Rules that select features by exact name, prefix or suffix.

    Each field is free text, parsed into tokens of letters, digits and underscores. If there are no
    include tokens, all features are included. Exclude rules take precedence over include rules.
    """

    include_vars: str | None = None
    include_prefix: str | None = None
    include_suffix: str | None = None
    exclude_vars: str | None = None
    exclude_prefix: str | None = None
    exclude_suffix: str | None = None

    def choose(self, features: Sequence[str]) -> list[str]:
        """Return the features that pass the rules, preserving input order."""
        include = _tokens(self.include_vars, self.include_prefix, self.include_suffix)
        exclude = _tokens(self.exclude_vars, self.exclude_prefix, self.exclude_suffix)
        return [
            name
            for name in features
            if (not any(include) or _matches(name, *include))
            and not _matches(name, *exclude)
        ]


def _tokens(*fields: str | None) -> list[tuple[str, ...]]:
    return [
        tuple(map(str.lower, re.findall(r"\w+", field or "", re.ASCII)))
        for field in fields
    ]


def _matches(name: str, exact_names: tuple, prefixes: tuple, suffixes: tuple) -> bool:
    return name in exact_names or name.startswith(prefixes) or name.endswith(suffixes)


@dataclass(frozen=True)
class Split:
    """Train and validation fractions of the development data. The remainder is the test set."""

    train: float = 0.4
    valid: float = 0.3
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            self.train >= 0
            and self.valid >= 0
            and round(self.train + self.valid, 12) <= 1
        ):
            raise InputError(
                "shares must not be negative or add up to more than 1, "
                f"got train {self.train} and valid {self.valid}"
            )


@dataclass(frozen=True)
class Selection:
    """The model ranking metric and the baseline dataset the other four are compared against."""

    metric: str = "ks"
    baseline_dataset: str = "train"

    def __post_init__(self) -> None:
        require_known("selection metric", [self.metric], METRICS)
        require_known("baseline dataset", [self.baseline_dataset], DATASETS)

    @classmethod
    def parse(cls, metric: str | None, baseline_dataset: str | None) -> Selection:
        """Parse user input, ignoring case and surrounding whitespace. Blank values use defaults."""
        return cls(
            (metric or "").strip().lower() or cls.metric,
            (baseline_dataset or "").strip().lower() or cls.baseline_dataset,
        )


@dataclass(frozen=True)
class BuildConfig:
    """All settings that affect the result of a build.

    ``extra_features`` remain candidates regardless of the rules or variable list. ``fit_on`` sets
    the data used to compute missing rates and label indexes: all of ``dev``, or only ``train``.
    """

    roles: Roles
    rules: ColumnRules = ColumnRules()
    extra_features: tuple[str, ...] = ()
    models: tuple[str, ...] = ("logistic", "randomForest")
    selection: Selection = Selection()
    split: Split = Split()
    max_missing_rate: float = MAX_MISSING_RATE
    fill_value: float = 0.0
    max_candidates: int = MAX_CANDIDATES
    max_features: int = MAX_FEATURES
    fit_on: str = "dev"

    def __post_init__(self) -> None:
        object.__setattr__(self, "models", tuple(dict.fromkeys(self.models)))
        object.__setattr__(
            self, "extra_features", tuple(map(str.lower, self.extra_features))
        )
        require_known("model type", self.models, MODEL_TYPES)
        require_known("fit_on", [self.fit_on], ("dev", "train"))
        if not self.roles.target:
            raise InputError("a build needs a target")
        if not self.models:
            raise InputError("no model is switched on")
        if not 0 <= self.max_missing_rate <= 1:
            raise InputError(
                f"max_missing_rate must be a fraction, got {self.max_missing_rate}"
            )
        if min(self.max_candidates, self.max_features) < 1:
            raise InputError("max_candidates and max_features must be at least 1")
