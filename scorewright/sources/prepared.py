"""Read prepared files: pipe-delimited numeric data that is already encoded, imputed and scaled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import Roles
from scorewright.errors import InputError
from scorewright.functions import parsing, sql
from scorewright.operators.columns import require_columns, union_tables
from scorewright.operators.targets import labelled
from scorewright.sources import delimited, line_archive

DELIMITER = "|"

# Spark's CSV parser copies lines with too few or too many fields into this extra column.
_CORRUPT_RECORD_COLUMN = "__misfit"
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}


@dataclass(frozen=True)
class PreparedFiles:
    """One prepared dataset. A line is valid only if it has exactly one number per header column."""

    fields: DataFrame
    header: list[str]
    roles: Roles

    @classmethod
    def open(cls, spark: SparkSession, path: str, roles: Roles) -> PreparedFiles:
        """Load the prepared file or files at ``path``."""
        header = delimited.read_header(spark, path, DELIMITER)
        reader = spark.read.options(
            **delimited.csv_reader_options(DELIMITER, quote=""),
            **_CORRUPT_RECORD_OPTIONS,
        )
        return cls(
            reader.csv(path, delimited.text_schema([*header, _CORRUPT_RECORD_COLUMN])),
            header,
            roles,
        )

    @classmethod
    def from_archive(
        cls, lines_df: DataFrame, dataset: str, roles: Roles
    ) -> PreparedFiles:
        """Load ``dataset`` from a line archive."""
        lines_df = lines_df.filter(F.col("dataset") == dataset)
        header = line_archive.read_headers(lines_df, DELIMITER)[dataset]
        options = (
            delimited.csv_dialect_options(DELIMITER, quote="") | _CORRUPT_RECORD_OPTIONS
        )
        return cls(
            line_archive.parse_lines(
                lines_df, [*header, _CORRUPT_RECORD_COLUMN], options
            ),
            header,
            roles,
        )

    @property
    def features(self) -> list[str]:
        """The feature names, sorted so that column order in the files does not matter."""
        return sorted(set(self.header) - {self.roles.target, *self.roles.id_columns})

    def vectors(self, features: Sequence[str] | None = None) -> DataFrame:
        """Return the key, target (if present) and ``features`` array for each valid line."""
        features = self.features if features is None else features
        require_columns(self.header, [*self.roles.key_columns, *features], "the header")
        integer_types = {self.roles.key: "bigint", self.roles.target: "int"}
        values = sql.array(
            (f"double({sql.quoted(name)})" for name in features), "DOUBLE"
        )
        return self.fields.filter(self._is_used()).select(
            *[
                _parse_integer(name, dtype)
                for name, dtype in integer_types.items()
                if name in self.header
            ],
            F.expr(sql.without_codegen(values)).alias("features"),
        )

    def labelled_vectors(self) -> DataFrame:
        """Return ``label`` and ``features`` for valid lines whose target is 0 or 1."""
        label = f"double({sql.quoted(self.roles.target)}) AS label"
        return labelled(self.vectors(), self.roles.target).selectExpr(label, "features")

    def line_counts(self) -> DataFrame:
        """Count ``used`` and ``skipped`` lines. Blank lines in files are excluded from both."""
        return self.fields.select(self._is_used().alias("used")).agg(
            F.count_if("used").alias("used"),
            F.count_if(~F.col("used")).alias("skipped"),
        )

    def _is_used(self) -> Column:
        line = f"concat_ws('|', {', '.join(map(sql.quoted, self.header))}, '')"
        all_numeric = parsing.matches(
            line, f"(?:{parsing.NUMBER}[|]){{{len(self.header)}}}+"
        )
        return F.expr(f"{all_numeric} AND {_CORRUPT_RECORD_COLUMN} IS NULL")


def open_datasets(
    spark: SparkSession, paths: Mapping[str, str], roles: Roles
) -> dict[str, PreparedFiles]:
    """Open datasets concurrently and validate that they all have the same features."""
    tasks = [partial(PreparedFiles.open, spark, path, roles) for path in paths.values()]
    datasets = dict(zip(paths, runtime.run_concurrently(spark, tasks)))
    features = sorted({name for files in datasets.values() for name in files.features})
    if not features:
        raise InputError("the prepared files hold no feature")
    for dataset, files in datasets.items():
        require_columns(files.header, features, f"dataset {dataset!r}")
    return datasets


def count_lines(datasets: Mapping[str, PreparedFiles]) -> DataFrame:
    """Count the used and skipped lines in each dataset."""
    return union_tables(
        {dataset: files.line_counts() for dataset, files in datasets.items()}
    )


def _parse_integer(name: str, dtype: str) -> Column:
    """Parse an integer column, accepting ``1.0`` since some tools write every column as a float."""
    return F.regexp_replace(sql.quoted(name), r"\.0*\z", "").try_cast(dtype).alias(name)
