"""Build, validate and run binary classifiers on Spark.

A TABLE is a catalog name, or the path of Parquet files if it contains a slash.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import (
    DATASETS,
    METRICS,
    MODEL_TYPES,
    BuildConfig,
    ColumnRules,
    Roles,
    Selection,
    Split,
)
from scorewright.errors import InputError
from scorewright.models.bundle import Bundle
from scorewright.plans import (
    build,
    deep_network,
    explanation,
    monitoring,
    portable,
    preparation,
    refresh,
    requests,
    runs,
    scoring,
    uploads,
    validation,
)
from scorewright.sources.tables import read_table, create_small_dataframe, write_table

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and preview its result. Return exit code 2 on invalid input."""
    args = _create_parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    try:
        args.job(spark, args).show(truncate=False)
    except InputError as error:
        print(f"scorewright: {error}", file=sys.stderr)
        return 2
    return 0


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and validate models, choose a champion and save a bundle."""
    build_args = (
        spark,
        _config_from_args(args),
        args.output,
        args.dev,
        args.oot1,
        args.oot2,
        args.variables,
    )
    if args.delimiter:
        return build.auto_build_from_files(*build_args, args.delimiter).leaderboard
    return build.auto_build(*build_args).leaderboard


def _show_build_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the finished stages of the latest build in the output folder."""
    return runs.read_stage_log(spark, args.output)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain on the combined tables and publish the better of the challenger and champion."""
    table_names = {"dev": args.dev, "oot1": args.oot1, "oot2": args.oot2}
    period_dfs = {
        name: read_table(spark, table) for name, table in table_names.items() if table
    }
    incumbent = Bundle.load(spark, args.bundle)
    recent_df = read_table(spark, args.recent)
    return refresh.refresh_champion(
        incumbent, period_dfs, recent_df, _shared_config_from_args(args), args.output
    )


def _export_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a build's preprocessing and models as a standard Spark ML pipeline."""
    path = portable.export_models(runs.BuildResult.open(spark, args.build), args.output)
    return create_small_dataframe(spark, [(path,)], "pipeline string")


def _explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the features with the largest positive contributions to each champion score."""
    bundle = Bundle.load(spark, args.bundle)
    tables = read_table(spark, args.table), read_table(spark, args.typical)
    model = bundle.model(bundle.champion)
    return explanation.explain_scores(model, *tables, args.key.lower(), args.output)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a folder of delimited files into one typed table."""
    return uploads.merge_folder(spark, args.files, args.output, args.delimiter)


def _run_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run every build in a table of requests."""
    defaults = _shared_config_from_args(args)
    inputs = build.Inputs.open(spark, defaults.roles, args.dev, args.oot1, args.oot2)
    requests_df = read_table(spark, args.requests)
    return requests.run_build_requests(requests_df, inputs, defaults, args.output)


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a raw table with a bundle's champion, or with named models."""
    return scoring.score_table(
        spark, args.bundle, args.table, args.output, args.identifiers, args.models
    )


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write KS, ROC and confusion reports for rows that are already scored."""
    return validation.validate_models(
        read_table(spark, args.table), args.output, args.by
    )


def _revalidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate all models in a bundle on newer labelled tables."""
    tables = {name: read_table(spark, name) for name in args.tables}
    metrics = monitoring.revalidate(
        Bundle.load(spark, args.bundle), tables, _roles_from_args(args)
    )
    return write_table(metrics, args.output)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the five prepared datasets as pipe-separated files."""
    config = _shared_config_from_args(args)
    inputs = build.Inputs.open(spark, config.roles, args.dev, args.oot1, args.oot2)
    tables, roles = inputs.tables, inputs.roles
    preprocessor = preparation.fit_preprocessor(
        tables["dev"], roles, config.max_missing_rate, config.fill_value
    )
    paths = preparation.export_prepared_files(
        tables, preprocessor, roles, args.output, config.split
    )
    return create_small_dataframe(spark, paths.items(), "dataset string, path string")


def _deep_build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, validate and save the deep network on prepared files."""
    paths = {dataset: getattr(args, dataset) for dataset in DATASETS}
    return deep_network.build_deep_network(
        spark, paths, _roles_from_args(args), args.output, args.oot2_reuses_oot1
    )


def _deep_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score prepared files with a bundle's deep network."""
    model = Bundle.load(spark, args.bundle).model(deep_network.MODEL_TYPE)
    return deep_network.score_prepared_files(
        spark, model, args.files, args.key, args.output
    )


def _roles_from_args(args: Arguments) -> Roles:
    return Roles(args.target, args.key, tuple(args.identifiers))


def _shared_config_from_args(args: Arguments, **overrides: object) -> BuildConfig:
    return BuildConfig(
        _roles_from_args(args),
        split=Split(args.train_share, args.valid_share, args.seed),
        max_missing_rate=args.max_missing_rate,
        fill_value=args.fill_value,
        **overrides,
    )


def _config_from_args(args: Arguments) -> BuildConfig:
    return _shared_config_from_args(
        args,
        rules=ColumnRules(
            **{rule.name: getattr(args, rule.name) for rule in fields(ColumnRules)}
        ),
        extra_features=tuple(args.extra_features),
        models=tuple(args.models),
        selection=Selection(args.metric, args.baseline),
        max_features=args.max_features,
        fit_on=args.fit_on,
    )


def _create_parser() -> Parser:
    parser = Parser(prog="scorewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *arg_groups: Callable[[Parser], None]
    ) -> Parser:
        options = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        options.add_argument("--output", required=True, metavar="FOLDER")
        for add_group in arg_groups:
            add_group(options)
        return options

    add_command("build", _build, _add_role_args, _add_input_args, _add_build_args)
    add_command("export", _export, _add_role_args, _add_input_args)

    add_command("log", _show_build_log)

    options = add_command("export-models", _export_models)
    options.add_argument("--build", required=True, metavar="FOLDER")

    options = add_command(
        "refresh", _refresh, _add_bundle_args, _add_role_args, _add_input_args
    )
    options.add_argument(
        "--recent", required=True, metavar="TABLE", help="labelled rows to judge on"
    )

    options = add_command("explain", _explain, _add_bundle_args)
    options.add_argument("--table", required=True)
    options.add_argument(
        "--typical", required=True, metavar="TABLE", help="rows to compare with"
    )
    options.add_argument("--key", required=True, help="column that identifies a row")

    options = add_command("merge", _merge)
    options.add_argument("--files", required=True, metavar="FOLDER")
    options.add_argument("--delimiter", default=",")

    options = add_command(
        "run-requests", _run_requests, _add_role_args, _add_input_args
    )
    options.add_argument("--requests", required=True, metavar="TABLE")

    options = add_command("score", _score, _add_bundle_args)
    options.add_argument("--table", required=True)
    options.add_argument(
        "--identifiers", nargs="*", help="columns to copy to the result"
    )
    options.add_argument(
        "--models", nargs="+", choices=MODEL_TYPES, help="default: the champion"
    )

    options = add_command("validate", _validate)
    options.add_argument("--table", required=True)
    options.add_argument(
        "--by", nargs="+", default=["model_type"], help="columns naming a model"
    )

    options = add_command("revalidate", _revalidate, _add_bundle_args, _add_role_args)
    options.add_argument("--tables", nargs="+", required=True, metavar="TABLE")

    options = add_command("deep-build", _deep_build, _add_role_args)
    for dataset in DATASETS:
        options.add_argument(f"--{dataset}", metavar="PATH")
    options.add_argument("--oot2-reuses-oot1", action="store_true")

    options = add_command("deep-score", _deep_score, _add_bundle_args)
    options.add_argument("--files", required=True, metavar="PATH")
    options.add_argument("--key", help="column to copy to the result")
    return parser


def _add_bundle_args(options: Parser) -> None:
    options.add_argument("--bundle", required=True, metavar="PATH")


def _add_role_args(options: Parser) -> None:
    options.add_argument("--target", required=True, help="column of 0 and 1")
    options.add_argument("--key", help="column that identifies a row")
    options.add_argument(
        "--identifiers", nargs="*", default=[], help="never used as features"
    )


def _add_input_args(options: Parser) -> None:
    options.add_argument("--dev", required=True, metavar="TABLE")
    options.add_argument(
        "--oot1", metavar="TABLE", help="default: the development table"
    )
    options.add_argument(
        "--oot2", metavar="TABLE", help="default: the development table"
    )
    options.add_argument("--train-share", type=float, default=Split.train)
    options.add_argument("--valid-share", type=float, default=Split.valid)
    options.add_argument("--seed", type=int, default=Split.seed)
    options.add_argument(
        "--max-missing-rate", type=float, default=BuildConfig.max_missing_rate
    )
    options.add_argument("--fill-value", type=float, default=BuildConfig.fill_value)


def _add_build_args(options: Parser) -> None:
    options.add_argument(
        "--delimiter", help="read dev, oot1 and oot2 as delimited files"
    )
    options.add_argument(
        "--variables", metavar="TABLE", help="variable list; replaces the rules"
    )
    for rule in fields(ColumnRules):
        options.add_argument(f"--{rule.name.replace('_', '-')}", metavar="LIST")
    options.add_argument("--extra-features", nargs="*", default=[])
    options.add_argument(
        "--models", nargs="+", choices=MODEL_TYPES, default=BuildConfig.models
    )
    options.add_argument("--metric", choices=METRICS, default=Selection.metric)
    options.add_argument(
        "--baseline", choices=DATASETS, default=Selection.baseline_dataset
    )
    options.add_argument("--max-features", type=int, default=BuildConfig.max_features)
    options.add_argument(
        "--fit-on", choices=("dev", "train"), default=BuildConfig.fit_on
    )
