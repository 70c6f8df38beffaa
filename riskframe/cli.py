"""Command-line interface: ``python -m riskframe train | score | export``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from riskframe.errors import InputError, ModelError
from riskframe.model.store import load_model
from riskframe.operators.folds import N_FOLDS, SEED
from riskframe.plans.export import export_model
from riskframe.plans.scoring import score
from riskframe.plans.training import train
from riskframe.session import build_session
from riskframe.sources.folders import resolve_current_path
from riskframe.sources.lending import STANDARD_LAYOUT, Layout, Table
from riskframe.training.settings import BoostingSettings

_TUNABLE_FIELDS = [
    field for field in fields(BoostingSettings) if not isinstance(field.default, bool)
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its published output path."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = build_session(f"riskframe-{options.job}")
    try:
        options.run(spark, options)
    except (InputError, ModelError) as error:
        parser.exit(1, f"riskframe {options.job}: {error}\n")
    print(resolve_current_path(spark, options.output))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = BoostingSettings(
        **{field.name: getattr(options, field.name) for field in _TUNABLE_FIELDS}
    )
    train(
        spark,
        options.input,
        options.output,
        settings,
        _layout(options),
        options.folds,
        options.fold_seed,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    score(
        spark,
        options.input,
        options.model,
        options.output,
        _layout(options),
        options.all_folds,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_model(
        load_model(spark, options.model, STANDARD_LAYOUT.key),
        options.output,
        options.quote,
    )


def _layout(options: argparse.Namespace) -> Layout:
    layout = Layout(
        options.key,
        options.label,
        histories=tuple(options.history or STANDARD_LAYOUT.histories),
    )
    if not options.infer_types:
        return layout
    train_table, test, template, *histories = (
        table._replace(schema=None) for table in layout.tables
    )
    return replace(
        layout,
        train=train_table,
        test=test,
        template=template,
        histories=tuple(histories),
    )


def _parse_history_table(text: str) -> Table:
    name, _, inner_key = text.partition(":")
    return Table(name, inner_key=inner_key or None)


def _build_parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--input", required=True, help="folder of <table>.parquet or <table>.csv"
    )
    tables.add_argument(
        "--key",
        default=STANDARD_LAYOUT.key,
        help="applicant key column (default: %(default)s)",
    )
    tables.add_argument(
        "--label",
        default=STANDARD_LAYOUT.label,
        help="0/1 label column (default: %(default)s)",
    )
    tables.add_argument(
        "--history",
        action="append",
        type=_parse_history_table,
        metavar="TABLE[:LOAN_KEY]",
        help="a history table, profiled per loan first if it has a loan key; repeat in join order",
    )
    tables.add_argument(
        "--infer-types",
        action="store_true",
        help="infer all CSV types, also of standard columns",
    )
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument(
        "--model",
        required=True,
        help="a stored model, or the output folder of the training job",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", required=True, help="folder to publish a new version in"
    )

    parser = argparse.ArgumentParser(
        prog="riskframe", description="Train and apply credit risk models on Spark."
    )
    jobs = parser.add_subparsers(dest="job", required=True)

    training = jobs.add_parser(
        "train", parents=[tables, output], help="cross-validate and store a model"
    )
    training.set_defaults(run=_train)
    training.add_argument(
        "--folds", type=int, default=N_FOLDS, help="default: %(default)s"
    )
    training.add_argument(
        "--fold-seed",
        type=int,
        default=SEED,
        help="shuffles the folds (default: %(default)s)",
    )
    for field in _TUNABLE_FIELDS:
        flag = f"--{field.name.replace('_', '-')}"
        training.add_argument(
            flag,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )

    scoring = jobs.add_parser(
        "score", parents=[tables, model, output], help="score new applications"
    )
    scoring.set_defaults(run=_score)
    scoring.add_argument(
        "--all-folds",
        action="store_true",
        help="average all fold models instead of using the last",
    )

    export = jobs.add_parser(
        "export",
        parents=[model, output],
        help="write the last fold's model as PMML and SQL",
    )
    export.set_defaults(run=_export)
    export.add_argument(
        "--quote",
        default="`",
        help="identifier quote of the SQL engine (default: %(default)s)",
    )
    return parser
