"""Command-line interface with one subcommand per job and options generated from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.errors import LoanloomError
from loanloom.layout import HistoryLayout
from loanloom.plans import datasets, features, ingest, promotion, scoring, training
from loanloom.queries.catalog import run_query
from loanloom.session import start_session
from loanloom.sources.feature_store import FeatureStore
from loanloom.sources.plain import PlainTable
from loanloom.sources.stored import StoredTable
from loanloom.streaming import jobs as streams

JOB_FUNCTIONS = (
    ingest.validate_shards,
    ingest.union_deliveries,
    ingest.start_history_table,
    ingest.upsert_history,
    ingest.collect_label_lines,
    ingest.ingest_labels,
    ingest.start_label_table,
    ingest.merge_labels,
    features.build_feature_table,
    features.republish_feature_table,
    features.reconcile_tables,
    features.find_redundant_features,
    features.save_vocabulary,
    features.encode_clients,
    features.encode_loans,
    features.append_shards,
    features.refresh_features,
    datasets.compact_table,
    datasets.export_table,
    datasets.narrow_table,
    datasets.sample_table,
    datasets.split_history,
    datasets.export_training_matrix,
    training.train_from_table,
    training.train_long_run,
    training.resume_training,
    training.train_from_history,
    training.train_from_shards,
    training.tune_trees,
    training.train_linear,
    promotion.retrain_and_promote,
    scoring.score_history,
    scoring.score_table,
    scoring.explain_history,
    scoring.export_trees,
    streams.stream_features,
    streams.stream_scores,
    streams.stream_loans,
    streams.stream_feed_quality,
    streams.stream_unseen_codes,
    streams.stream_model_quality,
    run_query,
)
REQUIRED = inspect.Parameter.empty


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    try:
        kwargs = _build_call_kwargs(job, options)
        _handle_result(job(start_session(), **kwargs))
    except (LoanloomError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job in ``JOB_FUNCTIONS``."""
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Credit-default modelling on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOB_FUNCTIONS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _get_cli_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter that can be set from the command line."""
    hints = get_type_hints(target)
    parameters = []
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        if name != "spark" and get_origin(param_type) is not Callable:
            parameters.append((name, param_type, parameter.default))
    return parameters


def _is_option_group(param_type: Any) -> bool:
    """Return whether the type is a config dataclass whose fields become separate options."""
    return dataclasses.is_dataclass(param_type) and param_type is not HistoryLayout


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, group_defaults: Any = REQUIRED
) -> None:
    for name, param_type, param_default in _get_cli_parameters(target):
        default = (
            param_default
            if group_defaults is REQUIRED
            else getattr(group_defaults, name)
        )
        if _is_option_group(param_type):
            _add_options(parser, param_type, default)
        else:
            kwargs = (
                {"required": True}
                if default is REQUIRED
                else {"default": default, "help": f"default: {default}"}
            )
            parser.add_argument(
                "--" + name.replace("_", "-"),
                **kwargs,
                **_get_argument_kwargs(param_type),
            )


def _get_argument_kwargs(param_type: Any) -> dict[str, Any]:
    if param_type is bool:
        return {"action": "store_true"}
    if param_type is HistoryLayout:
        return {"type": HistoryLayout.from_json, "metavar": "JSON"}
    if get_origin(param_type) is Mapping:
        return {"nargs": 2, "action": "append", "metavar": ("NAME", "PATH")}
    if get_origin(param_type) in (list, tuple):
        return {"nargs": "+", "type": get_args(param_type)[0]}
    return {"type": param_type}


def _build_call_kwargs(target: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, _ in _get_cli_parameters(target):
        if _is_option_group(param_type):
            kwargs[name] = param_type(**_build_call_kwargs(param_type, options))
        else:
            kwargs[name] = (
                dict(options[name])
                if get_origin(param_type) is Mapping
                else options[name]
            )
    return kwargs


def _handle_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, FeatureStore):
        print(result.table.folder)
    else:
        print(result.folder if isinstance(result, StoredTable | PlainTable) else result)
