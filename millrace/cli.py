"""The command line: list jobs and plans, run a job from a settings file, or run a plan."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import types
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime, timedelta
from importlib import import_module
from typing import Any, Union, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from millrace import jobs, storage
from millrace.plans import all_plans
from millrace.schemas import load_schema
from millrace.session import build_session


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs, keyed by ``module.function``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        module = import_module(f"{jobs.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and "spark" in inspect.signature(function).parameters:
                jobs_by_name[f"{module_info.name}.{name}"] = function
    return jobs_by_name


def run_job(spark: SparkSession, settings: Mapping[str, Any]) -> Any:
    """Run the job named by ``settings["job"]``, passing the remaining settings as arguments."""
    arguments = dict(settings)
    job = discover_jobs().get(arguments.pop("job", None))
    if job is None:
        raise ValueError(
            f"there is no job {settings.get('job')!r}; see the command 'list'"
        )
    return job(spark, **_build_job_arguments(job, arguments))


def _build_job_arguments(target: Callable, values: Mapping[str, Any]) -> dict[str, Any]:
    type_hints = get_type_hints(target)
    return {
        name: _deserialize_argument(value, type_hints.get(name))
        for name, value in values.items()
    }


def _deserialize_argument(value: Any, type_hint: Any) -> Any:
    """Convert a JSON value to the argument's annotated type."""
    candidate_types = (
        get_args(type_hint)
        if get_origin(type_hint) in (Union, types.UnionType)
        else (type_hint,)
    )
    if type(value) in candidate_types:
        return value
    for candidate in candidate_types:
        target_type = get_origin(candidate) or candidate
        match value:
            case str() if target_type is Callable:
                return pkgutil.resolve_name(value)
            case str() if target_type is StructType:
                return load_schema(value)
            case str() if target_type is bytes:
                return storage.read_bytes(value)
            case str() if target_type is datetime:
                return datetime.fromisoformat(value)
            case str() if is_dataclass(target_type):
                return target_type(value)
            case dict() if target_type is timedelta:
                return timedelta(**value)
            case dict() if (
                is_dataclass(target_type)
                and value.keys() <= get_type_hints(target_type).keys()
            ):
                return target_type(**_build_job_arguments(target_type, value))
            case dict() if target_type is Mapping:
                return {
                    key: _deserialize_argument(item, get_args(candidate)[1])
                    for key, item in value.items()
                }
            case list() if target_type is Sequence:
                return [
                    _deserialize_argument(item, get_args(candidate)[0])
                    for item in value
                ]
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and plans")
    job_parser = subparsers.add_parser("job", help="run a job")
    job_parser.add_argument(
        "settings", help="a JSON file with the job's name and arguments"
    )
    plan_parser = subparsers.add_parser("plan", help="run a ready-made plan")
    plan_parser.add_argument("name", choices=all_plans(), metavar="name")
    plan_parser.add_argument("data_dir", help="a folder of Parquet tables")
    for subparser in (job_parser, plan_parser):
        subparser.add_argument(
            "--output", help="write the result as Parquet instead of showing it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for kind, functions in (("job", discover_jobs()), ("plan", all_plans())):
            for name, function in functions.items():
                print(f"{kind} {name}: {inspect.getdoc(function).splitlines()[0]}")
        return

    spark = build_session()
    if args.command == "job":
        result = run_job(spark, storage.read_json(args.settings))
    else:
        result = all_plans()[args.name](spark, args.data_dir)
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if args.output:
            result.write.parquet(args.output)
        case DataFrame():
            result.show(truncate=60)
        case int():
            print(result)
