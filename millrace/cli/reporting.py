"""Commands that inspect and verify the lake."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.audit import reconcile
from millrace.cli.options import (
    DATABASE,
    LAKE,
    RAW,
    SOURCE,
    SPEC,
    Context,
    command,
    option,
)
from millrace.inference.specs import infer_specs, list_raw_topics
from millrace.operators.frames import create_local_df, create_empty_df, union_all
from millrace.plans.spec import write_spec
from millrace.raw.inventory import (
    AVRO_SUFFIX,
    TOPICS_PREFIX,
    discover_topics,
    list_raw_files,
)
from millrace.raw.peek import preview_topics
from millrace.sources.listing import list_folder
from millrace.stage import browse
from millrace.stage.load import read_raw
from millrace.storefront import STOREFRONT, build_stage_specs

_JOB_PACKAGES = (
    "capture",
    "raw",
    "stage",
    "inference",
    "audit",
    "monitor",
    "shop",
    "shape",
    "serve",
    "streaming",
)
_ROWS = option("--rows", "how many rows to print", type=int, default=50)
_FEW_ROWS = option(
    "--rows", "how many rows to print for each table", type=int, default=5
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs in all ``queries`` modules, keyed by name. Each takes a Spark session and a storefront folder."""
    return {
        name: func
        for package in _JOB_PACKAGES
        for name, func in vars(
            importlib.import_module(f"millrace.{package}.queries")
        ).items()
        if inspect.isfunction(func) and "sf_dir" in inspect.signature(func).parameters
    }


@command(
    RAW,
    SOURCE,
    option("--output", "the new YAML file", required=True),
    option(
        "--sample",
        "guess from this many records of each topic's first file instead of reading all",
        type=int,
    ),
)
def infer_spec(context: Context) -> None:
    """Infer and write a stage spec for all topics in the raw zone."""
    specs = infer_specs(
        context.spark, list_raw_topics(context.zone), context.args.sample
    )
    write_spec(context.spark, context.args.output, context.system.database, specs)
    print(f"Wrote the spec of {len(specs)} tables to {context.args.output}")


@command(RAW, option("--output", "the new YAML file", required=True))
def shop_spec(context: Context) -> None:
    """Write the shop's predefined stage spec for a raw zone, which need not exist yet."""
    write_spec(
        context.spark,
        context.args.output,
        STOREFRONT.database,
        build_stage_specs(context.zone),
    )


@command(*DATABASE, RAW)
def verify_raw(context: Context) -> None:
    """Compare the source's row counts with the raw zone, and fail on a mismatch."""
    _print_and_verify(
        reconcile.reconcile_raw_counts(context.source_tables(), context.raw_events()),
        reconcile.RAW_FLAGS,
    )


@command(*SPEC, *LAKE)
def verify_stage(context: Context) -> None:
    """Check each stage table's rows, columns and dates, and fail on a mismatch."""
    empty_df = create_empty_df(context.spark, "op string")
    stage_tables = context.lake.stage_tables(spec.name for spec in context.specs)
    reports = (
        reconcile.audit_stage_table(
            spec,
            read_raw(context.spark, spec) or empty_df,
            stage_tables.get(spec.name, empty_df),
        )
        for spec in context.specs
    )
    _print_and_verify(union_all(reports), reconcile.STAGE_FLAGS)


@command(*SPEC, *LAKE)
def profile(context: Context) -> None:
    """Print each stage table's schema, rows, dates and files."""
    tables = context.lake.stage_tables(spec.name for spec in context.specs)
    browse.profile_tables(context.spark, tables).show(
        len(tables), truncate=False, vertical=True
    )


@command(*SPEC, *LAKE, _FEW_ROWS)
def preview(context: Context) -> None:
    """Print the first rows of each stage table."""
    for name, stage_df in context.lake.stage_tables(
        spec.name for spec in context.specs
    ).items():
        print(name)
        browse.preview(stage_df, context.args.rows).show(context.args.rows)


@command(RAW, SOURCE, _FEW_ROWS)
def sample(context: Context) -> None:
    """Print the first records of each topic in the raw zone."""
    events_by_table = context.raw_events()
    preview_topics(events_by_table, context.args.rows).show(
        context.args.rows * len(events_by_table), truncate=False
    )


@command(
    RAW,
    option("--prefix", "start of the keys to list", default=TOPICS_PREFIX),
    option("--suffix", "end of the keys to list", default=AVRO_SUFFIX),
    _ROWS,
)
def files(context: Context) -> None:
    """List the raw zone's files."""
    files_df = list_raw_files(
        list_folder(context.spark, context.zone.root),
        context.args.prefix,
        context.args.suffix,
    )
    files_df.orderBy("object_key").show(context.args.rows, truncate=False)


@command(RAW, _ROWS)
def topics(context: Context) -> None:
    """List the raw zone's topics."""
    topics_df = discover_topics(list_folder(context.spark, context.zone.root))
    topics_df.orderBy("topic").show(context.args.rows, truncate=False)


@command(
    option("job", "one of: %(choices)s", choices=discover_jobs(), metavar="job"),
    option("folder", "storefront folder"),
    option(
        "--output",
        "new folder to write the result to as Parquet, instead of printing it",
    ),
    _ROWS,
)
def run(context: Context) -> None:
    """Run a built-in job on a storefront folder."""
    result_df = discover_jobs()[context.args.job](context.spark, context.args.folder)
    if context.args.output:
        result_df.write.parquet(context.args.output)
    else:
        result_df.show(context.args.rows, truncate=60)


def _print_and_verify(report_df: DataFrame, flags: Sequence[str]) -> None:
    """Print the full report, one row per table, then raise if any check failed."""
    rows = sorted(report_df.collect())
    create_local_df(report_df.sparkSession, rows, report_df.schema).show(
        len(rows), truncate=False
    )
    reconcile.require_passed(rows, flags)
