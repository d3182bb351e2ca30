"""Command-line interface: `python -m pitwall <command>`. A scheduler can run individual jobs or the full workflow."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from pitwall.functions.severity import DEFAULT_THRESHOLD
from pitwall.plans import (
    bronze,
    compaction,
    deliveries,
    gold,
    inference,
    refresh,
    silver,
    workflow,
)
from pitwall.plans.gate import run_gate
from pitwall.plans.layers import Layers
from pitwall.queries.catalog import all_queries
from pitwall.scratch import scratch_scope
from pitwall.session import build_session
from pitwall.sources.csv_files import CIRCUITS_CSV, RACES_CSV
from pitwall.sources.landing import resolve_dataset_path, read_lines
from pitwall.sources.snapshot import load_table
from pitwall.sources.tables import Table

_NAME_OPTIONS = (
    "catalog",
    "raw",
    "bronze",
    "silver",
    "golden",
    "exploratory",
    "gold_name",
)

Command = Callable[[Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return options.handler(options) or 0
    except workflow.WorkflowFailed as exc:
        print(f"{exc}\n{exc.__cause__}", file=sys.stderr)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pitwall", description="Layered motor-racing tables and a release gate."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        command.set_defaults(handler=handler)
        return command

    workspace_parser = _build_workspace_parser()
    add_command(
        "prepare",
        _prepare_workspace,
        "create the layer namespaces and the landing folder",
        workspace_parser,
    )
    add_command(
        "check-delivery",
        _validate_delivery,
        "audit the landed files' headers and quarantine faulty lines",
        workspace_parser,
    )
    add_command(
        "ingest-circuits",
        _run_task,
        "replace bronze circuits with the landed files",
        workspace_parser,
    )
    add_command(
        "ingest-races",
        _run_task,
        "replace bronze races with the landed files",
        workspace_parser,
    )
    add_command("transform", _run_task, "replace silver from bronze", workspace_parser)
    add_command("load", _run_task, "replace gold from silver", workspace_parser)

    command = add_command(
        "run",
        _run_workflow,
        "run the four jobs above in order, with retries",
        workspace_parser,
    )
    command.add_argument(
        "--run-id", help="names the run; give it again to resume after a failure"
    )
    command.add_argument(
        "--retries",
        type=int,
        default=workflow.MAX_RETRIES,
        help="per job (default: %(default)s)",
    )

    add_command(
        "reload-seasons",
        _reload_seasons,
        "replace only the landed seasons of bronze races",
        workspace_parser,
    )
    add_command(
        "compact",
        _compact,
        "fold pending updates into bronze and silver, and merge small files of races",
        workspace_parser,
    )
    add_command(
        "roll-back",
        _roll_back,
        "return gold to its release before the current one",
        workspace_parser,
    )
    add_command(
        "unused-folders",
        _list_unused_folders,
        "list superseded releases of the layers' tables, which may be deleted",
        workspace_parser,
    )
    add_command(
        "discover",
        _discover_tables,
        "make an exploratory table of each landed dataset, with inferred types",
        workspace_parser,
    )

    command = add_command(
        "refresh",
        _refresh_gold,
        "merge a batch of updates into bronze and silver, then reload gold",
        workspace_parser,
    )
    command.add_argument(
        "updates", help="a folder with race_updates.parquet and circuit_updates.parquet"
    )

    command = add_command(
        "backfill",
        _backfill,
        "recompute a range of gold's seasons from bronze",
        workspace_parser,
    )
    command.add_argument("first_year", type=int)
    command.add_argument("last_year", type=int)

    command = add_command(
        "export",
        _export,
        "write silver as numbered rows in one global order",
        workspace_parser,
    )
    command.add_argument("folder")

    command = add_command(
        "gate", _run_gate, "exit with 3 if scanner reports hold a blocking finding"
    )
    command.add_argument(
        "path", help="a report, or a folder that is searched for *.sarif"
    )
    command.add_argument(
        "threshold", nargs="?", default=DEFAULT_THRESHOLD, help="default: %(default)s"
    )

    add_command("queries", _list_queries, "list the ready-made queries")
    command = add_command(
        "query",
        _run_query,
        "run a ready-made query over a snapshot of the input tables",
    )
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet (default: show some rows)",
    )
    return parser


def _build_workspace_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("root", help="the shared folder that holds the layers")
    for option in _NAME_OPTIONS:
        flag = f"--{option.replace('_', '-')}"
        parser.add_argument(
            flag, default=getattr(Layers, option), help="default: %(default)s"
        )
    parser.add_argument(
        "--landing", help="the folder of delivered files (default: ROOT/landing)"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run (default: now)",
    )
    parser.add_argument(
        "--cutoff-year",
        type=int,
        default=silver.SilverRules.cutoff_year,
        help="default: %(default)s",
    )
    return parser


def _init_workspace(options: Namespace) -> tuple[SparkSession, Layers]:
    spark = build_session()
    names = {option: getattr(options, option) for option in _NAME_OPTIONS}
    return spark, Layers(options.root, **names).prepare(spark)


def _build_silver_rules(options: Namespace) -> silver.SilverRules:
    return silver.SilverRules(
        cutoff_year=options.cutoff_year,
        run_year=options.run_time and options.run_time.year,
    )


def _print_row_count(table: Table) -> None:
    print(f"{table.identifier} has {table.read().count()} rows")


def _prepare_workspace(options: Namespace) -> None:
    _, layers = _init_workspace(options)
    print(
        f"Deliver files to the subfolders circuits and races of {options.landing or layers.landing_folder}"
    )


def _validate_delivery(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    landing_dir = options.landing or layers.landing_folder
    lines_by_layout = {
        layout: read_lines(spark, resolve_dataset_path(spark, landing_dir, layout))
        for layout in (CIRCUITS_CSV, RACES_CSV)
    }
    _print_row_count(
        deliveries.write_header_mismatches(
            spark, lines_by_layout, layers.catalog, layers.raw
        )
    )
    _print_row_count(
        deliveries.validate_and_quarantine(
            spark, lines_by_layout, layers.catalog, layers.raw
        )
    )


def _run_task(options: Namespace) -> None:
    tasks = workflow.build_daily_tasks(
        *_init_workspace(options),
        options.landing,
        options.run_time,
        _build_silver_rules(options),
    )
    _print_row_count(tasks[options.command.replace("-", "_")]())


def _run_workflow(options: Namespace) -> None:
    rules = silver.SilverRules(cutoff_year=options.cutoff_year)
    workflow_args = (
        options.landing,
        options.run_time,
        rules,
        options.run_id,
        options.retries,
    )
    _print_row_count(workflow.run_workflow(*_init_workspace(options), *workflow_args))


def _reload_seasons(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    landing_dir = options.landing or layers.landing_folder
    _print_row_count(
        bronze.reload_seasons(
            spark, landing_dir, layers.catalog, layers.bronze, options.run_time
        )
    )


def _compact(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    refresh.get_patched_silver_table(spark, layers).fold()
    layers.circuits_table(spark).fold()
    report_df = compaction.compact(layers.races_table(spark))
    files_before, files_after = (
        report_df.groupBy().sum("files_before", "files_after").fillna(0).first()
    )
    print(f"{files_before} file(s) became {files_after}")


def _roll_back(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    _print_row_count(layers.gold_table(spark).roll_back())


def _list_unused_folders(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    for table in layers.all_tables(spark):
        for folder in table.releases.unused_folders():
            print(folder)


def _discover_tables(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    landing_dir = options.landing or layers.landing_folder
    for column in inference.discover_tables(
        spark, landing_dir, layers.catalog, layers.exploratory
    ).toLocalIterator():
        print(
            f"{column.dataset}.{column.column_name}: {column.inferred_type}, {column.value_count} value(s)"
        )


def _refresh_gold(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    update_dfs = (
        load_table(spark, options.updates, name)
        for name in ("race_updates", "circuit_updates")
    )
    _print_row_count(
        refresh.refresh_silver(layers, *update_dfs, _build_silver_rules(options))
    )
    _print_row_count(
        gold.load_gold(
            spark, layers.catalog, layers.silver, layers.golden, layers.gold_name
        )
    )


def _backfill(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    source_dfs = (layers.races_table(spark).read(), layers.circuits_table(spark).read())
    season_range = (options.first_year, options.last_year)
    _print_row_count(
        gold.backfill_seasons(
            layers.gold_table(spark),
            *source_dfs,
            *season_range,
            _build_silver_rules(options),
        )
    )


def _export(options: Namespace) -> None:
    spark, layers = _init_workspace(options)
    exported_df = silver.export_sorted(
        layers.silver_table(spark).read(), options.folder
    )
    print(f"{options.folder} has {exported_df.count()} rows")


def _run_gate(options: Namespace) -> int:
    result = run_gate(build_session(), options.path, options.threshold)
    for file_path, reason in result.skipped.toLocalIterator():
        print(f"Skipped {file_path} ({reason})", file=sys.stderr)
    verdict = result.verdict.first()
    print(
        f"{verdict.files_scanned} report(s) scanned, {verdict.finding_count} finding(s) from {verdict.threshold} up"
    )
    for finding in result.preview.collect():
        print(
            f"{finding.item_no:>3}. [{finding.severity}] {finding.rule_id} in {finding.file_path}: {finding.message}"
        )
    return verdict.exit_code


def _list_queries(options: Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:<28} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    spark = build_session()
    with scratch_scope(spark):
        result_df = all_queries()[options.name](spark, options.data_dir)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=40)
