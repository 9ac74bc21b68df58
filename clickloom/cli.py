"""Command-line interface: `python -m clickloom list`, `migrate`, `run` and `table`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from clickloom.jobs import (
    analyze,
    audit,
    enrich,
    learn,
    maintain,
    migrate,
    profile,
    stream,
    validate,
)
from clickloom.plans.runner import STAGES
from clickloom.presets import DEFAULTS
from clickloom.session import open_session
from clickloom.settings import TARGETS, Settings, SourceSelection
from clickloom.settings_file import parse_job_options, load_settings
from clickloom.sinks.scratch import results_freed
from clickloom.sinks.tables import SavedTable

JOB_MODULES = (
    migrate,
    enrich,
    validate,
    audit,
    profile,
    maintain,
    stream,
    analyze,
    learn,
)
TABLE_ACTIONS = {"compact": SavedTable.compact, "roll-back": SavedTable.roll_back}


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs by name. A job is a public function defined in a job module with a `spark` parameter."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.execute(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    try:
        settings, (job, job_kwargs) = _load_settings(options), _resolve_job(options)
    except (ValueError, OSError) as error:
        raise SystemExit(f"clickloom: {error}") from error
    with results_freed():
        result = job(
            open_session(options.master), options.input, settings, **job_kwargs
        )
        if options.result:
            result.write.parquet(options.result)
        else:
            result.show(options.rows, truncate=False)


def _tend_table(options: argparse.Namespace) -> None:
    table = SavedTable(open_session(options.master), options.folder)
    if options.action == "unused":
        print(*table.unused_folders(), sep="\n")
        return
    TABLE_ACTIONS[options.action](table)
    print(f"{options.folder} is now at version {table.current.number}")


def _resolve_job(options: argparse.Namespace) -> tuple[Callable, dict]:
    if options.command == "migrate":
        return migrate.run_full_migration, {
            "stages": options.stages,
            "views": options.views,
            "resume": options.resume,
        }
    job = discover_jobs()[options.job]
    return job, parse_job_options(job, options.option)


def _load_settings(options: argparse.Namespace) -> Settings:
    settings = (
        load_settings(options.settings)
        if options.settings
        else DEFAULTS.changed(clock=None)
    )
    overrides = {
        "output_dir": options.output,
        "target": options.target,
        "read_saved": options.read_saved,
    }
    if options.include or options.exclude:
        overrides["sources"] = SourceSelection(
            tuple(options.include), tuple(options.exclude)
        )
    return settings.changed(
        **{name: value for name, value in overrides.items() if value}
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )

    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.set_defaults(execute=_run_job)
    common_parser.add_argument(
        "--input", required=True, help="folder or database with the raw and rule tables"
    )
    common_parser.add_argument(
        "--output", help="folder for saved tables (default: a new scratch folder)"
    )
    common_parser.add_argument(
        "--settings", help="TOML file to lay over the default settings"
    )
    common_parser.add_argument(
        "--target",
        choices=TARGETS,
        help="dev caps every relation and saves apart from prod",
    )
    common_parser.add_argument(
        "--include",
        nargs="+",
        default=(),
        metavar="SOURCE",
        help="take only these sources",
    )
    common_parser.add_argument(
        "--exclude",
        nargs="+",
        default=(),
        metavar="SOURCE",
        help="take all but these sources",
    )
    common_parser.add_argument(
        "--read-saved",
        action="store_true",
        help="report on the tables saved in the output folder",
    )
    common_parser.add_argument(
        "--result",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )

    parser = argparse.ArgumentParser(
        prog="clickloom", description="Migrate and check clickstream history."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(execute=_list_jobs)
    migrate_parser = subparsers.add_parser(
        "migrate", parents=[common_parser], help="build the base and final tables"
    )
    migrate_parser.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="stages to run"
    )
    migrate_parser.add_argument(
        "--views",
        nargs="+",
        choices=STAGES,
        default=(),
        help="stages to offer as lasting views",
    )
    migrate_parser.add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="never reuse a stopped run's base",
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument, in TOML",
    )
    table_parser = subparsers.add_parser(
        "table", parents=[session_parser], help="look after a saved table"
    )
    table_parser.add_argument(
        "action",
        choices=[*TABLE_ACTIONS, "unused"],
        help="unused lists folders that can be deleted",
    )
    table_parser.add_argument(
        "folder", help="the table's folder, <output>/<target>/<name>"
    )
    table_parser.set_defaults(execute=_tend_table)
    return parser
