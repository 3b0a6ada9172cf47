"""Maintain a catalogue of university courses from captured listing pages."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from courseloom.config import Config
from courseloom.plans import (
    archives,
    areas,
    compaction,
    retirement,
    runs,
    selector_learning,
    universities,
    updates,
)
from courseloom.plans.sites import Sites
from courseloom.queries.registry import QUERIES, QUERY_MODULES, discover_queries
from courseloom.schemas import CATALOGUE, COURSES
from courseloom.session import build_session
from courseloom.sources.exports import ALL_FORMATS, FORMATS, find_exports
from courseloom.sources.store import Store
from courseloom.sources.tables import Tables
from courseloom.streaming import courses, fetches, page_versions, rankings
from courseloom.streaming.inbox import StreamJob, process_available

# Maps each stream to the input table it ingests.
STREAM_INPUTS = {
    "captures": "page_captures",
    "updates": "course_updates",
    "area-counts": "course_updates",
    "rankings": "university_records",
    "health": "page_captures",
    "visits": "page_captures",
    "page-versions": "page_captures",
}


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _print_report(title: str, report: DataFrame, num_rows: int) -> None:
    print(title)
    report.orderBy(
        report.metric.startswith("by_"), "metric", report.value.desc(), "label"
    ).show(num_rows, truncate=False)


def _run(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Ingest captured pages, export the catalogue and report statistics."""
    has_source_filter = args.universities and runs.ALL_SOURCES not in args.universities
    result = runs.run(
        inputs,
        store,
        (
            replace(config, universities=args.universities)
            if has_source_filter
            else config
        ),
        args.time,
        export=args.export,
        clean=args.clean,
        statistics=args.stats,
        no_ingest=args.no_ingest,
        retry=args.retry,
        report_path=args.output,
    )
    if result.backup:
        print(f"The earlier catalogue is kept as {result.backup}")
    if result.statistics_before is not None:
        _print_report("Statistics before the run", result.statistics_before, args.rows)
    for export in result.exports:
        print(f"Exported to {export.root}/{export.target}")
    _print_report("Statistics", result.statistics, args.rows)


def _load(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Load the four catalogue tables from the data directory into the store."""
    store.commit(
        store.current(), {table.name: inputs.checked(table.name) for table in CATALOGUE}
    )


def _save(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Upsert the submitted course or university records."""
    save = {
        "course_updates": updates.save_updates,
        "university_records": universities.save_records,
    }[args.table]
    save(store, inputs.checked(args.table))


def _backfill(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Backfill unassigned subject areas using the keyword rules."""
    areas.backfill_areas(store, inputs["site_sources"], inputs["area_rules"], args.time)


def _compact(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Merge duplicate course records."""
    compaction.compact(store)


def _retire(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Archive courses that are no longer listed on their sites."""
    sites = runs.configure_sites(inputs, config)
    retirement.archive_delisted_courses(
        store,
        retirement.get_link_listing_status(
            sites, inputs["page_captures"], args.recent_captures
        ),
    )


def _learn_layouts(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Learn layouts for sources without a known layout and output a table for the site_layouts setting."""
    sites = Sites.of(inputs, config.layouts)
    needs_layout = (
        sites.sources.source_name.isin(args.universities) | ~sites.has_known_layout()
    )
    sites = replace(sites, sources=sites.sources.where(needs_layout))
    _output_result(
        selector_learning.propose_selectors(
            sites, inputs["page_captures"], store.open()[COURSES.name]
        ),
        args,
    )


def _restore(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Restore the catalogue from an export or backup, replacing its contents."""
    exports = {
        export.target: export
        for export in find_exports(store.spark, config.export_path)
    }
    if args.name in exports:
        archives.restore(store, exports[args.name])
    elif args.name in store.backup_names():
        store.revert_to(store.backup(args.name))
    else:
        raise SystemExit(
            f"nothing is named {args.name}; there are: {', '.join([*exports, *store.backup_names()])}"
        )


def _stream_job(name: str, config: Config, inputs: Tables, store: Store) -> StreamJob:
    return {
        "captures": lambda df: courses.follow_captures(
            store, runs.configure_sites(inputs, config), df
        ),
        "updates": partial(courses.follow_updates, store),
        "area-counts": lambda df: courses.follow_area_counts(
            store, store.open()[COURSES.name], df
        ),
        "rankings": partial(rankings.follow_rankings, store),
        "health": partial(fetches.follow_health, store),
        "visits": partial(fetches.follow_visits, store),
        "page-versions": partial(
            page_versions.follow_versions, store, f"{store.root}/new_pages"
        ),
    }[name]


def _stream(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Ingest files added to a directory since this stream last ran."""
    job = _stream_job(args.stream, config, inputs, store)
    process_available(
        store.spark,
        job,
        args.inbox,
        STREAM_INPUTS[args.stream],
        maxBytesPerTrigger=str(args.portion_bytes),
    )


def _query(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Run a query against the data directory."""
    _output_result(QUERIES[args.name](inputs.spark, inputs.folder), args)


def _table(
    args: argparse.Namespace, config: Config, inputs: Tables, store: Store
) -> None:
    """Read a table from the store."""
    snapshot = (
        store.current() if args.version is None else store.at_version(args.version)
    )
    if args.name not in snapshot:
        raise SystemExit(
            f"no table is named {args.name}; there are: {', '.join(sorted(snapshot.tables))}"
        )
    _output_result(snapshot[args.name], args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _list_queries() -> None:
    lines = []
    for module in QUERY_MODULES:
        lines += [
            _docstring_summary(module),
            *(
                f"  {name:<30}{_docstring_summary(query)}"
                for name, query in discover_queries(module).items()
            ),
            "",
        ]
    print("\n".join(lines), end="")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        default="data/inputs",
        help="the folder of input tables (default: %(default)s)",
    )
    common.add_argument(
        "--config",
        default="config/config.json",
        help="a JSON file (default: %(default)s)",
    )
    common.add_argument(
        "--time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the run time (UTC)",
    )
    common.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="courseloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run)
    run.add_argument(
        "--universities",
        nargs="+",
        metavar="SOURCE",
        help="the sources to run, or all configured ones",
    )
    run.add_argument(
        "--export",
        choices=[*FORMATS, ALL_FORMATS],
        help="the formats to write at the end",
    )
    run.add_argument(
        "--clean", action="store_true", help="back up and empty the store first"
    )
    run.add_argument(
        "--stats", action="store_true", help="report first; on its own, only report"
    )
    run.add_argument(
        "--no-ingest",
        "--no-scrape",
        action="store_true",
        help="use the catalogue as it is",
    )
    run.add_argument(
        "--retry",
        action="store_true",
        help="run only the sources that failed last time",
    )
    run.add_argument(
        "--output",
        help="also write all rows of the statistics to this new Parquet folder",
    )

    add_command("load", _load)
    add_command("save", _save).add_argument(
        "table", choices=["course_updates", "university_records"]
    )
    add_command("backfill", _backfill)
    add_command("compact", _compact)
    retire = add_command("retire", _retire)
    learn = add_command("learn-layouts", _learn_layouts)
    retire.add_argument(
        "--recent-captures",
        type=int,
        default=2,
        help="how many captures a course must be missing in",
    )
    learn.add_argument(
        "--universities",
        nargs="+",
        default=[],
        metavar="SOURCE",
        help="redesigned sites to learn too",
    )
    add_command("restore", _restore).add_argument(
        "name", help="like json/university_data_20260105_063000"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("stream", choices=STREAM_INPUTS)
    stream.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream.add_argument(
        "--portion-bytes", type=int, default=2**36, help="the most input for one commit"
    )

    query = add_command("query", _query)
    table = add_command("table", _table)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command `queries`"
    )
    table.add_argument("name", metavar="NAME")
    table.add_argument("--version", type=int, help="an earlier version of the store")
    for command_parser in (query, table, learn):
        command_parser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of printing some",
        )
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        _list_queries()
        return
    try:
        config = Config.load(args.config)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("courseloom").setLevel(logging.INFO)
    spark = build_session()
    args.action(args, config, Tables(spark, args.data), Store(spark, config.database))
