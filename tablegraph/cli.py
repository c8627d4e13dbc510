"""Command-line interface.

Exits with 0 on success, 1 on a failure or an invalid import set, and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.errors import DataError, PlanError, StoreError, TableGraphError
from tablegraph.exporting.reconcile import reconcile
from tablegraph.exporting.stored import export_stored_graph
from tablegraph.importset import ExportReport, ImportSet, ImportSetWriter
from tablegraph.importset.dialect import DIALECTS, LOSSLESS
from tablegraph.importset.layout import DEFAULT_DATASET
from tablegraph.importset.lines import parse_headers
from tablegraph.importset.sizing import DEFAULT_FILE_BYTES
from tablegraph.loading import catalog, checks
from tablegraph.loading.handover import loader_arguments
from tablegraph.loading.integrity import INTACT, UNVERIFIED, audit_integrity
from tablegraph.loading.loader import LoadReport, load_import_set
from tablegraph.loading.merging import merge_import_sets
from tablegraph.loading.repacking import fit_to_command_line, repack_import_set
from tablegraph.loading.salvage import salvage_table
from tablegraph.loading.staging import stage_import_set
from tablegraph.plans import GraphPlan, people
from tablegraph.registry import PLANS, get_batch_jobs
from tablegraph.scratch import materialize, write_table
from tablegraph.session import build_session, run_concurrently
from tablegraph.sources import Database, extract_sql, read_source
from tablegraph.storage import StoragePath
from tablegraph.store import GraphStore
from tablegraph.streaming import jobs as streams
from tablegraph.streaming import sources as arrivals

log = logging.getLogger(__name__)

# These formats support column pruning, so scanning the source per table is cheaper than copying it.
_COLUMNAR_FORMATS = ("parquet", "orc")

_STREAMS = ("links", "cases", "locations", "degrees", "daily-links", "import-set")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablegraph").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except TableGraphError as error:
        log.error("%s", error)
        return 1


def _export(args: argparse.Namespace) -> None:
    spark = build_session()
    writer = _build_writer(spark, args)
    plan = _load_plan(spark, args.plan)
    source = _read_source(spark, args)
    if args.sql:
        source = extract_sql(spark, args.sql, {"source": source})
    if (
        args.format not in _COLUMNAR_FORMATS
        if args.read_once is None
        else args.read_once
    ):
        source = materialize(source)
    graph = plan.apply(source)
    _print_tables(writer.write_graph(graph, args.resume, args.slices))
    if args.verify:
        mismatches = (
            reconcile(graph, writer).filter("n_missing + n_unexpected > 0").collect()
        )
        if mismatches:
            raise DataError(f"the files differ from the source: {mismatches}")
    if args.load_into:
        _print_counts(
            load_import_set(writer.import_set, GraphStore(spark, args.load_into))
        )


def _load(args: argparse.Namespace) -> None:
    import_set = _open_import_set(args)
    store = GraphStore(import_set.spark, args.store)
    _print_counts(load_import_set(import_set, store, quarantine=args.quarantine))


def _unload(args: argparse.Namespace) -> None:
    spark = build_session()
    graph = GraphStore(spark, args.store).current()
    _print_tables(export_stored_graph(graph, _build_writer(spark, args)))


def _compact(args: argparse.Namespace) -> None:
    spark = build_session()
    store = GraphStore(spark, args.store)
    transaction = store.edit()
    if not transaction.tables:
        raise StoreError(f"{store.path} holds no stored graph")
    run_concurrently(spark, transaction.compact, list(transaction.tables))
    transaction.commit()
    for file in store.unused_files():
        print(store.path / file)


def _check(args: argparse.Namespace) -> int:
    spark = build_session()
    n_violations = 0
    for name, violations in checks.run_content_checks(_open_import_set(args)).items():
        if args.report:
            violations = write_table(violations, StoragePath(spark, args.report) / name)
        count = violations.count()
        print(json.dumps({"check": name, "n_faults": count}))
        n_violations += count
    return 1 if n_violations else 0


def _verify(args: argparse.Namespace) -> int:
    audit_results = audit_integrity(ImportSet(build_session(), args.import_set))
    _print_rows(audit_results)
    passing_statuses = [INTACT] if args.strict else [INTACT, UNVERIFIED]
    return (
        0
        if audit_results.filter(~F.col("verdict").isin(passing_statuses)).isEmpty()
        else 1
    )


def _manifest(args: argparse.Namespace) -> None:
    import_set = _open_import_set(args)
    if args.repack_to:
        import_set = fit_to_command_line(
            import_set, StoragePath(import_set.spark, args.repack_to)
        )
    for argument in loader_arguments(import_set):
        print(argument)


def _discover(args: argparse.Namespace) -> int:
    listing = catalog.list_bucket(StoragePath(build_session(), args.root))
    _print_rows(catalog.discover_tables(listing).orderBy("dataset", "folder"))
    return 1 if _print_rows(catalog.find_layout_errors(listing)) else 0


def _repack(args: argparse.Namespace) -> None:
    source = _open_import_set(args)
    repacked = repack_import_set(
        source, StoragePath(source.spark, args.output), args.file_bytes
    )
    for argument in loader_arguments(repacked, source.folders()):
        print(argument)


def _stage(args: argparse.Namespace) -> None:
    spark = build_session()
    staged = stage_import_set(
        ImportSet(spark, args.import_set), StoragePath(spark, args.staging)
    )
    aggregations = F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    _print_rows(staged.groupBy("action").agg(*aggregations))


def _salvage(args: argparse.Namespace) -> None:
    import_set = _open_import_set(args)
    store = GraphStore(import_set.spark, args.store)
    salvage_results = salvage_table(import_set, args.table, store, strict=args.strict)
    _print_rows(salvage_results.groupBy("broken").count())


def _merge(args: argparse.Namespace) -> None:
    spark = build_session()
    import_sets = [
        ImportSet(spark, path, DIALECTS.get(args.from_dialect))
        for path in args.import_sets
    ]
    _print_tables(
        merge_import_sets(
            import_sets, _build_writer(spark, args), StoragePath(spark, args.report)
        )
    )


def _stream(args: argparse.Namespace) -> None:
    spark = build_session()
    store = GraphStore(spark, args.target)

    def read_stream(schema: str) -> DataFrame:
        return arrivals.read_parquet_stream(spark, args.inbox, schema, args.batch_files)

    def read_static() -> DataFrame:
        if not args.static:
            raise PlanError(f"the stream {args.stream} needs --static")
        return read_source(spark, args.static)

    match args.stream:
        case "links":
            writer = ImportSetWriter(spark, args.target, args.dataset)
            query = streams.export_links(
                read_stream(arrivals.LINK_SCHEMA), writer, args.interval
            )
        case "cases":
            query = streams.upsert_cases(
                read_stream(arrivals.CHANGE_SCHEMA), store, args.interval
            )
        case "locations":
            query = streams.add_new_locations(
                read_stream(arrivals.REPORT_SCHEMA), store, args.interval
            )
        case "degrees":
            query = streams.count_degrees(
                read_stream(arrivals.LINK_SCHEMA), store, args.interval
            )
        case "daily-links":
            person_ids = read_static().select(people.PERSON.key)
            query = streams.count_daily_links(
                read_stream(arrivals.LINK_SCHEMA), person_ids, store, args.interval
            )
        case _:
            lines = read_stream(arrivals.LINE_SCHEMA)
            headers = parse_headers(read_static())
            query = streams.load_streaming_import_set(
                lines, headers, store, args.interval
            )
    query.awaitTermination()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_batch_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = get_batch_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    if "output" in parameters and not args.output:
        raise PlanError(f"{args.job} writes files and needs --output")
    options = {"output": args.output} if "output" in parameters else {}
    for name, text in args.set:
        default = parameters[name].default if name in parameters else None
        if not isinstance(default, (int, float, str)):
            raise PlanError(f"{args.job} has no parameter {name!r} that can be set")
        try:
            options[name] = type(default)(text)
        except ValueError as error:
            raise PlanError(f"{name}: {error}") from error
    spark = build_session()
    result = job(spark, args.data_dir, **options)
    if args.output:
        write_table(result, StoragePath(spark, args.output) / "result")
    else:
        result.show(truncate=60)


def _read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = dict(args.option)
    if not args.split_by:
        return read_source(spark, args.source, args.format, options)
    if args.format != "jdbc" or "url" not in options or not args.source:
        raise PlanError(
            "--split-by needs --format jdbc, --option url=... and a table as --source"
        )
    database = Database(options.pop("url"), options, args.connections)
    return database.read(spark, args.source, args.split_by)


def _load_plan(spark: SparkSession, name: str) -> GraphPlan:
    if name in PLANS:
        return PLANS[name]
    plan_path = StoragePath(spark, name)
    if not plan_path.exists():
        raise PlanError(f"plan {name!r} is neither one of {sorted(PLANS)} nor a file")
    return GraphPlan.from_dict(plan_path.read_json())


def _open_import_set(args: argparse.Namespace) -> ImportSet:
    return ImportSet(build_session(), args.import_set, DIALECTS.get(args.dialect))


def _build_writer(spark: SparkSession, args: argparse.Namespace) -> ImportSetWriter:
    return ImportSetWriter(
        spark,
        args.root,
        args.dataset,
        dialect=DIALECTS[args.dialect],
        typed_edges=args.typed_edges,
        file_bytes=args.file_bytes,
    )


def _print_tables(report: ExportReport) -> None:
    for table in report.tables:
        print(
            json.dumps(
                {"path": table.path, "header": table.header, "n_rows": table.n_rows}
            )
        )


def _print_counts(report: LoadReport) -> None:
    for counts in report.counts:
        print(json.dumps(asdict(counts)))


def _print_rows(df: DataFrame) -> int:
    """Print each row as a JSON line and return the row count."""
    count = 0
    for count, row in enumerate(df.toLocalIterator(), start=1):
        print(json.dumps(row.asDict()))
    return count


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablegraph", description="Turn tables into property graphs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(name: str, handler, help_text: str):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    def add_file_size_option(add) -> None:
        add(
            "--file-bytes",
            type=int,
            default=DEFAULT_FILE_BYTES,
            help="the size of a data file",
        )

    def add_writer_options(add) -> None:
        add_file_size_option(add)
        add("--root", required=True, help="the folder or bucket that holds import sets")
        add(
            "--dataset",
            default=DEFAULT_DATASET,
            help="the import set's folder under the root",
        )
        add("--dialect", choices=DIALECTS, default=LOSSLESS.name)
        add(
            "--typed-edges",
            action="store_true",
            help="give edge properties type tokens too",
        )

    def add_import_set_options(add) -> None:
        add("import_set")
        add(
            "--dialect",
            choices=DIALECTS,
            help="of another producer, whose fields may span lines",
        )

    add = add_command("export", _export, "split a source table into an import set")
    add("--source", help="path or catalog name of the source table")
    add(
        "--format",
        default="parquet",
        help="a Spark data source, or 'table' for the catalog",
    )
    add("--option", help="an option of the data source", **key_value_kwargs)
    add(
        "--split-by",
        nargs="+",
        help="for 'jdbc', the columns that divide the read, in order",
    )
    add(
        "--connections",
        type=int,
        default=Database.connections,
        help="how many to divide it among",
    )
    add("--sql", help="a query that reshapes the table, which it names 'source'")
    add(
        "--read-once",
        action=argparse.BooleanOptionalAction,
        help="copy the source first; the default, unless it is Parquet or ORC files",
    )
    add("--plan", required=True, help=f"one of {', '.join(PLANS)}, or a JSON file")
    add_writer_options(add)
    add(
        "--verify",
        action="store_true",
        help="compare the written files with the source",
    )
    add("--resume", action="store_true", help="keep what a stopped run completed")
    add("--slices", type=int, default=1, help="commit each table in this many parts")
    add(
        "--load-into",
        metavar="STORE",
        help="load the written set into this stored graph",
    )

    add = add_command("check", _check, "check an import set's layout and content")
    add_import_set_options(add)
    add("--report", help="a folder for tables of the faults found")

    add = add_command(
        "verify", _verify, "tell whether an import set still holds what was exported"
    )
    add("import_set")
    add(
        "--strict",
        action="store_true",
        help="also fail on a table that has no checksum",
    )

    add = add_command(
        "manifest", _manifest, "print a bulk loader's arguments for an import set"
    )
    add_import_set_options(add)
    add(
        "--repack-to",
        help="where to repack the set if its arguments would not fit a command line",
    )

    add = add_command(
        "discover", _discover, "list the tables and layout faults of all sets in a root"
    )
    add("root")

    add = add_command(
        "repack", _repack, "write an import set again in evenly sized files"
    )
    add_import_set_options(add)
    add("output")
    add_file_size_option(add)

    add = add_command(
        "stage", _stage, "copy an import set to a loader's staging folder and verify it"
    )
    add("import_set")
    add("staging")

    add = add_command(
        "salvage", _salvage, "store the intact records of a table with damaged files"
    )
    add_import_set_options(add)
    add("table", help="the table's folder")
    add("store")
    add(
        "--strict",
        action="store_true",
        help="fail on a broken line and leave the store as it is",
    )

    add = add_command("load", _load, "replace a stored graph by an import set")
    add_import_set_options(add)
    add("store")
    add(
        "--quarantine",
        action="store_true",
        help="set bad lines and dangling edges aside",
    )

    add = add_command(
        "merge", _merge, "combine import sets into one; earlier ones take precedence"
    )
    add("import_sets", nargs="+")
    add(
        "--from-dialect",
        choices=DIALECTS,
        help="of the sets that come from another producer",
    )
    add_writer_options(add)
    add(
        "--report",
        required=True,
        help="a folder for the dropped lines and dangling edges",
    )

    add = add_command("unload", _unload, "write a stored graph out as an import set")
    add("store")
    add_writer_options(add)

    add = add_command(
        "compact", _compact, "even out a stored graph's files and list the unused ones"
    )
    add("store")

    add = add_command(
        "stream", _stream, "keep a target current from arriving Parquet files"
    )
    add("stream", choices=_STREAMS)
    add("--inbox", required=True, help="the folder in which files arrive")
    add(
        "--target",
        required=True,
        help="a stored graph; for 'links', the root of an import set",
    )
    add(
        "--dataset",
        default=DEFAULT_DATASET,
        help="for 'links', the import set's folder",
    )
    add(
        "--static",
        help="the staff table for 'daily-links', the header table for 'import-set'",
    )
    add(
        "--interval",
        help="keep running at this pace, such as '1 minute'; otherwise catch up",
    )
    add("--batch-files", type=int, help="the most files to take in one batch")

    add_command("jobs", _list_jobs, "list the ready-made batch jobs")

    add = add_command("run", _run, "run a ready-made batch job")
    add("job", choices=get_batch_jobs(), metavar="JOB")
    add("--data-dir", required=True, help="the folder that holds <table>.parquet")
    add("--output", help="where the job writes; its result goes to 'result' there")
    add("--set", help="a parameter of the job", **key_value_kwargs)
    return parser
