"""The command line: convert raw files into tables, run a job or a stream, or evaluate a named query."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from flawtrail import storage
from flawtrail.graph.ancestry import LAST_RUN_TAG
from flawtrail.jobs import (
    dumps,
    history_arrays,
    ingest,
    ledgers,
    mention_index,
    models,
    modules,
    patch_logs,
    publishing,
    scheduled,
    shards,
    sightings,
)
from flawtrail.operators import catalogs, history, mining
from flawtrail.operators.journal import COUNT_COLUMNS
from flawtrail.operators.tags import TagPolicy
from flawtrail.plans.catalog import all_queries
from flawtrail.session import build_session
from flawtrail.sinks.history_store import HISTORY_TABLE, HistoryStore
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources import catalog_files, git_dumps, history_files, patch_dumps
from flawtrail.sources.schemas import REPOS
from flawtrail.sources.tables import (
    read_optional_table,
    read_table,
    read_tables,
    get_table_path,
)
from flawtrail.streaming import catalogs as catalog_streams
from flawtrail.streaming import commits as commit_streams
from flawtrail.streaming.dumps import stream_dumps
from flawtrail.streaming.feeds import Feed

Arguments = argparse.Namespace


def _load_commits(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        ingest.read_ingested_commits(spark, args.ingested)
        if args.ingested
        else read_table(spark, args.data, "commits")
    )


def _read_mined_history(spark: SparkSession, args: Arguments) -> DataFrame:
    published = OutputFolder(spark, args.history)
    published.require(HISTORY_TABLE)
    return HistoryStore(published).read()


def convert(spark: SparkSession, args: Arguments) -> None:
    """Turn raw files into tables of the data folder. Git dumps and catalogs add to those that it already has."""
    match args.kind:
        case "git":
            repos = read_table(spark, args.data, "repos")
            dumps.load_dump_files(
                spark,
                args.path,
                repos,
                _require_appendable_dir(spark, args.data, "commits"),
            )
            return
        case "catalogs":
            fetched = catalog_files.read_catalog_files(spark, args.path)
            ingest.add_catalogs(
                fetched, _require_appendable_dir(spark, args.data, "module_catalogs")
            )
            return
        case "sources":
            name = "repos"
            rows = spark.read.schema(REPOS).json(args.path, mode="FAILFAST")
        case "history":
            repos = read_optional_table(spark, args.data, "repos")
            name = "stored_sightings"
            rows = history_files.read_history_files(spark, args.path, repos)
        case _:
            name = "patch_logs"
            rows = patch_dumps.read_patch_dumps(spark, args.path)
    storage.write_table(rows, get_table_path(args.data, name))


def _require_appendable_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The data folder, unless it holds the table in plain form, which would hide all that is added."""
    if storage.exists(spark, get_table_path(data_dir, name)):
        raise FileExistsError(
            f"{get_table_path(data_dir, name)} cannot be added to; convert into another data folder."
        )
    return data_dir


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Load new git dumps, and mine each from the last marker to its HEAD."""
    repos = read_table(spark, args.data, "repos")
    dumps.load_dump_files(spark, args.path, repos, args.output)
    dumps.mine_loaded_dumps(spark, args.output, repos)


def restore(spark: SparkSession, args: Arguments) -> None:
    """Rebuild every source's history from its JSON files, and list the files that are damaged."""
    sightings.restore(read_table(spark, args.data, "repos"), args.path, args.output)
    OutputFolder(spark, args.output).read_table("rejected_files").show(truncate=False)


def seed(spark: SparkSession, args: Arguments) -> None:
    """Record all commits that each repository's marker tag reaches as processed."""
    ledgers.seed_ledger(
        *read_tables(spark, args.data, "commits", "git_refs"),
        args.output,
        ledger=read_optional_table(spark, args.data, "scan_ledger"),
        marker=args.marker,
        job=ledgers.Ledger[args.job.upper()],
    )


def locate(spark: SparkSession, args: Arguments) -> None:
    """Print where each source's exported history now lies, or which paths are obsolete and may be expired."""
    match args.what:
        case "obsolete":
            paths = OutputFolder(spark, args.output).obsolete_paths()
        case "arrays":
            paths = (
                row.path
                for row in history_arrays.list_array_folders(
                    spark, args.output
                ).toLocalIterator()
            )
        case kind:
            paths = (
                row.path
                for row in sightings.list_export_paths(
                    spark, args.output, kind
                ).toLocalIterator()
            )
    for path in paths:
        print(path)


def ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Load JSON Lines exports of commits, setting damaged lines aside."""
    ingest.ingest_commit_files(spark, args.path, args.output)


def index(spark: SparkSession, args: Arguments) -> None:
    """Store the findings of a data folder, so that queries need not search its diffs again."""
    mention_index.update_index(spark, args.data)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Mine the whole history of every source."""
    sightings.backfill(
        read_table(spark, args.data, "repos"), _load_commits(spark, args), args.output
    )


def update(spark: SparkSession, args: Arguments) -> None:
    """Mine unprocessed commits and merge them into the history."""
    scheduled.update_from_tables(
        spark, args.data, args.output, TagPolicy(args.tags), args.ingested
    )


def deliveries(spark: SparkSession, args: Arguments) -> None:
    """Give each new delivery of commits an update run of its own."""
    scheduled.run_deliveries(
        read_table(spark, args.data, "repos"),
        args.path,
        args.output,
        stored=read_optional_table(spark, args.data, "stored_sightings"),
        ledger=read_optional_table(spark, args.data, "scan_ledger"),
        git_refs=read_optional_table(spark, args.data, "git_refs"),
    )


def journal(spark: SparkSession, args: Arguments) -> None:
    """Show what the last update runs counted, summed over their sources."""
    runs = (
        sightings.journal(OutputFolder(spark, args.output))
        .read()
        .groupBy("run", "delivery")
    )
    runs.sum(*COUNT_COLUMNS).toDF("run", "delivery", *COUNT_COLUMNS).orderBy(
        "run", ascending=False
    ).show(args.rows)


def remine(spark: SparkSession, args: Arguments) -> None:
    """Mine processed commits again after the ID rules have changed, and respell the other sightings."""
    sightings.remine(
        read_table(spark, args.data, "repos"),
        _load_commits(spark, args),
        args.output,
        stored=read_optional_table(spark, args.data, "stored_sightings"),
        ledger=read_optional_table(spark, args.data, "scan_ledger"),
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish each source's history as plainly named JSON arrays and CSV files."""
    history_arrays.publish_arrays(
        read_table(spark, args.data, "repos"),
        _read_mined_history(spark, args),
        args.output,
    )


def tag(spark: SparkSession, args: Arguments) -> None:
    """Tag the first commit that mentions each unknown ID, and list the new IDs."""
    scheduled.tag_from_tables(spark, args.data, args.output, args.ingested)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Fold each source's stored files into one history."""
    sightings.compact(
        *read_tables(spark, args.data, "repos", "stored_sightings"), args.output
    )


def rollup(spark: SparkSession, args: Arguments) -> None:
    """Export the earliest commit for each ID and project."""
    if args.history:
        rows = _read_mined_history(spark, args)
    else:
        rows = history.parse_stored_history(
            read_table(spark, args.data, "stored_sightings")
        )
    publishing.export_rollup(rows, args.output)


def mine_logs(spark: SparkSession, args: Arguments) -> None:
    """Mine patch logs."""
    patch_logs.mine_patch_logs(
        read_table(spark, args.data, "patch_logs"), args.output, args.arrays
    )


def report_modules(spark: SparkSession, args: Arguments) -> None:
    """Export the references of exploit modules, and report their CVEs."""
    snapshots = read_table(spark, args.data, "module_catalogs")
    modules.report_recent_cves(
        snapshots, args.output, args.days, args.as_of, args.arrays
    )


def digest(spark: SparkSession, args: Arguments) -> None:
    """List the CVEs that were recently active in any source's commits or modules."""
    found = mention_index.read_findings(spark, args.data)
    snapshots = read_table(spark, args.data, "module_catalogs")
    modules.publish_cve_digest(found, snapshots, args.output, args.days, args.as_of)


def shard(spark: SparkSession, args: Arguments) -> None:
    """Write all mentions into a tree sharded by ID."""
    shards.write_shards(
        mining.mentions(mention_index.read_findings(spark, args.data)), args.output
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model, and write it with its scores and test figures."""
    if args.model == models.SILENT_FIX:
        models.train_silent_fix_model(
            *read_tables(spark, args.data, "commits", "commit_labels"), args.output
        )
    else:
        models.train_exploit_model(
            *read_tables(spark, args.data, "commits", "module_catalogs"), args.output
        )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Process the files of commits, catalogs or dump pages that have arrived since the last call."""
    names = "commits", "module_catalogs", "git_dumps"
    commits, snapshots, pages = (
        Feed(spark, get_table_path(args.data, name), name, args.files_per_batch)
        for name in names
    )
    match args.job:
        case "sightings":
            commit_streams.stream_sightings(
                commits, read_table(spark, args.data, "repos"), args.output
            )
        case "history":
            stored = read_optional_table(spark, args.data, "stored_sightings")
            commit_streams.stream_history(
                commits, read_table(spark, args.data, "repos"), args.output, stored
            )
        case "first-sightings":
            commit_streams.stream_first_sightings(commits, args.output)
        case "alerts":
            commit_streams.stream_alerts(
                commits, read_table(spark, args.data, "git_refs"), args.output
            )
        case "daily-counts":
            commit_streams.stream_daily_counts(commits, args.output)
        case "bursts":
            commit_streams.stream_bursts(commits, args.output)
        case "modules":
            catalog_streams.stream_current_modules(snapshots, args.output)
        case "matches":
            catalog_streams.stream_module_matches(commits, snapshots, args.output)
        case "dumps":
            stream_dumps(
                pages, args.output, read_optional_table(spark, args.data, "repos")
            )


def query(spark: SparkSession, args: Arguments) -> None:
    """Evaluate a named query: show its first rows, or publish all of them as a table."""
    rows = all_queries()[args.name](spark, args.data)
    if args.output:
        publishing.publish_table(rows, args.output, args.name)
    else:
        rows.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flawtrail", description=__doc__)
    commands = parser.add_subparsers(required=True, dest="command")
    folders = {
        "data": "the folder of input tables",
        "output": "the folder to publish in",
    }

    def command(
        name: str, action: Callable, required: Sequence[str] = ("data", "output")
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for folder in required:
            added.add_argument(f"--{folder}", required=True, help=folders[folder])
        return added

    commands.add_parser("list", help="List the named queries.")
    commands.add_parser(
        "dump-command", help="Print the git command whose output 'convert git' reads."
    )

    options = command("convert", convert, ["data"])
    options.add_argument(
        "kind", choices=["sources", "git", "history", "patch-logs", "catalogs"]
    )
    options.add_argument("path")
    command("ingest", ingest_files, ["output"]).add_argument("path")
    command("index", index, ["data"])

    runs = {
        action: command(action.__name__, action)
        for action in (backfill, update, remine, tag)
    }
    for options in runs.values():
        options.add_argument(
            "--ingested", help="take the commits from this output folder of 'ingest'"
        )
    runs[update].add_argument(
        "--tags",
        choices=[policy.value for policy in TagPolicy],
        default=TagPolicy.LATEST_BATCH.value,
        help="when a new commit takes over an existing tag",
    )
    command("deliveries", deliveries).add_argument(
        "path", help="the folder of the subfolders delivery=<number>"
    )
    command("journal", journal, ["output"]).add_argument(
        "--rows", type=int, default=20, help="how many runs to show"
    )
    command("publish", publish).add_argument(
        "--history", required=True, help="the output folder of the mining runs"
    )
    command("refresh", refresh).add_argument("path", help="the folder of dump files")
    command("restore", restore).add_argument("path", help="the folder of history files")
    options = command("seed", seed)
    options.add_argument("job", choices=[job.name.lower() for job in ledgers.Ledger])
    options.add_argument(
        "--marker",
        default=LAST_RUN_TAG,
        help="the tag that an earlier tool set after each run",
    )
    command("locate", locate, ["output"]).add_argument(
        "what", choices=["json", "csv", "arrays", "obsolete"]
    )
    command("compact", compact)
    options = command("rollup", rollup, ["output"]).add_mutually_exclusive_group(
        required=True
    )
    options.add_argument(
        "--data", help="roll up the stored sightings of this data folder"
    )
    options.add_argument(
        "--history", help="roll up what the mining runs published in this folder"
    )
    arrays = {
        "action": "store_true",
        "help": "export plainly named JSON arrays and CSV files instead of JSON Lines",
    }
    command("patch-logs", mine_logs).add_argument("--arrays", **arrays)
    for name, action, days in (
        ("modules", report_modules, catalogs.ALL_TIME),
        ("digest", digest, catalogs.THIS_WEEK),
    ):
        options = command(name, action)
        periods = f"{catalogs.TODAY} for today, {catalogs.THIS_WEEK} for this week, {catalogs.ALL_TIME} for all"
        options.add_argument(
            "--days", type=int, default=days, help=f"look back this far: {periods}"
        )
        today = datetime.now(UTC).date()
        options.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=today,
            help="from this day instead of today",
        )
    commands.choices["modules"].add_argument("--arrays", **arrays)
    command("shard", shard)
    command("train", train).add_argument(
        "model", choices=[models.SILENT_FIX, models.EXPLOIT]
    )

    options = command("stream", stream)
    streams = [
        "sightings",
        "history",
        "first-sightings",
        "alerts",
        "daily-counts",
        "bursts",
        "modules",
        "matches",
    ]
    options.add_argument("job", choices=[*streams, "dumps"])
    options.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)

    options = command("query", query, ["data"])
    options.add_argument("name", choices=sorted(all_queries()), metavar="name")
    options.add_argument("--output", help=folders["output"])
    options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:30}{function.__doc__}")
    elif args.command == "dump-command":
        print(git_dumps.DUMP_COMMAND)
    else:
        logging.basicConfig()
        logging.getLogger("flawtrail").setLevel(logging.INFO)
        args.action(SparkSession.getActiveSession() or build_session(), args)
