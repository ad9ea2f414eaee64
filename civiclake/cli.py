"""Run the service-request jobs. The exit status is 1 if a blocking quality check fails."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civiclake.bronze import load as bronze_load
from civiclake.bronze.drift import load_lines_with_schema_evolution
from civiclake.catalog import discover_queries
from civiclake.gold import fact
from civiclake.gold.build import build_gold, build_heat_map, summarize_gold
from civiclake.gold.star import register_sql_views
from civiclake.plans import runs
from civiclake.quality import gates
from civiclake.quality.suite_files import read_suites, write_suites
from civiclake.quality.suites import LAYER_SUITES, Suites
from civiclake.reports.dashboard import refresh_dashboard
from civiclake.schemas import BRONZE_SCHEMA, PAGES_SCHEMA, to_ddl
from civiclake.session import create_session, get_run_timestamp
from civiclake.silver import load as silver_load
from civiclake.silver.history import build_version_history
from civiclake.sources.feed_files import number_lines, read_feed_files, stream_text
from civiclake.sources.paged_api import MAX_PAGE_SIZE, HttpTransport, PagedApi
from civiclake.sources.rules import Rules
from civiclake.sources.tables import stream_files
from civiclake.storage.table import MissingTableError, Table
from civiclake.storage.warehouse import Warehouse
from civiclake.streaming import layers, monitor, totals

TOKEN_ENV_VAR = "CIVICLAKE_API_TOKEN"
STREAMS = (
    "ingest",
    "feed-to-gold",
    "silver",
    "replays",
    "daily-counts",
    "scorecard",
    "monitor",
)


class Commands:
    """CLI handlers, one method per command. Those that validate data return whether it passed."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def rules(self) -> Rules:
        rules_dir = self.options.rules
        return (
            Rules.read(self.spark, rules_dir)
            if rules_dir
            else Rules.default(self.spark)
        )

    @cached_property
    def pages(self) -> DataFrame | None:
        return self._read_pages(self.options.pages)

    @cached_property
    def suites(self) -> Suites | None:
        return (
            read_suites(self.spark, self.options.suites)
            if self.options.suites
            else None
        )

    def fetch(self) -> None:
        """Fetch API pages into the landing zone, starting from the Bronze cursor."""
        options = self.options
        transport = HttpTransport(options.url, os.environ.get(TOKEN_ENV_VAR))
        api = PagedApi(transport, options.page_size, options.connections)
        pages = bronze_load.land_pages(
            self.warehouse, api, options.as_of, options.start_date
        )
        print(f"{pages.count()} pages landed")

    def adopt(self) -> None:
        """Initialize Bronze from existing Parquet files without copying them."""
        self.warehouse.bronze.adopt(self.options.source)

    def ingest(self) -> None:
        """Load landed pages into Bronze, incrementally by default."""
        options = self.options
        load_result = bronze_load.load_pages(
            self.warehouse,
            self.pages,
            full_refresh=options.full_refresh,
            start=options.start_date,
            max_rows=options.max_rows,
        )
        print(load_result)

    def ingest_feed(self) -> None:
        """Load newline-delimited JSON files into Bronze."""
        lines = read_feed_files(self.spark, self.options.source)
        if self.options.evolve:
            load_lines_with_schema_evolution(self.warehouse, lines).filter(
                "NOT is_declared"
            ).show()
        else:
            print(bronze_load.load_lines(self.warehouse, lines))

    def clean(self) -> None:
        """Load Silver from Bronze, by default only rows past Silver's high-water mark."""
        bronze = self.warehouse.bronze
        silver = self.warehouse.silver
        if self.options.full_refresh:
            version = bronze.manifest().version
            bronze_df = bronze.read(version)
            print(
                silver_load.rebuild(
                    silver, bronze_df, self.rules, bronze_version=version
                )
            )
        elif self.options.late_changes:
            print(silver_load.catch_up(silver, bronze, self.rules))
        else:
            print(silver_load.load_new_requests(silver, bronze.read(), self.rules))

    def history(self) -> None:
        """Rebuild the version history of all requests from Bronze."""
        versions = build_version_history(self.warehouse.bronze.read(), self.rules)
        print(f"{self.warehouse.history.replace(versions)} versions written")

    def build(self) -> bool:
        """Build Gold from Silver, incrementally by default, and run the model tests."""
        options = self.options
        self._require("silver")
        gold = build_gold(
            self.warehouse, self.rules, options.as_of, full_refresh=options.full_refresh
        )
        summarize_gold(gold).show(truncate=False)
        return self.test_models()

    def heat_map(self) -> None:
        """Rebuild the neighbourhood heat-map mart from the fact table."""
        print(f"{build_heat_map(self.warehouse)} rows written")

    def refresh_fact(self) -> None:
        """Refresh the fact rows for requests created within the lookback window."""
        fact_table = self._require("gold")
        silver = self._require("silver").read()
        fact.refresh_lookback(
            fact_table, silver, self.options.as_of, self.options.lookback_days
        )

    def backfill(self) -> None:
        """Backfill the fact table from Silver for a range of months."""
        fact_table = self._require("gold")
        silver = self._require("silver").read()
        fact.backfill(fact_table, silver, *self.options.months)

    def validate(self) -> bool:
        """Run the quality suite for one layer or all three, treating warnings as failures."""
        layer = self.options.layer
        fail_fast = self.options.fail_fast
        suites = self.suites or LAYER_SUITES
        selected = suites if layer == "all" else {layer: suites[layer]}
        results = gates.check_stored_layers(
            self.warehouse, selected, fail_fast=fail_fast
        ).values()
        return _report_checks(results) and not any(
            result.failures for result in results
        )

    def export_suites(self) -> None:
        """Write the default suites as JSON files, to be edited and passed as --suites."""
        write_suites(self.spark, self.options.folder)

    def test_models(self) -> bool:
        """Run the key, value and range tests on Silver and the Gold tables."""
        return _report_checks(
            gates.run_model_tests(self.warehouse, self.rules, self.options.as_of)
        )

    def check_build(self) -> bool:
        """Check for out-of-order closure dates, empty marts and orphaned fact keys."""
        return _report_checks(gates.check_invariants(self.warehouse))

    def dashboard(self) -> None:
        """Publish all report datasets from the stored Gold tables."""
        for name, row_count in refresh_dashboard(self.warehouse).items():
            print(f"{name}: {row_count} rows")

    def daily(self) -> bool:
        """Load Bronze, Silver and Gold incrementally, with a quality gate after each."""
        run = runs.run_daily(
            self.warehouse,
            self.pages,
            self.rules,
            self.options.as_of,
            late_changes=self.options.late_changes,
            change_pages=self._read_pages(self.options.change_pages),
            suites=self.suites,
        )
        return _report_run(run)

    def rebuild(self) -> bool:
        """Rebuild Silver and Gold from the stored Bronze, with a quality gate after each layer."""
        as_of = self.options.as_of
        suites = self.suites or LAYER_SUITES
        return _report_run(
            runs.run_gated_rebuild(self.warehouse, self.rules, as_of, suites)
        )

    def full_refresh(self) -> bool:
        """Rebuild all three layers from the landed pages, then run tests and quality checks."""
        as_of = self.options.as_of
        suites = self.suites or LAYER_SUITES
        run = runs.run_full_refresh(
            self.warehouse, self.pages, self.rules, as_of, suites
        )
        return _report_checks(run.verdicts)

    def restate(self) -> None:
        """Apply edited aliases, categories and agency groups to all of Silver and Gold."""
        self._require("bronze")
        gold = runs.run_restatement(self.warehouse, self.rules, self.options.as_of)
        summarize_gold(gold).show(truncate=False)

    def stream(self) -> None:
        """Stream a folder of JSON lines (ingest, feed-to-gold) or of Bronze Parquet files."""
        options = self.options
        warehouse = self.warehouse
        interval = self.options.every
        if options.job == "ingest":
            layers.ingest_files(options.source, warehouse, interval).awaitTermination()
            return
        if options.job == "feed-to-gold":
            text = stream_text(self.spark, options.source)
            as_of = None if interval else options.as_of
            query = layers.feed_to_gold(
                text, warehouse, self.rules, as_of, interval, number_lines
            )
            query.awaitTermination()
            return
        bronze = stream_files(self.spark, options.source, BRONZE_SCHEMA)
        match options.job:
            case "silver":
                query = layers.upsert_silver(bronze, warehouse, self.rules, interval)
            case "replays":
                query = layers.drop_replays(bronze, warehouse, interval)
            case "monitor":
                query = monitor.monitor_quality(bronze, warehouse, interval)
            case "scorecard":
                agg_spec = totals.agency_scorecard(options.as_of)
                query = totals.maintain_totals(
                    bronze, warehouse, self.rules, agg_spec, interval
                )
            case _:
                agg_spec = totals.daily_category_counts(self.rules)
                query = totals.maintain_totals(
                    bronze, warehouse, self.rules, agg_spec, interval
                )
        query.awaitTermination()

    def compact(self) -> None:
        """Compact the small files that frequent loads have left in a layer."""
        self._require(self.options.table).compact()

    def expired(self) -> None:
        """List files referenced only by a layer's expired versions, for retention cleanup."""
        table = self._require(self.options.table)
        oldest_retained_version = max(
            table.manifest().version - self.options.keep_versions + 1, 1
        )
        for path in table.unused_paths(oldest_retained_version):
            print(path)

    def query(self) -> None:
        """Run a named query on a folder of input tables, and show or write its result."""
        self._deliver(
            discover_queries()[self.options.name](self.spark, self.options.data)
        )

    def sql(self) -> None:
        """Run SQL over silver_requests and the Gold tables, and show or write its result."""
        self._require("silver")
        register_sql_views(self.warehouse)
        self._deliver(self.spark.sql(self.options.statement))

    def _read_pages(self, path: str | None) -> DataFrame | None:
        return (
            self.spark.read.schema(to_ddl(PAGES_SCHEMA)).parquet(path) if path else None
        )

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)

    def _require(self, layer: str) -> Table:
        """Return the layer's table, raising if missing so a mistyped path is not read as empty."""
        table = self.warehouse.layer(layer)
        if not table.exists():
            raise MissingTableError(f"nothing has been written to {table.path}")
        return table


def _month(text: str) -> fact.Month:
    month_start = datetime.strptime(text, "%Y-%m")
    return month_start.year, month_start.month


def _flag(text: str) -> dict:
    return {"action": "store_true", "help": text}


ARGUMENTS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--rules": {"help": "folder of the four rule tables (default: the built-in rules)"},
    "--pages": {"help": "Parquet table of landed pages (default: those of 'fetch')"},
    "--change-pages": {
        "help": "Parquet table of pages of changed records; implies --late-changes"
    },
    "--suites": {
        "help": "folder of suites as 'export-suites' writes them (default: built in)"
    },
    "--keep-versions": {
        "type": int,
        "default": 30,
        "help": "recent versions that stay readable",
    },
    "--source": {"required": True, "help": "folder of the files to read"},
    "--url": {
        "required": True,
        "help": f"API endpoint; a token is read from {TOKEN_ENV_VAR}",
    },
    "--page-size": {"type": int, "default": MAX_PAGE_SIZE, "help": "records per page"},
    "--connections": {
        "type": int,
        "default": PagedApi.connections,
        "help": "parallel requests",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the run's wall-clock time (default: UTC now)",
    },
    "--start-date": {
        "type": datetime.fromisoformat,
        "help": "start here instead of at the cursor",
    },
    "--max-rows": {"type": int, "help": "load only this many of the earliest records"},
    "--lookback-days": {
        "type": int,
        "default": fact.LOOKBACK_DAYS,
        "help": "days to refresh",
    },
    "--months": {
        "type": _month,
        "nargs": 2,
        "required": True,
        "help": "first and last, as YYYY-MM",
    },
    "--every": {"help": "keep polling at this interval, such as '5 minutes'"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"help": "new folder for the result as Parquet"},
    "--full-refresh": _flag("rebuild from scratch"),
    "--late-changes": _flag("also merge late arrivals and changes to older requests"),
    "--evolve": _flag("add undeclared fields to Bronze as columns"),
    "--fail-fast": _flag("stop at the first layer that fails"),
    "layer": {"nargs": "?", "choices": [*LAYER_SUITES, "all"], "default": "all"},
    "table": {"choices": list(LAYER_SUITES), "help": "gold stands for the fact table"},
    "folder": {"help": "where to write the files"},
    "statement": {"help": "a query in Spark SQL"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
}

COMMANDS: dict[Callable[[Commands], bool | None], str] = {
    Commands.fetch: "--warehouse --url --start-date --as-of --page-size --connections",
    Commands.adopt: "--warehouse --source",
    Commands.ingest: "--warehouse --pages --full-refresh --start-date --max-rows",
    Commands.ingest_feed: "--warehouse --source --evolve",
    Commands.clean: "--warehouse --rules --full-refresh --late-changes",
    Commands.history: "--warehouse --rules",
    Commands.build: "--warehouse --rules --as-of --full-refresh",
    Commands.heat_map: "--warehouse",
    Commands.refresh_fact: "--warehouse --as-of --lookback-days",
    Commands.backfill: "--warehouse --months",
    Commands.validate: "layer --warehouse --fail-fast --suites",
    Commands.export_suites: "folder",
    Commands.test_models: "--warehouse --rules --as-of",
    Commands.check_build: "--warehouse",
    Commands.dashboard: "--warehouse",
    Commands.daily: "--warehouse --pages --change-pages --rules --suites --as-of --late-changes",
    Commands.rebuild: "--warehouse --rules --suites --as-of",
    Commands.full_refresh: "--warehouse --pages --rules --suites --as-of",
    Commands.restate: "--warehouse --rules --as-of",
    Commands.stream: "job --warehouse --source --rules --as-of --every",
    Commands.compact: "table --warehouse",
    Commands.expired: "table --warehouse --keep-versions",
    Commands.query: "name --data --output",
    Commands.sql: "statement --warehouse --output",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(prog="civiclake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, arg_names in COMMANDS.items():
        name = method.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        subparser.set_defaults(run=method, as_of=get_run_timestamp())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    return int(options.run(Commands(spark, options)) is False)


def _report_checks(suite_results: Iterable[gates.Verdict]) -> bool:
    suite_results = list(suite_results)
    for result in suite_results:
        failure_summary = (
            f"{len(result.failures)} of {len(result.results)} checks not met"
        )
        print(
            f"{result.suite} on {result.table_name}: {result.status}, {failure_summary}"
        )
    return all(result.passed for result in suite_results)


def _report_run(run: runs.Run) -> bool:
    print(*run.stages, sep="\n")
    _report_checks(run.verdicts)
    return not run.failed_layer
