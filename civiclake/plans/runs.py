"""End-to-end pipeline runs: the quality-gated daily run, full refresh and historical restatement.

Each stage derives its pending work from stored state and commits atomically, so an interrupted
run can safely be restarted.
"""

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from civiclake.bronze.load import CHANGED, load_pages, parsed_pages
from civiclake.gold.build import build_gold
from civiclake.gold.star import StoredGold
from civiclake.quality import gates
from civiclake.quality.suites import LATE_CHANGE_SUITES, LAYER_SUITES, Suites
from civiclake.session import get_run_timestamp
from civiclake.silver import load
from civiclake.sources.rules import Rules
from civiclake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """A stage's status (ok, warned, failed or blocked) and its layer's resulting row count."""

    stage: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass
class Run:
    """Stage and suite results of a pipeline run. Only results in ``layers`` can block the run."""

    stages: list[StageResult] = field(default_factory=list)
    layers: dict[str, gates.Verdict] = field(default_factory=dict)
    model_tests: list[gates.Verdict] = field(default_factory=list)
    raw_times: gates.Verdict | None = None

    @property
    def verdicts(self) -> list[gates.Verdict]:
        """All suite results recorded during the run."""
        return list(
            filter(None, [self.raw_times, *self.layers.values(), *self.model_tests])
        )

    @property
    def failed_layer(self) -> str | None:
        """The first layer that failed a blocking check, if any."""
        return next(
            (name for name, result in self.layers.items() if not result.passed), None
        )


def run_daily(
    warehouse: Warehouse,
    pages: DataFrame | None,
    rules: Rules,
    as_of: datetime,
    *,
    late_changes: bool = False,
    change_pages: DataFrame | None = None,
    suites: Suites | None = None,
) -> Run:
    """Load Bronze, Silver and Gold in order; a failed quality gate blocks downstream layers.

    By default, Bronze ingests records starting at its cursor and Silver loads those past its
    high-water mark. With ``late_changes``, both load all new records regardless of request age, and
    duplicate keys in Bronze are only a warning. Passing ``change_pages`` (the source's change feed)
    implies ``late_changes``. If ``pages`` is None, the run loads the pages the warehouse has fetched
    from the API. Raw timestamp format checks and model tests are recorded but are non-blocking.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    late_changes = late_changes or change_pages is not None
    time_format_result = _load_bronze(
        warehouse, pages, change_pages, use_cursor=not late_changes
    )

    def load_silver() -> None:
        if late_changes:
            load.catch_up(silver, bronze, rules)
        else:
            load.load_new_requests(silver, bronze.read(), rules)

    suites = suites or (LATE_CHANGE_SUITES if late_changes else LAYER_SUITES)
    loaders = {"bronze": lambda: None, "silver": load_silver}
    run = _run_gated(warehouse, rules, as_of, suites, loaders)
    run.raw_times = time_format_result
    return run


def run_gated_rebuild(
    warehouse: Warehouse, rules: Rules, as_of: datetime, suites: Suites = LAYER_SUITES
) -> Run:
    """Validate the stored Bronze table, then rebuild Silver and Gold with the same quality gates."""
    loaders = {
        "bronze": lambda: None,
        "silver": lambda: _replace_silver(warehouse, rules),
    }
    return _run_gated(warehouse, rules, as_of, suites, loaders)


def run_full_refresh(
    warehouse: Warehouse,
    pages: DataFrame | None,
    rules: Rules,
    as_of: datetime,
    suites: Suites = LAYER_SUITES,
) -> Run:
    """Overwrite all three layers unconditionally, then run model tests and quality checks."""
    load_pages(warehouse, pages, full_refresh=True)
    _replace_silver(warehouse, rules)
    build_gold(warehouse, rules, as_of, full_refresh=True)
    model_test_results = gates.run_model_tests(warehouse, rules, as_of)
    return Run(
        layers=gates.check_stored_layers(warehouse, suites),
        model_tests=model_test_results,
    )


def run_restatement(warehouse: Warehouse, rules: Rules, as_of: datetime) -> StoredGold:
    """Restate Silver and Gold to match a full rebuild with the updated ``rules``."""
    load.restate(warehouse.silver, warehouse.bronze.read(), rules)
    return build_gold(warehouse, rules, as_of)


def _load_bronze(
    warehouse: Warehouse,
    pages: DataFrame | None,
    change_pages: DataFrame | None,
    use_cursor: bool,
) -> gates.Verdict:
    """Validate raw timestamp formats and load the pages, parsing the JSON once for both steps."""
    options = {"use_cursor": use_cursor, "raw_times": True}
    sources = [parsed_pages(warehouse, pages, **options)]
    if change_pages is not None:
        sources.append(parsed_pages(warehouse, change_pages, origin=CHANGED, **options))
    with ExitStack() as stack:
        batches = [stack.enter_context(source) for source in sources]
        time_format_result = gates.check_raw_times(warehouse, batches)
        for batch in batches:
            batch.store()
    return time_format_result


def _replace_silver(warehouse: Warehouse, rules: Rules) -> None:
    version = warehouse.bronze.manifest().version
    bronze_df = warehouse.bronze.read(version)
    load.replace_requests(
        warehouse.silver, bronze_df, rules, get_run_timestamp(), bronze_version=version
    )


def _run_gated(
    warehouse: Warehouse,
    rules: Rules,
    as_of: datetime,
    suites: Suites,
    loaders: Mapping[str, Callable[[], object]],
) -> Run:
    run = Run()
    for layer, load_layer in {
        **loaders,
        "gold": lambda: build_gold(warehouse, rules, as_of),
    }.items():
        if run.failed_layer:
            run.stages += [
                StageResult(layer, "blocked"),
                StageResult(f"{layer}_check", "blocked"),
            ]
            continue
        load_layer()
        layer_df = gates.read_layer(warehouse, layer)
        row_count = 0 if layer_df is None else layer_df.count()
        run.layers |= gates.check_stored_layers(warehouse, {layer: suites[layer]})
        suite_result = run.layers[layer]
        run.stages += [
            StageResult(layer, "ok", row_count),
            StageResult(
                f"{layer}_check",
                suite_result.status,
                row_count,
                len(suite_result.failures),
            ),
        ]
    if "gold" in run.layers:
        run.model_tests = gates.run_model_tests(warehouse, rules, as_of)
    log.info("Run ended: %s", run.stages)
    return run
