"""The full star schema, either derived from Silver on demand or read from a warehouse."""

from datetime import datetime
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from civiclake.gold import dimensions, marts
from civiclake.gold.fact import fact_rows
from civiclake.session import get_run_timestamp
from civiclake.sources.rules import Rules
from civiclake.storage.warehouse import Warehouse

# Source fields used by at least one Gold table.
MODELLED_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "due_date",
    "agency",
    "agency_name",
    "complaint_type",
    "status",
    "open_data_channel_type",
    "borough",
    "community_board",
    "council_district",
    "police_precinct",
    "incident_zip",
    "latitude",
    "longitude",
)


class IncompleteBuildError(RuntimeError):
    """Raised when the stored Gold tables do not all come from the same build."""


class StoredGold(NamedTuple):
    """A snapshot of the eight Gold tables from one build, unaffected by later builds."""

    fact_requests: DataFrame
    dim_complaint_type: DataFrame
    dim_agency: DataFrame
    dim_location: DataFrame
    mart_response_time: DataFrame
    mart_complaint_trends: DataFrame
    mart_agency_performance: DataFrame
    mart_seasonal_patterns: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> Self:
        """Read the current build; raise ``IncompleteBuildError`` if it is running or was interrupted."""
        tables = [warehouse.gold(name) for name in cls._fields]
        manifests = [table.manifest() for table in tables]
        if len({manifest.notes.get("build") for manifest in manifests}) > 1:
            raise IncompleteBuildError(
                f"the Gold build in {warehouse.root} has not finished"
            )
        return cls(
            *(
                table.read(manifest.version)
                for table, manifest in zip(tables, manifests)
            )
        )


class DerivedGold:
    """The Gold tables as lazy DataFrames over Silver, for ad hoc queries.

    Spark prunes unused columns, and the marts skip the dimension joins because Silver still has
    the natural keys.
    """

    def __init__(self, silver: DataFrame, rules: Rules, as_of: datetime):
        self.silver = silver
        self._rules = rules
        self._as_of = as_of

    @cached_property
    def fact_requests(self) -> DataFrame:
        return fact_rows(self.silver, get_run_timestamp())

    @cached_property
    def dim_complaint_type(self) -> DataFrame:
        return dimensions.complaint_types(self.silver, self._rules)

    @cached_property
    def dim_agency(self) -> DataFrame:
        return dimensions.agencies(self.silver, self._rules)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.build_locations(self.silver)

    @cached_property
    def mart_response_time(self) -> DataFrame:
        return marts.aggregate_monthly_response_times(self._categorized)

    @cached_property
    def mart_complaint_trends(self) -> DataFrame:
        return marts.complaint_trends(
            marts.aggregate_monthly_complaints(self._categorized)
        )

    @cached_property
    def mart_agency_performance(self) -> DataFrame:
        monthly_df = marts.aggregate_monthly_agency_metrics(self.silver, self._as_of)
        return marts.build_agency_performance(
            monthly_df, dimensions.build_agency_labels(self.silver, self._rules)
        )

    @cached_property
    def mart_seasonal_patterns(self) -> DataFrame:
        return marts.build_seasonal_patterns(self._categorized)

    @cached_property
    def _categorized(self) -> DataFrame:
        return self._rules.categorize(self.silver)


type Gold = StoredGold | DerivedGold

GOLD_TABLES = StoredGold._fields
SILVER_VIEW = "silver_requests"


def register_sql_views(warehouse: Warehouse) -> None:
    """Register SQL views for Silver, as ``silver_requests``, and for each Gold table by name.

    The views reflect every write made through this warehouse instance. Call this again to pick up
    writes from other processes.
    """
    warehouse.silver.expose(SILVER_VIEW)
    for name in GOLD_TABLES:
        warehouse.gold(name).expose(name)
