"""A folder of input tables, and the layers that the named queries derive from it."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civiclake.gold import fact
from civiclake.gold.build import build_gold
from civiclake.gold.star import MODELLED_FIELDS, DerivedGold, StoredGold
from civiclake.schemas import DELIVERY_ORDER
from civiclake.session import get_run_timestamp
from civiclake.silver.load import merge_changes, replace_requests, silver_rows
from civiclake.sources.rules import Rules
from civiclake.sources.tables import read_table, table_path
from civiclake.storage.files import Folder
from civiclake.storage.scratch import materialize
from civiclake.storage.table import Table
from civiclake.storage.warehouse import Warehouse

# Default as-of timestamp that the named queries use to evaluate deadlines.
AS_OF = datetime(2026, 1, 1)


class Dataset:
    """The input tables in ``data_dir``.

    Read-only queries get their layers as lazy DataFrames, so Spark scans and cleans only the
    columns they need. Jobs that write tables get their own scratch warehouse.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def rules(self) -> Rules:
        """The rule tables in ``data_dir``."""
        return Rules.read(self.spark, self.data_dir)

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty scratch warehouse in the shared checkpoint directory."""
        return Warehouse.scratch(self.spark)

    def has(self, name: str) -> bool:
        """Return whether the named input table exists."""
        return bool(Folder(self.spark, self.data_dir).glob(f"{name}.parquet"))

    def table(self, name: str) -> DataFrame:
        """Read one input table."""
        return read_table(self.spark, self.data_dir, name)

    def bronze(
        self, name: str = "service_requests", also: Sequence[str] = ()
    ) -> DataFrame:
        """Read the columns that Gold needs, plus those in ``also``, for a read-only query."""
        columns = {*MODELLED_FIELDS, *DELIVERY_ORDER, *also}
        return read_table(self.spark, self.data_dir, name, columns)

    def silver(
        self, also: Sequence[str] = (), *, with_batch: bool = False
    ) -> DataFrame:
        """Derive Silver from ``bronze()``, including ``request_batch`` if ``with_batch`` is set."""
        bronze = self.bronze(also=also)
        if with_batch:
            bronze = bronze.unionByName(self.bronze("request_batch", also))
        return silver_rows(bronze, self.rules, get_run_timestamp())

    def gold(self, as_of: datetime = AS_OF, saving: Sequence[str] = ()) -> DerivedGold:
        """Return lazily evaluated Gold tables derived from ``service_requests``.

        For a table that takes several passes, ``saving`` lists the Silver columns that it reads.
        They are materialized once to avoid deduplicating Bronze on every pass.
        """
        silver = (
            materialize(self.silver().select(*saving)).rows if saving else self.silver()
        )
        return DerivedGold(silver, self.rules, as_of)

    def adopt_bronze(self) -> None:
        """Register the ``service_requests`` files, if any, as the warehouse's Bronze table."""
        if self.has("service_requests"):
            self.warehouse.bronze.adopt(table_path(self.data_dir, "service_requests"))

    def store_silver(self) -> Table:
        """Rebuild the warehouse's Silver table, with all columns, from ``service_requests``."""
        silver = self.warehouse.silver
        replace_requests(
            silver, self.table("service_requests"), self.rules, get_run_timestamp()
        )
        return silver

    def merge_batch(self) -> Table:
        """Merge ``request_batch`` into the stored Silver table."""
        merge_changes(self.warehouse.silver, self.table("request_batch"), self.rules)
        return self.warehouse.silver

    def store_fact(self) -> Table:
        """Write the warehouse's Silver table, then build the fact table from it."""
        fact_table = self.warehouse.gold("fact_requests")
        fact.rebuild(fact_table, self.store_silver().read())
        return fact_table

    def store_gold(self, as_of: datetime = AS_OF) -> StoredGold:
        """Build the warehouse's Silver and Gold tables from ``service_requests``."""
        self.store_silver()
        return build_gold(self.warehouse, self.rules, as_of, full_refresh=True)
