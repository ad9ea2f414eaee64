"""Table names and storage layout of the warehouse."""

from typing import Self

from pyspark.sql import SparkSession

from civiclake.schemas import (
    BRONZE_SCHEMA,
    MONTH_COLUMNS,
    PAGES_SCHEMA,
    SILVER_SCHEMA,
    to_ddl,
)
from civiclake.storage.scratch import new_scratch_path
from civiclake.storage.table import Table


class Warehouse:
    """A catalog of the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    @property
    def landing(self) -> Table:
        """Raw pages fetched from the API."""
        return self.table("landing/pages", schema=to_ddl(PAGES_SCHEMA))

    @property
    def bronze(self) -> Table:
        """Every ingested record of every request, typed but otherwise unmodified."""
        return self.table("bronze/requests", schema=to_ddl(BRONZE_SCHEMA))

    @property
    def quarantine(self) -> Table:
        """Pages, lines and records that failed to load, each with the failure reason."""
        return self.table("bronze/quarantine")

    @property
    def silver(self) -> Table:
        """One cleaned row per request."""
        return self.table(
            "silver/requests", by_month=True, schema=to_ddl(SILVER_SCHEMA)
        )

    @property
    def history(self) -> Table:
        """The version history of each request."""
        return self.table("silver/history")

    @property
    def check_results(self) -> Table:
        """The results of all data quality check runs."""
        return self.table("quality/check_results")

    def gold(self, name: str) -> Table:
        """Return a Gold table: the fact table, a dimension or a mart."""
        return self.table(f"gold/{name}", by_month=name == "fact_requests")

    def monthly_counts(self, name: str) -> Table:
        """Return the monthly request counts used to incrementally refresh an all-time table."""
        return self.table(f"monthly_counts/{name}")

    def layer(self, name: str) -> Table:
        """Return the requests table of the ``bronze``, ``silver`` or ``gold`` layer."""
        fact_table = self.gold("fact_requests")
        return {"bronze": self.bronze, "silver": self.silver, "gold": fact_table}[name]

    def report(self, name: str) -> Table:
        """Return a published dashboard dataset."""
        return self.table(f"reports/{name}")

    def live(self, name: str) -> Table:
        """Return a small table maintained by a streaming job."""
        return self.table(f"live/{name}")

    def model(self, name: str) -> Table:
        """Return the parameter table of a trained model."""
        return self.table(f"models/{name}")

    def table(
        self, name: str, *, by_month: bool = False, schema: str | None = None
    ) -> Table:
        """Return a table by its path relative to the warehouse root."""
        if name not in self._tables:
            partition_by = MONTH_COLUMNS if by_month else ()
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}", partition_by, schema
            )
        return self._tables[name]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{stream_name}"
