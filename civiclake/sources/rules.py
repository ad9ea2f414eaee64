"""Rule tables for standardizing and categorizing complaint types, statuses and agencies."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.sql import literal
from civiclake.operators.lookup import ExactRules, SubstringRules
from civiclake.schemas import INPUT_TABLES, to_ddl
from civiclake.session import run_concurrently, create_small_df
from civiclake.sources.tables import read_table
from civiclake.vocabulary import OTHER_CATEGORY

# Maps normalized complaint type aliases to their canonical values.
DEFAULT_TYPE_ALIASES = {
    "HEATING": "HEAT/HOT WATER",
    "NOISE RESIDENTIAL": "NOISE - RESIDENTIAL",
    "NOISE-RESIDENTIAL": "NOISE - RESIDENTIAL",
    "NOISE-STREET/SIDEWALK": "NOISE - STREET/SIDEWALK",
}

# Maps normalized status aliases to their canonical values.
DEFAULT_STATUS_ALIASES = {
    "IN PROGRESS": "IN_PROGRESS",
    "IN-PROGRESS": "IN_PROGRESS",
    "STARTED": "IN_PROGRESS",
    "EMAIL SENT": "EMAIL_SENT",
    "MORE INFORMATION REQUESTED": "MORE_INFO_REQUESTED",
}

# Complaint categories in priority order, with the complaint type substrings that match each.
DEFAULT_CATEGORIES = {
    "Noise": ("NOISE",),
    "Housing - Heat & Water": ("HEAT", "HOT WATER"),
    "Sanitation - Pests": ("RODENT", "PEST"),
    "Traffic & Parking": ("ILLEGAL PARKING", "BLOCKED DRIVEWAY"),
    "Infrastructure - Streets": (
        "STREET LIGHT",
        "TRAFFIC",
        "POTHOLE",
        "STREET CONDITION",
    ),
    "Infrastructure - Water/Sewer": ("WATER MAIN", "SEWER", "WATER QUALITY"),
    "Parks & Trees": ("TREE", "PARK"),
    "Sanitation - Cleanliness": ("GRAFFITI", "DIRTY", "SANITATION"),
    "Social Services": ("HOMELESS",),
    "Housing - Construction": ("CONSTRUCTION", "BUILDING", "PLUMBING"),
    "Environment - Air Quality": ("AIR QUALITY", "SMOKE"),
    "Animals": ("ANIMAL", "DOG"),
}

# Maps each agency category to its agency codes.
DEFAULT_AGENCY_GROUPS = {
    "Public Safety": ("NYPD", "FDNY"),
    "Transportation": ("DOT", "MTA"),
    "Environmental": ("DEP",),
    "Sanitation": ("DSNY",),
    "Housing": ("HPD", "DOB"),
    "Parks": ("DPR",),
    "Health": ("DOHMH",),
    "Social Services": ("HRA", "DHS", "DFTA"),
    "Education": ("DOE",),
    "Consumer Affairs": ("DCA",),
}

_OTHER = literal(OTHER_CATEGORY)

_RULE_CLASSES = {
    "type_aliases": ExactRules,
    "status_aliases": ExactRules,
    "category_rules": SubstringRules,
    "agency_groups": ExactRules,
}


@dataclass(frozen=True)
class Rules:
    """The four rule tables. All of them match on normalized text."""

    type_aliases: ExactRules
    status_aliases: ExactRules
    category_rules: SubstringRules
    agency_groups: ExactRules

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load each rule set from the table of the same name in ``data_dir``."""
        return cls.of(
            spark, {name: read_table(spark, data_dir, name) for name in _RULE_CLASSES}
        )

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> Self:
        """Build the rules from four DataFrames keyed by table name."""
        jobs = [
            partial(rule_class, tables[name])
            for name, rule_class in _RULE_CLASSES.items()
        ]
        return cls(*run_concurrently(spark, jobs))

    @classmethod
    def default(cls, spark: SparkSession) -> Self:
        """Return the built-in rules."""
        category_rules = [
            (pattern, name)
            for name, patterns in DEFAULT_CATEGORIES.items()
            for pattern in patterns
        ]
        rows_by_table = {
            "type_aliases": DEFAULT_TYPE_ALIASES.items(),
            "status_aliases": DEFAULT_STATUS_ALIASES.items(),
            "category_rules": [
                (priority, *rule) for priority, rule in enumerate(category_rules)
            ],
            "agency_groups": [
                (code, name)
                for name, codes in DEFAULT_AGENCY_GROUPS.items()
                for code in codes
            ],
        }
        tables = {
            name: create_small_df(
                spark, rows_by_table[name], to_ddl(INPUT_TABLES[name])
            )
            for name in rows_by_table
        }
        return cls.of(spark, tables)

    def categorize(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null ``complaint_type`` and add ``complaint_category``."""
        non_null_df = df.filter("complaint_type IS NOT NULL")
        return self.category_rules.apply(
            non_null_df, "complaint_type", "complaint_category", _OTHER
        )

    def with_complaint_category(self, df: DataFrame) -> DataFrame:
        """Add ``complaint_category``, which is null when ``complaint_type`` is null."""
        default_sql = f"if(complaint_type IS NULL, NULL, {_OTHER})"
        return self.category_rules.apply(
            df, "complaint_type", "complaint_category", default_sql
        )

    def with_agency_category(self, df: DataFrame) -> DataFrame:
        """Add ``agency_category`` by looking up each row's ``agency``."""
        return self.agency_groups.apply(df, "agency", "agency_category", _OTHER)
