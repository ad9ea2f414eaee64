"""Identify requests that were reclassified by a rule change."""

from pyspark.sql import DataFrame

from civiclake.gold.star import StoredGold

CLASSIFICATION_COLUMNS = (
    "complaint_type",
    "status",
    "complaint_category",
    "agency_category",
)


def get_classifications(silver: DataFrame, gold: StoredGold) -> DataFrame:
    """Return each request's complaint type and status, with categories joined from the dimensions."""
    complaint_types = gold.dim_complaint_type.select(
        "complaint_type", "complaint_category"
    )
    return (
        silver.select("unique_key", "complaint_type", "status", "agency")
        .join(complaint_types, "complaint_type", "left")
        .join(gold.dim_agency.select("agency", "agency_category"), "agency", "left")
        .select("unique_key", *CLASSIFICATION_COLUMNS)
    )


def diff_classifications(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``get_classifications`` results; return changed requests with old and new values."""
    old_df, new_df = (
        df.selectExpr(
            "unique_key", f"struct({', '.join(CLASSIFICATION_COLUMNS)}) AS {side}"
        )
        for side, df in (("old", before_df), ("new", after_df))
    )
    value_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in CLASSIFICATION_COLUMNS
        for side in ("old", "new")
    ]
    return (
        old_df.join(new_df, "unique_key")
        .filter("old != new")
        .selectExpr("unique_key", *value_exprs)
    )
