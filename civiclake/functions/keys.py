"""Surrogate keys for the star schema."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholder for a null key component. Keys already stored downstream depend on this exact string.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# The surrogate key for a single null value.
NULL_KEY = hashlib.md5(NULL_PLACEHOLDER.encode(), usedforsecurity=False).hexdigest()


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 hash of the values concatenated with ``-``; never null.

    Fact and dimensions compute the same key independently, so building the fact needs no join.
    """
    parts = ", ".join(
        f"coalesce(string({column}), '{NULL_PLACEHOLDER}')" for column in columns
    )
    return expr(f"md5(concat_ws('-', {parts}))")
