"""Read and write layer suites as JSON files, so users can edit checks without changing code.

A folder holds ``bronze.json``, ``silver.json`` and ``gold.json``, each a list of objects with the
fields of ``Check``. Only ``kind`` is required, and string bounds are parsed as ISO timestamps.
"""

import json
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from civiclake.quality.checks import Check
from civiclake.quality.suites import LAYER_SUITES, Suites
from civiclake.storage.files import Folder


def write_suites(spark: SparkSession, path: str, suites: Suites = LAYER_SUITES) -> None:
    """Write one file per layer, with one check per line. Existing files are never overwritten."""
    folder = Folder(spark, path)
    for layer, checks in suites.items():
        lines = ",\n".join(
            f"  {json.dumps(_fields(check), default=str)}" for check in checks
        )
        folder.create_text(f"{layer}.json", f"[\n{lines}\n]\n")


def read_suites(
    spark: SparkSession, path: str, defaults: Suites = LAYER_SUITES
) -> Suites:
    """Read suites from a folder, falling back to the default for any layer without a file."""
    folder = Folder(spark, path)
    overrides = {
        layer: [
            _check(fields) for fields in json.loads(folder.read_text(f"{layer}.json"))
        ]
        for layer in defaults
        if folder.has(f"{layer}.json")
    }
    if not overrides:
        raise FileNotFoundError(f"{folder.path} holds no suite")
    return {**defaults, **overrides}


def _fields(check: Check) -> dict[str, Any]:
    fields = asdict(check) | {"values": list(check.values) or None}
    return {name: value for name, value in fields.items() if value is not None}


def _check(fields: dict[str, Any]) -> Check:
    timestamp_bounds = [
        bound for bound in ("low", "high") if isinstance(fields.get(bound), str)
    ]
    return Check(
        **fields
        | {bound: datetime.fromisoformat(fields[bound]) for bound in timestamp_bounds}
    )
