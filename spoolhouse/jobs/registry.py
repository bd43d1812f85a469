"""Load registry: one row per table with its source, destination, load type, cursor and key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

LOAD_TYPES = ("overwrite", "append", "merge")
LANDING_PREFIX = "raw__"


@dataclass(frozen=True)
class TableSpec:
    """One registry row: source, destination, load type, cursor and merge key."""

    source_table: str
    destination_table: str
    load_type: str
    cursor: str | None = None
    key: str | None = None

    @property
    def landing_table(self) -> str:
        return f"{LANDING_PREFIX}{self.destination_table}"


def read_registry(registry: DataFrame) -> list[TableSpec]:
    """Registry rows as specs (the registry is configuration: a few rows, collected)."""
    cols = set(registry.columns)
    specs = []
    for r in registry.collect():
        specs.append(TableSpec(
            source_table=r["source_table"], destination_table=r["destination_table"],
            load_type=r["load_type"],
            cursor=r["incremental_column"] if "incremental_column" in cols else None,
            key=r["key_column"] if "key_column" in cols else None))
    return specs


def validate(specs: list[TableSpec]) -> None:
    """Fail before any write when a load type is unknown."""
    bad = [(s.destination_table, s.load_type) for s in specs if s.load_type not in LOAD_TYPES]
    if bad:
        raise ValueError(f"unknown load types: {bad}")
