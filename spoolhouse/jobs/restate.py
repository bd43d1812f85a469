"""Restating curated parts after a lookup was corrected: only the parts it concerns are rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolhouse.operators.enrich import factored_diameter
from spoolhouse.sinks.ranges import read_ranges, replace_groups

METRIC = ("nps_numeric", "part_wall_factor", "material_factor", "factored_diameter_inch")


def corrected_diameters(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """od_in of every diameter whose sizes differ between two lookups."""
    changed = old_pairs.subtract(new_pairs).union(new_pairs.subtract(old_pairs))
    return changed.select("od_in").dropna().distinct()


def concerned_parts(spark: SparkSession, table: str, diameters: DataFrame) -> DataFrame:
    """The curated rows whose outside diameter is one of `diameters`."""
    parts = read_ranges(spark, table)
    return parts.join(diameters, parts["outside_diameter"] == diameters["od_in"], "left_semi")


def restate_sizes(spark: SparkSession, table: str, old_pairs: DataFrame, new_pairs: DataFrame, bands: DataFrame) -> int:
    """Work out the metric of the concerned parts anew and rewrite their key ranges; returns how many ranges."""
    parts = concerned_parts(spark, table, corrected_diameters(old_pairs, new_pairs)).drop(*METRIC).distinct()
    return replace_groups(factored_diameter(parts, new_pairs, bands), table)
