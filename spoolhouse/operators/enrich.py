"""The factored-diameter-inch (FDI) workload metric.

FDI = nominal pipe size x wall factor x material factor, stored as a 32-bit
float. The nominal size comes from an exact outside-diameter lookup of parsed
size labels, the wall factor from a closed thickness band, the material factor
from keyword rules on the material text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.materials import MATERIAL_RULES, keyword_factor
from spoolhouse.functions.sizes import parse_size
from spoolhouse.operators.lookup import band_lookup, equi_lookup

ENRICH_INPUTS = ("outside_diameter", "part_material_thickness", "material_group")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def size_pairs(pipe_sizes: DataFrame, od: str = "od_in", label: str = "nps",
               parse: Callable[[Column], Column] = parse_size) -> DataFrame:
    """Distinct (od_in, nps_numeric) pairs; NULLs are kept and count as equal. `parse` reads the labels."""
    return pipe_sizes.select(_q(od).alias("od_in"), parse(_q(label)).alias("nps_numeric")).distinct()


def attach_size(df: DataFrame, pairs: DataFrame, diameter: str) -> DataFrame:
    """Add nps_numeric by exact diameter match (one row per matching pair, NULL if none)."""
    return equi_lookup(df, pairs, diameter, "od_in", ["nps_numeric"])


def attach_wall_factor(df: DataFrame, bands: DataFrame, thickness: str,
                       out: str = "part_wall_factor") -> DataFrame:
    """Add the wall factor of every band with wall_min_in <= thickness <= wall_max_in."""
    return band_lookup(df, bands, thickness, "wall_min_in", "wall_max_in", {"wall_factor": out})


def fdi(nps: Column, wall: Column, material: Column) -> Column:
    """Product of the three factors computed as doubles, stored as float; NULL if any is NULL."""
    return (nps.cast("double") * wall.cast("double") * material.cast("double")).cast("float")


def factored_diameter(df: DataFrame, pairs: DataFrame, bands: DataFrame,
                      diameter: str = "outside_diameter",
                      thickness: str = "part_material_thickness",
                      material: str = "material_group",
                      rules: Sequence[tuple[str, float]] = MATERIAL_RULES) -> DataFrame:
    """Append nps_numeric, part_wall_factor, material_factor and factored_diameter_inch.

    Rows never disappear; several size pairs or bands for one row give several rows.
    """
    out = attach_size(df, pairs, diameter)
    out = attach_wall_factor(out, bands, thickness)
    out = out.withColumn("material_factor", keyword_factor(_q(material), rules))
    return out.withColumn("factored_diameter_inch",
                          fdi(F.col("nps_numeric"), F.col("part_wall_factor"), F.col("material_factor")))


def enrich_if_possible(df: DataFrame, pairs: DataFrame, bands: DataFrame) -> DataFrame:
    """Curated-parts enrichment: applied only when the three input columns exist."""
    if set(ENRICH_INPUTS).issubset(df.columns):
        return factored_diameter(df, pairs, bands)
    return df
