"""Column functions on small built inputs, odd values included."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from spoolhouse.functions.lsn import lsn_from_text, lsn_text, normalize_lsn_text
from spoolhouse.functions.materials import keyword_factor
from spoolhouse.functions.names import snake_case, snake_case_col, snake_case_mapping
from spoolhouse.functions.sizes import parse_size
from spoolhouse.functions.text import clean_name, clean_name_steps
from spoolhouse.functions.timestamps import hour_of, parse_utc_timestamp, utc_text

SNAKE = [("OutsideDiameter", "outside_diameter"), ("PartID", "part_id"), ("HTTPStatusCode", "http_status_code"),
         ("CreatedDT", "created_dt"), ("ingested_at", "ingested_at"), ("Size2D", "size2_d"),
         ("Part_Name", "part__name"), ("Part Name", "part _name")]


@pytest.mark.parametrize("name,expected", SNAKE)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_snake_case_column_matches_python(spark):
    df = spark.createDataFrame([(n,) for n, _ in SNAKE], "name string")
    got = [r[0] for r in df.select(snake_case_col("name")).collect()]
    assert got == [e for _, e in SNAKE]


def test_snake_case_collision_raises():
    with pytest.raises(ValueError):
        snake_case_mapping(["PartId", "part_id"])


STOP = ["export", "duct", "UT", "DWV"]
NAMES = [("4946-Level_2_DUCT_export", "Level 2"), ("Ductwork UT Output", "Ductwork Output"),
         ("xxx-Riser", "Riser"), ("X Ray", "X Ray"), ("XXL Hanger", "L Hanger"), ("XX 4946 Main", "4946 Main"),
         ("alpha alpha beta", "alpha beta"), ("Pump pump PUMP room", "Pump room"), ("Main Duct Main", "Main"),
         ("the theory", "the theory"), ("Étage 2", "tage 2"), ("1234-56", ""), (None, None),
         ("Strap\u00a0AHU 5", "Strap\u00a0AHU 5"), ("Tee\tL4\vx", "Tee L4 x")]


@pytest.mark.parametrize("raw,expected", NAMES)
def test_clean_name_cases(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "n string")
    assert df.select(clean_name("n", STOP)).first()[0] == expected


def test_clean_name_steps_end_in_clean_name(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES], "n string")
    steps = clean_name_steps(F.col("n"), STOP)
    rows = df.select(steps[-1].alias("last"), clean_name("n", STOP).alias("clean")).collect()
    assert all(r["last"] == r["clean"] for r in rows)


SIZES = [('2"', 2.0), (" 2 ", 2.0), ('0.5"', 0.5), (".5", 0.5), ("1e1", 10.0), ('1/2"', None), ('1-1/2"', None),
         ("2 in", None), ("2f", None), ("", None), (None, None), ("nan", None), ("Infinity", None), ("1_0", None),
         ("+3", 3.0), ("2.", 2.0)]


@pytest.mark.parametrize("label,expected", SIZES)
def test_parse_size(spark, label, expected):
    df = spark.createDataFrame([(label,)], "s string")
    assert df.select(parse_size("s")).first()[0] == expected


def test_keyword_factor_first_rule_wins(spark):
    rows = [("Carbon Steel",), ("316 stainless steel",), ("stainless steel / carbon steel",), ("Copper",),
            ("Carbon  Steel",), ("CS",), ("Carbon Steel\t",), ("",), (None,)]
    df = spark.createDataFrame(rows, "m string")
    got = [r[0] for r in df.select(keyword_factor("m")).collect()]
    assert got == [1.0, 2.0, 1.0, None, None, None, 1.0, None, None]


def test_lsn_text_round_trip(spark):
    rows = [("0x0000000774B966800100",), ("0000000774b966800100",), ("0X774b966800100",), ("",), ("  ",),
            (None,), ("0xZZ",), ("0x" + "0" * 22 + "1",), ("1" * 21,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(normalize_lsn_text("t")).collect()]
    assert got == ["0x0000000774b966800100", "0x0000000774b966800100", "0x0000000774b966800100", None, None,
                   None, None, "0x" + "0" * 19 + "1", None]
    back = df.select(lsn_text(lsn_from_text("t"))).collect()
    assert [r[0] for r in back][:3] == ["0x0000000774b966800100"] * 3


def test_parse_utc_timestamp_and_text(spark):
    rows = [("2024-01-12",), ("2024-01-12 08:30:00",), ("2024-01-12T08:30:00.5",), ("21/01/2026",), ("n/a",),
            ("",), (None,), ("2024-02-30",), ("2024-01-12 08:30",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(utc_text(parse_utc_timestamp("t"))).collect()
    assert [r[0] for r in out] == ["2024-01-12 00:00:00", "2024-01-12 08:30:00", "2024-01-12 08:30:00.500000",
                                   None, None, None, None, None, None]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-01-05 00:43:49.397775",)], "t string")
        r = df.select(utc_text(parse_utc_timestamp("t")).alias("a"),
                      utc_text(hour_of(parse_utc_timestamp("t"))).alias("b")).first()
        assert (r["a"], r["b"]) == ("2026-01-05 00:43:49.397775", "2026-01-05 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _python_clean(name, stop):
    """The cleaning rules written again with Python's re, for a brute-force comparison."""
    if name is None:
        return None
    ws = "[ \t\n\r\f\v]"
    s = re.sub(r"[-_]+", " ", name)
    words = "|".join(re.escape(w) for w in stop)
    s = re.sub(rf"(?<![A-Za-z0-9_])(?:{words})(?![A-Za-z0-9_])", "", s, flags=re.I | re.A)
    s = re.sub(r"^[^A-Za-z]+", "", s)
    s = re.sub(rf"^[Xx]{{2,}}{ws}*", "", s)
    s = re.sub(rf"(?<![A-Za-z0-9_])([A-Za-z0-9_]+)(?:{ws}+\1)+(?![A-Za-z0-9_])", r"\1", s, flags=re.I | re.A)
    return re.sub(f"{ws}+", " ", s).strip(" ")


def test_clean_name_matches_brute_force_on_all_source_names(spark, sf01):
    from spoolhouse.functions.text import STOP_WORDS
    parts = spark.read.parquet(f"{sf01}/part_source.parquet").select("PartModelName")
    rows = parts.select("PartModelName", clean_name("PartModelName").alias("c")).collect()
    bad = [(r[0], r[1]) for r in rows if r[1] != _python_clean(r[0], STOP_WORDS)]
    assert not bad, bad[:5]
