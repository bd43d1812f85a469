"""SQL fragments shared by the reference SQL of the queries (DuckDB dialect).

The reference SQL states what each query returns over the same tables, as
views named after the tables; the test suite compares the Spark plans with it.
"""

from __future__ import annotations

WS = r"[ \t\n\r\f\v]"


def parse_size_sql(col: str) -> str:
    """Size label text to FLOAT, as the Spark size parser reads it."""
    text = f"regexp_replace(replace({col}, '\"', ''), '^{WS}+|{WS}+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({text} AS FLOAT) END")


def material_factor_sql(col: str) -> str:
    """Keyword material factor of a text column."""
    return (f"CASE WHEN contains(upper({col}), 'CARBON STEEL') THEN 1.0::DOUBLE "
            f"WHEN contains(upper({col}), 'STAINLESS STEEL') THEN 2.0::DOUBLE END")


def parse_ts_sql(col: str) -> str:
    """ISO date or date-time text read as a UTC timestamp, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?)?') "
            f"THEN timezone('UTC', try_cast({col} AS TIMESTAMP)) END")


def trim_sql(col: str) -> str:
    """Text without leading and trailing spaces (U+0020 only)."""
    return f"trim({col}, ' ')"


def lsn_sql(col: str) -> str:
    """Binary position as '0x' plus lower-case hex digits."""
    return f"('0x' || lower(hex({col})))"


PAIRS_SQL = f"SELECT DISTINCT od_in, {parse_size_sql('nps')} AS nps_numeric FROM pipe_sizes"

# Landed Parts rows normalised: trimmed text, snake_case names, *_dt text as UTC timestamps.
NORMALIZED_LANDING_SQL = f"""
SELECT Id AS id, {trim_sql('JobNumber')} AS job_number, {trim_sql('PartModelName')} AS part_model_name,
       OutsideDiameter AS outside_diameter, PartMaterialThickness AS part_material_thickness,
       {trim_sql('MaterialGroup')} AS material_group, Quantity AS quantity, {trim_sql('Status')} AS status,
       {trim_sql('Notes')} AS notes, {parse_ts_sql(trim_sql('CreatedDT'))} AS created_dt,
       ModifiedDT AS modified_dt, ingested_at
FROM {{landing}}"""


def normalized_landing_sql(landing: str = "part_landing") -> str:
    """Normalised rows of a landing table (or parenthesised query)."""
    return NORMALIZED_LANDING_SQL.replace("{landing}", landing)

NORMALIZED_JOBS_SQL = f"""
SELECT Id AS id, {trim_sql('JobNumber')} AS job_number, {trim_sql('JobName')} AS job_name,
       {trim_sql('Status')} AS status, {trim_sql('ProjectManager')} AS project_manager,
       ContractValue AS contract_value, {parse_ts_sql(trim_sql('StartDT'))} AS start_dt,
       ModifiedDT AS modified_dt
FROM job_source"""


def latest_per_id_sql(rows: str, key: str = "id", batch: str = "ingested_at", cursor: str = "modified_dt") -> str:
    """Newest row per key of `rows`, copies collapsed, NULL keys dropped."""
    return f"""
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {batch} DESC, {cursor} DESC NULLS LAST) AS __rn
  FROM (SELECT DISTINCT * FROM ({rows})) WHERE {key} IS NOT NULL) WHERE __rn = 1"""


def enriched_sql(rows: str) -> str:
    """Curated rows with nps_numeric, part_wall_factor, material_factor and factored_diameter_inch."""
    return f"""
SELECT r.*, s.nps_numeric, b.wall_factor AS part_wall_factor,
       {material_factor_sql('r.material_group')} AS material_factor,
       CAST(CAST(s.nps_numeric AS DOUBLE) * b.wall_factor * {material_factor_sql('r.material_group')} AS FLOAT)
         AS factored_diameter_inch
FROM ({rows}) r
LEFT JOIN ({PAIRS_SQL}) s ON r.outside_diameter = s.od_in
LEFT JOIN wall_bands b ON r.part_material_thickness >= b.wall_min_in AND r.part_material_thickness <= b.wall_max_in"""


def curated_parts_sql(landing: str = "part_landing") -> str:
    """Curated Parts: normalised, newest per id, enriched."""
    return enriched_sql(latest_per_id_sql(normalized_landing_sql(landing)))


# --- change capture ---------------------------------------------------------------------

CAPTURED_SQL = ("Id, JobNumber, PartModelName, OutsideDiameter, PartMaterialThickness, MaterialGroup, Quantity, "
                "Status, Notes, JobName, SpoolName, ModifiedDT")
ENVELOPE_SQL = "start_lsn, end_lsn, seqval, operation, update_mask"

INSTANCES_SQL = """
SELECT o.schema_name AS source_schema, o.table_name AS source_table, ct.capture_instance, ct.start_lsn,
       ct.supports_net_changes
FROM change_tables ct JOIN source_objects o ON ct.source_object_id = o.object_id WHERE o.is_ms_shipped = 0"""

COLUMN_LISTS_SQL = """
SELECT capture_instance, list(column_name ORDER BY column_id, column_name) AS source_column_names
FROM (SELECT DISTINCT capture_instance, column_name, column_id FROM captured_columns
      WHERE capture_instance IN (SELECT capture_instance FROM change_tables))
GROUP BY capture_instance"""

REGISTRY_SQL = f"""
SELECT i.source_schema || '.' || i.source_table AS source_table_name, i.capture_instance AS cdc_table_name,
       l.source_column_names, false AS query_built, i.source_schema, i.source_table, i.supports_net_changes,
       'dbo.' || lower(i.source_schema) || '_' || lower(i.source_table) || '__changes' AS destination_table
FROM ({INSTANCES_SQL}) i LEFT JOIN ({COLUMN_LISTS_SQL}) l USING (capture_instance)"""


def bookmark_text_sql(col: str) -> str:
    """Stored bookmark text normalised to canonical position text, else NULL."""
    d = f"regexp_replace(regexp_replace({col}, '^0[xX]', ''), '^0+([0-9A-Fa-f]{{20}})$', '\\1')"
    return f"CASE WHEN regexp_full_match({d}, '[0-9A-Fa-f]{{1,20}}') THEN '0x' || lower(lpad({d}, 20, '0')) END"


CURRENT_BOOKMARKS_SQL = f"""
SELECT cdc_table_name, pos AS last_end_lsn, updated_at FROM (
  SELECT cdc_table_name, {bookmark_text_sql('last_end_lsn_hex')} AS pos, updated_at,
         row_number() OVER (PARTITION BY cdc_table_name
                            ORDER BY updated_at DESC NULLS LAST, {bookmark_text_sql('last_end_lsn_hex')} DESC NULLS LAST) AS rn
  FROM cdc_bookmarks) WHERE rn = 1"""


def window_plan_sql(bookmarks: str = CURRENT_BOOKMARKS_SQL) -> str:
    """Per discovered instance: first_run, lower and upper (binary), bookmark, skipped."""
    return f"""
SELECT i.capture_instance AS cdc_table_name, b.last_end_lsn IS NULL AS first_run,
       coalesce(unhex(substr(b.last_end_lsn, 3)), m.min_lsn) AS lower, u.upper,
       unhex(substr(b.last_end_lsn, 3)) AS bookmark,
       coalesce(unhex(substr(b.last_end_lsn, 3)), m.min_lsn) IS NULL OR u.upper IS NULL AS skipped
FROM ({INSTANCES_SQL}) i
LEFT JOIN (SELECT capture_instance, min(start_lsn) AS min_lsn FROM change_log GROUP BY 1) m USING (capture_instance)
LEFT JOIN ({bookmarks}) b ON b.cdc_table_name = i.capture_instance
CROSS JOIN (SELECT max(start_lsn) AS upper FROM change_log) u"""


NO_BOOKMARKS_SQL = "SELECT NULL::VARCHAR AS cdc_table_name, NULL::VARCHAR AS last_end_lsn WHERE false"


def window_changes_sql(bookmarks: str = CURRENT_BOOKMARKS_SQL) -> str:
    """Row changes inside each planned window, in the change-table envelope."""
    return f"""
SELECT DISTINCT {CAPTURED_SQL}, {ENVELOPE_SQL}, r.source_table_name, r.cdc_table_name, r.destination_table
FROM change_log c
JOIN ({window_plan_sql(bookmarks)}) p ON c.capture_instance = p.cdc_table_name AND NOT p.skipped
JOIN ({REGISTRY_SQL}) r ON r.cdc_table_name = p.cdc_table_name
WHERE c.operation IN (1, 2, 4) AND c.start_lsn <= p.upper
  AND (c.start_lsn > p.lower OR (p.first_run AND c.start_lsn = p.lower))"""


DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM change_log"
ROW_CHANGES_SQL = "SELECT DISTINCT * FROM change_log WHERE operation IN (1, 2, 4)"
