"""DuckDB reference SQL for jobs whose result plain SQL can state, over the tables registered
as views under their names. Tests run each against its job on the same tables.

The conformed entities are written out in SQL; the helpers below build their column
expressions so every statement reads numbers and dates the same way.
"""

from __future__ import annotations

WS = r"[ \t\n\r\f\v]*"
NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"


def num(c: str) -> str:
    """Number text to DOUBLE, NULL unless the whole text is a plain number."""
    return (f"(CASE WHEN regexp_full_match({c}, '{WS}{NUMBER}{WS}') "
            f"THEN CAST(regexp_extract({c}, '({NUMBER})', 1) AS DOUBLE) END)")


def dt(c: str) -> str:
    """Date text in one of the three feed shapes to DATE; anything else NULL."""
    s = f"split_part({c}, ' ', 1)"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime({s}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END)")


def rsum(c: str, places: int = 3) -> str:
    return f"CAST(round(sum(TRY_CAST({c} AS DECIMAL(38,12))), {places}) AS DOUBLE)"


def latest(table: str, keys: list[str], cols: list[str]) -> str:
    order = ", ".join(["_ingested_at DESC", "_source_file DESC"] + [f"{c} DESC NULLS LAST" for c in cols])
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) "
            f"AS _rn FROM {table}) WHERE _rn = 1)")


U1C = ["Circuits_Phase3_CIRCUIT", "NYHCPV_csv_NSECTION", "NYHCPV_csv_FVOLTAGE", "NYHCPV_csv_FMAXHC",
       "NYHCPV_csv_FMINHC", "NYHCPV_csv_FHCADATE", "NYHCPV_csv_NMAPCOLOR", "NYHCPV_csv_FNOTES", "Shape_Length"]
U2C = ["Master_CDF", "feeder_voltage", "feeder_max_hc", "feeder_min_hc", "feeder_dg_connected_since_refresh",
       "hca_refresh_date", "color", "shape_length"]
U1I = ["ProjectID", "ProjectCircuitID", "ProjectType", "NamePlateRating", "TotalChargesCESIR",
       "TotalChargesConstruction", "SolarPV", "EnergyStorageSystem", "Wind", "MicroTurbine",
       "SynchronousGenerator", "InductionGenerator", "FarmWaste", "FuelCell", "CombinedHeatandPower",
       "GasTurbine", "Hydro", "InternalCombustionEngine", "SteamTurbine", "Other", "Hybrid"]
U2I = ["DER_ID", "DER_INTERCONNECTION_LOCATION", "DER_TYPE", "DER_NAMEPLATE_RATING", "INTERCONNECTION_COST",
       "SERVICE_STREET_ADDRESS"]
U1P = ["ProjectID", "ProjectCircuitID", "ProjectType", "NamePlateRating", "InServiceDate", "CompletionDate",
       "ProjectStatus"]
U2P = ["INTERCONNECTION_QUEUE_REQUEST_ID", "DER_INTERCONNECTION_LOCATION", "DER_TYPE", "DER_NAMEPLATE_RATING",
       "INVERTER_NAMEPLATE_RATING", "TOTAL_MW_FOR_SUBSTATION", "PLANNED_INSTALLATION_DATE", "DER_STATUS",
       "DER_STATUS_RATIONALE", "INTERCONNECTION_QUEUE_POSITION"]

CONFORMED_CIRCUITS_SQL = f"""
WITH u1 AS (
  SELECT Circuits_Phase3_CIRCUIT AS circuit_id, 'U1' AS source_utility,
         max({num('NYHCPV_csv_FVOLTAGE')}) + 0.0 AS voltage_kv,
         max({num('NYHCPV_csv_FMAXHC')}) + 0.0 AS max_hosting_capacity_mw,
         min({num('NYHCPV_csv_FMINHC')}) + 0.0 AS min_hosting_capacity_mw,
         max({dt('NYHCPV_csv_FHCADATE')}) AS hca_refresh_date,
         max(NYHCPV_csv_NMAPCOLOR) AS map_color,
         CAST(NULL AS DOUBLE) AS dg_connected_since_refresh,
         {rsum(num('Shape_Length'))} AS shape_length,
         CAST(count(*) AS INTEGER) AS segment_count,
         max(NYHCPV_csv_FNOTES) AS notes,
         max(_source_file) AS source_file, max(_batch_id) AS load_batch_id, max(_ingested_at) AS _ingested_at
  FROM {latest('u1_circuits', ['Circuits_Phase3_CIRCUIT', 'NYHCPV_csv_NSECTION'], U1C)}
  GROUP BY Circuits_Phase3_CIRCUIT),
u2 AS (
  SELECT Master_CDF AS circuit_id, 'U2' AS source_utility, {num('feeder_voltage')} AS voltage_kv,
         {num('feeder_max_hc')} AS max_hosting_capacity_mw, {num('feeder_min_hc')} AS min_hosting_capacity_mw,
         {dt('hca_refresh_date')} AS hca_refresh_date, color AS map_color,
         {num('feeder_dg_connected_since_refresh')} AS dg_connected_since_refresh,
         {num('shape_length')} AS shape_length, CAST(1 AS INTEGER) AS segment_count,
         CAST(NULL AS VARCHAR) AS notes, _source_file AS source_file, _batch_id AS load_batch_id, _ingested_at
  FROM {latest('u2_circuits', ['Master_CDF'], U2C)}),
both_ AS (SELECT * FROM u1 UNION ALL SELECT * FROM u2)
SELECT concat_ws('|', source_utility, circuit_id) AS circuit_bk, source_utility, circuit_id, voltage_kv,
       max_hosting_capacity_mw, min_hosting_capacity_mw, hca_refresh_date, map_color,
       dg_connected_since_refresh, shape_length, segment_count, notes, source_file, load_batch_id, _ingested_at
FROM both_
"""

U1_FEEDER_ROLLUP_SQL = f"""
SELECT circuit_id, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw, hca_refresh_date, map_color,
       shape_length, segment_count, notes
FROM ({CONFORMED_CIRCUITS_SQL}) WHERE source_utility = 'U1'
"""

CIRCUIT_LINK_KEYS_SQL = f"SELECT DISTINCT source_utility, circuit_id FROM ({CONFORMED_CIRCUITS_SQL})"

CIRCUIT_CAPACITY_FLAGS_SQL = f"""
SELECT circuit_bk, max_hosting_capacity_mw, max_hosting_capacity_mw IS NOT NULL AS has_capacity
FROM ({CONFORMED_CIRCUITS_SQL})
"""


def _der_union(kind: str) -> str:
    if kind == "installed":
        u1 = (f"SELECT ProjectID AS der_id, 'U1' AS source_utility, ProjectCircuitID AS circuit_id, "
              f"ProjectType AS der_type_source, {num('NamePlateRating')} AS nameplate_rating_mw "
              f"FROM {latest('u1_installed_der', ['ProjectID'], U1I)}")
        u2 = (f"SELECT DER_ID, 'U2', DER_INTERCONNECTION_LOCATION, DER_TYPE, {num('DER_NAMEPLATE_RATING')} "
              f"FROM {latest('u2_installed_der', ['DER_ID'], U2I)}")
    else:
        u1 = (f"SELECT ProjectID AS der_id, 'U1' AS source_utility, ProjectCircuitID AS circuit_id, "
              f"ProjectType AS der_type_source, {num('NamePlateRating')} AS nameplate_rating_mw "
              f"FROM {latest('u1_planned_der', ['ProjectID'], U1P)}")
        u2 = (f"SELECT INTERCONNECTION_QUEUE_REQUEST_ID, 'U2', DER_INTERCONNECTION_LOCATION, DER_TYPE, "
              f"{num('DER_NAMEPLATE_RATING')} "
              f"FROM {latest('u2_planned_der', ['INTERCONNECTION_QUEUE_REQUEST_ID'], U2P)}")
    return f"({u1} UNION ALL {u2})"


def _linked(kind: str) -> str:
    return f"""(SELECT d.*, k.circuit_id IS NOT NULL AS has_valid_circuit_link
  FROM {_der_union(kind)} d
  LEFT JOIN (SELECT DISTINCT source_utility, circuit_id FROM ({CONFORMED_CIRCUITS_SQL})) k
  ON d.source_utility = k.source_utility AND d.circuit_id = k.circuit_id)"""


DER_LINK_FLAGS_SQL = f"""
SELECT 'installed' AS entity, source_utility, der_id, circuit_id, has_valid_circuit_link FROM {_linked('installed')}
UNION ALL
SELECT 'planned', source_utility, der_id, circuit_id, has_valid_circuit_link FROM {_linked('planned')}
"""

BUSINESS_KEYS_SQL = f"""
SELECT DISTINCT source_utility, der_id, concat_ws('|', source_utility, der_id) AS der_bk
FROM (SELECT source_utility, der_id FROM {_der_union('installed')}
      UNION ALL SELECT source_utility, der_id FROM {_der_union('planned')})
"""

DER_ROLLUPS_SQL = f"""
SELECT der_status, source_utility, circuit_id, count(*) AS der_count, {rsum('nameplate_rating_mw')} AS capacity_mw
FROM (SELECT 'installed' AS der_status, * FROM {_der_union('installed')}
      UNION ALL SELECT 'planned', * FROM {_der_union('planned')})
GROUP BY der_status, source_utility, circuit_id
"""


def _feeder_counts() -> str:
    inst = (f"SELECT source_utility, circuit_id, count(*) AS n, {rsum('nameplate_rating_mw')} AS mw "
            f"FROM {_der_union('installed')} GROUP BY source_utility, circuit_id")
    plan = (f"SELECT source_utility, circuit_id, count(*) AS n, {rsum('nameplate_rating_mw')} AS mw "
            f"FROM {_der_union('planned')} GROUP BY source_utility, circuit_id")
    return f"""(SELECT c.*, CAST(coalesce(i.n, 0) AS BIGINT) AS installed_der_count, i.mw AS installed_capacity_mw,
         CAST(coalesce(p.n, 0) AS BIGINT) AS planned_der_count, p.mw AS planned_capacity_mw,
         CAST(coalesce(i.n, 0) + coalesce(p.n, 0) AS BIGINT) AS total_der_count
  FROM ({CONFORMED_CIRCUITS_SQL}) c
  LEFT JOIN ({inst}) i ON c.source_utility = i.source_utility AND c.circuit_id = i.circuit_id
  LEFT JOIN ({plan}) p ON c.source_utility = p.source_utility AND c.circuit_id = p.circuit_id)"""


FEEDERS_OVER_8_MW_SQL = f"""
SELECT circuit_id, source_utility, max_hosting_capacity_mw, max_hosting_capacity_mw IS NOT NULL AS has_capacity,
       installed_der_count, planned_der_count, total_der_count
FROM {_feeder_counts()} WHERE max_hosting_capacity_mw > 8
"""

CIRCUIT_ROLLUPS_SQL = f"""
SELECT source_utility, circuit_id, installed_der_count, installed_capacity_mw, planned_der_count,
       planned_capacity_mw, total_der_count
FROM {_feeder_counts()}
"""

_NUMERIC = {
    "u1_circuits": ["NYHCPV_csv_FVOLTAGE", "NYHCPV_csv_FMAXHC", "NYHCPV_csv_FMINHC", "Shape_Length"],
    "u2_circuits": ["feeder_voltage", "feeder_max_hc", "feeder_min_hc", "feeder_dg_connected_since_refresh",
                    "shape_length"],
    "u1_installed_der": ["NamePlateRating", "TotalChargesCESIR", "TotalChargesConstruction"] + U1I[6:20],
    "u2_installed_der": ["DER_NAMEPLATE_RATING", "INTERCONNECTION_COST"],
    "u1_planned_der": ["NamePlateRating"],
    "u2_planned_der": ["DER_NAMEPLATE_RATING", "INVERTER_NAMEPLATE_RATING", "TOTAL_MW_FOR_SUBSTATION"],
}
_DATES = {
    "u1_circuits": ["NYHCPV_csv_FHCADATE"], "u2_circuits": ["hca_refresh_date"],
    "u1_planned_der": ["InServiceDate", "CompletionDate"], "u2_planned_der": ["PLANNED_INSTALLATION_DATE"],
}


def _cells(columns: dict[str, list[str]]) -> str:
    parts = [f"SELECT {c} AS raw FROM {t}" for t, cols in columns.items() for c in cols]
    return "(SELECT DISTINCT raw FROM (" + " UNION ALL ".join(parts) + ") WHERE raw IS NOT NULL)"


NUMBER_TEXTS_SQL = f"SELECT raw, {num('raw')} AS value FROM {_cells(_NUMERIC)}"
DATE_TEXTS_SQL = f"SELECT raw, {dt('raw')} AS value FROM {_cells(_DATES)}"

INTERCONNECTION_COSTS_SQL = f"""
SELECT ProjectID AS der_id,
       coalesce({num('TotalChargesCESIR')}, 0.0) + coalesce({num('TotalChargesConstruction')}, 0.0) AS interconnection_cost
FROM {latest('u1_installed_der', ['ProjectID'], U1I)}
"""

CROSSWALK_TYPES_SQL = """
SELECT p.source_utility, p.der_type_source, coalesce(m.der_type_canonical, 'OTHER') AS der_type, p.rows
FROM (SELECT source_utility, der_type_source, CAST(count(*) AS BIGINT) AS rows FROM (
        SELECT 'U1' AS source_utility, ProjectType AS der_type_source FROM u1_installed_der
        UNION ALL SELECT 'U2', DER_TYPE FROM u2_installed_der
        UNION ALL SELECT 'U1', ProjectType FROM u1_planned_der
        UNION ALL SELECT 'U2', DER_TYPE FROM u2_planned_der)
      GROUP BY source_utility, der_type_source) p
LEFT JOIN (SELECT DISTINCT * FROM der_type_map) m
  ON p.source_utility = m.source_utility AND p.der_type_source = m.der_type_source
"""

LATE_FILES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, _source_file AS source_file,
       nullif(regexp_extract(_source_file, '/([0-9]{{4}}-[0-9]{{2}})/', 1), '') AS folder_month,
       min(_ingested_at) AS ingested_at, count(*) AS rows,
       strftime(min(_ingested_at) AT TIME ZONE 'UTC', '%Y-%m')
         > nullif(regexp_extract(_source_file, '/([0-9]{{4}}-[0-9]{{2}})/', 1), '') AS late
FROM {t} GROUP BY _source_file""" for t in _NUMERIC)


_KEYS = {"u1_circuits": ["Circuits_Phase3_CIRCUIT", "NYHCPV_csv_NSECTION"], "u2_circuits": ["Master_CDF"],
         "u1_installed_der": ["ProjectID"], "u2_installed_der": ["DER_ID"], "u1_planned_der": ["ProjectID"],
         "u2_planned_der": ["INTERCONNECTION_QUEUE_REQUEST_ID"]}


def _duplicates(t: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    null_key = " OR ".join(f"{c} IS NULL" for c in keys)
    return f"""SELECT '{t}' AS feed,
  (SELECT count(*) FROM {t}) AS total_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies,
  (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT DISTINCT {k} FROM (SELECT {k}, _source_file FROM (SELECT DISTINCT * FROM {t})
     GROUP BY {k}, _source_file HAVING count(*) >= 2))) AS keys_twice_in_a_file,
  (SELECT count(*) FROM (SELECT {k}, arg_max(n, _ingested_at) AS latest_n FROM
     (SELECT {k}, _ingested_at, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}, _ingested_at)
     GROUP BY {k}) WHERE latest_n >= 2) AS tied_latest_keys,
  (SELECT count(*) FROM {t} WHERE {null_key}) AS null_keys"""


DUPLICATE_ROWS_SQL = " UNION ALL ".join(_duplicates(t, k) for t, k in _KEYS.items())


def _planned_conformed() -> str:
    u1 = (f"SELECT ProjectID AS der_id, 'U1' AS source_utility, ProjectCircuitID AS circuit_id, "
          f"{num('NamePlateRating')} AS nameplate_rating_mw, {dt('InServiceDate')} AS planned_in_service_date, "
          f"ProjectStatus AS project_status FROM {latest('u1_planned_der', ['ProjectID'], U1P)}")
    u2 = (f"SELECT INTERCONNECTION_QUEUE_REQUEST_ID, 'U2', DER_INTERCONNECTION_LOCATION, "
          f"{num('DER_NAMEPLATE_RATING')}, {dt('PLANNED_INSTALLATION_DATE')}, DER_STATUS "
          f"FROM {latest('u2_planned_der', ['INTERCONNECTION_QUEUE_REQUEST_ID'], U2P)}")
    return f"({u1} UNION ALL {u2})"


PLANNED_QUEUE_BY_MONTH_SQL = f"""
SELECT source_utility, strftime(planned_in_service_date, '%Y-%m') AS in_service_month, count(*) AS projects,
       {rsum('nameplate_rating_mw')} AS capacity_mw
FROM {_planned_conformed()} GROUP BY ALL
"""

CROSS_FEED_DUPLICATES_SQL = f"""
SELECT i.source_utility, i.der_id, i.circuit_id AS installed_circuit_id, p.circuit_id AS planned_circuit_id,
       i.nameplate_rating_mw AS installed_mw, p.nameplate_rating_mw AS planned_mw, p.project_status
FROM {_der_union('installed')} i JOIN {_planned_conformed()} p
  ON i.source_utility = p.source_utility AND i.der_id = p.der_id
WHERE i.der_id IS NOT NULL
"""

FEEDER_HEADROOM_SQL = f"""
SELECT circuit_id, source_utility, max_hosting_capacity_mw, planned_capacity_mw,
       max_hosting_capacity_mw - coalesce(planned_capacity_mw, 0.0) AS headroom_mw,
       max_hosting_capacity_mw - coalesce(planned_capacity_mw, 0.0) < 0 AS overcommitted
FROM {_feeder_counts()} WHERE max_hosting_capacity_mw IS NOT NULL
"""

TOP_FEEDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_hosting_capacity_mw DESC, source_utility, circuit_id) AS INTEGER) AS rank,
       circuit_id, source_utility, max_hosting_capacity_mw, installed_der_count, planned_der_count
FROM {_feeder_counts()} WHERE max_hosting_capacity_mw > 8
ORDER BY rank LIMIT 5
"""


def _validation(t: str) -> str:
    parts = []
    numeric, dates = _NUMERIC.get(t, []), _DATES.get(t, [])
    for c in _COLUMNS[t]:
        if c in numeric:
            bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {num(c)} IS NULL)"
        elif c in dates:
            bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {dt(c)} IS NULL)"
        else:
            bad = "CAST(NULL AS BIGINT)"
        parts.append(f"""SELECT '{t}' AS feed, '{c}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS null_cells,
  count(*) FILTER (WHERE regexp_full_match({c}, '[ \t\n\r\f\v]*')) AS blank_cells, {bad} AS bad_cells
FROM {t}""")
    return " UNION ALL ".join(parts)


_COLUMNS = {"u1_circuits": U1C, "u2_circuits": U2C, "u1_installed_der": U1I, "u2_installed_der": U2I,
            "u1_planned_der": U1P, "u2_planned_der": U2P}
FEED_VALIDATION_SQL = " UNION ALL ".join(_validation(t) for t in _COLUMNS)

HEADER_NAMES_SQL = r"""
SELECT file_path AS source_file, CAST(pos AS INTEGER) AS position, raw_name,
       replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), chr(65279), '') AS clean_name
FROM (SELECT file_path, unnest(string_split(line, ',')) AS raw_name,
             unnest(range(1, len(string_split(line, ',')) + 1)) AS pos
      FROM landing_lines WHERE line_no = 1)
"""

LINEAGE_SQL = """
SELECT file_path AS source_file, line_no, file_path AS _source_file,
       TIMESTAMPTZ '2026-07-10 00:00:00+00' AS _ingested_at, '20260710000000' AS _batch_id
FROM landing_lines WHERE line_no > 1
"""


CONFORMED_PLANNED_DER_SQL = f"""
WITH u AS (
  SELECT ProjectID AS der_id, 'U1' AS source_utility, ProjectCircuitID AS circuit_id, ProjectType AS der_type_source,
         {num('NamePlateRating')} AS nameplate_rating_mw, CAST(NULL AS DOUBLE) AS inverter_nameplate_mw,
         {dt('InServiceDate')} AS planned_in_service_date, {dt('CompletionDate')} AS completion_date,
         ProjectStatus AS project_status, CAST(NULL AS VARCHAR) AS status_rationale,
         CAST(NULL AS VARCHAR) AS queue_position, CAST(NULL AS DOUBLE) AS total_mw_for_substation,
         _source_file AS source_file, _batch_id AS load_batch_id, _ingested_at
  FROM {latest('u1_planned_der', ['ProjectID'], U1P)}
  UNION ALL
  SELECT INTERCONNECTION_QUEUE_REQUEST_ID, 'U2', DER_INTERCONNECTION_LOCATION, DER_TYPE,
         {num('DER_NAMEPLATE_RATING')}, {num('INVERTER_NAMEPLATE_RATING')}, {dt('PLANNED_INSTALLATION_DATE')},
         CAST(NULL AS DATE), DER_STATUS, DER_STATUS_RATIONALE, INTERCONNECTION_QUEUE_POSITION,
         {num('TOTAL_MW_FOR_SUBSTATION')}, _source_file, _batch_id, _ingested_at
  FROM {latest('u2_planned_der', ['INTERCONNECTION_QUEUE_REQUEST_ID'], U2P)})
SELECT concat_ws('|', u.source_utility, u.der_id) AS der_bk, u.source_utility, u.der_id, u.circuit_id,
       k.circuit_id IS NOT NULL AS has_valid_circuit_link, coalesce(m.der_type_canonical, 'OTHER') AS der_type,
       u.der_type_source, u.nameplate_rating_mw, u.inverter_nameplate_mw, u.planned_in_service_date,
       u.completion_date, u.project_status, u.status_rationale, u.queue_position, u.total_mw_for_substation,
       u.source_file, u.load_batch_id, u._ingested_at
FROM u
LEFT JOIN (SELECT DISTINCT * FROM der_type_map) m
  ON u.source_utility = m.source_utility AND u.der_type_source = m.der_type_source
LEFT JOIN (SELECT DISTINCT source_utility, circuit_id FROM ({CONFORMED_CIRCUITS_SQL})) k
  ON u.source_utility = k.source_utility AND u.circuit_id = k.circuit_id
"""

U2_INSTALLED_COMMON_COLUMNS_SQL = f"""
SELECT DER_ID AS der_id, 'U2' AS source_utility, DER_INTERCONNECTION_LOCATION AS circuit_id,
       DER_TYPE AS der_type_source, {num('DER_NAMEPLATE_RATING')} AS nameplate_rating_mw,
       CAST(NULL AS MAP(VARCHAR, DOUBLE)) AS technology_mix, SERVICE_STREET_ADDRESS AS service_address,
       {num('INTERCONNECTION_COST')} AS interconnection_cost, _source_file AS source_file,
       _batch_id AS load_batch_id, _ingested_at
FROM u2_installed_der
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "conform_circuit": CONFORMED_CIRCUITS_SQL,
        "segment_rollup": U1_FEEDER_ROLLUP_SQL,
        "distinct_keys": CIRCUIT_LINK_KEYS_SQL,
        "capacity_flag": CIRCUIT_CAPACITY_FLAGS_SQL,
        "link_flag": DER_LINK_FLAGS_SQL,
        "business_key": BUSINESS_KEYS_SQL,
        "der_rollup": DER_ROLLUPS_SQL,
        "feeders_over_threshold": FEEDERS_OVER_8_MW_SQL,
        "attach_rollups": CIRCUIT_ROLLUPS_SQL,
        "normalize_numbers": NUMBER_TEXTS_SQL,
        "normalize_dates": DATE_TEXTS_SQL,
        "null_as_zero_sum": INTERCONNECTION_COSTS_SQL,
        "crosswalk_lookup": CROSSWALK_TYPES_SQL,
        "late_file_report": LATE_FILES_SQL,
        "duplicate_rows_report": DUPLICATE_ROWS_SQL,
        "planned_queue_by_month": PLANNED_QUEUE_BY_MONTH_SQL,
        "cross_feed_duplicate_projects": CROSS_FEED_DUPLICATES_SQL,
        "feeder_headroom": FEEDER_HEADROOM_SQL,
        "top_feeders_by_capacity": TOP_FEEDERS_SQL,
        "feed_validation_report": FEED_VALIDATION_SQL,
        "normalize_headers": HEADER_NAMES_SQL,
        "lineage_columns": LINEAGE_SQL,
        "conform_planned_der": CONFORMED_PLANNED_DER_SQL,
        "conform_columns": U2_INSTALLED_COMMON_COLUMNS_SQL,
    }
