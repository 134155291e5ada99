"""Jobs against their DuckDB reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from feederflow.plans import jobs
from feederflow.plans import reference_sql as ref

CASES = {
    "conform_circuit": (jobs.conformed_circuits, ref.CONFORMED_CIRCUITS_SQL),
    "segment_rollup": (jobs.u1_feeder_rollup, ref.U1_FEEDER_ROLLUP_SQL),
    "distinct_keys": (jobs.circuit_link_keys, ref.CIRCUIT_LINK_KEYS_SQL),
    "capacity_flag": (jobs.circuit_capacity_flags, ref.CIRCUIT_CAPACITY_FLAGS_SQL),
    "link_flag": (jobs.der_link_flags, ref.DER_LINK_FLAGS_SQL),
    "business_key": (jobs.business_keys, ref.BUSINESS_KEYS_SQL),
    "der_rollup": (jobs.der_rollups, ref.DER_ROLLUPS_SQL),
    "feeders_over_threshold": (jobs.feeders_over_threshold, ref.FEEDERS_OVER_8_MW_SQL),
    "attach_rollups": (jobs.circuit_rollups, ref.CIRCUIT_ROLLUPS_SQL),
    "normalize_numbers": (jobs.normalize_numbers, ref.NUMBER_TEXTS_SQL),
    "normalize_dates": (jobs.normalize_dates, ref.DATE_TEXTS_SQL),
    "null_as_zero_sum": (jobs.interconnection_costs, ref.INTERCONNECTION_COSTS_SQL),
    "crosswalk_lookup": (jobs.crosswalk_types, ref.CROSSWALK_TYPES_SQL),
    "late_file_report": (jobs.late_files, ref.LATE_FILES_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows, ref.DUPLICATE_ROWS_SQL),
    "planned_queue_by_month": (jobs.planned_queue_by_month, ref.PLANNED_QUEUE_BY_MONTH_SQL),
    "cross_feed_duplicate_projects": (jobs.cross_feed_duplicates, ref.CROSS_FEED_DUPLICATES_SQL),
    "feeder_headroom": (jobs.feeder_headroom, ref.FEEDER_HEADROOM_SQL),
    "top_feeders_by_capacity": (jobs.top_feeders, ref.TOP_FEEDERS_SQL),
    "feed_validation_report": (jobs.feed_validation, ref.FEED_VALIDATION_SQL),
    "normalize_headers": (jobs.landing_header_names, ref.HEADER_NAMES_SQL),
    "lineage_columns": (jobs.landing_lineage, ref.LINEAGE_SQL),
    "conform_planned_der": (jobs.conformed_planned_der, ref.CONFORMED_PLANNED_DER_SQL),
    "conform_columns": (jobs.u2_installed_common_columns, ref.U2_INSTALLED_COMMON_COLUMNS_SQL),
}


def test_every_reference_statement_has_a_case():
    assert set(ref.reference_sql()) == set(CASES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(got, duckdb_rows(folder, sql))
