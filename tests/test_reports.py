import pytest

from contrail import jobs
from contrail.operators.quality import column_null_profile_sql
from contrail.plans import audits as au
from contrail.plans import flights as fl
from contrail.plans import reports as rp
from contrail.plans import status as st
from contrail.schema import FLIGHT_COLUMNS
from tests.compare import assert_frames_match

CASES = {
    "airline_monthly_performance": rp.AIRLINE_MONTHLY_PERFORMANCE_SQL,
    "airport_departure_performance": rp.AIRPORT_DEPARTURE_PERFORMANCE_SQL,
    "route_performance": rp.ROUTE_PERFORMANCE_SQL,
    "route_schedule_reliability": rp.ROUTE_SCHEDULE_RELIABILITY_SQL,
    "delay_cause_totals": rp.DELAY_CAUSE_TOTALS_SQL,
    "cancellation_reasons_by_month": rp.CANCELLATION_REASONS_BY_MONTH_SQL,
    "departure_hour_profile": rp.DEPARTURE_HOUR_PROFILE_SQL,
    "worst_routes_top_k": rp.WORST_ROUTES_TOP_K_SQL,
    "aircraft_turnarounds": rp.AIRCRAFT_TURNAROUNDS_SQL,
    "airport_rolling_delay": rp.AIRPORT_ROLLING_DELAY_SQL,
    "airline_daily_rank": rp.AIRLINE_DAILY_RANK_SQL,
    "null_group_count": au.NULL_GROUP_COUNT_SQL,
    "column_null_profile": column_null_profile_sql("flights", FLIGHT_COLUMNS),
    "clock_conversion_check": au.CLOCK_CONVERSION_CHECK_SQL,
    "unmatched_dimension_codes": au.UNMATCHED_DIMENSION_CODES_SQL,
    "dimension_code_audit": au.DIMENSION_CODE_AUDIT_SQL,
    "orphan_status_reports": au.ORPHAN_STATUS_REPORTS_SQL,
    "correction_audit": au.CORRECTION_AUDIT_SQL,
    "airport_change_conflicts": au.AIRPORT_CHANGE_CONFLICTS_SQL,
    "flight_row_validation": au.FLIGHT_ROW_VALIDATION_SQL,
    "flight_status_upsert": st.FLIGHT_STATUS_UPSERT_SQL,
    "merge_change_classes": st.MERGE_CHANGE_CLASSES_SQL,
    "airport_daily_scorecard": rp.AIRPORT_DAILY_SCORECARD_SQL,
    "tail_daily_utilisation": rp.TAIL_DAILY_UTILISATION_SQL,
    "fact_airline_month_rollup": fl.FACT_AIRLINE_MONTH_ROLLUP_SQL,
    "airport_operating_hours": rp.AIRPORT_OPERATING_HOURS_SQL,
    "layer_row_reconciliation": au.LAYER_ROW_RECONCILIATION_SQL,
    "delay_propagation_by_carrier": rp.DELAY_PROPAGATION_BY_CARRIER_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, mid_dir, name):
    assert_frames_match(getattr(jobs, name)(spark, mid_dir), CASES[name], mid_dir)
