"""Registry of the jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hubtally.plans.ingest.current_state import (
    delivery_orders_upsert,
    first_order_merge,
)
from hubtally.plans.ingest.histories import (
    agency_history_merge,
    user_status_history_merge,
)
from hubtally.plans.ingest.scan_files import load_scan_files
from hubtally.plans.ingest.station_sheet import import_station_sheet
from hubtally.plans.lastmile.detail import lastmile_scan_detail
from hubtally.plans.lastmile.feeding import (
    fed_counts_by_driver_day,
    feeder_rider_handovers,
    feeding_crew_productivity,
    first_feeding_records,
)
from hubtally.plans.lastmile.investigation import productivity_change_investigation
from hubtally.plans.lastmile.performance import (
    agency_weekly_scorecard,
    driver_work_sessions,
    region_delivery_rollup,
    station_hub_flows,
    top_drivers_per_station,
)
from hubtally.plans.lastmile.report import (
    lastmile_driver_day_totals,
    lastmile_productivity_report,
)
from hubtally.plans.lastmile.returns import (
    return_and_pickup_productivity,
    return_to_seller_reconciliation,
)
from hubtally.plans.lastmile.scans import (
    lastmile_driver_scans,
    operator_directory,
    scan_station_from_path,
)
from hubtally.plans.lastmile.upkeep import (
    lastmile_half_month_backfill,
    lastmile_late_scan_refresh,
)
from hubtally.plans.marketplace.accounts import (
    daily_new_registrations,
    user_snapshot_diff,
    user_snapshot_yesterday,
)
from hubtally.plans.marketplace.buyers import (
    buyer_channel_overlap,
    buyer_cohort_retention,
    buyer_growth_accounting,
    registration_conversion,
)
from hubtally.plans.marketplace.dashboard import (
    dashboard_period_rollup,
    dashboard_restatement,
    marketplace_daily_dashboard,
)
from hubtally.plans.marketplace.orders import (
    all_orders_union,
    purchases_first_order_marked,
)
from hubtally.plans.marketplace.reach import (
    active_users_sketch_rollup,
    shop_reach_approx,
)
from hubtally.plans.marketplace.sellers import (
    daily_new_sellers,
    shop_monthly_new_buyers,
)
from hubtally.plans.marketplace.visitors import daily_active_users, rolling_active_users
from hubtally.plans.models.forecast import hub_volume_forecast
from hubtally.plans.models.risks import (
    delivery_failure_model,
    driver_attrition_model,
    fraud_account_model,
)
from hubtally.plans.models.segments import driver_productivity_segments
from hubtally.plans.nightly import nightly_report_run
from hubtally.plans.parcels.hubs import (
    hub_daily_backlog,
    hub_failure_reasons,
    hub_lead_time_percentiles,
    station_scan_gaps,
)
from hubtally.plans.parcels.journeys import (
    delivery_attempts,
    parcel_milestones,
    status_transition_counts,
)
from hubtally.plans.parcels.network import (
    route_leg_volumes,
    station_fastest_routes,
    station_flow_rank,
    station_transit_times,
)
from hubtally.plans.parcels.weights import (
    bulky_rule_comparison,
    parcel_weight_quantiles_approx,
)
from hubtally.plans.quality.finance import (
    dashboard_missed_new_buyers,
    order_fact_reconciliation,
)
from hubtally.plans.quality.lastmile import (
    feeding_credit_reasons,
    feeding_payload_audit,
    lastmile_double_counted_parcels,
    lastmile_exclusion_reasons,
)
from hubtally.plans.quality.sources import (
    calendar_log_coverage,
    source_key_audit,
    source_reference_audit,
    tracking_heavy_keys,
)
from hubtally.plans.roster.agencies import (
    agency_transfer_matrix,
    agency_weekly_headcount,
    driver_day_agency_asof,
)
from hubtally.plans.roster.attendance import (
    driver_day_deduplicate,
    driver_day_duplicate_flags,
    driver_work_streaks,
    roster_scan_attendance,
)
from hubtally.plans.roster.changes import (
    driver_assignment_spells,
    driver_change_log,
    driver_change_summary,
    driver_change_tags,
)
from hubtally.plans.roster.drivers import (
    driver_identity_clusters,
    driver_list_normalised,
    similar_driver_names,
)
from hubtally.plans.roster.effects import driver_change_before_after
from hubtally.plans.schedule import publish_due_reports, scheduled_catalog_publication
from hubtally.streaming.alerts import stream_driver_id_alerts
from hubtally.streaming.counts import (
    stream_daily_buyers_sellers,
    stream_driver_day_counts,
    stream_station_hourly_throughput,
)
from hubtally.streaming.parcels import (
    stream_assignment_delivery_match,
    stream_first_feeding,
    stream_parcel_latest_status,
    stream_scan_dedup_ingest,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        lastmile_scan_detail,
        first_feeding_records,
        fed_counts_by_driver_day,
        feeder_rider_handovers,
        feeding_crew_productivity,
        productivity_change_investigation,
        station_hub_flows,
        agency_weekly_scorecard,
        region_delivery_rollup,
        top_drivers_per_station,
        driver_work_sessions,
        lastmile_productivity_report,
        lastmile_driver_day_totals,
        return_and_pickup_productivity,
        return_to_seller_reconciliation,
        lastmile_driver_scans,
        scan_station_from_path,
        operator_directory,
        lastmile_half_month_backfill,
        lastmile_late_scan_refresh,
        driver_day_agency_asof,
        agency_transfer_matrix,
        agency_weekly_headcount,
        driver_day_duplicate_flags,
        driver_day_deduplicate,
        driver_work_streaks,
        roster_scan_attendance,
        driver_change_tags,
        driver_change_summary,
        driver_change_log,
        driver_change_before_after,
        driver_assignment_spells,
        driver_list_normalised,
        similar_driver_names,
        driver_identity_clusters,
        user_snapshot_yesterday,
        daily_new_registrations,
        user_snapshot_diff,
        buyer_cohort_retention,
        buyer_growth_accounting,
        registration_conversion,
        buyer_channel_overlap,
        marketplace_daily_dashboard,
        dashboard_restatement,
        dashboard_period_rollup,
        all_orders_union,
        purchases_first_order_marked,
        active_users_sketch_rollup,
        shop_reach_approx,
        daily_new_sellers,
        shop_monthly_new_buyers,
        daily_active_users,
        rolling_active_users,
        hub_lead_time_percentiles,
        hub_daily_backlog,
        hub_failure_reasons,
        station_scan_gaps,
        parcel_milestones,
        delivery_attempts,
        status_transition_counts,
        station_transit_times,
        route_leg_volumes,
        station_fastest_routes,
        station_flow_rank,
        bulky_rule_comparison,
        parcel_weight_quantiles_approx,
        order_fact_reconciliation,
        dashboard_missed_new_buyers,
        lastmile_exclusion_reasons,
        feeding_credit_reasons,
        lastmile_double_counted_parcels,
        feeding_payload_audit,
        source_key_audit,
        source_reference_audit,
        calendar_log_coverage,
        tracking_heavy_keys,
        delivery_orders_upsert,
        first_order_merge,
        agency_history_merge,
        user_status_history_merge,
        load_scan_files,
        import_station_sheet,
        nightly_report_run,
        publish_due_reports,
        scheduled_catalog_publication,
        hub_volume_forecast,
        delivery_failure_model,
        fraud_account_model,
        driver_attrition_model,
        driver_productivity_segments,
        stream_driver_id_alerts,
        stream_driver_day_counts,
        stream_daily_buyers_sellers,
        stream_station_hourly_throughput,
        stream_scan_dedup_ingest,
        stream_first_feeding,
        stream_parcel_latest_status,
        stream_assignment_delivery_match,
    )
}
