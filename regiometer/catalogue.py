"""Registry of all jobs, grouped by topic, for the CLI and external schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from regiometer.plans.construction import affordability, history, repair, store
from regiometer.plans.construction import analysis as construction_analysis
from regiometer.plans.construction import audits as construction_audits
from regiometer.plans.construction import indicators as construction
from regiometer.plans.forms import audits as form_audits
from regiometer.plans.forms import files as form_files
from regiometer.plans.forms import indicators as forms
from regiometer.plans.forms import timeline
from regiometer.plans.geography import upkeep
from regiometer.plans.landing import scans, statistics
from regiometer.plans.liveability import analysis as liveability_analysis
from regiometer.plans.liveability import audits as liveability_audits
from regiometer.plans.liveability import indicators as liveability
from regiometer.plans.liveability import models
from regiometer.plans.population import analysis as population_analysis
from regiometer.plans.population import forecast, regions, revisions
from regiometer.plans.population import indicators as population
from regiometer.plans.portal import (
    archive,
    coverage,
    exports,
    maintenance,
    profile,
    raw_release,
    release,
)
from regiometer.plans.satisfaction import grids
from regiometer.plans.satisfaction import indicators as satisfaction
from regiometer.plans.shortage import analysis as shortage_analysis
from regiometer.plans.shortage import deliveries as shortage_deliveries
from regiometer.plans.shortage import detection
from regiometer.plans.shortage import indicators as shortage
from regiometer.streaming import construction as construction_streams
from regiometer.streaming import forms as form_streams
from regiometer.streaming import liveability as liveability_streams
from regiometer.streaming import population as population_streams
from regiometer.streaming import satisfaction as satisfaction_streams

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "portal": [
        release.publish_all_indicators,
        raw_release.release_from_deliveries,
        coverage.release_coverage,
        maintenance.publish_resume_after_stop,
        maintenance.republish_one_indicator,
        exports.export_history,
        exports.affordable_share_portal_lines,
        archive.consolidate_portal_files,
        archive.portal_release_diff,
        profile.regional_profile,
    ],
    "liveability": [
        liveability.liveability_indicators,
        liveability_audits.neighbourhood_scores_enriched,
        liveability_audits.unmatched_neighbourhood_codes,
        liveability_audits.correction_chain_impact,
        liveability_analysis.liveability_all_levels,
        liveability_analysis.liveability_population_weighted,
        liveability_analysis.liveability_largest_declines,
        liveability_analysis.liveability_quintile_moves,
        liveability_analysis.comparable_area_groups,
        liveability_analysis.liveability_correlations,
        liveability_analysis.liveability_quantiles_approx,
        models.liveability_driver_regression,
        models.neighbourhood_typology,
    ],
    "satisfaction": [
        satisfaction.housing_satisfaction_indicator,
        satisfaction.survey_tenure_indicator,
        satisfaction.survey_share_check,
        grids.survey_year_grid,
        grids.survey_grid_standardized,
    ],
    "shortage": [
        shortage.housing_shortage_indicator,
        shortage.ingest_shortage_workbooks,
        shortage_deliveries.shortage_delivery_check,
        shortage_analysis.shortage_versus_construction,
        detection.detect_workbook_layouts,
    ],
    "population": [
        population.area_per_resident_indicator,
        population.area_per_resident_all_periods,
        regions.select_statistics_regions,
        regions.statistics_filter_counts,
        regions.harmonise_statistics_keys,
        population_analysis.population_rollup_check,
        population_analysis.population_growth_benchmark,
        population_analysis.population_year_from_months,
        population_analysis.population_balance_check,
        revisions.population_revision_history,
        forecast.population_forecast,
    ],
    "construction": [
        construction.construction_indicators,
        store.construction_store_upsert,
        repair.construction_region_repair,
        construction_analysis.construction_breakdown,
        construction_analysis.construction_per_thousand_residents,
        construction_analysis.construction_trends,
        construction_analysis.distinct_plans_approx,
        construction_audits.building_double_counts,
        construction_audits.building_audit_sample,
        history.history_gap_fill,
        history.history_copied_years,
        history.history_outliers,
        history.validate_indicator_series,
        affordability.affordability_imputation,
        affordability.affordable_share_estimate,
    ],
    "forms": [
        forms.form_indicators,
        forms.form_entries_wide,
        forms.form_entries_public,
        form_files.form_files_to_indicators,
        form_files.ingest_form_entries,
        form_files.validate_form_files,
        form_audits.form_entry_rejects,
        form_audits.form_value_conflicts,
        form_audits.form_note_date_mismatches,
        timeline.form_missed_refreshes,
        timeline.form_monthly_carry_forward,
    ],
    "geography": [
        upkeep.lookup_key_conflicts,
        upkeep.resolve_correction_chains,
        upkeep.geo_ancestors,
        upkeep.municipality_name_suggestions,
    ],
    "landing": [
        scans.scan_csv_fields,
        scans.scan_workbook_cells,
        scans.ingest_statistics_pages,
        statistics.ingest_statistics_tables,
    ],
    "streams": [
        construction_streams.stream_construction_totals,
        construction_streams.stream_monthly_completions,
        liveability_streams.stream_liveability_means,
        form_streams.stream_form_current_values,
        population_streams.stream_population_upsert,
        satisfaction_streams.stream_survey_exports,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
