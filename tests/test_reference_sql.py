"""Every job with reference SQL returns what the SQL states, on two data folders."""

import os

import pytest

from compare import compare, duck
from meterlytics.plans import appliance, census, customers, demand, extracts, fleet, heater, homes, household
from meterlytics.plans import reference_sql, release, reports

JOBS = {
    "heater_peak_shift_potential": heater.heater_peak_shift_potential,
    "home_load_disaggregation": homes.home_load_disaggregation,
    "household_level_shifts": demand.household_level_shifts,
    "department_coincident_peak": demand.department_coincident_peak,
    "appliance_share_of_total": homes.appliance_share_of_total,
    "home_total_beside_appliances": homes.home_total_beside_appliances,
    "data_set_release": release.data_set_release,
    "heater_profile_by_timer": heater.heater_profile_by_timer,
    "normalized_customer_ids": customers.normalized_customer_ids,
    "timer_link_membership_counts": customers.timer_link_membership_counts,
    "readings_with_customer_info": customers.readings_with_customer_info,
    "customer_preparation": customers.customer_preparation_job,
    "customers_per_area": customers.customers_per_area,
    "subset_id_membership": fleet.subset_id_membership,
    "distinct_meter_counts": fleet.distinct_meter_counts,
    "value_summary_stats": fleet.value_summary_stats,
    "positive_value_stats": fleet.positive_value_stats,
    "hourly_profile": fleet.hourly_profile,
    "cleaning_impact_counts": fleet.cleaning_impact_counts,
    "local_calendar_parts": household.local_calendar_parts,
    "daily_record_counts": household.daily_record_counts,
    "record_count_frequencies": household.record_count_frequencies,
    "record_count_histogram": household.record_count_histogram,
    "days_per_meter": household.days_per_meter,
    "meter_coverage_bands": household.meter_coverage_bands,
    "meter_coverage_years": household.meter_coverage_years,
    "complete_day_readings": household.complete_day_readings,
    "fleet_profile_complete_days": household.fleet_profile_complete_days,
    "meter_quality_summary": household.meter_quality_summary,
    "fleet_quarter_hour_series": household.fleet_quarter_hour_series,
    "weekday_profile": household.weekday_profile,
    "meter_quarter_hour_profiles": household.meter_quarter_hour_profiles,
    "meter_time_ranges": household.meter_time_ranges,
    "global_positive_quantile_trim": household.global_positive_quantile_trim,
    "household_refill_quarter_hour": household.household_refill_quarter_hour,
    "household_impute_monthly_mean": household.household_impute_monthly_mean,
    "contracted_power_check": household.contracted_power_check,
    "contract_overuse_by_department": household.contract_overuse_by_department,
    "monthly_consumption_by_area": household.monthly_consumption_by_area,
    "department_monthly_consumption": household.department_monthly_consumption,
    "household_validation_reports": reports.household_validation_reports,
    "completeness_postprocessing": reports.completeness_postprocessing,
    "household_monthly_partition_write": extracts.household_monthly_partition_write,
    "calendar_slice": heater.calendar_slice,
    "first_day_slices": heater.first_day_slices,
    "fullest_heater_days": heater.fullest_heater_days,
    "time_window_filter": heater.time_window_filter,
    "heater_total_common_range": heater.heater_total_common_range,
    "heater_yearly_coverage": heater.heater_yearly_coverage,
    "heater_meter_quantile_trim": heater.heater_meter_quantile_trim,
    "heater_refill": heater.heater_refill,
    "heater_daily_usage": heater.heater_daily_usage,
    "heater_single_use_days": heater.heater_single_use_days,
    "heater_heavy_use_days": heater.heater_heavy_use_days,
    "heater_daily_energy": heater.heater_daily_energy,
    "heater_minute_profile": heater.heater_minute_profile,
    "heater_impute_nominal": heater.heater_impute_nominal,
    "reconstructed_context_marks": heater.reconstructed_context_marks,
    "heater_reading_gaps": heater.heater_reading_gaps,
    "heater_mean_gap_summary": heater.heater_mean_gap_summary,
    "heater_bounded_gap_summary": heater.heater_bounded_gap_summary,
    "top_reading_outliers": heater.top_reading_outliers,
    "quantile_curve": heater.quantile_curve,
    "heater_reading_dedupe_sparse_filter": heater.heater_reading_dedupe_sparse_filter_job,
    "heater_owner_totals_extract": heater.heater_owner_totals_extract_job,
    "heater_raw_vs_refilled_profile": heater.heater_raw_vs_refilled_profile,
    "heater_total_comparison": heater.heater_total_comparison,
    "heater_share_by_customer": heater.heater_share_by_customer,
    "heater_share_summary": heater.heater_share_summary,
    "census_area_centroids": census.census_area_centroids,
    "census_area_customer_map": census.census_area_customer_map,
    "appliance_outlier_zeroing": appliance.appliance_outlier_zeroing,
    "appliance_minute_grid": appliance.appliance_minute_grid,
    "appliance_hourly_means": appliance.appliance_hourly_means,
    "appliance_readings_with_type": appliance.appliance_readings_with_type,
    "appliance_meter_gap_stats": appliance.appliance_meter_gap_stats,
    "appliance_gap_report": appliance.appliance_gap_report,
    "appliance_type_profiles": appliance.appliance_type_profiles,
    "appliance_type_daily_energy": appliance.appliance_type_daily_energy,
    "water_heater_meter_hourly": appliance.water_heater_meter_hourly,
    "household_tail_quantiles": demand.household_tail_quantiles,
    "meter_day_load_factor": demand.meter_day_load_factor,
    "heater_on_duration_stats": heater.heater_on_duration_stats,
}


def test_every_reference_has_a_job():
    assert set(reference_sql.ALL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    diff = compare(JOBS[name](spark, data_dir), con, reference_sql.ALL[name])
    assert diff is None, diff
