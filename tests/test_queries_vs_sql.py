"""Every query that has DuckDB SQL, compared row by row with DuckDB on the same tables.

Runs over the smallest scale and over the odd tables (NULLs, repeated rows,
repeated keys).
"""

import pytest

from oracle import assert_same
from quarry.jobs import ad_feature_job, stratified_sets_job, word_count_job
from quarry.plans import (
    ad_diagnosis,
    ad_diagnosis_sql,
    ad_features,
    ad_features_sql,
    ad_milestones,
    ad_tables,
    ad_tables_sql,
    ads,
    ads_sql,
    exports,
    passengers,
    passengers_sql,
    staff,
    staff_sql,
    text,
    text_sql,
    trip_intake,
    trips,
    trips_sql,
)

# (query over a data folder, its DuckDB SQL, whether row order is part of the result)
CASES = [
    (ad_diagnosis.ad_change_drivers_query, ad_diagnosis_sql.CHANGE_DRIVERS, False),
    (ad_diagnosis.ad_fault_traits_query, ad_diagnosis_sql.FAULT_TRAITS, False),
    (ad_milestones.ad_view_milestones_query, ads_sql.VIEW_MILESTONES, False),
    (trip_intake.taxi_trip_intake_query, trips_sql.INTAKE, False),
    (stratified_sets_job.passenger_stratified_sets_query, passengers_sql.STRATIFIED_SETS, False),
    (ads.ad_daily_activity_query, ads_sql.DAILY_ACTIVITY, False),
    (ads.ad_unique_counts_query, ads_sql.UNIQUE_COUNTS, False),
    (ads.ad_activity_on_day_query, ads_sql.ACTIVITY_ON_DAY, True),
    (ads.ad_platform_daily_query, ads_sql.PLATFORM_DAILY, False),
    (ads.ad_drilldown_query, ads_sql.DRILLDOWN, False),
    (ads.ad_top_clicked_history_query, ads_sql.TOP_CLICKED_HISTORY, False),
    (ads.ad_top_ctr_query, ads_sql.TOP_CTR, True),
    (ads.ad_ctr_summary_query, ads_sql.CTR_SUMMARY, False),
    (ads.ad_never_viewed_query, ads_sql.NEVER_VIEWED, False),
    (ads.ad_never_viewed_events_query, ads_sql.NEVER_VIEWED_EVENTS, False),
    (ads.ad_ctr_by_video_query, ads_sql.CTR_BY_VIDEO, False),
    (ads.ad_ctr_by_video_platform_query, ads_sql.CTR_BY_VIDEO_PLATFORM, False),
    (ads.ad_ctr_quantile_query, ads_sql.CTR_QUANTILE, False),
    (ads.ad_daily_revenue_query, ads_sql.DAILY_REVENUE, True),
    (ads.ad_platform_share_query, ads_sql.PLATFORM_SHARE, False),
    (ads.ad_platform_share_daily_query, ads_sql.PLATFORM_SHARE_DAILY, False),
    (ads.ad_first_event_click_query, ads_sql.FIRST_EVENT_CLICK, False),
    (ads.ad_first_event_click_count_query, ads_sql.FIRST_EVENT_CLICK_COUNT, False),
    (ads.ad_campaign_ctr_rank_query, ads_sql.CAMPAIGN_CTR_RANK, True),
    (ads.ad_daily_top_ad_query, ads_sql.DAILY_TOP_AD, False),
    (ads.ad_campaign_daily_summary_query, ads_sql.CAMPAIGN_DAILY_SUMMARY, False),
    (ads.ad_client_revenue_query, ads_sql.CLIENT_REVENUE, False),
    (ads.ad_events_repartition_query, ads_sql.EVENTS, False),
    (ads.ad_duplicate_events_query, ads_sql.DUPLICATE_EVENTS, False),
    (ads.ad_hourly_activity_query, ads_sql.HOURLY_ACTIVITY, False),
    (ads.ad_platform_ctr_daily_query, ads_sql.PLATFORM_CTR_DAILY, False),
    (ads.ad_logging_date_mismatch_query, ads_sql.LOGGING_DATE_MISMATCH, False),
    (ads.ad_spike_days_query, ads_sql.SPIKE_DAYS, False),
    (ad_features.ad_features_split_query, ad_features_sql.AD_FEATURES_SPLIT, False),
    (ad_feature_job.ad_feature_job_query, ad_features_sql.AD_FEATURES_SPLIT, False),
    (exports.ad_events_by_date_parquet_query, ads_sql.EVENTS, False),
    (trips.taxi_trip_count_query, trips_sql.TRIP_COUNT, False),
    (trips.trip_miles_total_correlation_query, trips_sql.MILES_TOTAL_CORRELATION, False),
    (trips.trip_describe_query, trips_sql.DESCRIBE, False),
    (trips.trip_rarest_payment_query, trips_sql.RAREST_PAYMENT, True),
    (trips.trip_busiest_taxi_query, trips_sql.BUSIEST_TAXI, True),
    (trips.trip_payment_averages_query, trips_sql.PAYMENT_AVERAGES, False),
    (trips.trip_high_mileage_taxis_query, trips_sql.HIGH_MILEAGE_TAXIS, False),
    (trips.trip_longest_query, trips_sql.LONGEST, True),
    (trips.trip_mean_taxi_revenue_query, trips_sql.MEAN_TAXI_REVENUE, False),
    (trips.trip_peak_hour_query, trips_sql.PEAK_HOUR, True),
    (trips.trip_count_in_hours_query, trips_sql.COUNT_IN_HOURS, False),
    (trips.trip_top_tip_dates_query, trips_sql.TOP_TIP_DATES, True),
    (trips.trip_busiest_date_query, trips_sql.BUSIEST_DATE, True),
    (trips.trip_hourly_profile_query, trips_sql.HOURLY_PROFILE, False),
    (trips.taxi_earnings_summary_query, trips_sql.EARNINGS_SUMMARY, False),
    (trips.trip_quality_flags_query, trips_sql.QUALITY_FLAGS, False),
    (trips.car_top_make_query, trips_sql.TOP_MAKE, True),
    (trips.trip_top_car_model_query, trips_sql.TOP_CAR_MODEL, True),
    (trips.trip_make_share_query, trips_sql.MAKE_SHARE, False),
    (trips.trip_car_model_normalised_query, trips_sql.CAR_MODEL_NORMALISED, False),
    (staff.employee_full_name_query, staff_sql.FULL_NAME, False),
    (staff.employee_salary_stats_query, staff_sql.SALARY_STATS, False),
    (staff.employee_salary_band_counts_query, staff_sql.SALARY_BAND_COUNTS, False),
    (staff.employee_name_filter_counts_query, staff_sql.NAME_FILTER_COUNTS, False),
    (passengers.passenger_survival_counts_query, passengers_sql.SURVIVAL_COUNTS, False),
    (passengers.passenger_describe_query, passengers_sql.DESCRIBE, False),
    (passengers.passenger_features_query, passengers_sql.FEATURES, False),
    (passengers.passenger_category_index_query, passengers_sql.CATEGORY_INDEX, False),
    (ad_tables.ad_attribute_history_query, ad_tables_sql.ATTRIBUTE_HISTORY, False),
    (ad_tables.ad_dashboard_cube_query, ad_tables_sql.DASHBOARD_CUBE, False),
    (ad_tables.ad_arrival_lateness_query, ad_tables_sql.ARRIVAL_LATENESS, False),
    (trips.taxi_shifts_query, trips_sql.SHIFTS, False),
    (text.text_search_index_query, text_sql.SEARCH_INDEX, False),
    (text.word_count_query, text_sql.WORD_COUNT, False),
    (word_count_job.word_count_job_query, text_sql.WORD_COUNT, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql, ordered):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql, ordered=ordered)
