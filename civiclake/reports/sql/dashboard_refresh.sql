-- uses: report_total_kpis, report_monthly_volume, report_borough_totals
-- uses: report_top_categories, report_response_buckets, data_coverage
-- uses: report_agency_summary, report_agency_closure_rates, report_fastest_agencies
-- uses: report_agency_monthly, report_agency_categories, report_borough_scorecard
-- uses: report_borough_monthly, report_borough_categories, report_response_heatmap
-- uses: report_top_community_boards, report_response_overall, report_response_by_borough
-- uses: report_sla_by_borough_category, report_response_monthly, report_slowest_categories
-- uses: report_category_year_change, report_category_monthly, report_hourly_patterns
-- uses: report_seasonal_volume, report_channel_trends, report_weekend_share
SELECT * FROM (VALUES
    ('report_total_kpis', (SELECT count(*) FROM report_total_kpis)),
    ('report_monthly_volume', (SELECT count(*) FROM report_monthly_volume)),
    ('report_borough_totals', (SELECT count(*) FROM report_borough_totals)),
    ('report_top_categories', (SELECT count(*) FROM report_top_categories)),
    ('report_response_buckets', (SELECT count(*) FROM report_response_buckets)),
    ('report_data_coverage', (SELECT count(*) FROM data_coverage)),
    ('report_agency_summary', (SELECT count(*) FROM report_agency_summary)),
    ('report_agency_closure_rates', (SELECT count(*) FROM report_agency_closure_rates)),
    ('report_fastest_agencies', (SELECT count(*) FROM report_fastest_agencies)),
    ('report_agency_monthly', (SELECT count(*) FROM report_agency_monthly)),
    ('report_agency_categories', (SELECT count(*) FROM report_agency_categories)),
    ('report_borough_scorecard', (SELECT count(*) FROM report_borough_scorecard)),
    ('report_borough_monthly', (SELECT count(*) FROM report_borough_monthly)),
    ('report_borough_categories', (SELECT count(*) FROM report_borough_categories)),
    ('report_response_heatmap', (SELECT count(*) FROM report_response_heatmap)),
    ('report_top_community_boards', (SELECT count(*) FROM report_top_community_boards)),
    ('report_response_overall', (SELECT count(*) FROM report_response_overall)),
    ('report_response_by_borough', (SELECT count(*) FROM report_response_by_borough)),
    ('report_sla_by_borough_category', (SELECT count(*) FROM report_sla_by_borough_category)),
    ('report_response_monthly', (SELECT count(*) FROM report_response_monthly)),
    ('report_slowest_categories', (SELECT count(*) FROM report_slowest_categories)),
    ('report_category_year_change', (SELECT count(*) FROM report_category_year_change)),
    ('report_category_monthly', (SELECT count(*) FROM report_category_monthly)),
    ('report_hourly_patterns', (SELECT count(*) FROM report_hourly_patterns)),
    ('report_seasonal_volume', (SELECT count(*) FROM report_seasonal_volume)),
    ('report_channel_trends', (SELECT count(*) FROM report_channel_trends)),
    ('report_weekend_share', (SELECT count(*) FROM report_weekend_share))
) AS sizes (report_name, row_count)
