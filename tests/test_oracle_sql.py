"""Batch jobs against the SQL that states their results, run by DuckDB."""

from __future__ import annotations

import pytest

from orderlake.operators import audit, corrections, customers, duplicates, gold, quality, related, reports
from orderlake.plans import batch_etl, jobs
from orderlake.streaming import conversions, visits
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("gold_daily_revenue", gold.DAILY_REVENUE_SQL, ["order_date"]),
    ("gold_category_summary", gold.CATEGORY_SUMMARY_SQL, ["product_category"]),
    ("gold_customer_ltv", gold.CUSTOMER_LTV_SQL, ["customer_id"]),
    ("gold_totals_consistency", gold.TOTALS_CONSISTENCY_SQL, ["source"]),
    ("daily_category_revenue", reports.DAILY_CATEGORY_REVENUE_SQL, ["order_date", "product_category"]),
    ("hourly_order_profile", reports.HOURLY_ORDER_PROFILE_SQL, ["order_hour"]),
    ("monthly_revenue", reports.MONTHLY_REVENUE_SQL, ["month"]),
    ("product_summary", reports.PRODUCT_SUMMARY_SQL, ["product_name"]),
    ("customer_category_revenue", reports.CUSTOMER_CATEGORY_REVENUE_SQL, ["customer_id", "product_category"]),
    ("top_customers_by_ltv", reports.TOP_CUSTOMERS_BY_LTV_SQL, ["rank"]),
    ("new_customers_per_day", reports.NEW_CUSTOMERS_PER_DAY_SQL, ["first_order_date"]),
    ("monthly_cohort_revenue", reports.MONTHLY_COHORT_REVENUE_SQL, ["cohort_month", "activity_month"]),
    ("daily_revenue_trend", reports.DAILY_REVENUE_TREND_SQL, ["order_date"]),
    ("negative_amount_rows", reports.NEGATIVE_AMOUNT_ROWS_SQL, None),
    ("category_mapping_coverage", reports.CATEGORY_MAPPING_COVERAGE_SQL, ["product_name"]),
    ("duplicate_order_ids", duplicates.DUPLICATE_ORDER_IDS_SQL, ["order_id"]),
    ("exact_duplicate_rows", duplicates.EXACT_DUPLICATE_ROWS_SQL, None),
    ("batch_file_audit", audit.BATCH_FILE_AUDIT_SQL, ["source_file"]),
    ("quality_checks", quality.QUALITY_CHECKS_SQL, ["check_name"]),
    ("batch_quarantine_run", batch_etl.QUARANTINE_RUN_SQL, ["table_name"]),
    ("price_outlier_rows", corrections.PRICE_OUTLIER_ROWS_SQL, None),
    ("revenue_restatement", corrections.REVENUE_RESTATEMENT_SQL, ["order_date"]),
    ("customer_rfm_scores", customers.CUSTOMER_RFM_SCORES_SQL, ["customer_id"]),
    ("products_bought_together", customers.PRODUCTS_BOUGHT_TOGETHER_SQL, ["product_a", "product_b"]),
    ("returns_matched_to_purchases", related.RETURNS_MATCHED_TO_PURCHASES_SQL, ["order_id"]),
    ("double_order_suspects", related.DOUBLE_ORDER_SUSPECTS_SQL, ["order_id"]),
    ("monthly_category_report", reports.MONTHLY_CATEGORY_REPORT_SQL, ["level", "order_month", "product_category"]),
    ("stream_user_sessions", visits.USER_SESSIONS_SQL, ["user_id", "session_start"]),
    ("stream_click_conversions", conversions.CLICK_CONVERSIONS_SQL, None),
    ("required_column_nulls", quality.REQUIRED_COLUMN_NULLS_SQL, ["column_name"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, sql, key):
    data_dir = f"{data_root}/{scale}"
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(result, duck_rows(data_dir, sql), key, rel=1e-7)
