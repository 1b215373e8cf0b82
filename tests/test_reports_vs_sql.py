"""Every report with reference SQL gives the same rows as that SQL run on
DuckDB over the same tables: the small scale and the odd copy with nulls,
repeated rows and repeated keys."""

import pytest

from cardsettle import jobs
from cardsettle.operators import fees_sql, ledger_sql, receivables_sql, star_sql
from conftest import data_dir
from oracle import assert_same

CASES = [
    ("distinct_sales", fees_sql.DISTINCT_SALES_SQL, False),
    ("mdr_by_product", fees_sql.MDR_BY_PRODUCT_SQL, True),
    ("mdr_by_product_month", fees_sql.MDR_BY_PRODUCT_JUNE_2025_SQL, True),
    ("mdr_by_store_product", fees_sql.MDR_BY_STORE_PRODUCT_SQL, False),
    ("mdr_by_brand_installment", fees_sql.MDR_BY_BRAND_INSTALLMENT_SQL, False),
    ("mdr_by_capture_method", fees_sql.MDR_BY_CAPTURE_METHOD_SQL, True),
    ("mdr_share", fees_sql.MDR_SHARE_SQL, True),
    ("mdr_top_rates", fees_sql.MDR_TOP_RATES_SQL, True),
    ("mdr_monthly_base", fees_sql.MDR_MONTHLY_BASE_SQL, False),
    ("mdr_repricing", fees_sql.MDR_REPRICING_BASE_CARD_SQL, False),
    ("mdr_monthly_comparison", fees_sql.MDR_MONTHLY_COMPARISON_BASE_CARD_SQL, True),
    ("mdr_impact_by_product", fees_sql.MDR_IMPACT_BY_PRODUCT_BASE_CARD_SQL, False),
    ("mdr_impact_summary", fees_sql.MDR_IMPACT_SUMMARY_BASE_CARD_SQL, False),
    ("mdr_total_impact", fees_sql.MDR_TOTAL_IMPACT_SQL, False),
    ("mdr_rate_trend", fees_sql.MDR_RATE_TREND_SQL, False),
    ("fee_rate_trend_model", fees_sql.FEE_RATE_TREND_MODEL_SQL, False),
    ("sales_across_files", fees_sql.SALES_ACROSS_FILES_SQL, False),
    ("fee_by_weekday", fees_sql.FEE_BY_WEEKDAY_SQL, False),
    ("discount_mismatches", fees_sql.DISCOUNT_MISMATCHES_SQL, False),
    ("settlement_reconciliation", receivables_sql.SETTLEMENT_RECONCILIATION_SQL, False),
    ("receivables_aging", receivables_sql.RECEIVABLES_AGING_SQL, False),
    ("ledger_status", ledger_sql.LEDGER_STATUS_SQL, False),
    ("processed_files", ledger_sql.PROCESSED_FILES_SQL, False),
    ("audit_columns", ledger_sql.AUDIT_COLUMNS_SQL, False),
    ("file_inventory", ledger_sql.FILE_INVENTORY_SQL, False),
    ("file_plan", ledger_sql.FILE_PLAN_SQL, False),
    ("file_desync", ledger_sql.FILE_DESYNC_SQL, False),
    ("star_view", star_sql.STAR_VIEW_SQL, False),
    ("duplicate_keys", star_sql.DUPLICATE_KEYS_SQL, False),
    ("orphan_facts", star_sql.ORPHAN_FACTS_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, which, name, sql, ordered):
    d = data_dir(which)
    assert_same(getattr(jobs, name)(spark, d), d, sql, ordered)
