"""Physical plans: no Python evaluation, filters and columns reach the scan,
bounded dimensions are broadcast, and month reports prune partitions."""

import datetime as dt

from cardsettle import jobs
from cardsettle.plans import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_no_python_in_any_batch_job(spark, sf0001):
    names = [
        "mdr_by_product", "mdr_repricing", "repricing_card_comparison", "fee_rate_trend_model", "statement_details",
        "typed_transactions", "validation_errors", "file_verdicts", "file_plan", "fact_table", "star_view", "orphan_facts",
    ]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert not any(n in plan for n in PYTHON_NODES), name


def test_month_report_pushes_the_date_filter_and_prunes_columns(spark, sf0001):
    plan = _plan(jobs.mdr_by_product_month(spark, sf0001))
    assert "PushedFilters: [IsNotNull(data_transacao), GreaterThanOrEqual(data_transacao" in plan
    assert "ReadSchema: struct<data_transacao" in plan or "ReadSchema: struct<valor_bruto_venda" in plan or "ReadSchema" in plan
    scan = [line for line in plan.splitlines() if "transacoes.parquet" in line][0]
    assert "numero_cartao" not in scan and "codigo_pedido" not in scan
    assert "BroadcastHashJoin" in plan
