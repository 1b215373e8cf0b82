"""Runnable jobs: each reads the warehouse tables stored under ``tables_dir``
(one ``<table>.parquet`` dataset per table) and returns its report as a
DataFrame. These are the entry points a scheduler or notebook calls; the
logic lives in :mod:`cardsettle.operators`, :mod:`cardsettle.sources` and
:mod:`cardsettle.plans`.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle import layout
from cardsettle.operators import fees, ledger, quality, receivables, star
from cardsettle.operators.rate_cards import card_rates, rate_card as _rate_card
from cardsettle.plans import fee_summary, lifecycle
from cardsettle.plans import load as load_plans
from cardsettle.plans.load import daily_run, load_files
from cardsettle.plans.warehouse import Warehouse
from cardsettle.session import new_work_dir
from cardsettle.sources import statements
from cardsettle.sources.tables import read_statement_table, read_table

# The proposed card and the month the standard reports use.
BASE_CARD = "proposta_2026_base"
EMPTY_CARD = "proposta_vazia"
REPORT_MONTH = _dt.date(2025, 6, 1)
TOP_RATES = 3
# The day of the latest statements.
AGING_DATE = _dt.date(2026, 1, 6)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------------------
# Fee reports
# ---------------------------------------------------------------------------


def distinct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.distinct_sales(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def mdr_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.mdr_by_product(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def mdr_by_product_month(spark: SparkSession, tables_dir: str, month: _dt.date = REPORT_MONTH) -> DataFrame:
    return fees.mdr_by_product(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"), month)


def mdr_by_store_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.mdr_by_store_product(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def mdr_by_capture_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.mdr_by_capture_method(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def mdr_by_brand_installment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.mdr_by_brand_installment(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "pagamento"))


def mdr_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.mdr_share(mdr_by_product(spark, tables_dir))


def mdr_top_rates(spark: SparkSession, tables_dir: str, k: int = TOP_RATES) -> DataFrame:
    return fees.mdr_top_rates(mdr_by_product(spark, tables_dir), k)


def mdr_monthly_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.mdr_monthly_base(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rate_card(_t(spark, tables_dir, "rate_cards"))


def mdr_repricing(spark: SparkSession, tables_dir: str, card_id: str = BASE_CARD) -> DataFrame:
    rates = card_rates(_t(spark, tables_dir, "rate_cards"), card_id)
    return fees.mdr_repricing(mdr_monthly_base(spark, tables_dir), rates)


def mdr_monthly_comparison(spark: SparkSession, tables_dir: str, card_id: str = BASE_CARD) -> DataFrame:
    return fees.mdr_monthly_comparison(mdr_repricing(spark, tables_dir, card_id))


def mdr_total_impact(
    spark: SparkSession, tables_dir: str, card_ids: tuple[str, ...] = (BASE_CARD, EMPTY_CARD)
) -> DataFrame:
    base = mdr_monthly_base(spark, tables_dir)
    cards = _t(spark, tables_dir, "rate_cards")
    out = None
    for card_id in card_ids:
        one = fees.total_impact(fees.mdr_repricing(base, card_rates(cards, card_id)), card_id)
        out = one if out is None else out.unionByName(one)
    return out


def mdr_impact_summary(spark: SparkSession, tables_dir: str, card_id: str = BASE_CARD) -> DataFrame:
    return fees.mdr_impact_summary(mdr_monthly_comparison(spark, tables_dir, card_id))


def mdr_impact_by_product(spark: SparkSession, tables_dir: str, card_id: str = BASE_CARD) -> DataFrame:
    return fees.mdr_impact_by_product(mdr_repricing(spark, tables_dir, card_id))


def mdr_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.mdr_rate_trend(mdr_monthly_base(spark, tables_dir))


def fee_rate_trend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.fee_rate_trend_model(mdr_rate_trend(spark, tables_dir))


def repricing_card_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid card's totals in one pass over the monthly base.

    A card changes only the groups it has a rate for, so its proposed total
    is the current total plus the differences of its matched groups. One
    equi-join of the base groups with all cards' rates, keyed by product and
    class, prices every card at once; unmatched groups are never paired."""
    cards = _rate_card(_t(spark, tables_dir, "rate_cards"))
    return fees.card_totals(mdr_monthly_base(spark, tables_dir), cards)


def approx_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.approx_sales_by_month(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def sales_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.sales_across_files(_t(spark, tables_dir, "transacoes"))


def fee_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.fee_by_weekday(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def discount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.discount_mismatches(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "transacoes_historico"))


def negotiation_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees.negotiation_targets(_t(spark, tables_dir, "transacoes"), _t(spark, tables_dir, "produto"))


def settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.settlement_reconciliation(_t(spark, tables_dir, "transacoes"))


def receivables_aging(spark: SparkSession, tables_dir: str, as_of: _dt.date = AGING_DATE) -> DataFrame:
    return receivables.receivables_aging(settlement_reconciliation(spark, tables_dir), as_of)


# ---------------------------------------------------------------------------
# Statement records
# ---------------------------------------------------------------------------


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_statement_table(spark, tables_dir)


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.statement_lines(_files(spark, tables_dir))


def statement_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.statement_headers(_files(spark, tables_dir))


def statement_trailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.statement_trailers(_files(spark, tables_dir))


def statement_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.statement_details(_files(spark, tables_dir))


def file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.file_summary(_files(spark, tables_dir))


def statement_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.statement_preview(_files(spark, tables_dir))


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------


def header_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.header_gate(_files(spark, tables_dir))


def typed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.typed_transactions(_files(spark, tables_dir))


def validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validation_errors(_files(spark, tables_dir))


def invalid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_values(_files(spark, tables_dir))


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_failure_counts(validation_errors(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_violations(_files(spark, tables_dir), _t(spark, tables_dir, "loja"))


def store_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.store_attribute_conflicts(_files(spark, tables_dir), _t(spark, tables_dir, "loja"))


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_verdicts(_files(spark, tables_dir), _t(spark, tables_dir, "loja"))


# ---------------------------------------------------------------------------
# Ledger and folders
# ---------------------------------------------------------------------------


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.file_inventory(_files(spark, tables_dir))


def ledger_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_status(_t(spark, tables_dir, "controle_arquivos")).drop("id")


def processed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.processed_files(_t(spark, tables_dir, "controle_arquivos"))


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.audit_columns(_t(spark, tables_dir, "controle_arquivos"))


def file_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.file_plan(_files(spark, tables_dir), _t(spark, tables_dir, "controle_arquivos"))


def file_desync(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.file_desync(file_plan(spark, tables_dir))


# ---------------------------------------------------------------------------
# Star schema rows and checks
# ---------------------------------------------------------------------------


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.accepted_lines(_files(spark, tables_dir), _t(spark, tables_dir, "loja"))


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_rows(_accepted(spark, tables_dir))


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_calendar(_accepted(spark, tables_dir))


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_store(_accepted(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_product(_accepted(spark, tables_dir))


def dim_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_payment(_accepted(spark, tables_dir))


def dimension_new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dimension_new_members(
        _accepted(spark, tables_dir),
        _t(spark, tables_dir, "loja"),
        _t(spark, tables_dir, "produto"),
        _t(spark, tables_dir, "pagamento"),
    )


def _star_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    return tuple(_t(spark, tables_dir, n) for n in ("transacoes", "loja", "produto", "pagamento", "controle_arquivos"))


def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    transacoes, loja, produto, pagamento, led = _star_tables(spark, tables_dir)
    return star.star_view(transacoes, produto, pagamento, loja, led)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.duplicate_keys(*_star_tables(spark, tables_dir))


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.orphan_facts(*_star_tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Loads into a warehouse
# ---------------------------------------------------------------------------

# The day after the latest statement: the run date of the standard loads.
RUN_DATE = _dt.date(2026, 1, 7)
IMPORT_TIME = _dt.datetime(2026, 1, 6, 23, 59, 59)
UNKNOWN_FILE = "EXTRATO_UNKNOWN"


def warehouse_from_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> Warehouse:
    """A new warehouse in the shared work folder holding the given tables as
    its committed starting state."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.import_tables({n: _t(spark, tables_dir, n) for n in names}, "import", IMPORT_TIME)
    return wh


_LOAD_TABLES = ("loja", "produto", "pagamento", "controle_arquivos")
_ALL_TABLES = ("transacoes", "loja", "produto", "pagamento", "controle_arquivos")


def load_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every statement file; one row per name with its outcome."""
    wh = warehouse_from_tables(spark, tables_dir, _LOAD_TABLES)
    run = load_files(wh, _files(spark, tables_dir), RUN_DATE)
    return run.report().select("file_name", "status", "detail_rows", "errors")


def ledger_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rows one load of every statement file appends."""
    wh = warehouse_from_tables(spark, tables_dir, ("loja", "produto", "pagamento"))
    run = load_files(wh, _files(spark, tables_dir), RUN_DATE)
    return wh.ledger().where(F.col("load_id") == run.load_id).select(
        "nome_arquivo", "data_geracao", "status_processamento", "erro_processamento", "caminho_arquivo"
    )


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_from_tables(spark, tables_dir, _ALL_TABLES)
    return daily_run(wh, _files(spark, tables_dir), RUN_DATE).outcome()


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_from_tables(spark, tables_dir, _ALL_TABLES)
    return load_plans.run_summary(daily_run(wh, _files(spark, tables_dir), RUN_DATE))


def daily_fee_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily load, then report fees per month and product from the
    warehouse it leaves, so new statements show at once."""
    wh = warehouse_from_tables(spark, tables_dir, _ALL_TABLES)
    daily_run(wh, _files(spark, tables_dir), RUN_DATE)
    return fees.monthly_fees(wh.facts(), wh.table("produto"))


def fee_summary_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fee summary after it is set up (step 0), after a daily load
    (1), a reload (2) and a delete (3) of the first loaded file."""
    files = _files(spark, tables_dir)
    to_reload, to_delete = (_first_loaded_name(spark, tables_dir, with_copy) for with_copy in (True, False))
    wh = warehouse_from_tables(spark, tables_dir, _ALL_TABLES)
    steps = [
        lambda: fee_summary.refresh(wh),
        lambda: daily_run(wh, files, RUN_DATE),
        lambda: to_reload and load_plans.reload_file(wh, files, to_reload, RUN_DATE),
        lambda: to_delete and load_plans.delete_file(wh, to_delete),
    ]
    shown = new_work_dir(spark, "fee-summary")
    for step_no, change in enumerate(steps):
        change()
        summary = fee_summary.stored_summary(wh).select(F.lit(step_no).alias("step_no"), "*")
        summary.write.mode("append").parquet(shown)
    return spark.read.schema(summary.schema).parquet(shown)


def load_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a daily load and the retry of its failures recorded as wrong, per
    file, line and rule; line 0 stands for the whole file."""
    wh = warehouse_from_tables(spark, tables_dir, _ALL_TABLES)
    recorded = []
    for load_no in (1, 2):
        run = daily_run(wh, _files(spark, tables_dir), RUN_DATE)
        if run.load:
            found = wh.committed("violations").where(F.col("load_id") == run.load.load_id)
            recorded.append(found.select(F.lit(load_no).alias("load_no"), "file_name", "line_no", "rule", "value"))
    none = wh.committed("violations").limit(0).select(F.lit(0).alias("load_no"), "file_name", "line_no", "rule", "value")
    return reduce(DataFrame.unionByName, recorded, none)


def _first_loaded_name(spark: SparkSession, tables_dir: str, with_copy: bool) -> str | None:
    ok = _t(spark, tables_dir, "controle_arquivos").where(F.col("status_processamento") == layout.STATUS_OK)
    names = ok.select(F.col("nome_arquivo").alias("file_name"))
    if with_copy:
        names = names.join(_files(spark, tables_dir).select("file_name"), "file_name", "left_semi")
    row = names.agg(F.min("file_name")).first()
    return row[0] if row else None


def reload_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the first loaded file that still has a copy; its visible facts."""
    name = _first_loaded_name(spark, tables_dir, with_copy=True)
    wh = warehouse_from_tables(spark, tables_dir, _ALL_TABLES)
    load_plans.reload_file(wh, _files(spark, tables_dir), name, RUN_DATE)
    return load_plans.visible_facts_of(wh, name).select(
        "nsu_host_transacao", "tipo_lancamento", "numero_parcela", "valor_bruto_venda", "valor_liquido_venda", "valor_bruto_parcela"
    )


def delete_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the first loaded file, then an unknown name."""
    name = _first_loaded_name(spark, tables_dir, with_copy=False)
    wh = warehouse_from_tables(spark, tables_dir, ("transacoes", "controle_arquivos"))
    first = load_plans.delete_file(wh, name)
    second = load_plans.delete_file(wh, UNKNOWN_FILE)
    return first.unionByName(second)


def backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_from_tables(spark, tables_dir, _ALL_TABLES)
    return load_plans.backfill_by_day(wh, _files(spark, tables_dir))


def warehouse_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = new_work_dir(spark, "catalog")
    database = "cardsettle_" + location.rsplit("-", 1)[-1][:12]
    tables = {n: _t(spark, tables_dir, n) for n in _ALL_TABLES}
    return lifecycle.lifecycle(spark, database, location, tables)
