"""Rows of the star schema and of the load's records, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cardsettle import jobs
from cardsettle.operators import fees, quality, star
from cardsettle.plans import load
from statement_builder import detail_line, files_df, statement

KNOWN, NEW = "000000010000000", "000000055555555"
GOOD, BAD, OTHER = (f"EXTRATO_TEST_72416_20250912_0000{i}" for i in (1, 2, 3))
NEW_STORE = {"identificacao_loja": NEW, "cnpj_ec_pagamento": "11111111000111"}


@pytest.fixture()
def files(spark):
    """One good file in both folders (its remote copy differs), a faulty one,
    and one of a new store. All lines are made up for the test."""
    archive = files_df(
        spark,
        {
            GOOD: statement([detail_line(), detail_line(numero_parcela="02")]),
            BAD: statement([detail_line(), detail_line(meio_captura="7", banco="63")]),
            OTHER: statement([detail_line(**NEW_STORE, data_transacao="20240229", codigo_produto="009")]),
        },
    )
    return archive.unionByName(files_df(spark, {GOOD: statement([detail_line(meio_captura="7")])}, folder="remote"))


@pytest.fixture()
def loja(spark):
    columns = "identificacao_loja string, codigo_ec_venda string, codigo_ec_pagamento string, cnpj_ec_pagamento string"
    row = (KNOWN, "100000000", "100000000", "89352461000109")
    return spark.createDataFrame([row, row], columns)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_invalid_values_show_the_offending_text(files):
    bad = quality.invalid_values(files.where(files.file_name == BAD))
    assert _rows(bad, "line_no", "rule", "value") == [(4, "V20", "63"), (4, "V9", "7")]


def test_facts_and_dimensions_of_accepted_files(spark, files, loja):
    lines = star.accepted_lines(files, loja)
    facts = star.fact_rows(lines)
    assert _rows(facts, "file_name", "line_no", "numero_parcela", "valor_bruto_venda") == [
        (GOOD, 3, 1, Decimal("247.79")), (GOOD, 4, 2, Decimal("247.79")), (OTHER, 3, 1, Decimal("247.79")),
    ]
    assert _rows(star.dim_calendar(lines), "data", "dia_semana", "mes", "ano") == [
        (dt.date(2024, 2, 29), "Thursday", 2, 2024), (dt.date(2025, 8, 31), "Sunday", 8, 2025),
    ]
    assert _rows(star.dim_store(lines), "identificacao_loja", "cnpj_ec_pagamento") == [(KNOWN, "89352461000109"), (NEW, "11111111000111")]
    products = {label for label, _ in _rows(star.dim_product(lines), "codigo_produto", "descricao")}
    assert len(products) == 2 and "Outros" in products
    assert star.dim_payment(lines).count() == 1

    produto = spark.createDataFrame([(p,) for p in products - {"Outros"}], "codigo_produto string")
    members = star.dimension_new_members(lines, loja, produto, star.dim_payment(lines))
    assert _rows(members, "dimension", "key_value") == [("loja", NEW), ("produto", "Outros")]


def test_malformed_company_id_is_a_fault_of_new_stores_only(spark, loja):
    malformed = {"cnpj_ec_pagamento": "8935246100010A"}
    files = files_df(spark, {GOOD: statement([detail_line(**malformed)] * 2), OTHER: statement([detail_line(**{**NEW_STORE, **malformed})] * 2)})
    verdicts = {r.file_path[-5:]: r.messages for r in quality.file_verdicts(files, loja).collect()}
    assert verdicts["00001"] is None
    assert verdicts["00003"].startswith("C3") and verdicts["00003"].endswith("(2 lines)")


def test_negotiation_targets_compare_a_store_with_all_stores(spark):
    day = dt.datetime(2025, 8, 31)
    sales = [("A", 1, "100.00", "98.00"), ("A", 1, "100.00", "98.00"), ("B", 2, "300.00", "290.00")]
    facts = spark.createDataFrame(
        [(s, n, day, Decimal(g), Decimal(v), 1, "Visa") for s, n, g, v in sales],
        "identificacao_loja string, nsu_host_transacao bigint, data_transacao timestamp_ntz, valor_bruto_venda decimal(15,2), "
        "valor_liquido_venda decimal(15,2), numero_total_parcelas int, codigo_produto string",
    )
    produto = spark.createDataFrame([("Visa", "Visa")], "codigo_produto string, descricao string")
    got = {r.identificacao_loja: r for r in fees.negotiation_targets(facts, produto).collect()}
    # Together: 12 of fees on 400 of volume, 3 %.
    assert (got["A"].volume_total, got["A"].mdr_atual) == (Decimal("100.00"), Decimal("2.00"))
    assert got["A"].taxa_geral == pytest.approx(3.0) and got["B"].taxa_geral == pytest.approx(3.0)


def test_fact_rows_read_file_contents_twice_at_most(spark, sf0001):
    plan = jobs.fact_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "statement_files" in line]
    assert sum("content#" in line for line in scans) == 2
