"""Fee report properties: rate cards, repricing arithmetic, approximate
counts, and invariants under repeated rows."""

from decimal import Decimal

import pytest

from cardsettle import jobs
from cardsettle.operators import fees
from cardsettle.operators.rate_cards import InvalidRateCard, card_rates, rate_card
from cardsettle.sources.tables import read_table
from oracle import duck

CARDS = "card_id string, card_json string"


def test_rate_card_shapes(spark):
    cards = spark.createDataFrame(
        [
            ("ok", '{"Visa Crédito": {"a_vista": {"mdr_percentual": 1.7375, "extra": 1}, "parcelado": {"mdr_percentual": 2}}}'),
            ("empty", "{}"),
            ("empty_product", '{"Elo Débito": {}}'),
            ("text", '{"Visa Crédito": {"a_vista": {"mdr_percentual": "1.80"}}}'),
            ("missing", '{"Master Débito": {"a_vista": {"taxa": 0.8}}}'),
            ("null", '{"Master Débito": {"a_vista": {"mdr_percentual": null}}}'),
            ("bool", '{"Master Débito": {"a_vista": {"mdr_percentual": true}}}'),
            ("array", "[1.5, 2.0]"),
            ("truncated", '{"Visa Débito": {"a_vista": {"mdr_percentual": 0.9}'),
            ("scalar_product", '{"Visa Débito": 5}'),
        ],
        CARDS,
    )
    rows = {(r.card_id, r.codigo_produto, r.tipo_parcelamento): (r.valid, r.mdr_percentual) for r in rate_card(cards).collect()}
    assert rows[("ok", "Visa Crédito", "a_vista")] == (True, Decimal("1.7375"))
    assert rows[("ok", "Visa Crédito", "parcelado")] == (True, Decimal("2.0000"))
    assert rows[("empty", None, None)] == (True, None)
    assert rows[("empty_product", None, None)] == (True, None)
    for bad in ("text", "missing", "null", "bool", "array", "truncated", "scalar_product"):
        assert rows[(bad, None, None)] == (False, None), bad
    assert len(rows) == 10 + 1


def test_invalid_card_fails_the_repricing(spark, sf0001):
    cards = read_table(spark, sf0001, "rate_cards")
    with pytest.raises(InvalidRateCard):
        card_rates(cards, "proposta_taxa_texto")
    with pytest.raises(InvalidRateCard):
        card_rates(cards, "no_such_card")


def test_empty_card_changes_nothing_and_labels_are_exact(spark, sf0001):
    got = {r.card_id: r for r in jobs.repricing_card_comparison(spark, sf0001).collect()}
    assert got["proposta_vazia"].diferenca_mdr == 0
    assert got["proposta_rotulos_errados"].diferenca_mdr == 0
    assert "proposta_lista" not in got and "proposta_truncada" not in got
    base = {r.card_id: r.total_impact for r in jobs.mdr_total_impact(spark, sf0001).collect()}
    assert base["proposta_vazia"] == 0
    assert got["proposta_2026_base"].diferenca_mdr == base["proposta_2026_base"]


def test_card_comparison_agrees_with_single_card_repricing(spark, sf0001):
    got = {r.card_id: r.diferenca_mdr for r in jobs.repricing_card_comparison(spark, sf0001).collect()}
    for card in ("proposta_outros", "proposta_escala_fina", "proposta_credito"):
        one = jobs.mdr_repricing(spark, sf0001, card).agg({"diferenca_mdr": "sum"}).first()[0]
        assert got[card] == one


def test_repricing_is_exact_at_scale_8(spark):
    base = spark.createDataFrame(
        [("2025-01-01", "Elo Crédito", "a_vista", 1, Decimal("1234.57"), Decimal("25.00"))],
        "mes string, codigo_produto string, tipo_parcelamento string, total_transacoes bigint, volume_total decimal(25,2), mdr_atual decimal(25,2)",
    )
    rates = spark.createDataFrame([("Elo Crédito", "a_vista", Decimal("1.7375"))], "codigo_produto string, tipo_parcelamento string, mdr_percentual decimal(9,4)")
    r = fees.reprice(base, rates).first()
    assert r.mdr_proposto == Decimal("21.45065375")
    assert r.diferenca_mdr == Decimal("-3.54934625")


def test_repeated_rows_leave_the_fee_report_unchanged(spark, sf0001):
    t = read_table(spark, sf0001, "transacoes")
    p = read_table(spark, sf0001, "produto")
    once = fees.mdr_by_product(t, p).collect()
    twice = fees.mdr_by_product(t.unionByName(t), p).collect()
    assert once == twice


def test_empty_facts_give_null_total_impact(spark, sf0001):
    t = read_table(spark, sf0001, "transacoes").limit(0)
    p = read_table(spark, sf0001, "produto")
    base = fees.mdr_monthly_base(t, p)
    rates = spark.createDataFrame([], "codigo_produto string, tipo_parcelamento string, mdr_percentual decimal(9,4)")
    assert fees.total_impact(fees.mdr_repricing(base, rates), "x").first().total_impact is None


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_approx_sales_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    _, exact = duck(
        d,
        "SELECT CAST(date_trunc('month', t.data_transacao) AS DATE), count(DISTINCT t.nsu_host_transacao) "
        "FROM transacoes t JOIN produto p ON t.codigo_produto = p.codigo_produto GROUP BY 1",
    )
    exact = dict(exact)
    got = {r.mes: r.approx_sales for r in jobs.approx_sales_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_trend_model_fits_a_straight_line(spark):
    rows = [("2024-01-01", "A", 1.0), ("2024-02-01", "A", 1.5), ("2024-03-01", "A", 2.0), ("2024-05-01", "B", 3.0)]
    trend = spark.createDataFrame(rows, "mes string, codigo_produto string, taxa_efetiva double").selectExpr(
        "cast(mes as date) mes", "codigo_produto", "taxa_efetiva"
    )
    got = {r.codigo_produto: r for r in fees.fee_rate_trend_model(trend).collect()}
    assert got["A"].points == 3 and abs(got["A"].slope - 0.5) < 1e-12 and abs(got["A"].intercept - 1.0) < 1e-12
    assert str(got["A"].next_month) == "2024-04-01" and abs(got["A"].forecast - 2.5) < 1e-12
    assert got["B"].slope is None and got["B"].forecast is None and str(got["B"].next_month) == "2024-06-01"
