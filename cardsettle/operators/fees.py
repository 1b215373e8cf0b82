"""Merchant discount fee (MDR) reports and repricing under rate cards.

The fact table holds one row per entry of one installment of one sale, and
every row repeats the sale's gross and net. Reports therefore first
de-duplicate rows into sales, then aggregate. The fee is gross minus net
(never ``valor_desconto``) and rates are volume-weighted.

Plan shape at scale: a pruned fact scan, a broadcast join to the product
dimension (at most one row per product label, so its size is bounded), a
partial-then-final distinct on the sale key (the one large shuffle, spread by
hashing all key columns, so a hot product or store does not skew it), and a
small final aggregate. Rate cards are applied after aggregation, to the
month x product x class groups, never to individual sales.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsettle import layout

# Key of a sale in the fee-by-product analysis.
PRODUCT_SALE_KEY = ["nsu_host_transacao", "valor_bruto_venda", "valor_liquido_venda", "codigo_produto", "descricao"]
# Key of a sale in the monthly repricing base.
MONTHLY_SALE_KEY = [
    "nsu_host_transacao",
    "data_transacao",
    "valor_bruto_venda",
    "valor_liquido_venda",
    "numero_total_parcelas",
    "codigo_produto",
]


def _products(produto: DataFrame) -> DataFrame:
    # The product dimension has one row per product label (codes map to at
    # most seven labels), so broadcasting it is bounded.
    return F.broadcast(produto.select("codigo_produto", "descricao"))


def installment_class(n: Column, min_installments: int = layout.MIN_INSTALLMENTS) -> Column:
    """'parcelado' from ``min_installments`` installments on, else 'a_vista'."""
    return F.when(n >= min_installments, F.lit("parcelado")).otherwise(F.lit("a_vista"))


def rate_pct(fee: Column, volume: Column) -> Column:
    """fee / volume * 100 as a double; null when the volume is 0."""
    v = volume.cast("double")
    return F.when(v != 0, fee.cast("double") / v * 100.0)


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def month_bounds(month: _dt.date | str) -> tuple[_dt.date, _dt.date]:
    """First day of the month naming ``month`` (any day of it) and of the next."""
    if isinstance(month, str):
        month = _dt.date.fromisoformat(month[:10])
    first = month.replace(day=1)
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return first, nxt


def distinct_sales(transacoes: DataFrame, produto: DataFrame, month: _dt.date | str | None = None) -> DataFrame:
    """One row per sale: (serial, gross, net, product, description).

    Forecast, settlement, installment and repeated rows of a sale count once,
    also across files; all entry types count. With ``month``, rows whose sale
    date falls outside that calendar month are removed first; facts of a
    warehouse (``Warehouse.facts``) are then read from that month's folders only."""
    if month is not None and "sale_month" in transacoes.columns:
        transacoes = transacoes.where(F.col("sale_month") == F.lit(f"{month_bounds(month)[0]:%Y-%m}"))
    facts = transacoes.select("nsu_host_transacao", "valor_bruto_venda", "valor_liquido_venda", "codigo_produto", "data_transacao")
    if month is not None:
        first, nxt = month_bounds(month)
        start = F.lit(_dt.datetime.combine(first, _dt.time())).cast("timestamp_ntz")
        end = F.lit(_dt.datetime.combine(nxt, _dt.time())).cast("timestamp_ntz")
        ts = F.col("data_transacao").cast("timestamp_ntz")
        facts = facts.where((ts >= start) & (ts < end))
    return facts.join(_products(produto), "codigo_produto").select(*PRODUCT_SALE_KEY).distinct()


def mdr_by_product(
    transacoes: DataFrame, produto: DataFrame, month: _dt.date | str | None = None
) -> DataFrame:
    """Sales, gross, net, fee and effective rate per card product, largest fee first."""
    sales = distinct_sales(transacoes, produto, month)
    agg = sales.groupBy("codigo_produto", "descricao").agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.sum("valor_bruto_venda").alias("valor_total"),
        F.sum("valor_liquido_venda").alias("valor_liquido"),
        F.sum(F.col("valor_bruto_venda") - F.col("valor_liquido_venda")).alias("mdr_nominal"),
    )
    return agg.select(
        "codigo_produto",
        "descricao",
        "total_transacoes",
        F.col("valor_total").cast("decimal(25,2)").alias("valor_total"),
        F.col("valor_liquido").cast("decimal(25,2)").alias("valor_liquido"),
        rate_pct(F.col("valor_total") - F.col("valor_liquido"), F.col("valor_total")).alias("mdr_percentual"),
        F.col("mdr_nominal").cast("decimal(25,2)").alias("mdr_nominal"),
    ).orderBy(F.desc("mdr_nominal"), "codigo_produto")


def mdr_by_store_product(transacoes: DataFrame, produto: DataFrame) -> DataFrame:
    """Fee per store and card product, a sale counted once per store."""
    key = ["identificacao_loja", *PRODUCT_SALE_KEY]
    sales = (
        transacoes.select("identificacao_loja", "nsu_host_transacao", "valor_bruto_venda", "valor_liquido_venda", "codigo_produto")
        .join(_products(produto), "codigo_produto")
        .select(*key)
        .distinct()
    )
    agg = sales.groupBy("identificacao_loja", "codigo_produto", "descricao").agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.sum("valor_bruto_venda").cast("decimal(25,2)").alias("valor_total"),
        F.sum("valor_liquido_venda").cast("decimal(25,2)").alias("valor_liquido"),
        F.sum(F.col("valor_bruto_venda") - F.col("valor_liquido_venda")).cast("decimal(25,2)").alias("mdr_nominal"),
    )
    return agg.withColumn("mdr_percentual", rate_pct(F.col("mdr_nominal"), F.col("valor_total")))


def _fees(sales: DataFrame, *by: str) -> DataFrame:
    """Number, gross, net, fee and effective rate of ``sales`` per group."""
    agg = sales.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.sum("valor_bruto_venda").cast("decimal(25,2)").alias("valor_total"),
        F.sum("valor_liquido_venda").cast("decimal(25,2)").alias("valor_liquido"),
        F.sum(F.col("valor_bruto_venda") - F.col("valor_liquido_venda")).cast("decimal(25,2)").alias("mdr_nominal"),
    )
    return agg.withColumn("mdr_percentual", rate_pct(F.col("mdr_nominal"), F.col("valor_total")))


def fee_by_weekday(transacoes: DataFrame, produto: DataFrame) -> DataFrame:
    """Fee per weekday of the sale date, named in English as in the calendar
    dimension. A sale counts once per sale date."""
    facts = transacoes.withColumn("data", F.col("data_transacao").cast("date"))
    sales = facts.join(_products(produto), "codigo_produto").select("data", *PRODUCT_SALE_KEY).distinct()
    return _fees(sales.withColumn("dia_semana", F.date_format("data", "EEEE")), "dia_semana")


def monthly_fees(transacoes: DataFrame, produto: DataFrame) -> DataFrame:
    """Fee per month of the sale date and card product; a sale counts once a month."""
    facts = transacoes.withColumn("mes", month_start(F.col("data_transacao")))
    sales = facts.join(_products(produto), "codigo_produto").select("mes", *PRODUCT_SALE_KEY).distinct()
    return _fees(sales, "mes", "codigo_produto", "descricao")


def discount_mismatches(*facts: DataFrame) -> DataFrame:
    """Sales whose recorded discount is not gross minus net, and by how much.

    The tables count as one. A sale recorded with several discounts gives a row
    for each wrong one."""
    key = ["nsu_host_transacao", "valor_bruto_venda", "valor_liquido_venda", "valor_desconto", "codigo_produto"]
    rows = reduce(DataFrame.unionByName, [df.select(*key) for df in facts])
    fee = F.col("valor_bruto_venda") - F.col("valor_liquido_venda")
    wrong = rows.where(F.col("valor_desconto") != fee).distinct()
    return wrong.select(*key, fee.alias("mdr_nominal"), (F.col("valor_desconto") - fee).alias("diferenca"))


def negotiation_targets(transacoes: DataFrame, produto: DataFrame) -> DataFrame:
    """Each store's rate per card product and installment class beside the rate
    of all stores together, and the fee it pays above (or below) that rate."""
    key = ["identificacao_loja", *MONTHLY_SALE_KEY]
    sales = transacoes.join(_products(produto), "codigo_produto").select(*key).distinct()
    group = ["codigo_produto", "tipo_parcelamento"]
    fee = F.col("valor_bruto_venda") - F.col("valor_liquido_venda")
    stores = sales.withColumn("tipo_parcelamento", installment_class(F.col("numero_total_parcelas"))).groupBy("identificacao_loja", *group).agg(
        F.sum("valor_bruto_venda").cast("decimal(25,2)").alias("volume_total"), F.sum(fee).cast("decimal(25,2)").alias("mdr_atual")
    )
    # At most one row per product label and class.
    together = stores.groupBy(*group).agg(rate_pct(F.sum("mdr_atual"), F.sum("volume_total")).alias("taxa_geral"))
    expected = F.col("volume_total").cast("double") * F.col("taxa_geral") / 100
    return stores.join(F.broadcast(together), group).select(
        "identificacao_loja",
        *group,
        "volume_total",
        "mdr_atual",
        rate_pct(F.col("mdr_atual"), F.col("volume_total")).alias("taxa_loja"),
        "taxa_geral",
        (F.col("mdr_atual") - F.round(expected, 2).cast("decimal(25,2)")).cast("decimal(25,2)").alias("mdr_excedente"),
    )


def mdr_by_capture_method(transacoes: DataFrame, produto: DataFrame) -> DataFrame:
    """Fee and effective rate per capture method (POS, internet, manual...).
    A sale is counted once per capture method it was recorded with."""
    key = ["meio_captura", "nsu_host_transacao", "valor_bruto_venda", "valor_liquido_venda", "codigo_produto"]
    sales = (
        transacoes.select(*key)
        .join(_products(produto).select("codigo_produto"), "codigo_produto")
        .select(*key)
        .distinct()
    )
    agg = sales.groupBy("meio_captura").agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.sum("valor_bruto_venda").cast("decimal(25,2)").alias("valor_total"),
        F.sum(F.col("valor_bruto_venda") - F.col("valor_liquido_venda")).cast("decimal(25,2)").alias("mdr_nominal"),
    )
    return agg.withColumn("mdr_percentual", rate_pct(F.col("mdr_nominal"), F.col("valor_total"))).orderBy(
        F.desc("mdr_nominal"), "meio_captura"
    )


def mdr_by_brand_installment(
    transacoes: DataFrame, pagamento: DataFrame, min_installments: int = layout.MIN_INSTALLMENTS
) -> DataFrame:
    """Fee and effective rate per card brand and installment class."""
    # The payment dimension has one row per brand label (three codes), so it
    # is bounded and broadcast.
    brands = F.broadcast(pagamento.select("codigo_bandeira").distinct())
    key = ["nsu_host_transacao", "valor_bruto_venda", "valor_liquido_venda", "codigo_bandeira", "numero_total_parcelas"]
    sales = transacoes.select(*key).join(brands, "codigo_bandeira").select(*key).distinct()
    agg = sales.groupBy(
        "codigo_bandeira", installment_class(F.col("numero_total_parcelas"), min_installments).alias("tipo_parcelamento")
    ).agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.sum("valor_bruto_venda").cast("decimal(25,2)").alias("valor_total"),
        F.sum(F.col("valor_bruto_venda") - F.col("valor_liquido_venda")).cast("decimal(25,2)").alias("mdr_nominal"),
    )
    return agg.withColumn("mdr_percentual", rate_pct(F.col("mdr_nominal"), F.col("valor_total")))


def mdr_share(by_product: DataFrame) -> DataFrame:
    """Each product's share of the total fee and the running share from the
    largest product down. The input has one row per product, so the global
    window runs over a handful of rows."""
    order = Window.orderBy(F.desc("mdr_nominal"), F.asc("codigo_produto"))
    total = F.sum("mdr_nominal").over(Window.partitionBy())
    share = F.when(total != 0, F.col("mdr_nominal").cast("double") / total.cast("double") * 100.0)
    with_share = by_product.select("codigo_produto", "mdr_nominal", share.alias("share_pct"))
    running = F.sum("share_pct").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_share.select("codigo_produto", "mdr_nominal", "share_pct", running.alias("cumulative_pct")).orderBy(
        F.desc("mdr_nominal"), "codigo_produto"
    )


def mdr_top_rates(by_product: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest effective rate, ranked from 1."""
    order = Window.orderBy(F.desc("mdr_percentual"), F.asc("codigo_produto"))
    return (
        by_product.where(F.col("mdr_percentual").isNotNull())
        .select(F.row_number().over(order).cast("int").alias("rank_no"), "codigo_produto", "mdr_percentual")
        .where(F.col("rank_no") <= k)
        .orderBy("rank_no")
    )


def mdr_monthly_base(
    transacoes: DataFrame, produto: DataFrame, min_installments: int = layout.MIN_INSTALLMENTS
) -> DataFrame:
    """Sales, volume and current fee per sale month, product and installment class."""
    sales = (
        transacoes.select(*MONTHLY_SALE_KEY)
        .join(_products(produto).select("codigo_produto"), "codigo_produto")
        .select(*MONTHLY_SALE_KEY)
        .distinct()
    )
    agg = sales.groupBy(
        month_start(F.col("data_transacao")).alias("mes"),
        "codigo_produto",
        installment_class(F.col("numero_total_parcelas"), min_installments).alias("tipo_parcelamento"),
    ).agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.sum("valor_bruto_venda").cast("decimal(25,2)").alias("volume_total"),
        F.sum(F.col("valor_bruto_venda") - F.col("valor_liquido_venda")).cast("decimal(25,2)").alias("mdr_atual"),
    )
    return agg.orderBy("mes", "codigo_produto", "tipo_parcelamento")


# One percent as an exact decimal, so volume x rate stays exact at scale 8.
PERCENT = Decimal("0.01")


def reprice(base: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``mdr_proposto`` and ``diferenca_mdr`` to monthly base groups.

    ``rates`` has (codigo_produto, tipo_parcelamento, mdr_percentual) and may
    carry more columns as extra join keys (such as ``card_id``). A group
    without a rate keeps its current fee; rates no group uses are ignored.
    The proposed fee is volume x rate / 100, exact at scale 8."""
    keys = ["codigo_produto", "tipo_parcelamento"]
    rate = F.col("mdr_percentual").cast("decimal(9,4)")
    joined = base.join(rates, keys, "left")
    proposed = F.coalesce(
        (F.col("volume_total") * rate * F.lit(PERCENT)).cast("decimal(38,8)"), F.col("mdr_atual").cast("decimal(38,8)")
    )
    out = joined.withColumn("mdr_proposto", proposed).withColumn(
        "diferenca_mdr",
        (F.col("mdr_proposto").cast("decimal(37,8)") - F.col("mdr_atual")).cast("decimal(38,8)"),
    )
    return out.drop("mdr_percentual")


def mdr_repricing(base: DataFrame, card_rates: DataFrame) -> DataFrame:
    """Monthly base groups repriced under one card's flattened rates."""
    rates = card_rates.where(F.col("codigo_produto").isNotNull()).select(
        "codigo_produto", "tipo_parcelamento", "mdr_percentual"
    )
    return reprice(base, rates).select(
        "mes",
        "codigo_produto",
        "tipo_parcelamento",
        "total_transacoes",
        "volume_total",
        "mdr_atual",
        "mdr_proposto",
        "diferenca_mdr",
    ).orderBy("mes", "codigo_produto", "tipo_parcelamento")


def card_totals(base: DataFrame, cards: DataFrame) -> DataFrame:
    """Current fee, proposed fee and difference under every valid card of
    ``cards`` (the flattened rate-card table), from the monthly base."""
    valid = cards.where("valid").select("card_id").distinct()
    rates = cards.where(F.col("valid") & F.col("codigo_produto").isNotNull()).select(
        "card_id", "codigo_produto", "tipo_parcelamento", "mdr_percentual"
    )
    # The current total is one scalar, the same under every card.
    current = base.agg(F.sum("mdr_atual").cast("decimal(35,2)").alias("t")).first()["t"]
    matched = reprice(base, rates.where(F.col("mdr_percentual").isNotNull())).where(F.col("card_id").isNotNull())
    per_card = matched.groupBy("card_id").agg(F.sum("diferenca_mdr").cast("decimal(38,8)").alias("d"))
    d = F.coalesce(F.col("d"), F.lit(0).cast("decimal(38,8)"))
    atual = F.lit(current).cast("decimal(35,2)")
    return valid.join(per_card, "card_id", "left").select(
        "card_id",
        atual.alias("mdr_atual"),
        (atual.cast("decimal(37,8)") + d.cast("decimal(37,8)")).cast("decimal(38,8)").alias("mdr_proposto"),
        d.cast("decimal(38,8)").alias("diferenca_mdr"),
    )


def mdr_monthly_comparison(repriced: DataFrame) -> DataFrame:
    """Per month: total volume, current fee and proposed fee."""
    return (
        repriced.groupBy("mes")
        .agg(
            F.sum("volume_total").cast("decimal(35,2)").alias("volume_total"),
            F.sum("mdr_atual").cast("decimal(35,2)").alias("mdr_atual"),
            F.sum("mdr_proposto").cast("decimal(38,8)").alias("mdr_proposto"),
        )
        .orderBy("mes")
    )


def total_impact(repriced: DataFrame, card_id: str) -> DataFrame:
    """Sum of the fee differences; null when there are no groups at all."""
    return repriced.agg(F.sum("diferenca_mdr").cast("decimal(38,8)").alias("total_impact")).select(
        F.lit(card_id).alias("card_id"), "total_impact"
    )


def mdr_impact_summary(comparison: DataFrame) -> DataFrame:
    """Months, mean monthly difference, and the month with the largest
    difference (the earliest on ties)."""
    diff = (F.col("mdr_proposto") - F.col("mdr_atual")).cast("decimal(38,8)")
    d = comparison.select("mes", diff.alias("d"))
    return d.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("d").cast("double")).alias("mean_difference"),
        F.max(F.struct(F.col("d"), F.negative(F.datediff("mes", F.lit("1970-01-01").cast("date"))).alias("neg"), F.col("mes"))).alias("m"),
    ).select(
        "months",
        "mean_difference",
        F.col("m.mes").alias("max_month"),
        F.col("m.d").cast("decimal(38,8)").alias("max_difference"),
    )


def mdr_impact_by_product(repriced: DataFrame) -> DataFrame:
    """Exact sums of volume, current, proposed fee and difference per product
    and installment class over all months."""
    return repriced.groupBy("codigo_produto", "tipo_parcelamento").agg(
        F.sum("volume_total").cast("decimal(35,2)").alias("volume_total"),
        F.sum("mdr_atual").cast("decimal(35,2)").alias("mdr_atual"),
        F.sum("mdr_proposto").cast("decimal(38,8)").alias("mdr_proposto"),
        F.sum("diferenca_mdr").cast("decimal(38,8)").alias("diferenca_mdr"),
    )


def mdr_rate_trend(base: DataFrame) -> DataFrame:
    """Effective rate per product and sale month, both classes summed."""
    agg = base.groupBy("mes", "codigo_produto").agg(
        F.sum("volume_total").cast("decimal(35,2)").alias("volume_total"),
        F.sum("mdr_atual").cast("decimal(35,2)").alias("mdr_atual"),
    )
    return agg.withColumn("taxa_efetiva", rate_pct(F.col("mdr_atual"), F.col("volume_total"))).orderBy(
        "mes", "codigo_produto"
    )


TREND_ORIGIN = _dt.date(2024, 1, 1)


def fee_rate_trend_model(trend: DataFrame, origin: _dt.date = TREND_ORIGIN) -> DataFrame:
    """Ordinary least squares line of each product's monthly effective rate
    over t = whole months since ``origin``, and its forecast for the month
    after the latest point. Computed from running sums in one aggregate."""
    o = F.lit(origin)
    t = (F.year("mes") - F.year(o)) * 12 + (F.month("mes") - F.month(o))
    pts = trend.where(F.col("taxa_efetiva").isNotNull()).select(
        "codigo_produto", "mes", t.cast("double").alias("t"), F.col("taxa_efetiva").alias("y")
    )
    agg = pts.groupBy("codigo_produto").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.countDistinct("t").alias("distinct_t"),
        F.max("mes").alias("last_mes"),
    )
    n = F.col("points").cast("double")
    denom = n * F.col("stt") - F.col("st") * F.col("st")
    fit = (F.col("points") >= 2) & (F.col("distinct_t") >= 2)
    slope = F.when(fit, (n * F.col("sty") - F.col("st") * F.col("sy")) / denom)
    next_month = F.add_months("last_mes", 1)
    t_next = ((F.year(next_month) - F.year(o)) * 12 + (F.month(next_month) - F.month(o))).cast("double")
    out = agg.select("codigo_produto", "points", slope.alias("slope"), "sy", "st", "last_mes")
    intercept = F.when(F.col("slope").isNotNull(), (F.col("sy") - F.col("slope") * F.col("st")) / F.col("points"))
    out = out.withColumn("intercept", intercept).withColumn("next_month", next_month)
    return out.select(
        "codigo_produto",
        "points",
        "slope",
        "intercept",
        "next_month",
        (F.col("intercept") + F.col("slope") * t_next).alias("forecast"),
    )


def approx_sales_by_month(transacoes: DataFrame, produto: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sale serials per sale month (HyperLogLog++), within
    a relative error of a few ``rsd`` in each month, without a distinct shuffle."""
    return (
        transacoes.select("codigo_produto", "data_transacao", "nsu_host_transacao")
        .join(_products(produto).select("codigo_produto"), "codigo_produto")
        .groupBy(month_start(F.col("data_transacao")).alias("mes"))
        .agg(F.approx_count_distinct("nsu_host_transacao", rsd).cast("double").alias("approx_sales"))
        .orderBy("mes")
    )


def sales_across_files(transacoes: DataFrame) -> DataFrame:
    """Sales whose rows came from two or more statement files."""
    per_file = transacoes.groupBy("nsu_host_transacao", "file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("data_lancamento").alias("first_entry"),
        F.max("data_lancamento").alias("last_entry"),
    )
    return (
        per_file.groupBy("nsu_host_transacao")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("rows").cast("bigint").alias("fact_rows"),
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
        )
        .where(F.col("files") >= 2)
    )
