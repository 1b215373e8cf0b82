"""What the acquirer promised to pay and what it paid, per installment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle import layout

INSTALLMENT_KEY = [layout.STORE_KEY, "nsu_host_transacao", "numero_parcela"]
FORECAST, SETTLED, SETTLED_EARLY = "Previsão", "Liquidação Normal", "Liquidação Antecipada"


def settlement_reconciliation(transacoes: DataFrame) -> DataFrame:
    """Forecast and receipts of every installment, and whether they agree.

    The latest forecast counts. Receipts equal in type, date, amount and
    early-payment charge are one receipt that several files repeat. A receipt
    matches when amount and charge add up to the forecast."""
    kind = F.col("tipo_lancamento")
    net = F.when(F.col("numero_total_parcelas") == 0, F.col("valor_liquido_venda")).otherwise(F.col("valor_liquido_parcela"))
    forecast = F.struct("created_at", "id", F.col("data_vencimento_original").alias("vencimento"), net.alias("valor_previsto"))
    entries = transacoes.where(kind.isin(FORECAST, SETTLED, SETTLED_EARLY)).select(
        *INSTALLMENT_KEY,
        F.when(kind == FORECAST, forecast).alias("forecast"),
        F.when(kind != FORECAST, kind).alias("receipt"),
        F.when(kind != FORECAST, F.col("data_lancamento")).alias("paid_on"),
        F.when(kind == SETTLED, net).when(kind == SETTLED_EARLY, F.col("valor_liquido_antecipado")).alias("received"),
        F.when(kind != FORECAST, F.coalesce("valor_tx_antecipacao", F.lit(0).cast("decimal(15,2)"))).alias("charge"),
    )
    once = entries.groupBy(*INSTALLMENT_KEY, "receipt", "paid_on", "received", "charge").agg(F.max("forecast").alias("forecast"))
    both = once.groupBy(*INSTALLMENT_KEY).agg(
        F.max("forecast").alias("forecast"),
        F.count("receipt").alias("receipts"),
        F.sum("received").cast("decimal(25,2)").alias("valor_recebido"),
        F.sum("charge").cast("decimal(25,2)").alias("taxa_antecipacao"),
    )
    agree = F.col("forecast.valor_previsto") == F.col("valor_recebido") + F.col("taxa_antecipacao")
    state = F.when(F.col("receipts") == 0, "open").when(F.col("forecast").isNull(), "unforeseen").when(agree, "matched").otherwise("differs")
    return both.select(
        *INSTALLMENT_KEY, "forecast.vencimento", "forecast.valor_previsto", "valor_recebido", "taxa_antecipacao", state.alias("situacao")
    )


def receivables_aging(reconciled: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open installments per store and number of days overdue on ``as_of``."""
    days = F.date_diff(F.lit(as_of), F.col("vencimento"))
    band = F.when(days <= 0, "not_due").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("over_90")
    return reconciled.where("situacao = 'open'").groupBy(layout.STORE_KEY, band.alias("faixa")).agg(
        F.count(F.lit(1)).alias("parcelas"),
        F.sum("valor_previsto").cast("decimal(25,2)").alias("valor_aberto"),
        F.min("vencimento").alias("vencimento_mais_antigo"),
    )
