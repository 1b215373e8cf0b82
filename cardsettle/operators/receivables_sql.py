"""Reference SQL of the receivables reports, for cross-checking them on another
engine (DuckDB dialect, tables registered as views under their own names)."""

SETTLEMENT_RECONCILIATION_SQL = """
WITH e AS (
  SELECT *, CASE WHEN numero_total_parcelas = 0 THEN valor_liquido_venda ELSE valor_liquido_parcela END AS net FROM transacoes),
f AS (
  SELECT identificacao_loja, nsu_host_transacao, numero_parcela, data_vencimento_original AS vencimento, net AS valor_previsto
  FROM e WHERE tipo_lancamento = 'Previsão'
  QUALIFY row_number() OVER (PARTITION BY identificacao_loja, nsu_host_transacao, numero_parcela ORDER BY created_at DESC, id DESC) = 1),
r AS (
  SELECT DISTINCT identificacao_loja, nsu_host_transacao, numero_parcela, tipo_lancamento, data_lancamento, valor_tx_antecipacao,
         CASE WHEN tipo_lancamento = 'Liquidação Normal' THEN net ELSE valor_liquido_antecipado END AS received
  FROM e WHERE tipo_lancamento LIKE 'Liquidação%'),
s AS (
  SELECT identificacao_loja, nsu_host_transacao, numero_parcela, sum(received) AS valor_recebido, sum(valor_tx_antecipacao) AS taxa_antecipacao
  FROM r GROUP BY ALL)
SELECT identificacao_loja, nsu_host_transacao, numero_parcela, f.vencimento, f.valor_previsto, s.valor_recebido, s.taxa_antecipacao,
       CASE WHEN s.valor_recebido IS NULL THEN 'open' WHEN f.valor_previsto IS NULL THEN 'unforeseen'
            WHEN f.valor_previsto = s.valor_recebido + s.taxa_antecipacao THEN 'matched' ELSE 'differs' END AS situacao
FROM f FULL JOIN s USING (identificacao_loja, nsu_host_transacao, numero_parcela)
"""

RECEIVABLES_AGING_SQL = f"""
WITH o AS (
  SELECT *, DATE '2026-01-06' - vencimento AS days FROM ({SETTLEMENT_RECONCILIATION_SQL}) WHERE situacao = 'open')
SELECT identificacao_loja,
       CASE WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE 'over_90' END AS faixa,
       count(*) AS parcelas, sum(valor_previsto) AS valor_aberto, min(vencimento) AS vencimento_mais_antigo
FROM o GROUP BY ALL
"""
