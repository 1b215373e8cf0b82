"""Reference SQL of the fee reports, written independently of the DataFrame
code for cross-checking it on another engine (DuckDB dialect, with the tables
registered as views under their own names)."""

_PRODUCT_SALES = """
SELECT DISTINCT t.nsu_host_transacao, t.valor_bruto_venda, t.valor_liquido_venda, p.codigo_produto, p.descricao
FROM transacoes t JOIN produto p ON t.codigo_produto = p.codigo_produto
{where}
"""

_BY_PRODUCT = """
WITH s AS ({sales})
SELECT codigo_produto, descricao, count(*) AS total_transacoes,
       sum(valor_bruto_venda) AS valor_total, sum(valor_liquido_venda) AS valor_liquido,
       CASE WHEN sum(valor_bruto_venda) <> 0
            THEN CAST(sum(valor_bruto_venda) - sum(valor_liquido_venda) AS DOUBLE)
                 / CAST(sum(valor_bruto_venda) AS DOUBLE) * 100 END AS mdr_percentual,
       sum(valor_bruto_venda - valor_liquido_venda) AS mdr_nominal
FROM s GROUP BY codigo_produto, descricao
ORDER BY mdr_nominal DESC, codigo_produto
"""

DISTINCT_SALES_SQL = _PRODUCT_SALES.format(where="")

MDR_BY_PRODUCT_SQL = _BY_PRODUCT.format(sales=_PRODUCT_SALES.format(where=""))

MDR_BY_PRODUCT_JUNE_2025_SQL = _BY_PRODUCT.format(
    sales=_PRODUCT_SALES.format(
        where="WHERE t.data_transacao >= TIMESTAMP '2025-06-01' AND t.data_transacao < TIMESTAMP '2025-07-01'"
    )
)

MDR_BY_STORE_PRODUCT_SQL = """
WITH s AS (
  SELECT DISTINCT t.identificacao_loja, t.nsu_host_transacao, t.valor_bruto_venda, t.valor_liquido_venda,
         p.codigo_produto, p.descricao
  FROM transacoes t JOIN produto p ON t.codigo_produto = p.codigo_produto)
SELECT identificacao_loja, codigo_produto, descricao, count(*) AS total_transacoes,
       sum(valor_bruto_venda) AS valor_total, sum(valor_liquido_venda) AS valor_liquido,
       sum(valor_bruto_venda - valor_liquido_venda) AS mdr_nominal,
       CASE WHEN sum(valor_bruto_venda) <> 0
            THEN CAST(sum(valor_bruto_venda - valor_liquido_venda) AS DOUBLE)
                 / CAST(sum(valor_bruto_venda) AS DOUBLE) * 100 END AS mdr_percentual
FROM s GROUP BY identificacao_loja, codigo_produto, descricao
"""

MDR_BY_BRAND_INSTALLMENT_SQL = """
WITH s AS (
  SELECT DISTINCT t.nsu_host_transacao, t.valor_bruto_venda, t.valor_liquido_venda, t.codigo_bandeira,
         t.numero_total_parcelas
  FROM transacoes t JOIN pagamento g ON t.codigo_bandeira = g.codigo_bandeira)
SELECT codigo_bandeira,
       CASE WHEN numero_total_parcelas >= 2 THEN 'parcelado' ELSE 'a_vista' END AS tipo_parcelamento,
       count(*) AS total_transacoes, sum(valor_bruto_venda) AS valor_total,
       sum(valor_bruto_venda - valor_liquido_venda) AS mdr_nominal,
       CASE WHEN sum(valor_bruto_venda) <> 0
            THEN CAST(sum(valor_bruto_venda - valor_liquido_venda) AS DOUBLE)
                 / CAST(sum(valor_bruto_venda) AS DOUBLE) * 100 END AS mdr_percentual
FROM s GROUP BY ALL
"""

MDR_SHARE_SQL = f"""
WITH b AS ({MDR_BY_PRODUCT_SQL}),
     s AS (SELECT codigo_produto, mdr_nominal,
                  CASE WHEN sum(mdr_nominal) OVER () <> 0
                       THEN CAST(mdr_nominal AS DOUBLE) / CAST(sum(mdr_nominal) OVER () AS DOUBLE) * 100 END AS share_pct
           FROM b)
SELECT codigo_produto, mdr_nominal, share_pct,
       sum(share_pct) OVER (ORDER BY mdr_nominal DESC, codigo_produto
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM s ORDER BY mdr_nominal DESC, codigo_produto
"""

MDR_TOP_RATES_SQL = f"""
WITH b AS ({MDR_BY_PRODUCT_SQL})
SELECT CAST(row_number() OVER (ORDER BY mdr_percentual DESC, codigo_produto) AS INTEGER) AS rank_no,
       codigo_produto, mdr_percentual
FROM b WHERE mdr_percentual IS NOT NULL
ORDER BY rank_no LIMIT 3
"""

MDR_MONTHLY_BASE_SQL = """
WITH s AS (
  SELECT DISTINCT t.nsu_host_transacao, t.data_transacao, t.valor_bruto_venda, t.valor_liquido_venda,
         t.numero_total_parcelas, t.codigo_produto
  FROM transacoes t JOIN produto p ON t.codigo_produto = p.codigo_produto)
SELECT CAST(date_trunc('month', data_transacao) AS DATE) AS mes, codigo_produto,
       CASE WHEN numero_total_parcelas >= 2 THEN 'parcelado' ELSE 'a_vista' END AS tipo_parcelamento,
       count(*) AS total_transacoes, sum(valor_bruto_venda) AS volume_total,
       sum(valor_bruto_venda - valor_liquido_venda) AS mdr_atual
FROM s GROUP BY ALL ORDER BY mes
"""

_BASE_CARD_RATES = """
SELECT p.key AS codigo_produto, c.key AS tipo_parcelamento,
       CAST(json_extract(c.value, '$.mdr_percentual') AS DECIMAL(9,4)) AS rate
FROM rate_cards r, json_each(r.card_json) p, json_each(p.value) c
WHERE r.card_id = 'proposta_2026_base'
"""

MDR_REPRICING_BASE_CARD_SQL = f"""
WITH b AS ({MDR_MONTHLY_BASE_SQL}), r AS ({_BASE_CARD_RATES})
SELECT b.mes, b.codigo_produto, b.tipo_parcelamento, b.total_transacoes, b.volume_total, b.mdr_atual,
       coalesce(CAST(b.volume_total * r.rate * 0.01 AS DECIMAL(38,8)), CAST(b.mdr_atual AS DECIMAL(38,8))) AS mdr_proposto,
       coalesce(CAST(b.volume_total * r.rate * 0.01 AS DECIMAL(38,8)), CAST(b.mdr_atual AS DECIMAL(38,8))) - b.mdr_atual
         AS diferenca_mdr
FROM b LEFT JOIN r ON b.codigo_produto = r.codigo_produto AND b.tipo_parcelamento = r.tipo_parcelamento
ORDER BY b.mes
"""

MDR_MONTHLY_COMPARISON_BASE_CARD_SQL = f"""
WITH x AS ({MDR_REPRICING_BASE_CARD_SQL})
SELECT mes, sum(volume_total) AS volume_total, sum(mdr_atual) AS mdr_atual, sum(mdr_proposto) AS mdr_proposto
FROM x GROUP BY mes ORDER BY mes
"""

MDR_IMPACT_BY_PRODUCT_BASE_CARD_SQL = f"""
WITH x AS ({MDR_REPRICING_BASE_CARD_SQL})
SELECT codigo_produto, tipo_parcelamento, sum(volume_total) AS volume_total, sum(mdr_atual) AS mdr_atual,
       sum(mdr_proposto) AS mdr_proposto, sum(diferenca_mdr) AS diferenca_mdr
FROM x GROUP BY ALL
"""

MDR_IMPACT_SUMMARY_BASE_CARD_SQL = f"""
WITH m AS ({MDR_MONTHLY_COMPARISON_BASE_CARD_SQL}),
     d AS (SELECT mes, mdr_proposto - mdr_atual AS diff FROM m)
SELECT count(*) AS months, avg(CAST(diff AS DOUBLE)) AS mean_difference,
       (SELECT mes FROM d ORDER BY diff DESC, mes LIMIT 1) AS max_month,
       max(diff) AS max_difference
FROM d
"""

MDR_TOTAL_IMPACT_SQL = f"""
WITH x AS ({MDR_REPRICING_BASE_CARD_SQL}),
     e AS ({MDR_MONTHLY_BASE_SQL})
SELECT 'proposta_2026_base' AS card_id, sum(diferenca_mdr) AS total_impact FROM x
UNION ALL
SELECT 'proposta_vazia' AS card_id, CASE WHEN count(*) > 0 THEN CAST(0 AS DECIMAL(38,8)) END FROM e
"""

MDR_RATE_TREND_SQL = f"""
WITH b AS ({MDR_MONTHLY_BASE_SQL})
SELECT mes, codigo_produto, sum(volume_total) AS volume_total, sum(mdr_atual) AS mdr_atual,
       CASE WHEN sum(volume_total) <> 0
            THEN CAST(sum(mdr_atual) AS DOUBLE) / CAST(sum(volume_total) AS DOUBLE) * 100 END AS taxa_efetiva
FROM b GROUP BY mes, codigo_produto ORDER BY mes, codigo_produto
"""

FEE_RATE_TREND_MODEL_SQL = f"""
WITH r AS ({MDR_RATE_TREND_SQL}),
     p AS (SELECT codigo_produto, mes,
                  CAST((year(mes) - 2024) * 12 + month(mes) - 1 AS DOUBLE) AS t, taxa_efetiva AS y
           FROM r WHERE taxa_efetiva IS NOT NULL),
     f AS (SELECT codigo_produto, count(*) AS points, count(DISTINCT t) AS nt, max(mes) AS last_mes,
                  regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
           FROM p GROUP BY codigo_produto)
SELECT codigo_produto, points,
       CASE WHEN points >= 2 AND nt >= 2 THEN slope END AS slope,
       CASE WHEN points >= 2 AND nt >= 2 THEN intercept END AS intercept,
       CAST(last_mes + INTERVAL 1 MONTH AS DATE) AS next_month,
       CASE WHEN points >= 2 AND nt >= 2 THEN intercept + slope *
            ((year(last_mes + INTERVAL 1 MONTH) - 2024) * 12 + month(last_mes + INTERVAL 1 MONTH) - 1) END AS forecast
FROM f
"""

SALES_ACROSS_FILES_SQL = """
SELECT nsu_host_transacao, count(DISTINCT file_id) AS files, count(*) AS fact_rows,
       min(data_lancamento) AS first_entry, max(data_lancamento) AS last_entry
FROM transacoes GROUP BY nsu_host_transacao HAVING count(DISTINCT file_id) >= 2
"""

MDR_BY_CAPTURE_METHOD_SQL = """
WITH s AS (
  SELECT DISTINCT t.meio_captura, t.nsu_host_transacao, t.valor_bruto_venda, t.valor_liquido_venda, t.codigo_produto
  FROM transacoes t JOIN produto p ON t.codigo_produto = p.codigo_produto)
SELECT meio_captura, count(*) AS total_transacoes, sum(valor_bruto_venda) AS valor_total,
       sum(valor_bruto_venda - valor_liquido_venda) AS mdr_nominal,
       CASE WHEN sum(valor_bruto_venda) <> 0
            THEN CAST(sum(valor_bruto_venda - valor_liquido_venda) AS DOUBLE)
                 / CAST(sum(valor_bruto_venda) AS DOUBLE) * 100 END AS mdr_percentual
FROM s GROUP BY meio_captura
ORDER BY mdr_nominal DESC, meio_captura
"""

FEE_BY_WEEKDAY_SQL = """
WITH s AS (
  SELECT DISTINCT CAST(data_transacao AS DATE) AS d, nsu_host_transacao, valor_bruto_venda, valor_liquido_venda, codigo_produto, descricao
  FROM transacoes JOIN (SELECT codigo_produto, descricao FROM produto) USING (codigo_produto))
SELECT dayname(d) AS dia_semana, count(*) AS total_transacoes, sum(valor_bruto_venda) AS valor_total,
       sum(valor_liquido_venda) AS valor_liquido, sum(valor_bruto_venda - valor_liquido_venda) AS mdr_nominal,
       CAST(sum(valor_bruto_venda - valor_liquido_venda) AS DOUBLE) / nullif(CAST(sum(valor_bruto_venda) AS DOUBLE), 0) * 100 AS mdr_percentual
FROM s GROUP BY dia_semana
"""

DISCOUNT_MISMATCHES_SQL = """
SELECT DISTINCT nsu_host_transacao, valor_bruto_venda, valor_liquido_venda, valor_desconto, codigo_produto,
       valor_bruto_venda - valor_liquido_venda AS mdr_nominal,
       valor_desconto - (valor_bruto_venda - valor_liquido_venda) AS diferenca
FROM (SELECT nsu_host_transacao, valor_bruto_venda, valor_liquido_venda, valor_desconto, codigo_produto FROM transacoes
      UNION ALL
      SELECT nsu_host_transacao, valor_bruto_venda, valor_liquido_venda, valor_desconto, codigo_produto FROM transacoes_historico)
WHERE valor_desconto <> valor_bruto_venda - valor_liquido_venda
"""
