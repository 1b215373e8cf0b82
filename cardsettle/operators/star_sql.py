"""Reference SQL of the warehouse-wide star checks (DuckDB dialect, tables as
views under their own names), for cross-checking the DataFrame code."""

STAR_VIEW_SQL = """
SELECT t.id, CAST(t.data_transacao AS DATE) AS data, dayname(CAST(t.data_transacao AS DATE)) AS dia_semana,
       CAST(month(t.data_transacao) AS INTEGER) AS mes, CAST(year(t.data_transacao) AS INTEGER) AS ano,
       t.codigo_produto, p.descricao, t.codigo_bandeira, g.tipo_pagamento,
       t.identificacao_loja, l.cnpj_ec_pagamento, c.nome_arquivo, c.status_processamento,
       t.valor_bruto_venda, t.valor_liquido_venda
FROM transacoes t
JOIN produto p ON t.codigo_produto = p.codigo_produto
JOIN pagamento g ON t.codigo_bandeira = g.codigo_bandeira
JOIN loja l ON t.identificacao_loja = l.identificacao_loja
JOIN controle_arquivos c ON t.file_id = c.id
"""

DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'transacoes' AS table_name, 'id' AS column_name, id AS key_value FROM transacoes
  UNION ALL SELECT 'loja', 'id', id FROM loja
  UNION ALL SELECT 'produto', 'id', id FROM produto
  UNION ALL SELECT 'pagamento', 'id', id FROM pagamento
  UNION ALL SELECT 'controle_arquivos', 'id', id FROM controle_arquivos
  UNION ALL SELECT 'loja', 'identificacao_loja', identificacao_loja FROM loja
  UNION ALL SELECT 'produto', 'codigo_produto', codigo_produto FROM produto
  UNION ALL SELECT 'pagamento', 'codigo_bandeira', codigo_bandeira FROM pagamento)
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM k GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_FACTS_SQL = """
SELECT id, 'pagamento' AS reference FROM transacoes t
WHERE NOT EXISTS (SELECT 1 FROM pagamento g WHERE g.codigo_bandeira = t.codigo_bandeira)
UNION ALL
SELECT id, 'produto' FROM transacoes t
WHERE NOT EXISTS (SELECT 1 FROM produto p WHERE p.codigo_produto = t.codigo_produto)
UNION ALL
SELECT id, 'loja' FROM transacoes t
WHERE NOT EXISTS (SELECT 1 FROM loja l WHERE l.identificacao_loja = t.identificacao_loja)
UNION ALL
SELECT id, 'controle_arquivos' FROM transacoes t
WHERE NOT EXISTS (SELECT 1 FROM controle_arquivos c WHERE c.id = t.file_id)
"""
