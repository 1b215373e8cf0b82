"""Reference SQL of the ledger and folder reports (DuckDB dialect, tables as
views under their own names), for cross-checking the DataFrame code."""

# A success is chosen when every later attempt of its file failed; the latest
# such success wins. Without one, the file's latest attempt is chosen.
_CHOSEN = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nome_arquivo ORDER BY data_processamento DESC, id DESC) AS rn
  FROM controle_arquivos),
sticky AS (
  SELECT s.* FROM controle_arquivos s
  WHERE s.status_processamento = 'SUCESSO'
    AND NOT EXISTS (
      SELECT 1 FROM controle_arquivos l
      WHERE l.nome_arquivo = s.nome_arquivo
        AND (l.data_processamento > s.data_processamento
             OR (l.data_processamento = s.data_processamento AND l.id > s.id))
        AND l.status_processamento <> 'ERRO')),
sticky_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nome_arquivo ORDER BY data_processamento DESC, id DESC) AS rk
                 FROM sticky) WHERE rk = 1),
chosen AS (
  SELECT coalesce(s.nome_arquivo, r.nome_arquivo) AS nome_arquivo,
         CASE WHEN s.id IS NOT NULL THEN s.status_processamento ELSE r.status_processamento END AS status_processamento,
         CASE WHEN s.id IS NOT NULL THEN s.erro_processamento ELSE r.erro_processamento END AS erro_processamento,
         CASE WHEN s.id IS NOT NULL THEN s.data_processamento ELSE r.data_processamento END AS data_processamento
  FROM ranked r LEFT JOIN sticky_latest s ON r.nome_arquivo = s.nome_arquivo
  WHERE r.rn = 1)
"""

LEDGER_STATUS_SQL = _CHOSEN + """
SELECT nome_arquivo, status_processamento, erro_processamento, data_processamento FROM chosen
"""

PROCESSED_FILES_SQL = _CHOSEN + """
SELECT nome_arquivo FROM chosen WHERE status_processamento = 'SUCESSO'
"""

AUDIT_COLUMNS_SQL = """
SELECT nome_arquivo, min(data_processamento) AS created_at, max(data_processamento) AS updated_at,
       count(*) AS attempts
FROM controle_arquivos GROUP BY nome_arquivo
"""

FILE_INVENTORY_SQL = """
SELECT folder, file_name, size_bytes,
       contains(file_name, 'EXTRATO') AS is_statement,
       regexp_full_match(file_name, 'EXTRATO_[A-Z]+_[0-9]+_[0-9]{8}_[0-9]{5}') AS strict_name,
       CASE WHEN regexp_full_match(file_name, 'EXTRATO_[A-Z]+_[0-9]+_[0-9]{8}_[0-9]{5}')
            THEN CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})_[0-9]{5}$', 1), '%Y%m%d') AS DATE)
       END AS generation_date
FROM statement_files
"""

_PLAN = _CHOSEN + """,
names AS (
  SELECT file_name, bool_or(folder = 'remote') AS in_remote, bool_or(folder = 'archive') AS in_archive
  FROM statement_files WHERE contains(file_name, 'EXTRATO') GROUP BY file_name),
plan AS (
  SELECT n.file_name, n.in_remote, n.in_archive, c.status_processamento AS ledger_status,
         CASE
           WHEN n.in_remote AND NOT n.in_archive AND c.status_processamento IS NULL THEN 'process'
           WHEN n.in_archive AND c.status_processamento IS NULL THEN 'process'
           WHEN c.status_processamento = 'ERRO' THEN 'process'
           WHEN n.in_remote AND NOT n.in_archive AND c.status_processamento = 'SUCESSO' THEN 'report'
           WHEN n.in_remote AND c.status_processamento = 'PROCESSANDO' THEN 'process'
           ELSE 'skip' END AS action
  FROM names n LEFT JOIN chosen c ON n.file_name = c.nome_arquivo)
"""

FILE_PLAN_SQL = _PLAN + """
SELECT file_name, in_remote, in_archive, ledger_status, action FROM plan
"""

FILE_DESYNC_SQL = _PLAN + """
SELECT file_name, 'DESINCRONIZADO' AS status,
       'loaded according to the ledger but missing from the archive folder' AS message
FROM plan WHERE action = 'report'
"""
