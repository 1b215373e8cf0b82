"""A plain-Python re-statement of the statement layout and field rules,
row by row, used as a brute-force check of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# (name, start, end) with Python slice bounds, plus zfill and money marks.
DETAIL = [
    ("codigo_registro", 0, 2), ("identificacao_loja", 2, 17), ("nsu_host_transacao", 17, 29),
    ("data_transacao", 29, 37), ("horario_transacao", 37, 43), ("tipo_lancamento", 43, 44),
    ("data_lancamento", 44, 52), ("tipo_produto", 52, 53), ("meio_captura", 53, 54),
    ("valor_bruto_venda", 54, 65), ("valor_desconto", 65, 76), ("valor_liquido_venda", 76, 87),
    ("numero_cartao", 87, 106), ("numero_parcela", 106, 108), ("numero_total_parcelas", 108, 110),
    ("nsu_host_parcela", 110, 122), ("valor_bruto_parcela", 122, 133), ("valor_desconto_parcela", 133, 144),
    ("valor_liquido_parcela", 144, 155), ("banco", 155, 158), ("agencia", 158, 164), ("conta", 164, 175),
    ("codigo_autorizacao", 175, 187), ("codigo_bandeira", 187, 190), ("codigo_produto", 190, 193),
    ("valor_tx_interchange_tarifa", 193, 204), ("valor_tx_administracao", 204, 215),
    ("valor_tx_interchange_parcela", 215, 226), ("valor_tx_administracao_parcela", 226, 237),
    ("valor_redutor_multi_fronteira", 237, 248), ("valor_tx_antecipacao", 248, 259),
    ("valor_liquido_antecipado", 259, 270), ("tipo_transacao", 270, 272), ("codigo_pedido", 272, 302),
    ("sigla_pais", 302, 305), ("reservado", 305, 356), ("codigo_ec_venda", 305, 314),
    ("codigo_ec_pagamento", 314, 323), ("cnpj_ec_pagamento", 323, 337), ("data_vencimento_original", 337, 345),
    ("indicador_deb_balance", 345, 346), ("indicador_reenvio", 346, 347), ("nsu_origem", 347, 353),
    ("reservado_final", 353, 356), ("numero_operacao_recebivel", 356, 376),
    ("sequencial_operacao_recebivel", 376, 378), ("tipo_operacao_recebivel", 378, 379),
    ("valor_operacao_recebivel", 379, 390), ("nseq", 390, 397),
]
ZFILL = {"identificacao_loja", "numero_cartao", "numero_parcela", "numero_total_parcelas", "nsu_host_parcela",
         "codigo_autorizacao", "codigo_bandeira", "codigo_produto"}
MONEY = {"valor_bruto_venda", "valor_desconto", "valor_liquido_venda", "valor_bruto_parcela", "valor_desconto_parcela",
         "valor_liquido_parcela", "valor_tx_interchange_tarifa", "valor_tx_administracao", "valor_tx_interchange_parcela",
         "valor_tx_administracao_parcela", "valor_redutor_multi_fronteira", "valor_tx_antecipacao",
         "valor_liquido_antecipado", "valor_operacao_recebivel"}


def lines_of(content: bytes) -> list[str]:
    text = content.decode("latin-1")
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def fields_of(line: str) -> dict[str, str]:
    out = {}
    for name, a, b in DETAIL:
        v = line[a:b].strip(WS)
        if name in ZFILL:
            v = v.rjust(b - a, "0") if len(v) < b - a else v
        if name in MONEY and re.fullmatch(r"[0-9]{3,}", v):
            v = v[:-2] + "." + v[-2:]
        out[name] = v
    return out


def details_of(content: bytes) -> list[tuple[int, str]]:
    ls = lines_of(content)
    return [(i + 1, ls[i]) for i in range(1, len(ls) - 1) if ls[i].startswith("CV")]


def real_date(v: str) -> bool:
    if not re.fullmatch(r"[0-9]{8}", v):
        return False
    try:
        dt.date(int(v[:4]), int(v[4:6]), int(v[6:]))
        return True
    except ValueError:
        return False


def gate(content: bytes, version="002.0a", recipient="000072416") -> str | None:
    ls = lines_of(content)
    if not ls:
        return "empty"
    if not ls[0].startswith("A0"):
        return "no_header"
    if len(ls) < 2 or not ls[-1].startswith("A9"):
        return "no_trailer"
    if not details_of(content):
        return "no_details"
    h = ls[0]
    if h[2:8] != version:
        return "bad_version"
    if h[62:71] != recipient:
        return "bad_recipient"
    if not real_date(h[8:16]):
        return "bad_date"
    return None


def _int(v: str):
    return int(v) if re.fullmatch(r"[+-]?[0-9]{1,9}", v) else None


def _money(v: str) -> bool:
    return bool(re.fullmatch(r"([0-9]+\.?[0-9]*|\.[0-9]+)", v)) and not re.fullmatch(r"[0-9]{1,2}", v)


RULES = [
    ("V1", "codigo_registro", lambda v: len(v) == 2),
    ("V2", "identificacao_loja", lambda v: len(v) == 15 and bool(re.fullmatch(r"[0-9]{14}", v[1:]))),
    ("V3", "nsu_host_transacao", lambda v: bool(re.fullmatch(r"[0-9]{12}", v))),
    ("V4", "data_transacao", real_date),
    ("V5", "horario_transacao", lambda v: bool(re.fullmatch(r"[0-9]{6}", v))),
    ("V6", "tipo_lancamento", lambda v: v in ("0", "1", "2")),
    ("V7", "data_lancamento", real_date),
    ("V8", "tipo_produto", lambda v: v in ("C", "D", "V")),
    ("V9", "meio_captura", lambda v: v in ("1", "2", "3", "4", "5", "6", "8", "9")),
    ("V10", "valor_bruto_venda", _money),
    ("V11", "valor_desconto", _money),
    ("V12", "valor_liquido_venda", _money),
    ("V13", "numero_cartao", lambda v: len(v) == 19),
    ("V14", "numero_parcela", lambda v: bool(re.fullmatch(r"[0-9]+", v))),
    ("V15", "numero_total_parcelas", lambda v: bool(re.fullmatch(r"[0-9]+", v))),
    ("V16", "nsu_host_parcela", lambda v: bool(re.fullmatch(r"[0-9]{12}", v))),
    ("V17", "valor_bruto_parcela", _money),
    ("V18", "valor_desconto_parcela", _money),
    ("V19", "valor_liquido_parcela", _money),
    ("V20", "banco", lambda v: len(v) == 3),
    ("V21", "agencia", lambda v: len(v) == 6),
    ("V22", "conta", lambda v: len(v) == 6),
    ("V23", "codigo_autorizacao", lambda v: len(v) == 12),
    ("V24", "codigo_bandeira", lambda v: _int(v) in (1, 2, 7)),
    ("V25", "codigo_produto", lambda v: _int(v) is not None and 1 <= _int(v) <= 12),
    ("V26", "valor_tx_interchange_tarifa", _money),
    ("V27", "valor_tx_administracao", _money),
    ("V28", "valor_tx_interchange_parcela", _money),
    ("V29", "tipo_transacao", lambda v: v == "00"),
    ("V30", "sigla_pais", lambda v: v == "BRA"),
    ("V31", "codigo_ec_venda", lambda v: len(v) == 9),
    ("V32", "codigo_ec_pagamento", lambda v: len(v) == 9),
    ("V33", "cnpj_ec_pagamento", lambda v: len(v) == 14),
    ("V34", "data_vencimento_original", real_date),
    ("V35", "indicador_deb_balance", lambda v: v in ("D", "")),
    ("V36", "indicador_reenvio", lambda v: v in ("R", "")),
    ("V37", "nsu_origem", lambda v: bool(re.fullmatch(r"[0-9]{1,6}", v))),
    ("V38", "numero_operacao_recebivel", lambda v: len(v) in (0, 20)),
    ("V39", "sequencial_operacao_recebivel", lambda v: len(v) == 2),
    ("V40", "tipo_operacao_recebivel", lambda v: v in ("C", "G", "P", "R", "A", "F", "E", "U", "")),
    ("V41", "valor_operacao_recebivel", _money),
    ("V42", "nseq", lambda v: len(v) == 6),
]


def failed_rules(line: str) -> list[str]:
    f = fields_of(line)
    return [rid for rid, field, ok in RULES if not ok(f[field])]
