"""Builds statement files for tests from field values. All values are made
up for the tests: they follow the layout but describe no real merchant."""

from __future__ import annotations

import datetime as dt

from cardsettle import layout

VALID = {
    "codigo_registro": "CV",
    "identificacao_loja": "000000010000000",
    "nsu_host_transacao": "000000000127",
    "data_transacao": "20250831",
    "horario_transacao": "112329",
    "tipo_lancamento": "0",
    "data_lancamento": "20250930",
    "tipo_produto": "C",
    "meio_captura": "5",
    "valor_bruto_venda": "00000024779",
    "valor_desconto": "00000000592",
    "valor_liquido_venda": "00000024187",
    "numero_cartao": "000634659******3228",
    "numero_parcela": "01",
    "numero_total_parcelas": "02",
    "nsu_host_parcela": "006000001513",
    "valor_bruto_parcela": "00000012390",
    "valor_desconto_parcela": "00000000296",
    "valor_liquido_parcela": "00000012094",
    "banco": "637",
    "agencia": "003195",
    "conta": "295261",
    "codigo_autorizacao": "000000WKC8F8",
    "codigo_bandeira": "002",
    "codigo_produto": "001",
    "valor_tx_interchange_tarifa": "00000000325",
    "valor_tx_administracao": "00000000267",
    "valor_tx_interchange_parcela": "00000000162",
    "valor_tx_administracao_parcela": "00000000134",
    "valor_redutor_multi_fronteira": "00000000000",
    "valor_tx_antecipacao": "00000000000",
    "valor_liquido_antecipado": "00000000000",
    "tipo_transacao": "00",
    "codigo_pedido": "",
    "sigla_pais": "BRA",
    "codigo_ec_venda": "100000000",
    "codigo_ec_pagamento": "100000000",
    "cnpj_ec_pagamento": "89352461000109",
    "data_vencimento_original": "20250930",
    "indicador_deb_balance": "",
    "indicador_reenvio": "",
    "nsu_origem": "926894",
    "reservado_final": "",
    "numero_operacao_recebivel": "",
    "sequencial_operacao_recebivel": "00",
    "tipo_operacao_recebivel": "",
    "valor_operacao_recebivel": "00000000000",
    "nseq": "000003",
}


def detail_line(**overrides: str) -> str:
    """A 396-character CV line; ``overrides`` replace field values, padded
    with spaces to the field's width (or longer, to make it overflow)."""
    values = {**VALID, **overrides}
    buf = [" "] * 396
    for f in layout.DETAIL_FIELDS:
        if f.name in ("reservado",):
            continue
        width = 6 if f.name == "nseq" else f.length
        v = values[f.name]
        if f.name == "conta":
            v = v.ljust(11)
        v = v.ljust(width)[: max(width, len(v))]
        for i, ch in enumerate(v):
            pos = f.pos - 1 + i
            if pos < len(buf):
                buf[pos] = ch
            else:
                buf.append(ch)
    return "".join(buf)


def header(date: str = "20250912", version: str = layout.LAYOUT_VERSION, recipient: str = layout.RECIPIENT) -> str:
    return ("A0" + version + date + "032047" + "000469" + "ADQUIRENTE DE TESTE".ljust(30) + "TEST" + recipient + "N" + "000001")


def statement(details: list[str], date: str = "20250912", **header_options) -> bytes:
    lines = [header(date, **header_options), "L020250912000001BR", *details, "L9000001", "A9000005000005"]
    return ("\n".join(lines) + "\n").encode("latin-1")


FILES_SCHEMA = "file_path string, file_name string, folder string, modified_at timestamp, size_bytes bigint, content binary"


def files_df(spark, contents: dict[str, bytes], folder: str = "archive", when: dt.datetime | None = None):
    when = when or dt.datetime(2025, 9, 13, 4, 0)
    prefix = "arquivo/extratos/2025/09" if folder == "archive" else "remoto/Saida"
    rows = [(f"{prefix}/{n}", n, folder, when, len(c), bytearray(c)) for n, c in contents.items()]
    return spark.createDataFrame(rows, FILES_SCHEMA)
