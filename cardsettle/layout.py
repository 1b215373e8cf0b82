"""Record layouts of the acquirer's fixed-width settlement statement.

Every position is 1-based, ready for ``substring(line, pos, length)``. The
layout is data: schemas, projections, typing and rules are generated from it.
"""

from __future__ import annotations

from dataclasses import dataclass

# Header version and recipient a statement must carry to be loaded.
LAYOUT_VERSION = "002.0a"
RECIPIENT = "000072416"

# Record types at the start of each line.
HEADER_TYPE = "A0"
TRAILER_TYPE = "A9"
DETAIL_TYPE = "CV"

# Header record A0 (78 characters): name, position, length.
HEADER_FIELDS = [
    ("codigo_registro", 1, 2),
    ("versao_layout", 3, 6),
    ("data_geracao", 9, 8),
    ("hora_geracao", 17, 6),
    ("id_movimento", 23, 6),
    ("nome_admin", 29, 30),
    ("remetente", 59, 4),
    ("destinatario", 63, 9),
    ("tipo_processamento", 72, 1),
    ("nseq_registro", 73, 6),
]
# Only this header field is stripped of surrounding whitespace.
HEADER_STRIPPED = {"nome_admin"}

# Trailer record A9 (14 characters).
TRAILER_FIELDS = [
    ("codigo_registro", 1, 2),
    ("total_registros", 3, 6),
    ("nseq_registro", 9, 6),
]


@dataclass(frozen=True)
class DetailField:
    """One field of the CV detail record.

    ``kind`` is the typed result: string, long, int, date, money or label.
    ``zfill`` fields are left-padded with zeros to their slot width after
    stripping; ``fact`` marks the 42 columns the fact table keeps.
    """

    name: str
    pos: int
    length: int
    kind: str = "string"
    zfill: bool = False
    fact: bool = True


# Detail record CV (396 characters). ``reservado`` overlaps the eight fields
# after it; ``nseq`` is written with 6 characters but read from 7.
DETAIL_FIELDS = [
    DetailField("codigo_registro", 1, 2, fact=False),
    DetailField("identificacao_loja", 3, 15, zfill=True),
    DetailField("nsu_host_transacao", 18, 12, "long"),
    DetailField("data_transacao", 30, 8, "date"),
    DetailField("horario_transacao", 38, 6),
    DetailField("tipo_lancamento", 44, 1, "label"),
    DetailField("data_lancamento", 45, 8, "date"),
    DetailField("tipo_produto", 53, 1),
    DetailField("meio_captura", 54, 1, "label"),
    DetailField("valor_bruto_venda", 55, 11, "money"),
    DetailField("valor_desconto", 66, 11, "money"),
    DetailField("valor_liquido_venda", 77, 11, "money"),
    DetailField("numero_cartao", 88, 19, zfill=True),
    DetailField("numero_parcela", 107, 2, "int", zfill=True),
    DetailField("numero_total_parcelas", 109, 2, "int", zfill=True),
    DetailField("nsu_host_parcela", 111, 12, "long", zfill=True),
    DetailField("valor_bruto_parcela", 123, 11, "money"),
    DetailField("valor_desconto_parcela", 134, 11, "money"),
    DetailField("valor_liquido_parcela", 145, 11, "money"),
    DetailField("banco", 156, 3),
    DetailField("agencia", 159, 6),
    DetailField("conta", 165, 11),
    DetailField("codigo_autorizacao", 176, 12, zfill=True),
    DetailField("codigo_bandeira", 188, 3, "label", zfill=True),
    DetailField("codigo_produto", 191, 3, "label", zfill=True),
    DetailField("valor_tx_interchange_tarifa", 194, 11, "money"),
    DetailField("valor_tx_administracao", 205, 11, "money"),
    DetailField("valor_tx_interchange_parcela", 216, 11, "money"),
    DetailField("valor_tx_administracao_parcela", 227, 11, "money"),
    DetailField("valor_redutor_multi_fronteira", 238, 11, "money"),
    DetailField("valor_tx_antecipacao", 249, 11, "money"),
    DetailField("valor_liquido_antecipado", 260, 11, "money"),
    DetailField("tipo_transacao", 271, 2, "label"),
    DetailField("codigo_pedido", 273, 30),
    DetailField("sigla_pais", 303, 3),
    DetailField("reservado", 306, 51, fact=False),
    DetailField("codigo_ec_venda", 306, 9, fact=False),
    DetailField("codigo_ec_pagamento", 315, 9, fact=False),
    DetailField("cnpj_ec_pagamento", 324, 14, fact=False),
    DetailField("data_vencimento_original", 338, 8, "date"),
    DetailField("indicador_deb_balance", 346, 1),
    DetailField("indicador_reenvio", 347, 1),
    DetailField("nsu_origem", 348, 6),
    DetailField("reservado_final", 354, 3, fact=False),
    DetailField("numero_operacao_recebivel", 357, 20),
    DetailField("sequencial_operacao_recebivel", 377, 2),
    DetailField("tipo_operacao_recebivel", 379, 1),
    DetailField("valor_operacao_recebivel", 380, 11, "money"),
    DetailField("nseq", 391, 7, fact=False),
]

DETAIL_NAMES = [f.name for f in DETAIL_FIELDS]
FACT_COLUMNS = [f.name for f in DETAIL_FIELDS if f.fact]
MONEY_FIELDS = [f.name for f in DETAIL_FIELDS if f.kind == "money"]
FIELD_BY_NAME = {f.name: f for f in DETAIL_FIELDS}

# Fact columns that may be null in the fact table; every other fact column is
# required (table constraint C1).
OPTIONAL_FACT_COLUMNS = [
    "banco",
    "agencia",
    "conta",
    "codigo_pedido",
    "indicador_deb_balance",
    "indicador_reenvio",
    "nsu_origem",
    "numero_operacao_recebivel",
    "sequencial_operacao_recebivel",
    "tipo_operacao_recebivel",
    "valor_operacao_recebivel",
]
REQUIRED_FACT_COLUMNS = [c for c in FACT_COLUMNS if c not in OPTIONAL_FACT_COLUMNS]

# Store attributes carried by each detail line; the store dimension keeps them.
STORE_KEY = "identificacao_loja"
STORE_ATTRIBUTES = ["codigo_ec_venda", "codigo_ec_pagamento", "cnpj_ec_pagamento"]

# Code-to-label maps of the acquirer layout.
ENTRY_TYPES = {"0": "Previsão", "1": "Liquidação Normal", "2": "Liquidação Antecipada"}
CAPTURE_METHODS = {
    "1": "Manual",
    "2": "Pos",
    "3": "Pdv",
    "4": "Trn Off",
    "5": "Internet",
    "6": "URA",
    "8": "Indefinido",
    "9": "Outros",
}
BRANDS = {1: "Master", 2: "Visa", 7: "Elo"}
# Product codes 7 to 12 are all labelled "Outros".
PRODUCTS = {
    1: "Visa Crédito",
    2: "Master Crédito",
    3: "Visa Débito",
    4: "Master Débito",
    5: "Elo Crédito",
    6: "Elo Débito",
    **{code: "Outros" for code in range(7, 13)},
}
TRANSACTION_TYPES = {"00": "Normal"}
# Transaction types the acquirer reserves but does not use.
UNUSED_TRANSACTION_TYPES = ["01", "02", "03", "04"]
PRODUCT_TYPES = ["C", "D", "V"]
RECEIVABLE_OPERATION_TYPES = ["C", "G", "P", "R", "A", "F", "E", "U", ""]

# Installment class of a sale: 'parcelado' from this many installments on.
MIN_INSTALLMENTS = 2
INSTALLMENT_CLASSES = ("a_vista", "parcelado")

# File status values of the ledger.
STATUS_OK = "SUCESSO"
STATUS_FAILED = "ERRO"
STATUS_RUNNING = "PROCESSANDO"

# Folder tags of the landing listing.
REMOTE = "remote"
ARCHIVE = "archive"
STATEMENT_MARK = "EXTRATO"
STRICT_NAME_PATTERN = r"^EXTRATO_[A-Z]+_[0-9]+_([0-9]{8})_[0-9]{5}$"
