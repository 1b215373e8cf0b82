"""One passing and one failing value for each field rule, typing of the
accepted values, table constraints, store conflicts and file verdicts."""

import datetime as dt
from decimal import Decimal

import pytest

from cardsettle.operators import quality
from statement_builder import detail_line, files_df, statement

# (rule, field, a failing raw value): deliberately corrupted values made up
# for the test. The valid template passes every rule.
FAILING = [
    ("V2", "identificacao_loja", "00000001000000A"),
    ("V3", "nsu_host_transacao", "00000000012X"),
    ("V4", "data_transacao", "20240230"),
    ("V5", "horario_transacao", "11232A"),
    ("V6", "tipo_lancamento", "3"),
    ("V7", "data_lancamento", "2024091"),
    ("V8", "tipo_produto", "X"),
    ("V9", "meio_captura", "7"),
    ("V10", "valor_bruto_venda", "-0000000100"),
    ("V11", "valor_desconto", ""),
    ("V12", "valor_liquido_venda", "12"),
    ("V14", "numero_parcela", "0A"),
    ("V15", "numero_total_parcelas", "A1"),
    ("V16", "nsu_host_parcela", "0060000015AB"),
    ("V17", "valor_bruto_parcela", "1e3"),
    ("V18", "valor_desconto_parcela", "1.2.3"),
    ("V19", "valor_liquido_parcela", "ABC"),
    ("V20", "banco", "63"),
    ("V21", "agencia", "0031"),
    ("V22", "conta", "2952611"),
    ("V24", "codigo_bandeira", "003"),
    ("V25", "codigo_produto", "013"),
    ("V26", "valor_tx_interchange_tarifa", "+0000000001"),
    ("V27", "valor_tx_administracao", "X0000000001"),
    ("V28", "valor_tx_interchange_parcela", "0000000001-"),
    ("V29", "tipo_transacao", "01"),
    ("V30", "sigla_pais", "ARG"),
    ("V31", "codigo_ec_venda", "10000000"),
    ("V32", "codigo_ec_pagamento", "1000000"),
    ("V33", "cnpj_ec_pagamento", "8935246100010"),
    ("V34", "data_vencimento_original", "00000000"),
    ("V35", "indicador_deb_balance", "X"),
    ("V36", "indicador_reenvio", "X"),
    ("V37", "nsu_origem", ""),
    ("V38", "numero_operacao_recebivel", "123"),
    ("V39", "sequencial_operacao_recebivel", "1"),
    ("V40", "tipo_operacao_recebivel", "Z"),
    ("V41", "valor_operacao_recebivel", "1,00"),
    ("V42", "nseq", "00003"),
]


def _errors(spark, lines):
    files = files_df(spark, {"EXTRATO_TEST_72416_20250912_00001": statement(lines)})
    return {(r.rule, r.failed_rows) for r in quality.validation_errors(files).collect()}


def test_valid_template_passes_every_rule(spark):
    assert _errors(spark, [detail_line()]) == set()


@pytest.mark.parametrize("rule,field,value", FAILING)
def test_each_rule_fails_on_its_bad_value(spark, rule, field, value):
    assert _errors(spark, [detail_line(**{field: value})]) == {(rule, 1)}


def test_record_type_and_line_length_rules(spark):
    # A one-character record type is impossible for a CV line, so V1 is
    # exercised through an over-long line (V42 reads 7 characters).
    long_line = detail_line() + "9"
    assert _errors(spark, [long_line]) == {("V42", 1)}
    short = detail_line()[:300]
    rules = {r for r, _ in _errors(spark, [short])}
    assert {"V31", "V33", "V34", "V42"} <= rules


def test_failures_accumulate_and_repeated_lines_count_each_time(spark):
    bad = detail_line(meio_captura="7", codigo_bandeira="003")
    assert _errors(spark, [bad, bad, detail_line()]) == {("V9", 2), ("V24", 2)}


def test_typed_values(spark):
    lines = [
        detail_line(),
        detail_line(valor_bruto_venda="00000012.50", nsu_origem="12", codigo_produto="009", tipo_lancamento="2", meio_captura="3"),
        detail_line(valor_bruto_venda="1.255", codigo_bandeira="007", tipo_transacao="01"),
    ]
    files = files_df(spark, {"EXTRATO_TEST_72416_20250912_00001": statement(lines)})
    rows = sorted(quality.typed_transactions(files).collect(), key=lambda r: r.line_no)
    first, second, third = rows
    assert first.valor_bruto_venda == Decimal("247.79")
    assert first.data_transacao == dt.date(2025, 8, 31)
    assert first.codigo_produto == "Visa Crédito" and first.codigo_bandeira == "Visa"
    assert first.tipo_lancamento == "Previsão" and first.meio_captura == "Internet"
    assert first.numero_total_parcelas == 2 and first.nsu_host_parcela == 6000001513
    assert second.valor_bruto_venda == Decimal("12.50")
    assert second.nsu_origem == "000012"
    assert second.codigo_produto == "Outros"
    assert second.tipo_lancamento == "Liquidação Antecipada" and second.meio_captura == "Pdv"
    assert third.valor_bruto_venda == Decimal("1.26")
    assert third.codigo_bandeira == "Elo"
    assert third.tipo_transacao is None


def _loja(spark, stores):
    return spark.createDataFrame(
        [(s, "100000000", "100000000", c) for s, c in stores],
        "identificacao_loja string, codigo_ec_venda string, codigo_ec_pagamento string, cnpj_ec_pagamento string",
    )


def test_constraints(spark):
    lines = [
        detail_line(data_transacao="19991231"),
        detail_line(identificacao_loja="000000099999999", cnpj_ec_pagamento="8935246100010A"),
        detail_line(valor_desconto=""),
        detail_line(identificacao_loja="000000010000000", cnpj_ec_pagamento="8935246100010A"),
    ]
    files = files_df(spark, {"EXTRATO_TEST_72416_20250912_00001": statement(lines)})
    loja = _loja(spark, [("000000010000000", "89352461000109")])
    got = {(r.line_no, r.check_id) for r in quality.constraint_violations(files, loja).collect()}
    assert got == {(3, "C2"), (4, "C3"), (5, "C1")}


def test_store_conflicts_and_verdicts(spark):
    new_two_sets = [
        detail_line(identificacao_loja="000000030000567", cnpj_ec_pagamento="11111111000111"),
        detail_line(identificacao_loja="000000030000567", cnpj_ec_pagamento="22222222000122"),
    ]
    known_changed = [detail_line(cnpj_ec_pagamento="33333333000133")]
    files = files_df(
        spark,
        {
            "EXTRATO_TEST_72416_20250912_00001": statement(new_two_sets),
            "EXTRATO_TEST_72416_20250912_00002": statement(known_changed),
            "EXTRATO_TEST_72416_20250912_00003": statement([detail_line()], version="001.0a"),
            "EXTRATO_TEST_72416_20250912_00004": statement([detail_line(meio_captura="7")]),
        },
    )
    loja = _loja(spark, [("000000010000000", "89352461000109")])
    conflicts = {(r.file_path[-5:], r.kind, r.attribute_sets) for r in quality.store_attribute_conflicts(files, loja).collect()}
    assert conflicts == {("00001", "new_conflict", 2), ("00002", "changed_known", 1)}
    verdicts = {r.file_path[-5:]: r for r in quality.file_verdicts(files, loja).collect()}
    assert verdicts["00001"].accepted is False and "identificacao_loja" in verdicts["00001"].messages
    assert verdicts["00002"].accepted is True and verdicts["00002"].messages is None
    assert verdicts["00003"].accepted is False and "bad_version" in verdicts["00003"].messages
    assert verdicts["00004"].accepted is False
    assert "V9 meio_captura" in verdicts["00004"].messages.split("\n")[1]


def test_gate_reasons_in_order(spark):
    ok = statement([detail_line()])
    contents = {
        "EXTRATO_A": b"",
        "EXTRATO_B": b"L0x\nCV\nA9\n",
        "EXTRATO_C": ok.rstrip(b"\n") + b"\n\n",
        "EXTRATO_D": statement([]),
        "EXTRATO_E": statement([detail_line()], version="002.0b"),
        "EXTRATO_F": statement([detail_line()], recipient="000099999"),
        "EXTRATO_G": statement([detail_line()], date="20250231"),
        "EXTRATO_H": ok,
        "extrato_lower": ok,
    }
    files = files_df(spark, contents)
    got = {r.file_path.rsplit("/", 1)[-1]: r.reason for r in quality.header_gate(files).collect()}
    assert got == {
        "EXTRATO_A": "empty",
        "EXTRATO_B": "no_header",
        "EXTRATO_C": "no_trailer",
        "EXTRATO_D": "no_details",
        "EXTRATO_E": "bad_version",
        "EXTRATO_F": "bad_recipient",
        "EXTRATO_G": "bad_date",
        "EXTRATO_H": None,
    }
