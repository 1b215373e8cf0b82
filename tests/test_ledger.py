"""Ledger status rules and the planner's decision table over all
combinations of folder presence and ledger status."""

import datetime as dt
import itertools

import pytest

from cardsettle.operators import ledger

LEDGER = (
    "id string, nome_arquivo string, data_geracao date, data_processamento timestamp, "
    "status_processamento string, erro_processamento string, caminho_arquivo string, "
    "created_at timestamp, updated_at timestamp"
)


def _ledger(spark, events):
    # Ledger attempts made up for the test: (name, status, day of January 2025).
    rows = []
    for i, (name, status, day) in enumerate(events):
        t = dt.datetime(2025, 1, day, 2, 0)
        rows.append((f"id-{i:03d}", name, t.date(), t, status, "boom" if status == "ERRO" else None, None, t, t))
    return spark.createDataFrame(rows, LEDGER)


@pytest.mark.parametrize(
    "history,expected",
    [
        (["SUCESSO"], "SUCESSO"),
        (["SUCESSO", "ERRO"], "SUCESSO"),
        (["SUCESSO", "ERRO", "ERRO"], "SUCESSO"),
        (["ERRO", "SUCESSO"], "SUCESSO"),
        (["SUCESSO", "PROCESSANDO"], "PROCESSANDO"),
        (["SUCESSO", "PROCESSANDO", "ERRO"], "ERRO"),
        (["ERRO", "ERRO"], "ERRO"),
        (["PROCESSANDO"], "PROCESSANDO"),
        (["SUCESSO", "SUCESSO", "ERRO"], "SUCESSO"),
    ],
)
def test_ledger_status_follows_the_sticky_success_rule(spark, history, expected):
    events = [("F", s, i + 1) for i, s in enumerate(history)]
    got = ledger.ledger_status(_ledger(spark, events)).collect()
    assert [r.status_processamento for r in got] == [expected]


def test_ties_on_time_break_by_larger_id(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("b", "F", t.date(), t, "ERRO", "x", None, t, t), ("a", "F", t.date(), t, "PROCESSANDO", None, None, t, t)]
    got = ledger.ledger_status(spark.createDataFrame(rows, LEDGER)).first()
    assert got.status_processamento == "ERRO"


FILES = "file_path string, file_name string, folder string, modified_at timestamp, size_bytes bigint, content binary"


def test_planner_decision_table(spark):
    statuses = [None, "SUCESSO", "ERRO", "PROCESSANDO"]
    files, events, expected = [], [], {}
    t = dt.datetime(2025, 1, 1)
    for i, (remote, archive, status) in enumerate(itertools.product([True, False], [True, False], statuses)):
        if not remote and not archive:
            continue
        name = f"EXTRATO_T_1_20250101_{i:05d}"
        if remote:
            files.append((f"remoto/Saida/{name}", name, "remote", t, 0, bytearray()))
        if archive:
            files.append((f"arquivo/extratos/2025/01/{name}", name, "archive", t, 0, bytearray()))
        if status:
            events.append((name, status, 1))
        remote_only = remote and not archive
        if status is None:
            action = "process"
        elif status == "ERRO":
            action = "process"
        elif remote_only and status == "SUCESSO":
            action = "report"
        elif remote and status == "PROCESSANDO":
            action = "process"
        else:
            action = "skip"
        expected[name] = action
    files.append(("remoto/Saida/leia-me.txt", "leia-me.txt", "remote", t, 0, bytearray()))
    plan = ledger.file_plan(spark.createDataFrame(files, FILES), _ledger(spark, events))
    got = {r.file_name: r.action for r in plan.collect()}
    assert got == expected
    desync = {r.file_name for r in ledger.file_desync(plan).collect()}
    assert desync == {n for n, a in expected.items() if a == "report"}
