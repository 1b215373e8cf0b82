"""Statement parsing against a plain-Python brute force, over the test
tables and over hand-made files with every line-ending case."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from cardsettle.sources import statements
from cardsettle.operators import quality
from cardsettle.sources.tables import read_table

FILES_SCHEMA = "file_path string, file_name string, folder string, modified_at timestamp, size_bytes bigint, content binary"


def _rows(tables_dir):
    t = pq.read_table(f"{tables_dir}/statement_files.parquet").to_pylist()
    return {r["file_path"]: r for r in t}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_lines_headers_trailers_details_match_brute_force(spark, which):
    d = data_dir(which)
    files = read_table(spark, d, "statement_files")
    raw = _rows(d)

    got = {(r.file_path, r.line_no): (r.line_count, r.line) for r in statements.statement_lines(files).collect()}
    want = {}
    for p, r in raw.items():
        ls = brute.lines_of(r["content"])
        for i, line in enumerate(ls):
            want[(p, i + 1)] = (len(ls), line)
    assert got == want

    details = {(r.file_path, r.line_no): r.asDict() for r in statements.statement_details(files).collect()}
    want_details = {}
    for p, r in raw.items():
        for no, line in brute.details_of(r["content"]):
            f = brute.fields_of(line)
            f.update(file_path=p, line_no=no)
            want_details[(p, no)] = f
    assert details == want_details

    headers = {r.file_path: r for r in statements.statement_headers(files).collect()}
    want_headers = {p for p, r in raw.items() if (brute.lines_of(r["content"]) or [""])[0].startswith("A0")}
    assert set(headers) == want_headers
    for p in want_headers:
        h = brute.lines_of(raw[p]["content"])[0]
        assert headers[p].versao_layout == h[2:8]
        assert headers[p].nome_admin == h[28:58].strip(brute.WS)
        assert headers[p].destinatario == h[62:71]

    trailers = {r.file_path: r for r in statements.statement_trailers(files).collect()}
    want_trailers = {p for p, r in raw.items() if (brute.lines_of(r["content"]) or [""])[-1].startswith("A9")}
    assert set(trailers) == want_trailers


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_header_gate_and_rule_counts_match_brute_force(spark, which):
    d = data_dir(which)
    files = read_table(spark, d, "statement_files")
    raw = _rows(d)
    got_gate = {r.file_path: r.reason for r in quality.header_gate(files).collect()}
    want_gate = {p: brute.gate(r["content"]) for p, r in raw.items() if "EXTRATO" in r["file_name"]}
    assert got_gate == want_gate

    want = {}
    for p, r in raw.items():
        if "EXTRATO" not in r["file_name"] or brute.gate(r["content"]) is not None:
            continue
        for _, line in brute.details_of(r["content"]):
            for rid in brute.failed_rules(line):
                want[(p, rid)] = want.get((p, rid), 0) + 1
    got = {(r.file_path, r.rule): r.failed_rows for r in quality.validation_errors(files).collect()}
    assert got == want


def _file(spark, contents: dict[str, bytes]):
    rows = [
        (f"remoto/Saida/{name}", name, "remote", dt.datetime(2025, 1, 1), len(c), bytearray(c))
        for name, c in contents.items()
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_line_endings_and_latin1(spark):
    # Made-up statement fragments for the test: mixed endings and a Latin-1 byte.
    contents = {
        "crlf": b"A0x\r\nCV\xe7a\r\nA9\r\n",
        "cr": b"A0x\rCVb\rA9",
        "double": b"A0x\nCV\nA9\n\n",
        "empty": b"",
        "only_break": b"\n",
    }
    files = _file(spark, contents)
    got = {}
    for r in statements.statement_lines(files).collect():
        got.setdefault(r.file_path.rsplit("/", 1)[-1], []).append((r.line_no, r.line_count, r.line))
    assert sorted(got["crlf"]) == [(1, 3, "A0x"), (2, 3, "CVça"), (3, 3, "A9")]
    assert sorted(got["cr"]) == [(1, 3, "A0x"), (2, 3, "CVb"), (3, 3, "A9")]
    assert sorted(got["double"]) == [(1, 4, "A0x"), (2, 4, "CV"), (3, 4, "A9"), (4, 4, "")]
    assert "empty" not in got
    assert got["only_break"] == [(1, 1, "")]
    summary = {r.file_path.rsplit("/", 1)[-1]: r for r in statements.file_summary(files).collect()}
    assert summary["double"].has_trailer is False
    assert summary["crlf"].detail_count == 1
    assert summary["empty"].line_count == 0 and summary["empty"].has_header is False


def test_preview_is_first_details_in_path_order(spark, sf0001):
    files = read_table(spark, sf0001, "statement_files")
    raw = _rows(sf0001)
    want = []
    for p in sorted(raw, key=lambda s: s.encode("utf-8")):
        for no, line in brute.details_of(raw[p]["content"]):
            want.append((p, no, line))
    want = sorted(want, key=lambda t: (t[0].encode("utf-8"), t[1]))[:20]
    got = [(r.file_path, r.line_no, r.line) for r in statements.statement_preview(files).collect()]
    assert got == want


@pytest.mark.parametrize("which", ["sf0.001", "sf0.1"])
def test_store_conflicts_match_brute_force(spark, which):
    d = data_dir(which)
    raw = _rows(d)
    loja_rows = pq.read_table(f"{d}/loja.parquet").to_pylist()
    loja = {r["identificacao_loja"]: (r["codigo_ec_venda"], r["codigo_ec_pagamento"], r["cnpj_ec_pagamento"]) for r in loja_rows}
    want = {}
    for p, r in raw.items():
        if "EXTRATO" not in r["file_name"] or brute.gate(r["content"]) is not None:
            continue
        sets = {}
        for _, line in brute.details_of(r["content"]):
            f = brute.fields_of(line)
            sets.setdefault(f["identificacao_loja"], set()).add((f["codigo_ec_venda"], f["codigo_ec_pagamento"], f["cnpj_ec_pagamento"]))
        for store, found in sets.items():
            if store not in loja and len(found) >= 2:
                want[(p, store)] = ("new_conflict", len(found))
            elif store in loja and any(x != loja[store] for x in found):
                want[(p, store)] = ("changed_known", len(found))
    files = read_table(spark, d, "statement_files")
    loja_df = read_table(spark, d, "loja")
    got = {(r.file_path, r.identificacao_loja): (r.kind, r.attribute_sets) for r in quality.store_attribute_conflicts(files, loja_df).collect()}
    assert got == want
