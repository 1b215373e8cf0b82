"""Validation of statement files: envelope gate, field rules, typing, table
constraints, store conflicts and the all-or-nothing verdict per file copy.

All 42 field rules are evaluated on every detail line in one projection: each
line carries the array of rules it fails, so a failure never hides a later rule
and the rules cost one pass instead of one pass per rule. Per-file results are
partial-aggregated before the shuffle, so a file holding a large share of all
lines does not end up as one oversized group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle import layout
from cardsettle.functions.codes import lookup
from cardsettle.functions.text import MONEY_PATTERN, cut, digits, yyyymmdd
from cardsettle.sources.statements import detail_count, details_text, lines_of_rows, with_lines


def is_statement_name(name: Column) -> Column:
    """Statement names contain 'EXTRATO' (case-sensitive, anywhere)."""
    return F.coalesce(name.contains(layout.STATEMENT_MARK), F.lit(False))


# ---------------------------------------------------------------------------
# Envelope gate
# ---------------------------------------------------------------------------

GATE_REASONS = {
    "empty": "file has no lines",
    "no_header": "first line is not an A0 header",
    "no_trailer": "last line is not an A9 trailer",
    "no_details": "no CV detail line between header and trailer",
    "bad_version": f"header layout version is not {layout.LAYOUT_VERSION}",
    "bad_recipient": f"header recipient is not {layout.RECIPIENT}",
    "bad_date": "header generation date is not a real yyyyMMdd date",
}


def gate_reason(
    line_count: Column,
    first: Column,
    last: Column,
    details: Column,
    version: str = layout.LAYOUT_VERSION,
    recipient: str = layout.RECIPIENT,
) -> Column:
    """The first envelope problem of a file, or null when it passes."""
    return (
        F.when(line_count == 0, "empty")
        .when(~F.coalesce(first.startswith(layout.HEADER_TYPE), F.lit(False)), "no_header")
        .when(
            (line_count < 2) | ~F.coalesce(last.startswith(layout.TRAILER_TYPE), F.lit(False)),
            "no_trailer",
        )
        .when(details == 0, "no_details")
        .when(cut(first, 3, 6) != F.lit(version), "bad_version")
        .when(cut(first, 63, 9) != F.lit(recipient), "bad_recipient")
        .when(yyyymmdd(cut(first, 9, 8)).isNull(), "bad_date")
    )


def gated_files(files: DataFrame, **gate_options) -> DataFrame:
    """Statement-named file copies with their decoded ``lines``, line and
    detail counts, gate ``reason`` (null when the envelope passes) and header
    date (null unless a real date). The gate is a column of the file's own
    row, so passing lines are taken from the same row without a join."""
    base = with_lines(files.where(is_statement_name(F.col("file_name"))))
    first = F.try_element_at("lines", F.lit(1))
    last = F.when(F.col("line_count") >= 1, F.try_element_at("lines", F.lit(-1)))
    details = detail_count(F.col("lines"), F.col("line_count"))
    header = F.when(first.startswith(layout.HEADER_TYPE), first)
    return base.select(
        *[c for c in files.columns if c != "content"],
        "lines",
        F.col("line_count").cast("int").alias("line_count"),
        details.cast("int").alias("detail_count"),
        gate_reason(F.col("line_count"), first, last, details, **gate_options).alias("reason"),
        yyyymmdd(cut(header, 9, 8)).alias("header_date"),
    )


GATE_COLUMNS = ["file_path", "file_name", "folder", "line_count", "detail_count", "reason", "header_date"]


def gated_envelope(files: DataFrame, **gate_options) -> DataFrame:
    """Per statement-named copy: name, folder, counts, gate reason, header date."""
    return gated_files(files, **gate_options).select(*GATE_COLUMNS)


def header_gate(files: DataFrame, **gate_options) -> DataFrame:
    """Per statement-named file copy: passes, and the first failing reason."""
    return gated_envelope(files, **gate_options).select(
        "file_path", F.col("reason").isNull().alias("passes"), "reason"
    )


def passing_text(gated: DataFrame, *extra: str) -> DataFrame:
    """Detail lines, cut into text fields, of the gated copies that pass."""
    return details_text(lines_of_rows(gated, *extra, keep_file=F.col("reason").isNull()), keep=extra)


# ---------------------------------------------------------------------------
# Field rules V1-V42
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Rule:
    rule_id: str
    field: str
    check: Callable[[Column], Column]
    message: str

    def ok(self) -> Column:
        return F.coalesce(self.check(F.col(self.field)), F.lit(False))


def _length(n: int) -> Callable[[Column], Column]:
    return lambda c: F.length(c) == n


def _digits(n: int | None = None) -> Callable[[Column], Column]:
    return lambda c: digits(c, n)


def _one_of(values: list[str]) -> Callable[[Column], Column]:
    return lambda c: c.isin(values)


def money_ok(c: Column) -> Column:
    """Unsigned number with at most one dot; a bare one or two digits fail."""
    return c.rlike(MONEY_PATTERN) & ~c.rlike(r"^[0-9]{1,2}$")


def _date(c: Column) -> Column:
    return yyyymmdd(c).isNotNull()


def as_integer(c: Column) -> Column:
    """Integer value of optionally signed digit text, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]{1,9}$"), c.cast("int"))


RULES: list[Rule] = [
    Rule("V1", "codigo_registro", _length(2), "record type must have 2 characters"),
    Rule("V2", "identificacao_loja", lambda c: c.rlike(r"(?s)^.[0-9]{14}$"),
         "store id must have 15 characters, the last 14 digits"),
    Rule("V3", "nsu_host_transacao", _digits(12), "sale serial must be 12 digits"),
    Rule("V4", "data_transacao", _date, "sale date must be a real yyyyMMdd date"),
    Rule("V5", "horario_transacao", _digits(6), "sale time must be 6 digits"),
    Rule("V6", "tipo_lancamento", _one_of(list(layout.ENTRY_TYPES)), "entry type must be 0, 1 or 2"),
    Rule("V7", "data_lancamento", _date, "entry date must be a real yyyyMMdd date"),
    Rule("V8", "tipo_produto", _one_of(layout.PRODUCT_TYPES), "product type must be C, D or V"),
    Rule("V9", "meio_captura", _one_of(list(layout.CAPTURE_METHODS)),
         "capture method must be 1 to 6, 8 or 9"),
    Rule("V10", "valor_bruto_venda", money_ok, "sale gross must be an unsigned number"),
    Rule("V11", "valor_desconto", money_ok, "sale discount must be an unsigned number"),
    Rule("V12", "valor_liquido_venda", money_ok, "sale net must be an unsigned number"),
    Rule("V13", "numero_cartao", _length(19), "card number must have 19 characters"),
    Rule("V14", "numero_parcela", _digits(), "installment number must be digits"),
    Rule("V15", "numero_total_parcelas", _digits(), "installment count must be digits"),
    Rule("V16", "nsu_host_parcela", _digits(12), "installment serial must be 12 digits"),
    Rule("V17", "valor_bruto_parcela", money_ok, "installment gross must be an unsigned number"),
    Rule("V18", "valor_desconto_parcela", money_ok, "installment discount must be an unsigned number"),
    Rule("V19", "valor_liquido_parcela", money_ok, "installment net must be an unsigned number"),
    Rule("V20", "banco", _length(3), "bank must have 3 characters"),
    Rule("V21", "agencia", _length(6), "branch must have 6 characters"),
    Rule("V22", "conta", _length(6), "account must have 6 characters"),
    Rule("V23", "codigo_autorizacao", _length(12), "authorization code must have 12 characters"),
    Rule("V24", "codigo_bandeira", lambda c: as_integer(c).isin(list(layout.BRANDS)),
         "brand code must be 1, 2 or 7"),
    Rule("V25", "codigo_produto", lambda c: as_integer(c).between(1, 12), "product code must be 1 to 12"),
    Rule("V26", "valor_tx_interchange_tarifa", money_ok, "interchange fee must be an unsigned number"),
    Rule("V27", "valor_tx_administracao", money_ok, "administration fee must be an unsigned number"),
    Rule("V28", "valor_tx_interchange_parcela", money_ok,
         "installment interchange fee must be an unsigned number"),
    Rule("V29", "tipo_transacao", lambda c: c == F.lit("00"),
         "transaction type must be 00 (01 to 04 are unused)"),
    Rule("V30", "sigla_pais", lambda c: c == F.lit("BRA"), "country must be BRA"),
    Rule("V31", "codigo_ec_venda", _length(9), "sale merchant code must have 9 characters"),
    Rule("V32", "codigo_ec_pagamento", _length(9), "payment merchant code must have 9 characters"),
    Rule("V33", "cnpj_ec_pagamento", _length(14), "company id must have 14 characters"),
    Rule("V34", "data_vencimento_original", _date, "original due date must be a real yyyyMMdd date"),
    Rule("V35", "indicador_deb_balance", _one_of(["D", ""]), "debit balance flag must be D or blank"),
    Rule("V36", "indicador_reenvio", _one_of(["R", ""]), "resend flag must be R or blank"),
    Rule("V37", "nsu_origem", lambda c: c.rlike(r"^[0-9]{1,6}$"), "origin serial must be 1 to 6 digits"),
    Rule("V38", "numero_operacao_recebivel", lambda c: F.length(c).isin(0, 20),
         "receivable operation number must have 20 characters or be blank"),
    Rule("V39", "sequencial_operacao_recebivel", _length(2),
         "receivable operation sequence must have 2 characters"),
    Rule("V40", "tipo_operacao_recebivel", _one_of(layout.RECEIVABLE_OPERATION_TYPES),
         "receivable operation type must be one of C G P R A F E U or blank"),
    Rule("V41", "valor_operacao_recebivel", money_ok, "receivable operation value must be an unsigned number"),
    Rule("V42", "nseq", _length(6), "line sequence must have 6 characters"),
]
RULE_BY_ID = {r.rule_id: r for r in RULES}
# Money fields with a rule; the other four are cast when numeric.
RULED_MONEY = {r.field for r in RULES if r.check is money_ok}


def rule_failures() -> Column:
    """Array of (rule, value) for every rule the line fails, in rule order."""
    return F.array_compact(
        F.array(
            *[
                F.when(~r.ok(), F.struct(F.lit(r.rule_id).alias("rule"), F.col(r.field).alias("value")))
                for r in RULES
            ]
        )
    )


def rule_messages() -> list[tuple[str, str]]:
    """Lookup of rule id to a message naming its field."""
    return [(r.rule_id, f"{r.rule_id} {r.field}: {r.message}") for r in RULES]


# ---------------------------------------------------------------------------
# Typing
# ---------------------------------------------------------------------------


def _typed(f: layout.DetailField) -> Column:
    c = F.col(f.name)
    if f.kind == "long":
        return F.when(digits(c, f.length), c.cast("bigint"))
    if f.kind == "int":
        return F.when(digits(c), c.cast("int"))
    if f.kind == "date":
        return yyyymmdd(c)
    if f.kind == "money":
        if f.name in RULED_MONEY:
            return F.when(money_ok(c), c.try_cast("decimal(15,2)"))
        return c.try_cast("decimal(15,2)")
    if f.name == "tipo_lancamento":
        return lookup(layout.ENTRY_TYPES, c)
    if f.name == "meio_captura":
        return lookup(layout.CAPTURE_METHODS, c)
    if f.name == "codigo_bandeira":
        return lookup(layout.BRANDS, as_integer(c))
    if f.name == "codigo_produto":
        return lookup(layout.PRODUCTS, as_integer(c))
    if f.name == "tipo_transacao":
        return lookup(layout.TRANSACTION_TYPES, c)
    if f.name == "nsu_origem":
        return F.when(c.rlike(r"^[0-9]{1,6}$"), F.lpad(c, 6, "0")).otherwise(c)
    return c


def typed_columns() -> list[Column]:
    """The 49 detail fields typed and decoded; invalid values become null."""
    return [_typed(f).alias(f.name) for f in layout.DETAIL_FIELDS]


def typed_transactions(files: DataFrame, **gate_options) -> DataFrame:
    """Typed detail lines of the file copies that pass the envelope gate."""
    text = _gated_text(files, **gate_options)
    return text.select("file_path", "line_no", *typed_columns())


# ---------------------------------------------------------------------------
# Checked lines: rules, typing and constraints in one projection
# ---------------------------------------------------------------------------


def checked_lines(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed detail lines with ``failures`` (failed rules and their values)
    and ``checks`` (failed table constraints C1-C3). The store key and
    attributes are also kept as text in ``s_`` columns.

    C3 stands for a malformed company id here. It is a fault of new stores only,
    so :func:`line_faults` looks up the stores of the lines that have it."""
    typed = text.select(
        "file_path",
        "line_no",
        *keep,
        rule_failures().alias("failures"),
        *[F.col(a).alias(f"s_{a}") for a in [layout.STORE_KEY, *layout.STORE_ATTRIBUTES]],
        *typed_columns(),
    )
    return typed.withColumn("checks", _failed_checks())


def _failed_checks() -> Column:
    c1 = F.exists(
        F.array(*[F.col(c).isNull() for c in layout.REQUIRED_FACT_COLUMNS]), lambda x: x
    )
    c2 = F.coalesce(F.col("valor_bruto_venda") < 0, F.lit(False)) | F.coalesce(
        F.col("valor_liquido_venda") < 0, F.lit(False)
    ) | F.coalesce(F.year("data_transacao") < 2000, F.lit(False))
    c3 = ~F.coalesce(digits(F.col("s_cnpj_ec_pagamento"), 14), F.lit(False))
    return F.array_compact(
        F.array(F.when(c1, F.lit("C1")), F.when(c2, F.lit("C2")), F.when(c3, F.lit("C3")))
    )


def line_faults(checked: DataFrame, *keep: str) -> DataFrame:
    """One row per rule or constraint that a checked line fails: the line, its
    store, ``rule`` and the offending ``value`` (null for constraints)."""
    no_value = F.lit(None).cast("string").alias("value")
    faults = F.concat("failures", F.transform("checks", lambda c: F.struct(c.alias("rule"), no_value)))
    return checked.select("file_path", *keep, "line_no", F.col(f"s_{layout.STORE_KEY}").alias(layout.STORE_KEY), F.inline(faults))


def without_known_stores(faults: DataFrame, loja: DataFrame) -> DataFrame:
    """``faults`` without malformed company ids of stores in ``loja``. Only
    faults meet the store dimension, never the lines that are right."""
    known = loja.select(layout.STORE_KEY, F.lit("C3").alias("rule"))
    return faults.join(known, [layout.STORE_KEY, "rule"], "left_anti")


CHECK_MESSAGES = {
    "C1": "C1: a required fact value is missing or out of range",
    "C2": "C2: negative gross or net, or sale year before 2000",
    "C3": "C3 cnpj_ec_pagamento: new store without a 14-digit company id",
}


def _gated_text(files: DataFrame, **gate_options) -> DataFrame:
    return passing_text(gated_files(files, **gate_options))


def validation_errors(files: DataFrame, **gate_options) -> DataFrame:
    """Per file copy and rule with failures: the number of failing lines."""
    text = _gated_text(files, **gate_options)
    return validation_errors_of(text)


def validation_errors_of(text: DataFrame) -> DataFrame:
    return (
        text.select("file_path", F.explode(rule_failures()).alias("f"))
        .groupBy("file_path", F.col("f.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    )


def invalid_values(files: DataFrame, **gate_options) -> DataFrame:
    """Every (file, line, rule) failure with the offending field text."""
    text = _gated_text(files, **gate_options)
    return text.select("file_path", "line_no", F.explode(rule_failures()).alias("f")).select(
        "file_path", "line_no", F.col("f.rule").alias("rule"), F.col("f.value").alias("value")
    )


def rule_failure_counts(errors: DataFrame) -> DataFrame:
    """Per rule: distinct failing file copies and total failing lines."""
    return errors.groupBy("rule").agg(
        F.count(F.lit(1)).alias("files_failed"), F.sum("failed_rows").cast("bigint").alias("rows_failed")
    )


def constraint_violations(files: DataFrame, loja: DataFrame, **gate_options) -> DataFrame:
    """Per (file, line, check) that fails: C1 required values, C2 signs and
    years, C3 company ids of new stores."""
    checked = checked_lines(_gated_text(files, **gate_options))
    store = F.col(f"s_{layout.STORE_KEY}").alias(layout.STORE_KEY)
    faults = checked.select("file_path", "line_no", store, F.explode("checks").alias("rule"))
    return without_known_stores(faults, loja).select("file_path", "line_no", F.col("rule").alias("check_id"))


def store_sets(text: DataFrame) -> DataFrame:
    """Distinct (file, store, attribute set) of detail lines as text."""
    return text.select("file_path", layout.STORE_KEY, *layout.STORE_ATTRIBUTES).distinct()


def store_attribute_conflicts_of(sets: DataFrame, loja: DataFrame) -> DataFrame:
    """Stores with two attribute sets in one file while not in ``loja``
    ('new_conflict', the file is rejected), or in ``loja`` with a different
    set ('changed_known', the file loads and ``loja`` keeps its row)."""
    attrs = layout.STORE_ATTRIBUTES
    dim = loja.groupBy(layout.STORE_KEY).agg(
        F.min(F.struct(*attrs)).alias("_dim")
    )
    joined = sets.join(dim, layout.STORE_KEY, "left")
    differs = F.col("_dim").isNotNull() & (F.struct(*attrs) != F.col("_dim"))
    per = joined.groupBy("file_path", layout.STORE_KEY).agg(
        F.count(F.lit(1)).alias("attribute_sets"),
        F.max(F.col("_dim").isNotNull()).alias("known"),
        F.max(differs).alias("changed"),
    )
    kind = F.when(~F.col("known") & (F.col("attribute_sets") >= 2), "new_conflict").when(
        F.col("known") & F.col("changed"), "changed_known"
    )
    return (
        per.select("file_path", layout.STORE_KEY, kind.alias("kind"), "attribute_sets")
        .where(F.col("kind").isNotNull())
    )


def store_attribute_conflicts(files: DataFrame, loja: DataFrame, **gate_options) -> DataFrame:
    return store_attribute_conflicts_of(store_sets(_gated_text(files, **gate_options)), loja)


# ---------------------------------------------------------------------------
# Verdicts
# ---------------------------------------------------------------------------


def _fault_message(rule: Column, lines: Column) -> Column:
    return F.concat(lookup(dict(rule_messages()) | CHECK_MESSAGES, rule), F.lit(" ("), lines, F.lit(" lines)"))


def _conflict_message(store: Column, attribute_sets: Column) -> Column:
    return F.concat(F.lit("identificacao_loja "), store, F.lit(": new store with "), attribute_sets, F.lit(" attribute sets"))


def _gate_message(reason: Column) -> Column:
    return F.concat(F.lit("header: "), reason)


def _verdict(messages: Column) -> list[Column]:
    """accepted and messages, from an array of distinct messages."""
    accepted = F.size(messages) == 0
    return [accepted.alias("accepted"), F.when(~accepted, F.array_join(F.array_sort(messages), "\n")).alias("messages")]


def verdicts_of(
    gate: DataFrame, faults: DataFrame, conflicts: DataFrame, key: Sequence[str] = ("file_path",)
) -> DataFrame:
    """All-or-nothing verdict per file copy from its stored gate row, line
    faults and store conflicts. Messages are distinct, sorted and joined by
    newline; null when the copy is accepted. ``key`` tells apart several
    attempts to load one copy."""
    failed = faults.groupBy(*key, "rule").agg(F.count(F.lit(1)).alias("n"))
    fault_msgs = failed.select(*key, _fault_message(F.col("rule"), F.col("n")).alias("message"))
    conflict_msgs = conflicts.where(F.col("kind") == "new_conflict").select(
        *key, _conflict_message(F.col(layout.STORE_KEY), F.col("attribute_sets")).alias("message")
    )
    # Every copy contributes its gate row (a null message when it passes), so
    # the gate is read once and every copy gets exactly one verdict row.
    gate_msgs = gate.select(*key, _gate_message(F.col("reason")).alias("message"))
    grouped = fault_msgs.unionByName(conflict_msgs).unionByName(gate_msgs).groupBy(*key).agg(F.collect_set("message").alias("msgs"))
    return grouped.select(*key, *_verdict(F.col("msgs")))


def conflicts_of_checked(checked: DataFrame, loja: DataFrame) -> DataFrame:
    """Store conflicts from checked lines (their ``s_`` text columns)."""
    sets = checked.select(
        "file_path",
        F.col(f"s_{layout.STORE_KEY}").alias(layout.STORE_KEY),
        *[F.col(f"s_{a}").alias(a) for a in layout.STORE_ATTRIBUTES],
    ).distinct()
    return store_attribute_conflicts_of(sets, loja)


def file_findings(files: DataFrame, **gate_options) -> DataFrame:
    """What one pass over the files finds out about each statement-named copy.

    Rows are counted (``n`` lines) per file_path, ``rule``, store and
    ``attributes``. A copy stopped at the gate has one row, with the gate's
    ``reason``. Others have a row per failed rule, per store with malformed
    company ids (C3), and per store and attribute set (no rule). Lines are
    counted before they are shuffled, so a large file is no large group."""
    gated = gated_files(files, **gate_options)
    text = details_text(lines_of_rows(gated, "reason", keep_file=F.col("reason").isNull(), else_blank=True), keep=("reason",))
    checked = checked_lines(text, keep=("reason",))
    store = F.col(f"s_{layout.STORE_KEY}")
    attributes = F.struct(*[F.col(f"s_{a}").alias(a) for a in layout.STORE_ATTRIBUTES])

    def finding(rule: Column, store: Column, attributes: Column) -> Column:
        return F.struct(rule.alias("rule"), store.alias(layout.STORE_KEY), attributes.alias("attributes"))

    none, no_attributes = F.lit(None).cast("string"), F.when(F.lit(False), attributes)
    faults = F.concat(F.transform("failures", lambda f: f["rule"]), F.col("checks"))
    of_line = F.concat(
        F.transform(faults, lambda rule: finding(rule, F.when(rule == "C3", store), no_attributes)),
        F.array(finding(none, store, attributes)),
    )
    found = F.when(F.col("reason").isNull(), of_line).otherwise(F.array(finding(none, none, no_attributes)))
    rows = checked.select("file_path", "reason", F.inline(found))
    return rows.groupBy("file_path", "reason", "rule", layout.STORE_KEY, "attributes").agg(F.count(F.lit(1)).alias("n"))


def file_verdicts(files: DataFrame, loja: DataFrame, **gate_options) -> DataFrame:
    """Verdict of every statement-named file copy, before anything is written.

    File contents are read once. What meets the store dimension is one row per
    file and store."""
    is_set = F.col("attributes").isNotNull()
    fault = F.when(F.col("rule") != "C3", _fault_message(F.col("rule"), F.col("n")))
    per_store = file_findings(files, **gate_options).groupBy("file_path", layout.STORE_KEY).agg(
        F.collect_list(F.coalesce(_gate_message(F.col("reason")), fault)).alias("faults"),
        F.sum(F.when(F.col("rule") == "C3", F.col("n"))).alias("bad_ids"),
        F.count_if(is_set).alias("attribute_sets"),
    )
    # Rows without a store are spread by their path. A store repeated in the
    # dimension repeats rows that add no message.
    known = loja.select(F.col(layout.STORE_KEY).alias("known_store"))
    joined = per_store.join(known, F.coalesce(layout.STORE_KEY, "file_path") == F.col("known_store"), "left")
    new = F.col("known_store").isNull()
    conflict = F.when(new & (F.col("attribute_sets") >= 2), _conflict_message(F.col(layout.STORE_KEY), F.col("attribute_sets")))
    per_file = joined.groupBy("file_path").agg(
        F.flatten(F.collect_list("faults")).alias("faults"),
        F.collect_list(conflict).alias("conflicts"),
        F.sum(F.when(new, F.col("bad_ids"))).alias("bad_ids"),
    )
    bad_ids = F.array_compact(F.array(_fault_message(F.lit("C3"), F.col("bad_ids"))))
    messages = per_file.select("file_path", F.array_distinct(F.concat("faults", "conflicts", bad_ids)).alias("msgs"))
    return messages.select("file_path", *_verdict(F.col("msgs")))
