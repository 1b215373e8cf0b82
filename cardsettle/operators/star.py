"""The star schema a load writes: fact rows, dimension rows and new
dimension members, plus the warehouse-wide key and reference checks.

Only statement files accepted as a whole contribute rows. A name present in
both folders is read from its archive copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle import layout
from cardsettle.operators import quality


def _archive_first():
    return F.when(F.col("folder") == layout.ARCHIVE, 0).otherwise(1)


def chosen_paths(files: DataFrame) -> DataFrame:
    """file_path of one copy per statement name: its archive copy if there is
    one (the first by path if several), else its remote copy."""
    names = files.where(quality.is_statement_name(F.col("file_name")))
    return names.groupBy("file_name").agg(
        F.min(F.struct(_archive_first().alias("rank"), F.col("file_path"))).alias("m")
    ).select(F.col("m.file_path").alias("file_path"))


def chosen_copies(files: DataFrame) -> DataFrame:
    """The rows of ``files`` that :func:`chosen_paths` names."""
    names = files.where(quality.is_statement_name(F.col("file_name")))
    return names.join(chosen_paths(files), "file_path", "left_semi")


def checked_copies(copies: DataFrame, **gate_options) -> tuple[DataFrame, DataFrame]:
    """Gate rows and checked detail lines (with ``file_name``) of ``copies``."""
    gated = quality.gated_files(copies, **gate_options)
    gate = gated.select(*quality.GATE_COLUMNS)
    text = quality.passing_text(gated, "file_name")
    return gate, quality.checked_lines(text, keep=("file_name",))


def accepted_lines(files: DataFrame, loja: DataFrame, **gate_options) -> DataFrame:
    """Typed detail lines of the chosen copies that are accepted as a whole.

    File contents are read twice: for the verdicts of all copies, and for the
    lines of the accepted ones, which are picked before they are decoded."""
    accepted = quality.file_verdicts(files, loja, **gate_options).where("accepted").select("file_path")
    chosen = chosen_paths(files).join(accepted, "file_path", "left_semi")
    return checked_copies(files.join(chosen, "file_path", "left_semi"), **gate_options)[1]


def fact_rows(accepted: DataFrame) -> DataFrame:
    """The 42 fact columns of accepted detail lines, with file name and line."""
    return accepted.select("file_name", "line_no", *layout.FACT_COLUMNS)


def dim_calendar(accepted: DataFrame) -> DataFrame:
    """Distinct sale dates with English weekday name, month and year."""
    d = accepted.select(F.col("data_transacao").alias("data")).distinct()
    return d.select(
        "data",
        F.date_format("data", "EEEE").alias("dia_semana"),
        F.month("data").cast("int").alias("mes"),
        F.year("data").cast("int").alias("ano"),
    )


def dim_store(accepted: DataFrame) -> DataFrame:
    """Distinct store id and attribute sets, as text."""
    return accepted.select(
        F.col(f"s_{layout.STORE_KEY}").alias(layout.STORE_KEY),
        *[F.col(f"s_{a}").alias(a) for a in layout.STORE_ATTRIBUTES],
    ).distinct()


def dim_product(accepted: DataFrame) -> DataFrame:
    """Distinct product labels; key and description are both the label."""
    return accepted.select("codigo_produto").distinct().select(
        "codigo_produto", F.col("codigo_produto").alias("descricao")
    )


def dim_payment(accepted: DataFrame) -> DataFrame:
    """Distinct brand label with the transaction type label."""
    return accepted.select("codigo_bandeira", F.col("tipo_transacao").alias("tipo_pagamento")).distinct()


def new_stores(accepted: DataFrame, loja: DataFrame, order: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Stores missing from ``loja``, with the attributes shown in the accepted
    file containing them that comes first by ``order``."""
    attrs = [F.col(f"s_{a}").alias(a) for a in layout.STORE_ATTRIBUTES]
    first = accepted.groupBy(F.col(f"s_{layout.STORE_KEY}").alias(layout.STORE_KEY)).agg(
        F.min(F.struct(*order, *attrs)).alias("m")
    )
    known = loja.select(layout.STORE_KEY).distinct()
    return first.join(known, layout.STORE_KEY, "left_anti").select(
        layout.STORE_KEY, *[F.col(f"m.{a}").alias(a) for a in layout.STORE_ATTRIBUTES]
    )


def new_products(accepted: DataFrame, produto: DataFrame) -> DataFrame:
    return dim_product(accepted).join(produto.select("codigo_produto").distinct(), "codigo_produto", "left_anti")


def new_payments(accepted: DataFrame, pagamento: DataFrame) -> DataFrame:
    pay = dim_payment(accepted).groupBy("codigo_bandeira").agg(F.min("tipo_pagamento").alias("tipo_pagamento"))
    return pay.join(pagamento.select("codigo_bandeira").distinct(), "codigo_bandeira", "left_anti")


def dimension_new_members(
    accepted: DataFrame, loja: DataFrame, produto: DataFrame, pagamento: DataFrame
) -> DataFrame:
    """New keys of the store, product and payment dimensions, one row each."""
    nulls = [F.lit(None).cast("string").alias(a) for a in layout.STORE_ATTRIBUTES]
    stores = new_stores(accepted, loja).select(
        F.lit("loja").alias("dimension"), F.col(layout.STORE_KEY).alias("key_value"), *layout.STORE_ATTRIBUTES
    )
    products = new_products(accepted, produto).select(
        F.lit("produto").alias("dimension"), F.col("codigo_produto").alias("key_value"), *nulls
    )
    payments = new_payments(accepted, pagamento).select(
        F.lit("pagamento").alias("dimension"), F.col("codigo_bandeira").alias("key_value"), *nulls
    )
    return stores.unionByName(products).unionByName(payments)


def _one_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key (the smallest attribute set), so joins cannot fan out."""
    return df.groupBy(key).agg(F.min(F.struct(*cols)).alias("m")).select(key, *[F.col(f"m.{c}").alias(c) for c in cols])


#: One busy store's facts are dealt over this many tasks when stores are joined.
STORE_SALTS = 16


def _join_stores(facts: DataFrame, stores: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``facts`` to one row per store, repeated for every salt, so that no
    task gets all facts of a store. Spark can't split such a store by itself
    where the other side is an aggregate."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(STORE_SALTS - 1)))
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(STORE_SALTS)).cast("int"))
    return salted.join(stores.withColumn("_salt", salts), [layout.STORE_KEY, "_salt"], how).drop("_salt")


def star_view(
    transacoes: DataFrame, produto: DataFrame, pagamento: DataFrame, loja: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Fact rows joined to product, payment, store, calendar attributes and
    their ledger row. Product and payment are bounded (one row per label) and
    broadcast; store and ledger grow with the data and are left to adaptive
    execution, which broadcasts them while small."""
    prod = F.broadcast(_one_per_key(produto, "codigo_produto", ["descricao"]))
    pay = F.broadcast(_one_per_key(pagamento, "codigo_bandeira", ["tipo_pagamento"]))
    store = _one_per_key(loja, layout.STORE_KEY, ["cnpj_ec_pagamento"])
    led = _one_per_key(
        ledger.select(F.col("id").alias("file_id"), "nome_arquivo", "status_processamento"),
        "file_id",
        ["nome_arquivo", "status_processamento"],
    )
    facts = transacoes.select(
        "id",
        "data_transacao",
        "codigo_produto",
        "codigo_bandeira",
        layout.STORE_KEY,
        "file_id",
        "valor_bruto_venda",
        "valor_liquido_venda",
    )
    joined = _join_stores(facts.join(prod, "codigo_produto").join(pay, "codigo_bandeira"), store).join(led, "file_id")
    data = F.col("data_transacao").cast("date")
    return joined.select(
        "id",
        data.alias("data"),
        F.date_format(data, "EEEE").alias("dia_semana"),
        F.month(data).cast("int").alias("mes"),
        F.year(data).cast("int").alias("ano"),
        "codigo_produto",
        "descricao",
        "codigo_bandeira",
        "tipo_pagamento",
        layout.STORE_KEY,
        "cnpj_ec_pagamento",
        "nome_arquivo",
        "status_processamento",
        "valor_bruto_venda",
        "valor_liquido_venda",
    )


def duplicate_keys(
    transacoes: DataFrame, loja: DataFrame, produto: DataFrame, pagamento: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Key values that occur more than once where the schema declares them
    unique. Counting is partial-aggregated per task before the shuffle."""
    checks = [
        ("transacoes", "id", transacoes),
        ("loja", "id", loja),
        ("produto", "id", produto),
        ("pagamento", "id", pagamento),
        ("controle_arquivos", "id", ledger),
        ("loja", "identificacao_loja", loja),
        ("produto", "codigo_produto", produto),
        ("pagamento", "codigo_bandeira", pagamento),
    ]
    keys = None
    for table, column, df in checks:
        k = df.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("key_value")
        )
        keys = k if keys is None else keys.unionByName(k)
    return (
        keys.groupBy("table_name", "column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_facts(
    transacoes: DataFrame, loja: DataFrame, produto: DataFrame, pagamento: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Fact rows whose brand, product, store or source file has no row in its
    dimension or the ledger, found in one pass over the facts with one left
    join per reference instead of one scan per reference."""
    def present(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias(f"_{flag}")).distinct().withColumn(flag, F.lit(True))

    facts = transacoes.select("id", "codigo_bandeira", "codigo_produto", layout.STORE_KEY, "file_id")
    stores = loja.select(layout.STORE_KEY).distinct().withColumn("has_store", F.lit(True))
    j = (
        _join_stores(facts, stores, "left")
        .join(F.broadcast(present(pagamento, "codigo_bandeira", "has_pay")), F.col("codigo_bandeira") == F.col("_has_pay"), "left")
        .join(F.broadcast(present(produto, "codigo_produto", "has_prod")), F.col("codigo_produto") == F.col("_has_prod"), "left")
        .join(present(ledger, "id", "has_file"), F.col("file_id") == F.col("_has_file"), "left")
    )
    refs = F.array_compact(
        F.array(
            F.when(F.col("has_pay").isNull(), F.lit("pagamento")),
            F.when(F.col("has_prod").isNull(), F.lit("produto")),
            F.when(F.col("has_store").isNull(), F.lit("loja")),
            F.when(F.col("has_file").isNull(), F.lit("controle_arquivos")),
        )
    )
    return j.select("id", F.explode(refs).alias("reference"))
