"""Appending warehouse tables to a relational database over JDBC.

Rows are matched to the target's columns by name, written in batches by
every task in parallel (``numPartitions`` caps the concurrent connections)
and appended, never overwritten. A JDBC append is not part of the
warehouse's commit protocol: a failed export can be repeated only after
removing what it wrote on the database side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsettle.plans.warehouse import STAR_TABLES, Warehouse, schema, TABLE_DDL


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    max_connections: int = 16,
) -> None:
    """Append ``df`` to ``table``; columns are matched by name."""
    (
        df.write.mode("append")
        .option("numPartitions", str(max_connections))
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )


def export_warehouse(
    wh: Warehouse,
    url: str,
    properties: dict[str, str],
    schema_name: str | None = None,
    tables: tuple[str, ...] = STAR_TABLES,
) -> None:
    """Append the visible rows of the star tables, dimensions and ledger
    before facts, so that foreign keys on the database side are satisfied."""
    order = [t for t in ("tempo", "loja", "produto", "pagamento", "controle_arquivos", "transacoes") if t in tables]
    for table in order:
        cols = schema(TABLE_DDL[table]).fieldNames()
        target = f"{schema_name}.{table}" if schema_name else table
        export_table(wh.table(table).select(*cols), url, target, properties)
