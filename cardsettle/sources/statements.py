"""Statement files to records: lines, header, trailer and detail fields.

Input is a DataFrame of statement files with at least ``file_path`` and
``content`` (the raw Latin-1 bytes), one row per file copy, as found in the
landing and archive folders. Every job here is a projection of that row or an
explode of its lines, so files are processed in parallel, one task handling
many files, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle import layout
from cardsettle.functions.text import cut, decode_latin1, implied_decimal, split_lines, strip, zfill


def with_lines(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``lines`` (the decoded lines of the file) and
    ``line_count``. Files are decoded where they are read."""
    lines = split_lines(decode_latin1(F.col("content")))
    return files.withColumn("lines", lines).withColumn("line_count", F.size("lines")).drop("content")


def statement_lines(files: DataFrame) -> DataFrame:
    """Every line of every file: file_path, line_no (from 1), line_count and
    the untrimmed line text without its line break."""
    return (
        with_lines(files.select("file_path", "content"))
        .select("file_path", "line_count", F.posexplode("lines").alias("pos", "line"))
        .select(
            "file_path",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            F.col("line_count").cast("int").alias("line_count"),
            "line",
        )
    )


def _header_line() -> Column:
    first = F.try_element_at("lines", F.lit(1))
    return F.when(first.startswith(layout.HEADER_TYPE), first)


def _trailer_line() -> Column:
    last = F.try_element_at("lines", F.lit(-1))
    return F.when(last.startswith(layout.TRAILER_TYPE), last)


def header_columns(header: Column) -> list[Column]:
    """The ten header fields cut from ``header``; only nome_admin is stripped."""
    cols = []
    for name, pos, length in layout.HEADER_FIELDS:
        c = cut(header, pos, length)
        if name in layout.HEADER_STRIPPED:
            c = strip(c)
        cols.append(c.alias(name))
    return cols


def trailer_columns(trailer: Column) -> list[Column]:
    return [cut(trailer, pos, length).alias(name) for name, pos, length in layout.TRAILER_FIELDS]


def _present(value: Column, name: str) -> Column:
    """Generator giving ``value`` as one row when it is not null, else no row.

    Used instead of a filter on values computed from the decoded lines: such
    a filter is pushed down to the scan and would decode the file once per
    reference to the value."""
    return F.explode(F.array_compact(F.array(value))).alias(name)


def statement_headers(files: DataFrame) -> DataFrame:
    """One row per file whose first line is an A0 header, with its ten fields."""
    return (
        with_lines(files.select("file_path", "content"))
        .select("file_path", _present(_header_line(), "header"))
        .select("file_path", *header_columns(F.col("header")))
    )


def statement_trailers(files: DataFrame) -> DataFrame:
    """One row per file whose last line is an A9 trailer, with its three fields."""
    return (
        with_lines(files.select("file_path", "content"))
        .select("file_path", _present(F.when(F.col("line_count") >= 1, _trailer_line()), "trailer"))
        .select("file_path", *trailer_columns(F.col("trailer")))
    )


def _middle(lines: Column, n: Column) -> Column:
    """Lines strictly after the first and before the last."""
    return F.slice(lines, 2, F.greatest(n - 2, F.lit(0)))


def detail_count(lines: Column, n: Column) -> Column:
    """Number of CV lines strictly between the first and the last line."""
    return F.size(F.filter(_middle(lines, n), lambda x: x.startswith(layout.DETAIL_TYPE)))


def envelope(files: DataFrame) -> DataFrame:
    """Per file copy: name, folder, line count, header and trailer lines (null
    when absent) and detail count. The content itself is not carried on."""
    base = with_lines(files)
    return base.select(
        "file_path",
        "file_name",
        "folder",
        F.col("line_count").cast("int").alias("line_count"),
        F.try_element_at("lines", F.lit(1)).alias("first_line"),
        F.when(F.col("line_count") >= 1, F.try_element_at("lines", F.lit(-1))).alias("last_line"),
        detail_count(F.col("lines"), F.col("line_count")).cast("int").alias("detail_count"),
    )


def file_summary(files: DataFrame) -> DataFrame:
    """Header fields, declared and actual counts and envelope presence per file.

    A declared count that differs from the actual line count is shown, never
    corrected."""
    env = envelope(files)
    header = F.when(F.col("first_line").startswith(layout.HEADER_TYPE), F.col("first_line"))
    trailer = F.when(F.col("last_line").startswith(layout.TRAILER_TYPE), F.col("last_line"))
    return env.select(
        "file_path",
        "file_name",
        F.coalesce(header.isNotNull(), F.lit(False)).alias("has_header"),
        F.coalesce(trailer.isNotNull(), F.lit(False)).alias("has_trailer"),
        cut(header, 3, 6).alias("versao_layout"),
        cut(header, 9, 8).alias("data_geracao"),
        cut(header, 17, 6).alias("hora_geracao"),
        cut(header, 72, 1).alias("tipo_processamento"),
        cut(header, 63, 9).alias("destinatario"),
        cut(trailer, 3, 6).alias("total_registros"),
        "line_count",
        "detail_count",
    )


def detail_lines(files: DataFrame, *extra: str) -> DataFrame:
    """CV lines strictly between the first and the last line of each file:
    file_path, line_no, the raw line and any ``extra`` file columns."""
    return lines_of_rows(with_lines(files.select("file_path", "content", *extra)), *extra)


def lines_of_rows(base: DataFrame, *extra: str, keep_file: Column | None = None, else_blank: bool = False) -> DataFrame:
    """Detail lines of file rows that already carry ``lines``/``line_count``.

    With ``keep_file``, files where it is false contribute no lines, or one
    row with a null line if ``else_blank``. This is done inside the explode rather than as a filter on the files: a filter
    on values computed from the decoded lines would be pushed down to the
    scan and decode every file once per reference."""
    middle = _middle(F.col("lines"), F.col("line_count"))
    if keep_file is not None:
        middle = F.when(keep_file, middle)
    wanted = F.col("line").startswith(layout.DETAIL_TYPE)
    if else_blank:
        middle = F.coalesce(middle, F.array(F.lit(None).cast("string")))
        wanted = F.col("line").isNull() | wanted
    return (
        base.select(
            "file_path",
            *extra,
            F.posexplode(middle).alias("pos", "line"),
        )
        .where(wanted)
        .select("file_path", *extra, (F.col("pos") + 2).cast("int").alias("line_no"), "line")
    )


def detail_field_exprs(line: Column) -> dict[str, Column]:
    """The 49 detail fields of ``line`` as text: stripped, zero-filled where
    the layout says so, and money given its implied decimal point."""
    exprs = {}
    for f in layout.DETAIL_FIELDS:
        c = strip(cut(line, f.pos, f.length))
        if f.zfill:
            c = zfill(c, f.length)
        if f.kind == "money":
            c = implied_decimal(c)
        exprs[f.name] = c
    return exprs


def detail_field_columns(line: Column) -> list[Column]:
    return [c.alias(name) for name, c in detail_field_exprs(line).items()]


def details_text(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut detail lines (from :func:`detail_lines`) into their 49 text fields."""
    return lines.select("file_path", "line_no", *keep, *detail_field_columns(F.col("line")))


def statement_details(files: DataFrame) -> DataFrame:
    """Every detail record of every file, cut into its 49 text fields."""
    return details_text(detail_lines(files))


def statement_preview(files: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` detail records in file_path, line_no order, untrimmed."""
    return (
        detail_lines(files)
        .orderBy("file_path", "line_no")
        .limit(n)
        .select("file_path", "line_no", "line")
    )
