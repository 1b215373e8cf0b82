"""Proposed rate cards: shape check and flattening.

A card is JSON ``{product label: {installment class: {"mdr_percentual": n}}}``
with the rate in percent. It is parsed to VARIANT, which keeps the JSON type of
every value, so a rate written as text, boolean or null is told apart from a
number. Labels are kept as written (case, accents, spaces): a label that
matches no product simply prices nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# JSON numbers as VARIANT reports them: integers, decimals and doubles.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

RATE_CARD_COLUMNS = ["card_id", "valid", "codigo_produto", "tipo_parcelamento", "mdr_percentual"]


def _object(v):
    """The JSON object ``v`` as a map of its members; null when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def rate_entries(cards: DataFrame) -> DataFrame:
    """One row per (card, product key, class key) with its rate and whether
    that part of the card has the expected shape."""
    parsed = cards.select("card_id", _object(F.try_parse_json("card_json")).alias("products"))
    products = parsed.select(
        "card_id",
        F.col("products").isNotNull().alias("top_ok"),
        F.explode_outer("products").alias("codigo_produto", "pv"),
    ).select("card_id", "top_ok", "codigo_produto", _object(F.col("pv")).alias("classes"))
    classes = products.select(
        "card_id",
        "top_ok",
        "codigo_produto",
        (F.col("codigo_produto").isNull() | F.col("classes").isNotNull()).alias("product_ok"),
        F.explode_outer("classes").alias("tipo_parcelamento", "cv"),
    )
    rate = F.try_element_at(_object(F.col("cv")), F.lit("mdr_percentual"))
    entries = classes.select("card_id", "top_ok", "product_ok", "codigo_produto", "tipo_parcelamento", rate.alias("rv"))
    is_number = F.coalesce(F.schema_of_variant("rv").rlike(NUMBER_TYPES), F.lit(False))
    return entries.select(
        "card_id",
        "codigo_produto",
        "tipo_parcelamento",
        (F.col("top_ok") & F.col("product_ok") & (F.col("tipo_parcelamento").isNull() | is_number)).alias("entry_ok"),
        F.when(is_number, F.try_variant_get("rv", "$", "decimal(9,4)")).alias("mdr_percentual"),
    )


def rate_card(cards: DataFrame) -> DataFrame:
    """Validity of each card and its rates, one per product and class.

    A valid card with no rates gives one row of nulls; an invalid card gives
    one row with ``valid`` false and nulls."""
    entries = rate_entries(cards)
    validity = entries.groupBy("card_id").agg(F.bool_and("entry_ok").alias("valid"))
    rates = entries.where(F.col("tipo_parcelamento").isNotNull()).select(
        "card_id", "codigo_produto", "tipo_parcelamento", "mdr_percentual"
    )
    valid_rates = validity.where("valid").join(rates, "card_id", "inner")
    empty_valid = validity.where("valid").join(rates, "card_id", "left_anti").select(
        "card_id",
        "valid",
        F.lit(None).cast("string").alias("codigo_produto"),
        F.lit(None).cast("string").alias("tipo_parcelamento"),
        F.lit(None).cast("decimal(9,4)").alias("mdr_percentual"),
    )
    invalid = validity.where(~F.col("valid")).select(
        "card_id",
        "valid",
        F.lit(None).cast("string").alias("codigo_produto"),
        F.lit(None).cast("string").alias("tipo_parcelamento"),
        F.lit(None).cast("decimal(9,4)").alias("mdr_percentual"),
    )
    return valid_rates.select(*RATE_CARD_COLUMNS).unionByName(empty_valid).unionByName(invalid)


class InvalidRateCard(ValueError):
    """Raised when a requested rate card is missing or has the wrong shape."""


def card_rates(cards: DataFrame, card_id: str) -> DataFrame:
    """Flattened rates of one valid card; raises :class:`InvalidRateCard` when
    the card is missing or invalid, so a repricing never runs on a bad card.
    Only the single validity flag of that card reaches the driver."""
    one = rate_card(cards.where(F.col("card_id") == F.lit(card_id)))
    flags = one.select("valid").distinct().collect()
    if not flags:
        raise InvalidRateCard(f"rate card {card_id!r} not found")
    if not all(r["valid"] for r in flags):
        raise InvalidRateCard(f"rate card {card_id!r} is not an object of objects of objects with a numeric mdr_percentual")
    return one.where(F.col("codigo_produto").isNotNull())
