"""Parsing of free-text SKU names, which contain a product, a pack size and an optional offer or note.

All functions take the raw SKU name, such as `Acme Mango Jam 12x1.5kg (deal 7)`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
)

from beatbook.functions.text import fold

# Maps each weight or volume unit alias to its base unit and conversion factor.
UNITS = {
    "g": ("g", 1),
    "gm": ("g", 1),
    "gms": ("g", 1),
    "kg": ("g", 1000),
    "kgs": ("g", 1000),
    "ml": ("ml", 1),
    "cl": ("ml", 10),
    "l": ("ml", 1000),
    "lt": ("ml", 1000),
    "ltr": ("ml", 1000),
}

_NUMBER = r"(?<![\d.])\d++(?:\.\d++)?"
_SIZE = rf"({_NUMBER}) ?({'|'.join(UNITS)})(?=x ?\d|\P{{L}}|\z)"
_AMOUNT = rf"{_NUMBER}(?: ?(?:{'|'.join(UNITS)})(?=x ?\d|\P{{L}}|\z))?+"
_CONTAINER = r"(?:tray|pack|box|case|carton)"
_PACK = rf'{_AMOUNT}(?: ?[x*×] ?{_AMOUNT})++|{_SIZE}|\b{_CONTAINER} of \d++|{_NUMBER}" {_CONTAINER}\b'
_BRACKET = r"[(\[][^()\[\]]*+[)\]]?"
# Outside brackets, "free" and "deal" may be part of the product name. BOGOF/BOGH mean "buy one, get one free/half".
_OFFER = (
    r"[(\[][^()\[\]]*?\b(?:deal|offer|promo|free)\b"
    r"|\b(?:(?:special |on )?offer|promo|bogof?|bogh|deal \d++|buy \d++ get \d++(?: free)?)\b"
)
_LAUNCH = r"\A\W*+(?:(?:new|improved)\b\W*+)++"
# Text after a line break, or after a deal or lot number, is treated as a note.
_NOTE = r"(?is)(?<=\S)(?:[ \t]*+[\r\n]|\s*+\((?:deal|lot)\s++\d++\)).*"


def extract_product_name(sku_name: Column) -> Column:
    """Return the normalized name without any pack sizes, offers, bracketed text or notes, or null if empty."""
    product_name = regexp_replace(
        fold(regexp_replace(sku_name, _NOTE, "")), f"{_BRACKET}|{_PACK}|{_OFFER}", " "
    )
    product_name = regexp_replace(
        product_name, rf"(?U){_LAUNCH}|[,;:/-]++(?= |\z)", " "
    )
    return nullif(fold(product_name), lit(""))


def extract_unit_size(sku_name: Column) -> Column:
    """Return the unit size in grams or millilitres, such as `1500 g`, or null if the name has no size."""
    number, unit = (regexp_extract(fold(sku_name), _SIZE, group) for group in (1, 2))
    aliases = lit(list(UNITS))
    base_unit, factor = (
        map_from_arrays(aliases, lit(list(values)))[unit]
        for values in zip(*UNITS.values())
    )
    amount = (number.try_cast("decimal(12,3)") * factor).cast("string")
    return concat(
        regexp_replace(amount, r"\.0+\z|(?<=\.\d|\.\d\d)0+\z", ""), lit(" "), base_unit
    )


def is_offer(sku_name: Column) -> Column:
    """Return whether the name indicates a deal, offer, promotion or free goods."""
    return fold(sku_name).rlike(_OFFER)
