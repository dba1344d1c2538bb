"""Ticker symbol normalization, exchange name lookup and security type classification."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    lower,
    regexp_replace,
    translate,
    try_element_at,
    upper,
    when,
)

# Maps the one-letter exchange codes in the listing files to exchange names.
EXCHANGE_NAMES = {
    "A": "NYSE American",
    "N": "NYSE",
    "P": "NYSE Arca",
    "Z": "Cboe BZX",
    "V": "IEX",
}

# Classification rules in order of precedence, as (security type, regex for the suffix of the
# uppercase symbol, regex matched anywhere in the lowercase name).
TYPE_PATTERNS = (
    ("preferred", "-P.?", "preferred|pfd|depositary"),
    ("unit", "-U", r"units| unit\z"),
    ("warrant", "-WS?", "warrant"),
    ("right", "-RT?", "rights"),
    ("note", None, "notes|debenture|subordinated|% "),
    ("spac", None, "acquisition corp|acquisition company"),
    ("fund", None, "fund"),
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; plain ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def to_vendor_symbol(listed_symbol: Column | str) -> Column:
    """Convert a listed symbol to the price vendor's format: ``bcd.a`` to ``BCD-A``, ``BCD$E`` to ``BCD-PE``."""
    normalized_symbol = regexp_replace(
        upper(strip(listed_symbol)), r"^([^$]*+)\$", "$1-P"
    )
    return translate(normalized_symbol, ".", "-")


def exchange_name(code: Column) -> Column:
    """Look up the exchange name for a listing code. Unknown codes are returned unchanged."""
    name_by_code = create_map(
        *(lit(text) for pair in EXCHANGE_NAMES.items() for text in pair)
    )
    return coalesce(try_element_at(name_by_code, code), code)


def security_type(symbol: Column | str, name: Column | str, is_etf: Column) -> Column:
    """Classify a security as ``etf`` if flagged, else the first match in ``TYPE_PATTERNS``, else ``stock``."""
    upper_symbol = upper(symbol)
    lower_name = lower(name)
    type_expr = when(is_etf, "etf")
    for type_name, suffix_pattern, name_pattern in TYPE_PATTERNS:
        is_match = lower_name.rlike(name_pattern)
        if suffix_pattern:
            is_match |= upper_symbol.rlike(rf"(?s){suffix_pattern}\z")
        type_expr = type_expr.when(is_match, type_name)
    return type_expr.otherwise("stock")
