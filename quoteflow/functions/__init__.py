"""Column-level helpers: keys, bands, text normalisation and exact rounding."""

from quoteflow.functions.columns import (
    date_key,
    iso_week_label,
    normalize_name,
    parse_br_amount,
    partner_key,
    ratio,
    rounded_ratio,
    sla_band,
    strip_accents,
    value_band,
)

__all__ = [
    "date_key",
    "iso_week_label",
    "normalize_name",
    "parse_br_amount",
    "partner_key",
    "ratio",
    "rounded_ratio",
    "sla_band",
    "strip_accents",
    "value_band",
]
