"""Column functions for cleaning raw feed text."""

from feederflow.functions.cleaning import (
    business_key,
    clean_header_name,
    fingerprint_of,
    normalize_date,
    normalize_number,
    null_as_zero_sum,
    partial_sum,
    rounded_ratio_pct,
    rounded_sum,
    rounded_sum_of_parts,
    row_fingerprint,
    technology_mix,
)

__all__ = [
    "business_key",
    "clean_header_name",
    "fingerprint_of",
    "normalize_date",
    "normalize_number",
    "null_as_zero_sum",
    "partial_sum",
    "rounded_ratio_pct",
    "rounded_sum",
    "rounded_sum_of_parts",
    "row_fingerprint",
    "technology_mix",
]
