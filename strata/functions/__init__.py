"""Shared column expressions."""

from strata.functions.expressions import (
    NOT_DEFINED,
    complete_months,
    complete_years,
    full_name,
    int_div,
    percent_text,
    ratio,
    standardize,
    yyyymmdd_to_date,
)

__all__ = [
    "NOT_DEFINED", "complete_months", "complete_years", "full_name",
    "int_div", "percent_text", "ratio", "standardize", "yyyymmdd_to_date",
]
