"""Column expressions shared by the operators."""

from clickfold.functions.columns import (
    CATEGORY_WIDTH,
    DIMENSIONS,
    ORIGIN_WIDTH,
    bounded,
    day_start,
    epoch_week,
    folded,
    month_start,
    ntz,
    referrer_origin,
    run_date,
    year_start,
)

__all__ = [
    "CATEGORY_WIDTH",
    "DIMENSIONS",
    "ORIGIN_WIDTH",
    "bounded",
    "day_start",
    "epoch_week",
    "folded",
    "month_start",
    "ntz",
    "referrer_origin",
    "run_date",
    "year_start",
]
