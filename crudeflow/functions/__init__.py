"""Column -> Column expressions, all built from Spark's own functions."""

from crudeflow.functions.calendar import (
    contract_period,
    first_of_month,
    next_weekday,
    parse_delivery_month,
    parse_observed_holiday,
)
from crudeflow.functions.instruments import classify_instrument, is_monthly
from crudeflow.functions.parsing import (
    cast_date_columns,
    iso_date,
    plain_decimal,
    plain_double,
    plain_whole_number,
    strict,
    us_date,
)
from crudeflow.functions.volumes import (
    barrels_per_day,
    delivery_days,
    delivery_months,
    volume_reject_reason,
)

__all__ = [
    "cast_date_columns",
    "barrels_per_day",
    "classify_instrument",
    "contract_period",
    "delivery_days",
    "delivery_months",
    "first_of_month",
    "is_monthly",
    "iso_date",
    "next_weekday",
    "parse_delivery_month",
    "parse_observed_holiday",
    "plain_decimal",
    "plain_double",
    "plain_whole_number",
    "strict",
    "us_date",
    "volume_reject_reason",
]
