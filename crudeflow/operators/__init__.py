"""Reusable DataFrame operators."""

from crudeflow.operators.asof import assign_prompt_month, last_known, prompt_day_map
from crudeflow.operators.dedup import first_rows, last_rows
from crudeflow.operators.spine import date_spine, missing_dates
from crudeflow.operators.store import (
    LoadAudit,
    append_after_high_water,
    create_table,
    create_tables,
    high_water_mark,
    insert_new_rows,
    read_batch,
    read_table,
    replace_table,
)

__all__ = [
    "LoadAudit",
    "append_after_high_water",
    "assign_prompt_month",
    "create_table",
    "create_tables",
    "date_spine",
    "first_rows",
    "high_water_mark",
    "insert_new_rows",
    "last_known",
    "last_rows",
    "missing_dates",
    "prompt_day_map",
    "read_batch",
    "read_table",
    "replace_table",
]
