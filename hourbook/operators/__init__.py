"""Lazy DataFrame transforms: roll-up, reports, contract and the event rule."""

from hourbook.operators.contract import (
    ContractReport,
    ContractViolation,
    conform_to_contract,
    enforce_status_contract,
    schema_matches,
    status_contract_check,
)
from hourbook.operators.diagnostics import (
    hours_by_model,
    preview,
    rollup_row_counts,
    row_count,
    show_preview,
)
from hourbook.operators.events import (
    event_audit,
    event_fields,
    filter_event_route,
    filter_named_objects,
    filter_success_markers,
    notifications,
    notifications_per_table,
    to_messages,
    with_table_name,
)
from hourbook.operators.quality import (
    duplicate_aircraft,
    duplicate_flights,
    invalid_durations,
    invalid_flight_dates,
    key_spelling_variants,
    unmatched_flights,
    unusable_totals,
)
from hourbook.operators.rollup import (
    add_hours,
    coalesce_zero,
    derive_columns,
    left_join_recent,
    project_status,
    recent_hours,
    roll_up,
    updated_status,
)

__all__ = [
    "ContractReport",
    "ContractViolation",
    "add_hours",
    "coalesce_zero",
    "conform_to_contract",
    "derive_columns",
    "duplicate_aircraft",
    "duplicate_flights",
    "enforce_status_contract",
    "event_audit",
    "event_fields",
    "filter_event_route",
    "filter_named_objects",
    "filter_success_markers",
    "hours_by_model",
    "invalid_durations",
    "invalid_flight_dates",
    "key_spelling_variants",
    "left_join_recent",
    "notifications",
    "notifications_per_table",
    "preview",
    "project_status",
    "recent_hours",
    "roll_up",
    "rollup_row_counts",
    "row_count",
    "schema_matches",
    "show_preview",
    "status_contract_check",
    "to_messages",
    "unmatched_flights",
    "unusable_totals",
    "updated_status",
    "with_table_name",
]
