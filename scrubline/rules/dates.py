"""Cleaning rules for parsing dates and validating their chronological order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from scrubline.functions.dates import DateFormats
from scrubline.operators.cleaning import CleaningPlan

DATE_ACTIONS = ("DATE_FORMAT_INFERRED", "DATE_NORMALIZED")


@dataclass(frozen=True)
class DateOrder:
    """Constraint that ``later`` must not precede ``earlier``. ``labels`` maps both fields to flag labels, in display order."""

    code: str
    earlier: str
    later: str
    labels: Mapping[str, str]


def read_all(work: CleaningPlan, layouts: DateFormats | None = None) -> CleaningPlan:
    """Parse every date field, using the table's source formats by default. Unparseable values become null."""
    return work.set(
        {
            field: (layouts or work.table.date_layouts).parse(field)
            for field in work.table.dates
        }
    )


def log_reading(
    work: CleaningPlan,
    field: str,
    actions: Sequence[str] = DATE_ACTIONS,
    layouts: DateFormats | None = None,
) -> CleaningPlan:
    """Log how an already parsed date differs from its raw value. Adds ``<field>_action``."""
    work = work.set(
        {
            f"{field}_action": (layouts or work.table.date_layouts).action(
                f"raw_{field}", field
            )
        }
    )
    for action in actions:
        work = work.log(action, field, f"{field}_action = '{action}'")
    return work


def check_order(
    work: CleaningPlan, order: DateOrder, suffix: str = "", log: bool = False
) -> CleaningPlan:
    """Flag, and optionally log, two dates that are out of order. Neither is changed, as either could be wrong.

    The dates are read from the columns ``<field><suffix>``.
    """
    field_pair = f"{order.later} × {order.earlier}"
    is_out_of_order = f"{order.later}{suffix} < {order.earlier}{suffix}"
    first, second = (
        f"concat('{label}=', {field}{suffix})" for field, label in order.labels.items()
    )
    work = (
        work.log(order.code, field_pair, is_out_of_order, old=first, new=second)
        if log
        else work
    )
    return work.flag(
        order.code,
        field_pair,
        is_out_of_order,
        value=f"concat({first}, ', ', {second})",
    )
