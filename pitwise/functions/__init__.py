"""Column expressions: wall-clock parsing, time zones, point-in-time masks and flags."""

from pitwise.functions.flags import (
    apply_threshold,
    class_indicator,
    conditional_flag,
    mask_future,
    nan_to_null,
    presence_flag,
    share_above_cutoffs,
)
from pitwise.functions.times import (
    WEEKDAY_LABELS,
    from_epoch_seconds,
    is_known_zone,
    localize,
    localize_by_row,
    parse_wall_clock,
    to_epoch_seconds,
    valid_wall_clock,
    weekday_label,
    weekday_order,
)

__all__ = [
    "WEEKDAY_LABELS",
    "apply_threshold",
    "class_indicator",
    "conditional_flag",
    "from_epoch_seconds",
    "is_known_zone",
    "localize",
    "localize_by_row",
    "mask_future",
    "nan_to_null",
    "parse_wall_clock",
    "presence_flag",
    "share_above_cutoffs",
    "to_epoch_seconds",
    "valid_wall_clock",
    "weekday_label",
    "weekday_order",
]
