"""Column expressions: clock conversion, clock labels and weekday names."""

from contrail.functions.clock import (
    clock_label,
    flight_date,
    hhmm_to_minutes,
    ntz_literal,
    register_functions,
    weekday_name,
)

__all__ = ["clock_label", "flight_date", "hhmm_to_minutes", "ntz_literal", "register_functions",
           "weekday_name"]
