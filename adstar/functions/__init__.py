"""Column expressions of the feed: time parts, join keys and text parsing."""

from adstar.functions.keys import os_match_key, state_country_part, state_match_part, state_subdivision
from adstar.functions.time import (
    event_date_part,
    event_time_part,
    hour_of_day,
    millisecond_part,
    utc_date,
)

__all__ = [
    "event_date_part",
    "event_time_part",
    "hour_of_day",
    "millisecond_part",
    "os_match_key",
    "state_country_part",
    "state_match_part",
    "state_subdivision",
    "utc_date",
]
