"""Column expressions shared by the operators (all built-in Spark functions)."""

from fareindex.functions.columns import (
    booking_window,
    departure_from_window,
    hour_bucket,
    ist_day,
    ist_local_time,
    iso_utc_text,
    parse_price_text,
    provenance_key,
    route_from_label,
    route_label,
    status3,
    status4,
    status_card_label,
    utc_day,
)
