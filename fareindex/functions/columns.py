"""Column expressions for fare observations.

All expressions are built-in Spark functions so they stay inside whole-stage
code generation. Time expressions assume the session time zone is UTC, which
:func:`fareindex.session.use_utc` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareindex.schema import IST_OFFSET_MINUTES

ROUTE_ARROW = " → "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(ts: str | Column = "observed_at_utc") -> Column:
    """Start of the UTC hour containing the timestamp."""
    return F.date_trunc("hour", _col(ts))


def utc_day(ts: str | Column = "observed_at_utc") -> Column:
    """Calendar date of the timestamp in UTC."""
    return F.to_date(_col(ts))


def ist_local_time(ts: str | Column = "observed_at_utc") -> Column:
    """Wall-clock time in India (UTC + 5 h 30 min) as a timestamp without zone."""
    shifted = _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(IST_OFFSET_MINUTES))
    return shifted.cast("timestamp_ntz")


def ist_day(ts: str | Column = "observed_at_utc") -> Column:
    """Calendar date of the timestamp on the Indian (IST) calendar."""
    return F.to_date(ist_local_time(ts))


def booking_window(departure: str | Column = "departure_date", ts: str | Column = "observed_at_utc") -> Column:
    """Days from the UTC observation date to the departure date."""
    return F.datediff(_col(departure), utc_day(ts))


def departure_from_window(window_days: str | Column = "booking_window_days",
                          ts: str | Column = "observed_at_utc") -> Column:
    """Departure date searched for a booking window: UTC observation date plus the window in days."""
    return F.date_add(utc_day(ts), _col(window_days))


def provenance_key(prefix: str | Column | None = None) -> Column:
    """Provenance text ``[prefix_]<origin><destination>_<departure ISO>_<observed ISO UTC>``."""
    core = F.concat(
        F.col("origin"), F.col("destination"), F.lit("_"), F.date_format("departure_date", "yyyy-MM-dd"),
        F.lit("_"), iso_utc_text(),
    )
    return core if prefix is None else F.concat(_col(prefix), F.lit("_"), core)


def route_from_label(label: str | Column = "route", sep: str = ROUTE_ARROW) -> tuple[Column, Column]:
    """Origin and destination codes of a route label made by :func:`route_label`."""
    parts = F.split(_col(label), F.lit(sep), 2)
    return parts.getItem(0), parts.getItem(1)


def route_label(origin: str | Column = "origin", destination: str | Column = "destination",
                sep: str = ROUTE_ARROW) -> Column:
    """Display label of a route, e.g. ``KVR → TPZ``."""
    return F.concat(_col(origin), F.lit(sep), _col(destination))


def iso_utc_text(ts: str | Column = "observed_at_utc") -> Column:
    """ISO-8601 UTC text ``YYYY-MM-DDTHH:MM:SS+00:00``.

    Six fraction digits are written before the offset only when the timestamp
    has a non-zero microsecond part.
    """
    c = _col(ts)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(c) % F.lit(1_000_000)
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))


def parse_price_text(text: str | Column) -> Column:
    """Fare text to a number: keep only digits and dots, then read a decimal.

    Empty results and texts that are not one valid decimal (two dots, for
    example) give NULL, so ``₹4,521`` is 4521 and ``Rs. 4,521.50`` is NULL.
    """
    kept = F.regexp_replace(_col(text), r"[^0-9.]", "")
    valid = kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(valid, kept.try_cast("double"))


def status4(v: str | Column) -> Column:
    """Four-way status of an index value: Critical, Warning, Stable or Deflation.

    The cut points are strict: 110 is Warning, 105 and 95 are Stable.
    """
    c = _col(v)
    return (
        F.when(c > 110, "Critical")
        .when(c > 105, "Warning")
        .when(c < 95, "Deflation")
        .otherwise("Stable")
    )


def status3(v: str | Column) -> Column:
    """Three-way inflation status: Inflation above 105, Deflation below 95, else Stable."""
    c = _col(v)
    return F.when(c > 105, "Inflation").when(c < 95, "Deflation").otherwise("Stable")


def status_card_label(v: str | Column) -> Column:
    """Route-card label on the four-way cut points: CRITICAL, HIGH, LOW or NORMAL."""
    c = _col(v)
    return F.when(c > 110, "CRITICAL").when(c > 105, "HIGH").when(c < 95, "LOW").otherwise("NORMAL")
