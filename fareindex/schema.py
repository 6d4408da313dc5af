"""Declared schemas and fixed vocabularies of the fare observation model.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

# Source tiers, from the most authoritative published bands to live feeds.
TIER_BANDS = "tier0_dgca"
TIER_OFFERS = "tier1_google_flights"
TIER_CARRIER = "tier2_airline_direct"
LIVE_TIERS = (TIER_OFFERS, TIER_CARRIER)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("observed_at_utc", T.TimestampType()),
        T.StructField("source_tier", T.StringType()),
        T.StructField("source_detail", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("booking_window_days", T.IntegerType()),
        T.StructField("airline", T.StringType()),
        T.StructField("fare_type", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("is_price_band", T.BooleanType()),
        T.StructField("raw_ref", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

CLEAN_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("is_duplicate", T.BooleanType()),
        T.StructField("is_outlier", T.BooleanType()),
        T.StructField("cleaned_at_utc", T.TimestampType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Index history as stored by earlier runs: base_period is text there, because
# legacy rows hold quarter labels instead of dates.
INDEX_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("computed_at_utc", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("base_period", T.StringType()),
        T.StructField("index_value", T.DoubleType()),
        T.StructField("n_observations", T.LongType()),
    ]
)

# Index rows as this library writes them.
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("computed_at_utc", T.TimestampType()),
        T.StructField("base_period", T.DateType()),
        T.StructField("index_value", T.DoubleType()),
        T.StructField("n_observations", T.LongType()),
    ]
)

TARIFF_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("airline", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at_utc", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

CARRIER_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("observed_at_utc", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

OFFER_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("observed_at_utc", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("price", T.StringType()),
        T.StructField("airlines", T.ArrayType(T.StringType())),
        T.StructField("name", T.StringType()),
        T.StructField("airline", T.StringType()),
    ]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

CARRIER_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("effective_from", T.DateType()),
    ]
)

TRACKED_ROUTES_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "fare_observations": RAW_SCHEMA,
    "route_index_history": INDEX_HISTORY_SCHEMA,
    "tariff_pages": TARIFF_PAGES_SCHEMA,
    "carrier_payloads": CARRIER_PAYLOADS_SCHEMA,
    "offer_results": OFFER_RESULTS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "carrier_aliases": CARRIER_ALIASES_SCHEMA,
    "tracked_routes": TRACKED_ROUTES_SCHEMA,
}

# Duplicate key: one carrier's fare for one departure seen twice within one
# UTC hour by the same tier counts once.
DUPLICATE_KEY = ["source_tier", "origin", "destination", "departure_date", "airline", "hour_bucket"]
# Outlier group: all fares for one departure day of one route.
OUTLIER_GROUP = ["origin", "destination", "departure_date"]
ROUTE = ["origin", "destination"]

# Booking windows the collector samples in one pass (days before departure).
COLLECTION_WINDOWS = (3, 7, 14, 30)

# Composite index weights per booking window in days: 22, 34, 24, 14 and 6 percent
# for T+1, T+7, T+15, T+30 and T+45.
WINDOW_WEIGHTS = ((1, 0.22), (7, 0.34), (15, 0.24), (30, 0.14), (45, 0.06))

# Offset of India Standard Time from UTC, used for local calendar days.
IST_OFFSET_MINUTES = 330
