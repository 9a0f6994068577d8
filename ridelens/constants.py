"""Domain constants shared by the operators.

Every value here is a default; the operators take them as arguments.
"""

# Licence codes of the two tracked companies and their display names.
PROVIDERS = {"HV0003": "Uber", "HV0005": "Lyft"}
FOCUS = "Uber"
RIVAL = "Lyft"

# The five city boroughs, in report order.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")

# Label for trips whose pickup zone has no usable borough.
UNKNOWN = "Unknown"

# Weekday labels, Monday first (day_of_week 0..6).
DOW_LABELS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Time-of-day segments by request hour, in report order. The dashes are en dashes.
SEGMENT_AM_RUSH = "AM Rush (7–9am)"
SEGMENT_MIDDAY = "Midday (10am–3pm)"
SEGMENT_PM_RUSH = "PM Rush (4–7pm)"
SEGMENT_LATE_NIGHT = "Late Night (10pm–2am)"
SEGMENT_OTHER = "Early/Overnight"
SEGMENT_ORDER = (SEGMENT_AM_RUSH, SEGMENT_MIDDAY, SEGMENT_PM_RUSH, SEGMENT_LATE_NIGHT, SEGMENT_OTHER)

# Cube grain and measures.
CUBE_KEYS = ("request_date", "Borough", "request_hour", "day_of_week", "provider")
CUBE_MEASURES = (
    "trip_count",
    "trip_miles_sum",
    "trip_time_sum",
    "wait_time_sum",
    "base_fare_sum",
    "driver_pay_sum",
    "tips_sum",
    "congestion_sum",
    "airport_trips",
    "shared_trips",
)

# Zone summary grain.
ZONE_KEYS = ("PULocationID", "provider")

# Reporting-period rules: a last day under this share of the median day is a stub.
STUB_DAY_RATIO = 0.1
WINDOW_DAYS = 7
# A final week with fewer observed days than this is dropped from trends.
MIN_WEEK_DAYS = 4

# Snow day threshold in centimetres (strictly greater than).
SNOW_THRESHOLD_CM = 0.5
# Temperature fits below this R squared are called weak.
WEAK_R2 = 0.1
# Search-interest fits need more than this many matched weeks.
MIN_SEARCH_WEEKS = 5
