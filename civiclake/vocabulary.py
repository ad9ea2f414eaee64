"""Domain constants and thresholds used in metric definitions."""

from datetime import datetime

# By default, a load does not fetch requests created before this date.
HISTORY_START = datetime(2020, 1, 1)

# Borough names as normalized in Silver, and as expected from the source.
BOROUGHS = ("MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND")
SOURCE_BOROUGHS = (
    "Manhattan",
    "Bronx",
    "Brooklyn",
    "Queens",
    "Staten Island",
    "Unspecified",
)

# Valid statuses for a cleaned request.
STATUSES = (
    "OPEN",
    "CLOSED",
    "ASSIGNED",
    "PENDING",
    "IN_PROGRESS",
    "DRAFT",
    "EMAIL_SENT",
    "MORE_INFO_REQUESTED",
)

# Fallback category for a complaint type or agency that matches no rule.
OTHER_CATEGORY = "Other"

# The city's bounding box in degrees; bounds are inclusive.
LATITUDE_RANGE = (40.4, 40.95)
LONGITUDE_RANGE = (-74.3, -73.7)

# Start hour (inclusive) and end hour (exclusive).
OFFICE_HOURS = (8, 18)

# A request that takes more hours than this to close breaches the SLA.
SERVICE_LEVEL_HOURS = 72

# Inclusive upper bound of each duration bucket, in hours; the last bucket is unbounded.
DURATION_BUCKETS = {
    "SAME_DAY": 24,
    "WITHIN_3_DAYS": 72,
    "WITHIN_1_WEEK": 168,
    "WITHIN_1_MONTH": 720,
    "OVER_1_MONTH": None,
}

# Minimum closure rate, in percent, for each agency performance tier.
PERFORMANCE_TIERS = {"EXCELLENT": 95, "GOOD": 85, "FAIR": 70, "NEEDS_IMPROVEMENT": 0}

# Calendar names are hardcoded to be locale-independent. Weekday 0 is Monday.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SEASONS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}
