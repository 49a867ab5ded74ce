"""Business constants shared across reports and jobs."""

from datetime import UTC, date, datetime

# Labels for the company-wide row and for a missing region or sector.
ALL = "(All)"
UNKNOWN = "(Unknown)"

# Regions excluded from the executive occupancy, churn and retention metrics.
EXCLUDED_REGIONS = ("India",)

# Trailing window for company-wide sales, ending with the current month in the head-office time zone.
HEAD_OFFICE_ZONE = "America/New_York"
TRAILING_MONTHS = 12

# Placeholder monthly churn target in desks, until regional targets are available.
CHURN_TARGET = 1000

# Placeholder months shown on dashboards for a region before it opened.
FILLER_REGION = "Japan"
FILLER_MONTHS = (
    date(2017, 10, 1),
    date(2017, 11, 1),
    date(2017, 12, 1),
    date(2018, 1, 1),
)

# Minimum headcount for a company to be classified as an enterprise.
ENTERPRISE_EMPLOYEES = 500

# Default run timestamps for the named queries. Batch jobs never read the system clock.
GROWTH_RUN_AT = datetime(2019, 7, 1, 2, tzinfo=UTC)
EARLIER_GROWTH_RUN_AT = datetime(2019, 6, 1, 2, tzinfo=UTC)
OVERRIDE_RUN_AT = datetime(2019, 7, 1, 7, tzinfo=UTC)
