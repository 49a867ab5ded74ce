"""Per-audience configuration for the growth table."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from tenantry.settings import (
    EXCLUDED_REGIONS,
    FILLER_MONTHS,
    FILLER_REGION,
    HEAD_OFFICE_ZONE,
    TRAILING_MONTHS,
)


@dataclass(frozen=True)
class Edition:
    """Growth table settings. Defaults match the daily job.

    ``excluded_regions`` get no rows, but their bookings still count in company-wide sales.
    ``joint_ventures`` includes every booking in sales, even those at unknown locations. Company-wide sales
    cover ``window_months``, ending with the current month in time zone ``zone``. ``filler_region`` gets an
    empty placeholder row for each of the ``filler_months``.
    """

    name: str = "daily"
    excluded_regions: Sequence[str] = EXCLUDED_REGIONS
    joint_ventures: bool = False
    zone: str = HEAD_OFFICE_ZONE
    window_months: int = TRAILING_MONTHS
    filler_region: str = FILLER_REGION
    filler_months: Sequence[date] = FILLER_MONTHS

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse an edition from a JSON object of settings, with months given as ISO dates."""
        settings = json.loads(text)
        if "filler_months" in settings:
            settings["filler_months"] = [
                date.fromisoformat(month) for month in settings["filler_months"]
            ]
        return cls(**settings)


DAILY = Edition()

# Editions published in addition to the daily one.
EDITIONS = (
    Edition(
        "group",
        excluded_regions=(),
        joint_ventures=True,
        zone="Asia/Tokyo",
        window_months=24,
        filler_region="India",
        filler_months=(
            date(2017, 1, 1),
            date(2017, 2, 1),
            date(2017, 3, 1),
            date(2017, 4, 1),
            date(2017, 5, 1),
        ),
    ),
    Edition(
        "core",
        excluded_regions=("India", "Southeast Asia"),
        zone="America/Los_Angeles",
        window_months=6,
        filler_months=(),
    ),
)
