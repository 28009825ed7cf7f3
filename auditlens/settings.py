"""Settings that shape every report.

The values a deployment may change (time zone, report datasets, the web
client name, the cost factors) live in one frozen object so that a report is a
pure function of its inputs, its settings and an explicit clock ``as_of``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class ReportSettings:
    # Zone in which report dates, hours and weekends are read; reports sum UTC
    # hours, so its offsets must be whole hours.
    local_tz: str = "Europe/London"
    # Datasets that get their own daily series and group-table column, in order.
    datasets: tuple[str, ...] = ("birth", "death", "marriage", "partnership")
    # Group names starting with this text are teams and sort first.
    team_prefix: str = "/Team"
    # Name under which searches by accounts without groups are counted.
    ungrouped_label: str = "No group"
    # Calling application whose traffic forms the default hourly profile.
    web_client: str = "web-ui"
    # Prefix of monitoring groups, for the optional monitoring exclusion.
    monitoring_prefix: str = "/Monitor"
    # Share of searches that would otherwise have cost a postal request.
    relevant_share: float = 0.55
    # Postage, in pounds, saved by each such search.
    postage: float = 1.81

    def __post_init__(self) -> None:
        zone = ZoneInfo(self.local_tz)
        months = (datetime(y, m, 1, tzinfo=zone) for y in range(2000, 2038) for m in range(1, 13))
        if any(month.utcoffset().total_seconds() % 3600 for month in months):
            raise ValueError(f"{self.local_tz} is not always whole hours from UTC")

    @property
    def saving_per_search(self) -> float:
        """Pounds saved per search, computed in double precision."""
        return self.relevant_share * self.postage


DEFAULT_SETTINGS = ReportSettings()
