"""Run parameters. Jobs never read the system clock, so every run is reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

ACTIVE_CUSTOMER_DAYS = 90


@dataclass(frozen=True)
class Run:
    """Parameters for a single job run.

    Attributes:
        at: The run timestamp, in naive UTC. It is recorded on written rows and is "now" for tenure, status and checks.
        loaded_through: Ignore source rows loaded after this time, to replay a past run. ``None`` includes all rows.
        active_days: A customer is active if they made a purchase within this many days before the run.
        lookback_days: How many days before its high-water mark an incremental load starts.
    """

    at: datetime
    loaded_through: datetime | None = None
    active_days: int = ACTIVE_CUSTOMER_DAYS
    lookback_days: int = 0

    def __post_init__(self) -> None:
        if any(
            ts is not None and ts.tzinfo is not None
            for ts in (self.at, self.loaded_through)
        ):
            raise ValueError("run times are given in UTC, without a zone")
        if self.active_days < 0 or self.lookback_days < 0:
            raise ValueError("active_days and lookback_days cannot be negative")

    @classmethod
    def replaying(cls, at: datetime) -> "Run":
        """Create a historical run that reads only the rows loaded at or before ``at``."""
        return cls(at, loaded_through=at)

    @property
    def day(self) -> date:
        """The date of the run."""
        return self.at.date()

    @property
    def active_since(self) -> date:
        """The earliest order date for which a customer counts as active."""
        return self.day - timedelta(days=self.active_days)


# The predefined queries report as of the 2025 year-end close and replay the monthly runs leading up to it.
NOVEMBER_RUN = Run.replaying(datetime(2025, 11, 1))
DECEMBER_RUN = Run.replaying(datetime(2025, 12, 1))
CLOSING_RUN = Run(datetime(2026, 1, 1))
MONTHLY_RUNS = (NOVEMBER_RUN, DECEMBER_RUN, CLOSING_RUN)
