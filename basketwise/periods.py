"""Time ranges in the shop's local time, and the two cutoffs that define the three splits."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.times import timestamp_ntz_literal
from basketwise.settings import HIST_END, RECENT_END

# The partition column of purchase tables that are partitioned by month.
MONTH_COLUMN = "created_month"


@dataclass(frozen=True)
class Period:
    """Time range from ``after`` (exclusive) to ``until`` (inclusive). None means unbounded."""

    after: datetime | None = None
    until: datetime | None = None

    def contains(self, column: str = "created_date") -> Column:
        """Return whether the timestamp is in this period; false, not null, for a null timestamp."""
        timestamp = F.col(column)
        in_period = timestamp.isNotNull()
        if self.after is not None:
            in_period &= timestamp > timestamp_ntz_literal(self.after)
        if self.until is not None:
            in_period &= timestamp <= timestamp_ntz_literal(self.until)
        return in_period

    def select(self, purchases: DataFrame) -> DataFrame:
        """Filter purchases to this period, with partition pruning for month-partitioned tables."""
        if MONTH_COLUMN in purchases.columns:
            month = F.col(MONTH_COLUMN)
            if self.after is not None:
                purchases = purchases.filter(month >= self.after.date().replace(day=1))
            if self.until is not None:
                purchases = purchases.filter(month <= self.until.date())
        return purchases.filter(self.contains())


ALL_TIME = Period()


@dataclass(frozen=True)
class Cutoffs:
    """Boundaries of the time-based splits.

    Training takes features from ``hist`` and labels from ``recent``; serving uses ``val``.
    """

    hist_end: datetime = HIST_END
    recent_end: datetime = RECENT_END

    def __post_init__(self) -> None:
        if self.hist_end > self.recent_end:
            raise ValueError(
                f"hist_end {self.hist_end} lies after recent_end {self.recent_end}"
            )

    @property
    def hist(self) -> Period:
        return Period(until=self.hist_end)

    @property
    def recent(self) -> Period:
        return Period(self.hist_end, self.recent_end)

    @property
    def val(self) -> Period:
        return Period(after=self.recent_end)

    @property
    def since_hist(self) -> Period:
        """The candidate selector's training period: ``recent`` and ``val`` combined."""
        return Period(after=self.hist_end)

    @property
    def splits(self) -> dict[str, Period]:
        return {"hist": self.hist, "recent": self.recent, "val": self.val}


CUTOFFS = Cutoffs()
