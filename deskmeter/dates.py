"""Default values for the date parameters of reports and jobs.

Defaults are relative to the run time, so open intervals are measured up to now. To reproduce the results of a past
extract, pin the dates once instead of passing them to every call.
"""

from datetime import UTC, datetime, timedelta

# Offset subtracted from `as_of` for each date that is neither passed explicitly nor pinned.
_DEFAULT_DATE_OFFSETS = {
    "views_as_of": timedelta(0),
    "state_at": timedelta(0),
    "forecast_from": timedelta(0),
    "first_sync": timedelta(0),
    "training_end": timedelta(days=90),
}


class RunDates:
    """Resolves UTC run dates in order of precedence: explicit override, pinned value, current time."""

    def __init__(self):
        self._pinned: dict[str, datetime] = {}

    def pin(self, **dates: datetime) -> None:
        """Pin `as_of` or other dates for all subsequent calls in this process."""
        unknown = dates.keys() - {"as_of", *_DEFAULT_DATE_OFFSETS}
        if unknown:
            raise ValueError(f"unknown dates: {sorted(unknown)}")
        self._pinned |= dates

    def as_of(self, override: datetime | None = None) -> datetime:
        """Return the cutoff timestamp used to close open intervals."""
        return (
            override
            or self._pinned.get("as_of")
            or datetime.now(UTC).replace(tzinfo=None, microsecond=0)
        )

    def get(
        self, name: str, override: datetime | None = None, as_of: datetime | None = None
    ) -> datetime:
        """Resolve the named date, falling back to `as_of` minus its default offset."""
        return (
            override
            or self._pinned.get(name)
            or self.as_of(as_of) - _DEFAULT_DATE_OFFSETS[name]
        )


run_dates = RunDates()
