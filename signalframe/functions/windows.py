"""Window expressions over price series. Offsets and frames are measured in rows, not calendar days."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Series:
    """Column layout of a table of price series.

    ``keys`` are the partition columns that identify a series. ``order`` must sort each series without ties and start
    with its date or timestamp column. The ``price`` column must be finite or null.
    """

    keys: tuple[str, ...] = ("fund_id",)
    order: tuple[str, ...] = ("price_date",)
    price: str = "navpu_value"

    @property
    def time(self) -> str:
        return self.order[0]

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, *self.order)

    def split_by(self, *columns: str) -> "Series":
        """Return a copy with ``columns`` added to the partition keys."""
        return replace(self, keys=(*self.keys, *columns))

    def row_index(self) -> str:
        """Return the zero-based row index within the series."""
        return f"(bigint(row_number() {self._over()}) - 1)"

    def lag(self, value: str, offset: int = 1, default: str = "NULL") -> str:
        return f"lag({value}, {offset}, {default}) {self._over()}"

    def lead(self, value: str, offset: int = 1) -> str:
        return f"lead({value}, {offset}) {self._over()}"

    def trailing(self, aggregate: str, window_size: int) -> str:
        """Apply ``aggregate`` over the current row and up to ``window_size - 1`` preceding rows."""
        return f"{aggregate} {self._over(f'ROWS {window_size - 1} PRECEDING')}"

    def running(self, aggregate: str) -> str:
        """Apply ``aggregate`` over the current row and all preceding rows."""
        return f"{aggregate} {self._over('ROWS UNBOUNDED PRECEDING')}"

    def through_ties(self, aggregate: str) -> str:
        """Like ``running``, but for a non-unique ordering: the RANGE frame includes rows tied with the current row."""
        return f"{aggregate} {self._over('RANGE UNBOUNDED PRECEDING')}"

    def overall(self, aggregate: str) -> str:
        """Apply ``aggregate`` over the whole series, keeping ORDER BY to share a pass with other window expressions."""
        return f"{aggregate} {self._over('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"

    def forward_fill(self, value: str) -> str:
        """Return the last non-null ``value`` at or before the current row."""
        return self.running(f"last({value}, true)")

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)} {frame})"


DAILY = Series()
TICKS = Series(order=("quoted_at", "tick_id"), price="price")
