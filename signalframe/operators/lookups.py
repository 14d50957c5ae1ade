"""Range and as-of joins of requests or predictions against daily fund data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from signalframe.functions.text import day
from signalframe.functions.windows import Series
from signalframe.operators.relational import spread, with_columns
from signalframe.operators.skew import salted_join

# Kept low because each request can fan out to a fund's entire price history.
_REQUESTS_PER_SALT = 50


def join_requested_ranges(
    requests: DataFrame, prices: DataFrame, default_start: date
) -> DataFrame:
    """Join each request to the ``prices`` in its inclusive date range. The end date defaults to the request date."""
    ranges = requests.selectExpr(
        "request_id",
        "fund_id",
        f"coalesce(start_date, {day(default_start)}) AS first_day",
        "coalesce(end_date, CAST(requested_at AS DATE)) AS last_day",
    ).filter("fund_id IS NOT NULL AND first_day <= last_day")
    joined = salted_join(
        ranges, prices, ["fund_id"], "request_id", rows_per_salt=_REQUESTS_PER_SALT
    )
    return joined.filter("price_date BETWEEN first_day AND last_day").select(
        "request_id", *prices.columns
    )


def join_as_of(
    events: DataFrame,
    daily: DataFrame,
    id_column: str,
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``price_date`` and ``columns`` from the fund's latest daily row on or before each event's date, if any.

    The lookup runs on distinct event dates, so its size is bounded by the number of days regardless of event volume.
    """
    dated_events = with_columns(events, {"_day": f"CAST({time_column} AS DATE)"})
    lookup_keys = spread(dated_events.select("fund_id", "_day").distinct()).selectExpr(
        "*", "true AS asked"
    )
    daily_values = daily.selectExpr(
        "fund_id",
        "price_date AS _day",
        "false AS asked",
        f"struct(price_date, {', '.join(columns)}) AS in_force",
    )
    timeline = with_columns(
        daily_values.unionByName(lookup_keys, allowMissingColumns=True),
        {"in_force": Series(order=("_day", "asked")).forward_fill("in_force")},
    )
    lookup = timeline.filter("asked").select("fund_id", "_day", "in_force.*")
    return salted_join(
        dated_events, lookup, ["fund_id", "_day"], id_column, "left"
    ).drop("_day")
