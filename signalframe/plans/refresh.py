"""Incremental refresh of prices, signals and predictions from payload files in a landing directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.config import DEFAULTS, IngestionConfig, Settings
from signalframe.models.linear import get_production_model
from signalframe.operators.history import (
    DAY_KEY,
    POINT_PRECEDENCE,
    PRICE_COLUMNS,
    filter_points_in_range,
    get_undated_fetches,
)
from signalframe.operators.relational import aggregate
from signalframe.sources import payloads
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.tables import SOURCE_FILE_EXPR, read_table
from signalframe.sources.workspace import Workspace, cached
from signalframe.stores import DerivedTable

_REPORTS, _TAKEN_FILES = "reports", "taken_files"

_PAYLOAD_AGGS = {"n_payloads": "count(*)", "n_rejected": "count_if(status <> 'ok')"}
_TOTAL_AGGS = {
    "n_signals": "count(buy)",
    "n_buys": "count_if(buy = 1)",
    "n_predicted_buys": "count_if(predicted = 1)",
}
_CHANGE_AGGS = {
    "n_new_days": "count_if(old IS NULL)",
    "n_revised": "count_if(old IS NOT NULL AND NOT old.navpu_value <=> navpu_value)",
    "n_overturned": "count_if(old.buy <> buy OR old.buy_reason <> buy_reason)",
}
_LATEST_AGGS = {"last_date": "max(price_date)"} | {
    name: f"max_by({name}, price_date)" for name in ("buy", "probability")
}


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    landing_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest payload files added since the last run and update the stored prices, signals and predictions.

    Files are read from ``landing_dir``, which defaults to ``price_payloads`` under ``data_dir``. Only funds with price
    changes are recomputed. The result is also appended to the reports table and has one row for every fund that has
    ever had a payload. If a run is interrupted, the next call resumes it with the same files.
    """
    workspace = Workspace(spark, output_dir).folder("daily_refresh")
    run_number = len(workspace.finished(f"{_REPORTS}/*")) + 1
    prices = KeyedTable(workspace, "current_prices", DAY_KEY)
    new_payloads = _read_new_payloads(
        workspace, landing_dir or f"{data_dir}/price_payloads", run_number
    )
    payload_counts = _ingest_payloads(
        new_payloads, prices, run_number, settings.ingestion
    )

    model = get_production_model(read_table(spark, data_dir, "model_registry"))
    derived_tables = DerivedTable.of_signals(
        prices, settings.rules
    ), DerivedTable.of_predictions(prices, model)
    for table in derived_tables:
        table.refresh()
    report = _build_report(
        run_number, payload_counts, *(derived.table for derived in derived_tables)
    )
    return workspace.record(report, _REPORTS, run_number=run_number).selectExpr(
        f"{run_number} AS run_number", "*"
    )


def _read_new_payloads(
    workspace: Workspace, landing_dir: str, run_number: int
) -> DataFrame:
    """Read payloads from files not processed by an earlier run. Spark pushes the filter down to the file listing."""

    def list_unprocessed_files() -> DataFrame:
        listing = workspace.spark.read.load(
            landing_dir, "binaryFile", recursiveFileLookup=True
        )
        files = listing.selectExpr(f"{SOURCE_FILE_EXPR} AS file")
        if run_number == 1:
            return files
        return files.join(
            workspace.load(_TAKEN_FILES).filter(f"run_number < {run_number}"),
            "file",
            "left_anti",
        )

    files = [
        row.file
        for row in workspace.save_once(
            f"{_TAKEN_FILES}/run_number={run_number}", list_unprocessed_files
        ).collect()
    ]
    all_payloads = payloads.read_payloads(
        workspace.spark.read.option("recursiveFileLookup", True), landing_dir
    )
    return all_payloads.filter(F.expr(SOURCE_FILE_EXPR).isin(files))


def _ingest_payloads(
    new_payloads: DataFrame,
    prices: KeyedTable,
    run_number: int,
    config: IngestionConfig,
) -> DataFrame:
    """Merge valid price points into ``prices``, quarantine invalid records, and return payload counts per fund."""
    workspace = prices.workspace
    with cached(payloads.parse_payloads(new_payloads)) as parsed:
        workspace.record(
            payloads.rejected_payloads(parsed),
            "rejected_payloads",
            run_number=run_number,
        )
        with cached(
            payloads.add_price_date(payloads.raw_prices(parsed).drop("date_text"))
        ) as points:
            workspace.record(
                get_undated_fetches(points), "unreadable_points", run_number=run_number
            )
            prices.merge(
                filter_points_in_range(points, config).select(
                    *PRICE_COLUMNS, *POINT_PRECEDENCE
                ),
                POINT_PRECEDENCE,
            )
        return workspace.record(
            aggregate(parsed, ["fund_id"], _PAYLOAD_AGGS),
            "deliveries",
            run_number=run_number,
        )


def _build_report(
    run_number: int,
    payload_counts: DataFrame,
    signals: KeyedTable,
    predictions: KeyedTable,
) -> DataFrame:
    """Build the per-fund refresh report and upsert the totals into ``fund_status``.

    Totals are persisted so that only affected funds need to be re-aggregated. The table's properties also track the
    versions of the signal and prediction tables at the start and end of the run.
    """
    status_table = KeyedTable(signals.workspace, "fund_status", ["fund_id"])
    checkpoint = status_table.properties() or {"run": 0, "ended_with": [-1, -1]}
    start_versions = checkpoint[
        "began_with" if checkpoint["run"] == run_number else "ended_with"
    ]
    changed_signals = signals.changes_after(start_versions[0])
    changed_predictions = predictions.changes_after(start_versions[1])

    affected_funds = reduce(
        DataFrame.union,
        (
            df.select("fund_id")
            for df in (payload_counts, changed_signals, changed_predictions)
        ),
    ).distinct()
    fund_signals = affected_funds.join(
        signals.read(buckets_of=affected_funds), "fund_id", "left"
    )
    totals = aggregate(
        fund_signals.join(predictions.read(buckets_of=affected_funds), DAY_KEY, "left"),
        ["fund_id"],
        _TOTAL_AGGS | _LATEST_AGGS,
    )
    end_versions = [signals.version(), predictions.version()]
    status_table.upsert(
        totals,
        {"run": run_number, "began_with": start_versions, "ended_with": end_versions},
    )

    previous_signals = (
        signals.read(buckets_of=changed_signals, as_of=start_versions[0])
        if run_number > 1
        else changed_signals.filter("false")
    )
    previous_values = previous_signals.selectExpr(
        *DAY_KEY, "(navpu_value, buy, buy_reason) AS old"
    )
    change_counts = aggregate(
        changed_signals.join(previous_values, DAY_KEY, "left"),
        ["fund_id"],
        _CHANGE_AGGS,
    )
    report = (
        status_table.read()
        .join(payload_counts, "fund_id", "left")
        .join(change_counts, "fund_id", "left")
    )
    return report.fillna(0, [*_PAYLOAD_AGGS, *_CHANGE_AGGS]).select(
        "fund_id", *_PAYLOAD_AGGS, *_TOTAL_AGGS, *_CHANGE_AGGS, *_LATEST_AGGS
    )
