"""Tests for successive daily refresh runs over synthetic payloads in a landing directory."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from signalframe.plans import refresh
from signalframe.sources.workspace import Workspace
from tests.support.rows import write_tables

ALWAYS_BUY_MODEL = (1, "production", datetime(2023, 1, 1), 0.0, [])


def write_payload(data_dir, index, fund, prices, status=200):
    points = [
        {"label": f"Jan {day}, 2024", "y": price} for day, price in prices.items()
    ]
    metadata = {
        "payload_id": index,
        "fund_id": fund,
        "fetched_at": f"2024-02-0{index}T06:00:00",
        "http_status": status,
    }
    Path(data_dir, "price_payloads").mkdir(exist_ok=True)
    body = json.dumps({"data_point": points})
    Path(data_dir, "price_payloads", f"{index}.json").write_text(
        json.dumps(metadata | {"body": body})
    )


def test_refresh_ingests_only_new_files_and_reports_changes(
    spark, tmp_path, workspace, monkeypatch
):
    data_dir = write_tables(tmp_path, {"model_registry": [ALWAYS_BUY_MODEL]})
    original_record = Workspace.record

    def run_refresh():
        return sorted(refresh.daily_refresh(spark, data_dir, workspace.root).collect())

    def fail_on_report_write(self, df, name, **partition):
        if name == "reports":
            raise OSError("stopped")
        return original_record(self, df, name, **partition)

    def list_data_files():
        return set(Path(workspace.root).glob("daily_refresh/current_*/**/part-*"))

    write_payload(data_dir, 1, fund=7, prices={5: 1.0, 8: 1.1, 32: 9.9})
    write_payload(data_dir, 2, fund=8, prices={5: 1.0}, status=500)
    empty_stats = (0, 0, 0, 0, 0, 0, None, None, None)
    assert run_refresh() == [
        (1, 7, 1, 0, 2, 1, 2, 2, 0, 0, date(2024, 1, 8), 0, 0.5),
        (1, 8, 1, 1, *empty_stats),
    ]

    # Backfill an earlier date, which becomes the month's first price date, and retract an existing price.
    write_payload(data_dir, 3, fund=7, prices={4: 1.0, 8: None})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Workspace, "record", fail_on_report_write)
        run_refresh()
    write_payload(data_dir, 4, fund=9, prices={9: 2.0})
    assert run_refresh() == [
        (2, 7, 1, 0, 3, 1, 3, 1, 1, 1, date(2024, 1, 8), 0, 0.5),
        (2, 8, 0, 0, *empty_stats),
    ]

    files_before = list_data_files()
    assert run_refresh()[2] == (3, 9, 1, 0, 1, 1, 1, 1, 0, 0, date(2024, 1, 9), 1, 0.5)
    assert {
        spark.read.parquet(str(file)).first().fund_id
        for file in list_data_files() - files_before
    } == {9}

    files_before = list_data_files()
    assert run_refresh()[0] == (4, 7, 0, 0, 3, 1, 3, 0, 0, 0, date(2024, 1, 8), 0, 0.5)
    assert list_data_files() == files_before
    tables = ("reports", "rejected_payloads", "unreadable_points")
    assert [workspace.load(f"daily_refresh/{name}").count() for name in tables] == [
        10,
        1,
        1,
    ]
