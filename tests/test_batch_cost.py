"""Test that micro-batch cost scales with batch size rather than state size."""

import json
import subprocess
import sys
from pathlib import Path

STATEFUL_JOBS = [
    "batch_op_counts",
    "decode_topics",
    "order_upsert_feed",
    "stream_enrich_lines",
    "stream_match_lines_to_orders",
    "stream_order_change_bursts",
    "stream_order_documents",
    "stream_product_sales",
    "stream_sliding_order_intake",
    "stream_status_counts",
    "stream_stockout_alerts",
]


def test_rows_read_stay_bounded_at_10x_state_with_late_rows_and_hot_key(tmp_path):
    command = [sys.executable, "-m", "tests.batch_cost", str(tmp_path), *STATEFUL_JOBS]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=1200,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    rows_read = json.loads(result.stdout.splitlines()[-1])
    assert {
        name: counts
        for name, counts in rows_read.items()
        if not 2000 < counts[1] < 1.5 * counts[0]
    } == {}
