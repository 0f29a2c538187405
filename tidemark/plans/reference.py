"""Reference SQL for queries whose result plain SQL can state.

Each query's SQL is a ``.sql`` file in ``sql/`` named after the query. Files
starting with ``_`` are shared common-table-expression blocks; a query lists
the blocks it builds on. The SQL reads the landing tables by name
(``landing_files``, ``movement_rows``, ``coherence_rules``) and is written in
a portable dialect so that an independent engine can run it as a cross-check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_STAGED = ["_manifest", "_loaded_batch", "_staged"]
_CURRENT = [*_STAGED, "_current_rows"]
_OUTCOMES = [*_STAGED, "_consecutive_outcomes"]
# The continuous ingest loads, for each id, the file that lands first.
_STREAM_STAGED = ["_manifest", "_loaded_stream", "_staged"]

# Which shared blocks each query's SQL builds on; queries not listed read the
# landing tables directly.
PRELUDES: dict[str, list[str]] = {
    "change_summary": _OUTCOMES,
    "report_changes": _OUTCOMES,
    "incremental_ingest": _OUTCOMES,
    "streaming_snapshot_ingest": [*_STREAM_STAGED, "_consecutive_outcomes"],
    "check_balance": _OUTCOMES,
    "outcome_by_product": _OUTCOMES,
    "late_arrivals": _OUTCOMES,
    "top_corrected_customers": _OUTCOMES,
    "ambiguity_hotspots": _OUTCOMES,
    "compare_snapshots": [*_STAGED, "_first_last_compare"],
    "snapshot_manifest": _STAGED,
    "replay_check": _STAGED,
    "order_check": _STAGED,
    "raw_ingest": _STAGED,
    "report_snapshots": _STAGED,
    "stage_snapshot": _STAGED,
    "quality_flags": _STAGED,
    "check_stage_count": _STAGED,
    "check_current_count": _STAGED,
    "check_multiset_equal": _STAGED,
    "restart_after_stop": _STAGED,
    "report_quality": _STAGED,
    "streaming_quality_monitor": _STREAM_STAGED,
    "quality_trend": _STAGED,
    "unmapped_values": _STAGED,
    "customer_flows_by_snapshot": _STAGED,
    "product_report_as_of": _STAGED,
    "report_sign_by_direction": _CURRENT,
    "report_by_product": _CURRENT,
    "report_by_fund": _CURRENT,
    "report_by_month": _CURRENT,
    "report_concentration": _CURRENT,
    "report_recent_dates": _CURRENT,
    "profile_coherence": _CURRENT,
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _strip_comments(block: str) -> str:
    return "\n".join(line for line in block.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The complete SQL text of one query."""
    blocks = [_strip_comments(_read(p)) for p in PRELUDES.get(name, [])]
    body = _read(name)
    if blocks:
        return "WITH " + ",\n".join(blocks) + "\n" + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
