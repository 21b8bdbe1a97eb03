"""Small landing zones built in memory for tests.

Institution names, codes and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerlake.sources.landing import Landing

DELIVERY_SCHEMA = "delivery_id bigint, file_path string, received_at timestamp"
LINE_SCHEMA = "line_id bigint, delivery_id bigint, line_no int, line string"


def table_of(path: str) -> str:
    if path.startswith("catalog/ACCOUNT_CLASS"):
        return "classification_line"
    if path.startswith("catalog/") or path.endswith("ROSTER.TXT"):
        return "catalog_line"
    if path.endswith("CHART-ACCOUNTS.TXT"):
        return "chart_line"
    return "statement_line"


def make_landing(spark, files) -> Landing:
    """``files``: (delivery_id, path, received_at or day offset, [lines])."""
    deliveries, lines = [], {t: [] for t in ("statement_line", "chart_line", "classification_line",
                                             "catalog_line")}
    line_id = 1
    for delivery_id, path, received, text_lines in files:
        if isinstance(received, int):
            received = dt.datetime(2023, 1, 1) + dt.timedelta(days=received)
        deliveries.append((delivery_id, path, received))
        for i, text in enumerate(text_lines):
            lines[table_of(path)].append((line_id, delivery_id, 10 * (i + 1), text))
            line_id += 1
    frames = {t: spark.createDataFrame(rows, LINE_SCHEMA) for t, rows in lines.items()}
    return Landing(spark.createDataFrame(deliveries, DELIVERY_SCHEMA), **frames)


def b1_line(account: str, *amounts: str) -> str:
    return "\t".join([account, *amounts])


def money(units: int, cents: int = 0, negative: bool = False) -> str:
    return f"{'-' if negative else ' '}{units:013d},{cents:02d}"
