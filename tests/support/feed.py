"""Builders for synthetic order feed lines."""

from __future__ import annotations

import json


def make_feed_line(
    line_id: int, target: str, payload: str | None, batch: int = 1
) -> dict:
    return {"line_id": line_id, "batch_id": batch, "target": target, "line": payload}


def make_order_line(line_id: int, order_id: str, batch: int = 1, **fields) -> dict:
    record = {"id": order_id, "ordered_at": "2025-06-09T17:00:43", **fields}
    return make_feed_line(line_id, "orders", json.dumps(record), batch)


def make_item_line(
    line_id: int, item_id: str, order_id: str, sku: str = "p1", batch: int = 1
) -> dict:
    record = {"id": item_id, "order_id": order_id, "sku": sku}
    return make_feed_line(line_id, "items", json.dumps(record), batch)
