"""Delivery paths in the feed's Hive-style layout: ``<root>/<table>/client=<c>/file_date=<d>``."""

from __future__ import annotations

import re

_FORBIDDEN = re.compile(r"[/\\*?\[\]{}=,\s]|^\.+$")


def check_partition_value(name: str, value: str) -> str:
    """Reject values that could widen an overwrite: empty text, separators, globs, dots."""
    if value is None or value == "" or _FORBIDDEN.search(value):
        raise ValueError(f"unsafe {name} for a delivery path: {value!r}")
    return value


def delivery_path(root: str, table: str | None, client: str, file_date: str) -> str:
    check_partition_value("client", client)
    check_partition_value("file_date", file_date)
    base = root.rstrip("/") if table is None else f"{root.rstrip('/')}/{table}"
    return f"{base}/client={client}/file_date={file_date}"
