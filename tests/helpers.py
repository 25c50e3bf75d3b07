"""Builders of small delivered files and tables for the tests."""

from __future__ import annotations

import csv
import os

from caregrid.entities import entity


def write_delivery(landing: str, feed: str, batch_id: str, rows: list[list[str]], name: str = "part-0000.csv"):
    """Write one delivered file: a header of the feed's columns, then ``rows`` as given (text cells)."""
    spec = entity(feed)
    folder = os.path.join(landing, feed, f"batch_id={batch_id}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow([f.raw.upper() for f in spec.fields])
        for r in rows:
            w.writerow(r)
    return folder


def patient_row(pid: str, **kw) -> list[str]:
    """A patients row with the given id and named cells; other cells empty."""
    spec = entity("patients")
    cells = {f.raw: "" for f in spec.fields}
    cells["id"] = pid
    cells.update({k: str(v) for k, v in kw.items()})
    return [cells[f.raw] for f in spec.fields]


def row(feed: str, **kw) -> list[str]:
    spec = entity(feed)
    cells = {f.raw: "" for f in spec.fields}
    cells.update({k: str(v) for k, v in kw.items()})
    return [cells[f.raw] for f in spec.fields]
