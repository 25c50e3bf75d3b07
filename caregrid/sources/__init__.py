"""Scans and sinks: delivered feed files and warehouse tables."""

from caregrid.sources.feeds import (
    CSV_OPTIONS,
    delivery_dir,
    feed_dir,
    list_deliveries,
    read_deliveries,
    read_typed_csv,
)
from caregrid.sources.tables import LAYERS, Warehouse

__all__ = [
    "CSV_OPTIONS",
    "LAYERS",
    "Warehouse",
    "delivery_dir",
    "feed_dir",
    "list_deliveries",
    "read_deliveries",
    "read_typed_csv",
]
