"""Fault injection helpers for interrupting a job mid-write."""

from contextlib import contextmanager
from unittest.mock import patch

from furrow.sources.stored import StoredTable


class SimulatedInterrupt(Exception):
    """Raised by tests to simulate a job interruption."""


@contextmanager
def stopping_at(table: str):
    """Make writes to `table` in this context fail, leaving data files but no _SUCCESS marker."""
    original_save = StoredTable._save

    def save_or_interrupt(self, writer, folder):
        if not self.path.endswith(f"/{table}"):
            return original_save(self, writer, folder)
        no_marker_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        no_marker_writer.mode("append").parquet(folder)
        raise SimulatedInterrupt(f"stopped while writing {table}")

    with patch.object(StoredTable, "_save", save_or_interrupt):
        yield
