"""Reports are written from the stores' daily lists, ranked once, not from the facts again."""

import pytest

from shelfrank.plans import runs
from shelfrank.sinks.tables import ReportFolders


@pytest.fixture
def read_by_reports(monkeypatch):
    """The files that the written reports were read from."""
    found = []
    for name in ("write", "write_days"):
        plain = getattr(ReportFolders, name)

        def noting(self, kind, rows, *rest, plain=plain):
            found.extend(rows.inputFiles())
            return plain(self, kind, rows, *rest)

        monkeypatch.setattr(ReportFolders, name, noting)
    return found


def test_history_rebuild_ranks_once(spark, sf_tiny, read_by_reports):
    assert runs.backfill_daily_reports(spark, sf_tiny).count()
    assert read_by_reports and not [path for path in read_by_reports if "/facts/" in path]
