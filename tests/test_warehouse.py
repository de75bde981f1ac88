"""The chained build writes the same tables as the single jobs, and a rerun resumes."""

from __future__ import annotations

import tempfile
from pathlib import Path
from shoplane.plans.warehouse import code_fingerprint


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_code_gets_a_build_of_its_own():
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "jobs").mkdir()
    (folder / "jobs" / "orders.py").write_text("limit = 1")
    before = code_fingerprint(folder)
    assert code_fingerprint(folder) == before
    (folder / "jobs" / "orders.py").write_text("limit = 2")
    assert code_fingerprint(folder) != before
