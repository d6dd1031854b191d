"""Guards on the library source for patterns its design rules out."""

from __future__ import annotations

import pathlib
import re

import pytest

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "fleetlens"
SOURCES = sorted(p for p in LIBRARY.rglob("*.py") if "llm" not in p.parts)

FORBIDDEN = {
    r"\.localCheckpoint\(": "lineage is cut with reliable checkpoints or written tables",
    r"mode\(\s*[\"']overwrite[\"']\s*\)": "writes add new versions and never replace earlier output",
    r"\b(pandas_udf|udf)\s*\(|@F\.udf|@udf": "analyses stay in built-in expressions",
    r"\.collect\(\)|\.toPandas\(|\.toLocalIterator\(": "no table passes through the driver",
    r"\.cache\(\)|\.persist\(": "callers decide what to cache",
}


@pytest.mark.parametrize("pattern", sorted(FORBIDDEN))
def test_library_avoids(pattern):
    hits = [f"{p.relative_to(LIBRARY)}:{i}" for p in SOURCES for i, line in enumerate(p.read_text().splitlines(), 1)
            if re.search(pattern, line)]
    assert not hits, f"{FORBIDDEN[pattern]}: {hits}"


def test_every_query_module_has_sql_beside_it():
    plans = LIBRARY / "plans"
    for module in ["machines", "workload", "evictions", "resources"]:
        assert (plans / f"{module}.py").exists() and (plans / f"{module}_sql.py").exists()
