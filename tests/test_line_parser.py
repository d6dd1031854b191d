"""The raw-line parser against a plain Python statement of its rules, on random made-up lines."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.sources.lines import FIELDS, REQUIRED, classify_lines

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
NAMES = [n for n, _ in FIELDS]


def _number(token: str, dtype: str):
    """(ok, value) for a trimmed token under the parser's rules."""
    if token == "":
        return True, None
    if dtype == "double":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", token):
            return False, None
        v = float(token)
        return (math.isfinite(v), v)
    if not re.fullmatch(r"-?[0-9]+", token):
        return False, None
    v = int(token)
    lo, hi = INT_RANGES[dtype]
    return (lo <= v <= hi, v)


def reference(line: str):
    body = line[:-1] if line.endswith("\r") else line
    fields = body.split(",")
    first = fields[0].strip(" \t")
    if "job ID" in line and not re.fullmatch(r"-?[0-9]+", first):
        return ("header", None)
    if len(fields) != len(FIELDS):
        return ("quarantined", "field_count")
    if any(fields[NAMES.index(n)].strip(" \t") == "" for n in REQUIRED):
        return ("quarantined", "missing_required")
    for (name, dtype), raw in zip(FIELDS, fields):
        if dtype != "string" and not _number(raw.strip(" \t"), dtype)[0]:
            return ("quarantined", "bad_number")
    return ("accepted", None)


# Made-up tokens for random test lines, including the kinds of dirt seen in raw files.
TOKENS = ["0", "7", "-3", "12", " 5", "5\t", "1.5", "2e-3", ".5", "1.", "NaN", "inf", "1e999", "null", "-",
          "", "１２", "99999999999", "9223372036854775808", "x", "job ID", "a b", '"q', "0.25"]
# Lines drawn per column from tokens valid for that column, so that accepted lines are common.
VALID = {
    "int": ["0", "7", "12", " 5", "5\t", "-1", ""],
    "bigint": ["0", "6000093865", " 42", "-7", ""],
    "double": ["0.5", "2e-3", ".5", "1.", "+0.25", ""],
    "string": ["u", "", " x ", "a\tb", "user time"],
}
valid_line = st.tuples(*[st.sampled_from(VALID[t]) for _, t in FIELDS]).map(list)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.one_of(
                valid_line,
                st.lists(st.sampled_from(TOKENS), min_size=12, max_size=14),
            ),
            st.booleans(),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_parser_matches_reference(spark, made):
    lines = [(",".join(tokens) + ("\r" if cr else "")) for tokens, cr in made]
    df = spark.createDataFrame(
        [("f", i, ln) for i, ln in enumerate(lines)], "file_name string, line_no bigint, line string"
    )
    got = {r.line_no: r for r in classify_lines(df).collect()}
    for i, ln in enumerate(lines):
        outcome, reason = reference(ln)
        assert (got[i].outcome, got[i].reason) == (outcome, reason), ln
        if outcome == "accepted":
            fields = (ln[:-1] if ln.endswith("\r") else ln).split(",")
            for (name, dtype), raw in zip(FIELDS, fields):
                want = (raw if raw != "" else None) if dtype == "string" else _number(raw.strip(" \t"), dtype)[1]
                assert getattr(got[i], name) == want, (ln, name)


def test_random_lines_reach_every_outcome():
    outcomes = set()
    for line in ["0,,1,2,,1,u,0,1,0.5,0.5,0,0", "0,,1,2", "0,,,2,,1,u,0,1,0.5,0.5,0,0", "0,,1,2,,1,u,0,1,x,0.5,0,0",
                 "time,job ID"]:
        outcomes.add(reference(line))
    assert outcomes == {("accepted", None), ("quarantined", "field_count"), ("quarantined", "missing_required"),
                        ("quarantined", "bad_number"), ("header", None)}
