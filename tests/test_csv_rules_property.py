"""CSV line validation against a direct Python reading of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sheaf.operators import csvlines
from sheaf.plans import ingest

INT32 = (-2**31, 2**31 - 1)


def _fields(line: str):
    """Split a line into field values, or None when quoting is malformed."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            value = "".join(buf)
            i = j
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            value = line[i:j]
            i = j
        out.append(value or None)
        if i == n:
            return out
        if line[i] != ",":
            return None
        i += 1


def _expected(line: str):
    if line == "":
        return ("empty", None)
    fields = _fields(line)
    if fields is None or len(fields) != 5:
        return ("quarantined", None)
    typed = []
    for k, v in enumerate(fields):
        if k in (1, 2, 3):
            if v is not None and not (re.fullmatch(r"-?[0-9]+", v) and INT32[0] <= int(v) <= INT32[1]):
                return ("quarantined", None)
            typed.append(None if v is None else int(v))
        else:
            typed.append(v)
    return ("valid", tuple(typed))


PIECES = ['"', '""', ",", "a", "b c", "1", "-", "-7", "42", " 3", "2147483648", "2147483647",
          "-2147483648", '"x,y"', '"q""r"', "é", ""]
line_strategy = st.one_of(
    st.lists(st.sampled_from(PIECES), max_size=9).map("".join),
    st.lists(st.sampled_from(['', 'Ann', '"Lee, Jo"', '"B ""J"""', '7', '-3', '4.5', ' 9', '"12"']),
             min_size=4, max_size=6).map(",".join),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line_strategy, min_size=1, max_size=30))
def test_classifier_matches_direct_reading(spark, lines):
    rows = [("f.csv", 1, "Name,Age,Experience,Salary,Dept")]
    rows += [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    got = {r.line_no: (r.status, None if r.status != "valid" else
                       (r.Name, r.Age, r.Experience, r.Salary, r.Dept))
           for r in csvlines.classify_lines(df, ingest.STAFF_CSV_SCHEMA).collect()}
    want = {i + 2: _expected(line) for i, line in enumerate(lines)}
    assert got == want
