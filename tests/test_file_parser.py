"""The dropped-file line parser against a plain-Python statement of its rules,
on generated lines.  The lines are made up for the test and deliberately
include malformed pieces."""

from __future__ import annotations

import datetime as dt
import random
import re

from supplier_mart.sources import lineitem_files as LF

INTS = ["1", "42", "+7", "-3", "007", "", "x1", "1.5", " 5", "9223372036854775808",
        "2147483648", "12"]
DECS = ["1", "1.5", ".5", "1.", "-0.25", "+3.10", "", "abc", "1e5", "1,5", "--1"]
DATES = ["2024-02-29", "2023-02-29", "2023-12-31", "2023-13-01", "2023-1-05", "",
         "17/03/2024", "2024-04-31", "1999-01-01"]
TEXT = ["N", "O", " air", "RAIL ", "", "x|y", "Grüße"]


def reference(line: str):
    """The validation rules, written directly in Python."""
    s = line[:-1] if line.endswith("\r") else line
    p = s.split("|")
    if len(p) != 17 or p[16] != "":
        return "field_count"
    if any(x == "" for x in p[:4]):
        return "missing_key"
    limits = [2**63, 2**63, 2**63, 2**31]
    for x, lim in zip(p[:4], limits):
        if not re.fullmatch(r"[+-]?[0-9]+", x) or not -lim <= int(x) < lim:
            return "bad_number"
    for x in p[4:8]:
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", x):
            return "bad_number"

    def is_date(x):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
            return False
        try:
            dt.date.fromisoformat(x)
            return True
        except ValueError:
            return False

    if not (is_date(p[10]) and is_date(p[11]) and (p[12] == "" or is_date(p[12]))):
        return "bad_date"
    return None


def generated_lines(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    pools = [INTS] * 4 + [DECS] * 4 + [TEXT] * 2 + [DATES] * 3 + [TEXT] * 3
    out = []
    for _ in range(n):
        pieces = [rnd.choice(pool) for pool in pools]
        if rnd.random() < 0.5:
            # mostly well-formed lines, so the valid path is exercised too
            pieces[:4] = [str(rnd.randint(1, 10**6)) for _ in range(4)]
            pieces[4:8] = [f"{rnd.uniform(0, 100):.2f}" for _ in range(4)]
            pieces[10:13] = [rnd.choice(DATES[:3] + DATES[-1:]) for _ in range(3)]
        out.append("|".join(pieces) + rnd.choice(["|", "|", "|", "", "||"])
                   + rnd.choice(["", "", "\r"]))
    return out


def test_parser_matches_rules(spark):
    batch = generated_lines(11, 2000)
    rows = [("f", dt.datetime(2024, 1, 1), i, line) for i, line in enumerate(batch)]
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, "
                                     "line_no int, line string")
    got = {r.line_no: r for r in LF.parse_lines(df).collect()}
    for i, line in enumerate(batch):
        want = reference(line)
        assert got[i].reason == want, (line, got[i].reason, want)
        if want is None:
            p = (line[:-1] if line.endswith("\r") else line).split("|")
            assert got[i].l_orderkey == int(p[0]) and got[i].l_linenumber == int(p[3])
            assert got[i].l_quantity == float(p[4])
            assert got[i].l_shipdate == dt.date.fromisoformat(p[10])
            assert got[i].l_receiptdate == (dt.date.fromisoformat(p[12]) if p[12] else None)
            assert got[i].l_shipmode == p[14] and got[i].l_comment == p[15]
