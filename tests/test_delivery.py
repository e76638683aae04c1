"""Delivery reports against SQL, plain Python and exact counts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import assert_same_rows
from supplier_mart.operators.delivery import late_hotspots, lateness_periods


def rows(df):
    return [tuple(r) for r in df.collect()]


def shipped(spark, weekly: dict[int, list[tuple[int, int]]]):
    """Lines of suppliers with so many lines, and late ones, in each week from 2023-01-02."""
    promised = dt.date(2024, 1, 1)
    lines = [(supplier, dt.date(2023, 1, 2) + dt.timedelta(7 * week + i % 7), promised, promised,
              int(i < late))
             for supplier, weeks in weekly.items() for week, (n, late) in enumerate(weeks)
             for i in range(n)]
    return spark.createDataFrame(lines, "supplier_key long, ship_date date, commit_date date, "
                                        "receipt_date date, late_flag int")


def test_shifts_of_lateness_are_found_and_steady_suppliers_left_alone(spark):
    found = lateness_periods(shipped(spark, {
        1: [(20, 2)] * 30, 2: [(20, 2)] * 20 + [(20, 12)] * 15, 3: [(5, 0)], 4: [(5, 5)] * 9,
        5: [(30, 3)] * 12 + [(0, 0)] * 5 + [(30, 24)] * 12 + [(30, 3)] * 12})).collect()
    starts = defaultdict(list)
    for r in sorted(found):
        starts[r.supplier_key].append((r.first_week - dt.date(2023, 1, 2)).days // 7)
    assert starts == {1: [0], 2: [0, 20], 3: [0], 4: [0], 5: [0, 17, 29]}
    assert sum(r.shipped_lines for r in found) == 600 + 700 + 5 + 45 + 36 * 30


def expected_periods(weeks: list[tuple]) -> list[tuple]:
    total, late = sum(w[1] for w in weeks), sum(w[2] for w in weeks)
    gaps = [abs(total * sum(w[2] for w in weeks[:i]) - late * sum(w[1] for w in weeks[:i]))
            for i in range(1, len(weeks))]
    if gaps and max(gaps) > 1.63 * math.sqrt(total * late * (total - late)):
        cut = gaps.index(max(gaps)) + 1
        return expected_periods(weeks[:cut]) + expected_periods(weeks[cut:])
    return [(weeks[0][0], weeks[-1][0], total, late, late / total)]


def expected_hotspots(lines: list[tuple]) -> list[tuple]:
    count, late = Counter(), Counter()
    sets = [s for size in range(4) for s in combinations(range(5), size)]
    for *values, flag in lines:
        for s in sets:
            key = tuple(values[i] if i in s else None for i in range(5))
            count[key] += 1
            late[key] += flag
    out = []
    for key, n in count.items():
        used = [i for i in range(5) if key[i] is not None]
        rates = [late[b] / count[b] for size in range(len(used)) for s in combinations(used, size)
                 for b in [tuple(key[i] if i in s else None for i in range(5))]]
        if n >= 30 and used and all(late[key] / n - q > 4 * math.sqrt(q * (1 - q) / n)
                                    for q in rates):
            out.append((*key, n, late[key], late[key] / n))
    return out


def test_a_planted_hotspot_is_named_once(spark):
    rng = random.Random(5)
    day = dt.date(2023, 1, 1)
    lines = []
    for i in range(6000):
        supplier, mode = i % 10, rng.choice(["AIR", " air ", "RAIL", "Ship  IT"])
        hot = supplier == 3 and mode.strip().upper() == "AIR"
        lines.append((supplier, supplier % 3, mode, "NONE", "1-HIGH", day, day,
                      int(rng.random() < (0.9 if hot else 0.1))))
    frame = spark.createDataFrame(lines, "supplier_key long, nation_key long, ship_mode string, "
                                  "ship_instruct string, order_priority string, commit_date date, "
                                  "receipt_date date, late_flag int")
    found = rows(late_hotspots(frame))
    assert (3, None, "AIR", None, None) in {r[:5] for r in found}
    assert_same_rows(found, expected_hotspots(
        [(*r[:2], " ".join(r[2].upper().split()), *r[3:5], r[7]) for r in lines]))
