from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from supplier_mart.llm.components import components
from supplier_mart.llm.simhash import drop_near_duplicates, near_duplicates, near_links

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOW))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(nodes, near):
    """Smallest id reachable from each (id, value) by plain search."""
    found = {}
    for i, v in sorted(nodes):
        if i in found:
            continue
        front = [(i, v)]
        found[i] = i
        while front:
            _, x = front.pop()
            for j, y in nodes:
                if j not in found and near(x, y):
                    found[j] = i
                    front.append((j, y))
    return found


def test_fingerprints_and_components(spark):
    rng = random.Random(1)
    words = ["w%d" % i for i in range(900)] + ["É", "a\xa0b", "Up"]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([1, 3, 5, 400, 900]))]
        rows.append((i * 3, " ".join(text), "x"))
        if len(text) > 300:
            text[7] = "changed"
            rows.append((i * 3 + 1, "\t ".join(text).upper(), "x"))
    rows += [(500, None, "x"), (501, " \n", "x"), (502, "", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = {i: plain_print(t) for i, t, _ in rows}
    want = lowest_reachable(list(prints.items()), lambda x, y: (x ^ y).bit_count() <= 4)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == {(i, f"{p:016x}", want[i]) for i, p in prints.items()}
    assert sum(want[i] != i for i in want) > 10
    left = drop_near_duplicates(docs)
    assert {r.doc_id for r in left.collect()} == set(want.values()) and left.columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_reach_every_close_print(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 30)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(40):
            for bit in rng.integers(0, 62, rng.integers(1, 6)):
                c = int(c) ^ (1 << int(bit))
            prints.add(int(c))
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = near_links(frame)
    assert links.where("bit_count(a ^ b) > 4").isEmpty() and links.count() < 8 * len(prints)
    got = {r.node: r.root for r in components(links).collect()}
    want = lowest_reachable([(p, p) for p in prints], lambda x, y: (x ^ y).bit_count() <= 4)
    assert {p: got.get(p, p) for p in prints} == want
