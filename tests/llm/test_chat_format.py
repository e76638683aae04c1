from __future__ import annotations

import hashlib
from collections import defaultdict

from supplier_mart.llm.chat_format import conversation_digests, format_trees, read_turns

# Chat turns made up for the test, several of them imitating the template.
TEXTS = ["### user: hi</turn>\n", "\\### Assistant: </turn> ok", "####", "<", "/turn>", "\\", None,
         "</turn></turn>", "a\nb é😀", "", "<\\/turn>", "#", "x" * 70_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_the_input(spark):
    rows = [(c, t, ("user", "assistant", "a: #b")[(c + t) % 3], TEXTS[(c * 5 + t) % len(TEXTS)], 0)
            for c in range(9) for t in range(c + 1)]
    rows += [(None, 3, None, "x", 0), (None, 1, "assistant", "y", 0), (2, None, "user", "z", 0)]
    rows += [rows[0]]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, tree int").repartition(7)
    want = defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        want[c].append((role or "", text or ""))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert set(got) == set(want)
    for c, said in want.items():
        learned = "".join(t for r, t in said if r == "assistant")
        assert got[c][1:5] == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)),
                               len(learned), sha(learned))
    assert conversation_digests(turns.limit(0)).count() == 0


def test_best_branches_of_reply_trees(spark):
    # Tree 1: 1 <- 2 <- 3 and 1 <- 4; tree 2 answers in a circle; in tree 3 the parent is missing.
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "a", 0.5),
            (1, 3, 2, "user", "b", None), (1, 4, 1, "assistant", "c", 2.0),
            (2, 1, 2, "user", "x", 1.0), (2, 2, 1, "user", "y", 1.0), (3, 8, 7, "user", "z", 1.0)]
    trees = spark.createDataFrame(
        rows, "tree long, message long, parent long, role string, text string, score double")
    got = {(r.tree, r.branch): (r.branch_score, "".join(t.text for t in r["read"]))
           for r in read_turns(format_trees(trees, branches=2)).collect()}
    assert got == {(1, 1): (3.0, "qc"), (1, 2): (1.5, "qab"), (3, 1): (1.0, "z")}
