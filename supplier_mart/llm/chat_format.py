"""Conversations from reply trees.

Messages point at the message they answer.  Self-joins that double their reach
each time find the ancestors, score and length of every branch; the best
branches of a tree are chosen by score, and the messages of each chosen branch
are formatted as one conversation.  Until a branch is chosen only keys are
joined, never texts.

A turn is written as ``### role: text</turn>`` and a line feed.  Inside roles
and texts a backslash is put before any character that would complete ``##``
or ``</turn>``, before the colon of a role and before any backslash, so texts
can be read back exactly and never look like the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.llm.common import stored, whole

TURN, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
CONTROL = r"\\|(?<=#)#|(?<=<)/turn>"


def escape(text: Column, also: str = "") -> Column:
    return F.regexp_replace(text, CONTROL + also, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def messages_from_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Plain conversations as reply trees of one branch, each row answering the one before.

    Rows that repeat a turn number all stay, ordered by role and text.
    """
    order = Window.partitionBy("tree").orderBy("_turn", "role", "text")
    return (turns.select(F.col(conv_col).alias("tree"), F.col(turn_col).alias("_turn"),
                         whole(role_col).alias("role"), whole(text_col).alias("text"))
            .withColumn("message", F.row_number().over(order).cast("long"))
            .select("tree", "message",
                    F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                    "role", "text", F.lit(1.0).alias("score")))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables k = 0, 1, ... that give each message its ancestor 2**k answers up.

    ``total`` sums the scores of the messages passed.  The last table has no
    ancestors left, so its totals cover whole branches.  Messages that answer
    each other in a circle never reach a root; they are left out once the
    reach exceeds the number of messages.
    """
    known = nodes.select(F.col("tree").alias("_tree"), F.col("message").alias("_message"))
    first = nodes.join(known, nodes["tree"].eqNullSafe(known["_tree"])
                       & (nodes["parent"] == known["_message"]), "left")
    tables = [stored(first.select("tree", "message", F.col("_message").alias("up"),
                                  F.col("score").alias("total")))]
    most = tables[0].count()
    while not (low := tables[-1].where("up is not null")).isEmpty():
        done = tables[-1].where("up is null")
        if 1 << (len(tables) - 1) > most:
            tables[-1] = done
            break
        # Only messages that can climb further are joined again.
        high = tables[-1].select(*[F.col(c).alias(f"_{c}") for c in low.columns])
        tables.append(stored(done.unionByName(
            low.join(high, low["tree"].eqNullSafe(high["_tree"])
                     & (low["up"] == high["_message"]))
            .select("tree", "message", F.col("_up").alias("up"),
                    (F.col("total") + F.col("_total")).alias("total")))))
    return tables


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the ``branches`` best root-to-leaf paths of each tree.

    A path's score is the mean or sum the caller put in ``score``, summed along
    it; equal scores are decided by the smaller leaf.  Returns ``tree``,
    ``branch`` (1 is the best), ``branch_score``, ``message`` and ``above``,
    the number of answers below the message.
    """
    nodes = messages.select("tree", "message", "parent",
                            F.coalesce("score", F.lit(0.0)).alias("score"))
    tables = _climb(nodes)
    answered = tables[0].where("up is not null").select(
        F.col("tree").alias("_tree"), F.col("up").alias("_message")).distinct()
    ends = tables[-1]
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "message")
    paths = (ends.join(answered, ends["tree"].eqNullSafe(answered["_tree"])
                       & (ends["message"] == answered["_message"]), "left_anti")
             .withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
             .select("tree", "branch", F.col("total").alias("branch_score"), "message",
                     F.lit(0).cast("long").alias("above")))
    for k, table in enumerate(tables[:-1]):
        up = table.where("up is not null").select(
            F.col("tree").alias("_tree"), F.col("message").alias("_message"), "up")
        paths = stored(paths)
        paths = paths.unionByName(
            paths.join(up, paths["tree"].eqNullSafe(up["_tree"])
                       & (paths["message"] == up["_message"]))
            .select("tree", "branch", "branch_score", F.col("up").alias("message"),
                    (F.col("above") + (1 << k)).alias("above")))
    return paths


def format_trees(messages: DataFrame, branches: int = 1,
                 learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format the best branches of every reply tree, one row per conversation.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``.  A message whose parent is missing starts
    a branch.  Null roles and texts count as empty, null scores as 0; of
    repeated messages one is used.  A null tree is a tree of its own.

    Returns ``tree``, ``branch``, ``branch_score``, ``formatted`` and ``turns``.
    Each turn has its ``start``, ``text_start`` and ``text_end`` in code points
    and ``loss``, true where the text is to be learned.  One conversation has
    to fit one row, as its formatted text does.
    """
    messages = stored(messages.select(
        "tree", "message", "parent", whole("role").alias("role"), whole("text").alias("text"),
        "score").dropDuplicates(["tree", "message"]))
    paths = best_branches(messages, branches)
    texts = messages.select(F.col("tree").alias("_tree"), F.col("message").alias("_message"),
                            "role", "text")
    head = F.concat(F.lit(TURN), escape(F.col("role"), "|:"), F.lit(AFTER_ROLE))
    rows = (paths.join(texts, paths["tree"].eqNullSafe(texts["_tree"])
                       & (paths["message"] == texts["_message"]))
            .select("tree", "branch", "branch_score", "above", head.alias("head"),
                    escape(F.col("text")).alias("body"),
                    F.col("role").isin(*learned_roles).alias("loss"))
            .withColumn("head_chars", F.char_length("head").cast("long"))
            .withColumn("body_chars", F.char_length("body").cast("long")))
    path = Window.partitionBy("tree", "branch").orderBy(F.desc("above"))
    size = F.col("head_chars") + F.col("body_chars") + len(END)
    start = F.sum(size).over(path) - size
    text_start = F.col("start") + F.col("head_chars")
    turn = F.struct(F.col("start"), text_start.alias("text_start"),
                    (text_start + F.col("body_chars")).alias("text_end"), F.col("loss"))
    piece = F.struct(F.col("start").alias("at"), turn.alias("turn"),
                     F.concat("head", "body", F.lit(END)).alias("piece"))
    return (rows.withColumn("start", start).groupBy("tree", "branch")
            .agg(F.first("branch_score").alias("branch_score"),
                 F.sort_array(F.collect_list(piece)).alias("all"))
            .select("tree", "branch", "branch_score",
                    F.array_join("all.piece", "").alias("formatted"),
                    F.col("all.turn").alias("turns")))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``read``, the role, text and loss of each turn."""
    pieces = F.slice(F.split("formatted", END), 1, F.size("turns"))

    def turn(x: Column) -> Column:
        at, t = x["piece"], x["turn"]
        head = (t["text_start"] - t["start"]).cast("int")
        role = F.substring(at, F.lit(len(TURN) + 1), head - len(TURN) - len(AFTER_ROLE))
        text = F.substring(at, head + 1, (t["text_end"] - t["text_start"]).cast("int"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"),
                        t["loss"].alias("loss"))

    return (formatted.withColumn("_both", F.arrays_zip(pieces.alias("piece"),
                                                       F.col("turns").alias("turn")))
            .withColumn("read", F.transform("_both", turn)).drop("_both"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations, read them back and return digests of what was read."""
    read = read_turns(format_trees(messages_from_turns(turns)))
    every = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("read", lambda t: t["loss"]), lambda t: t["text"])
    return (read.withColumn("_learned", F.array_join(learned, ""))
            .select(F.col("tree").alias("conv_id"), F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(every, ""), 256).alias("turns_sha256"),
                    F.char_length("_learned").cast("long").alias("loss_chars"),
                    F.sha2("_learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
