"""Conversations in reply trees, formatted as training text.

Messages answer one another and so form trees. Joining the messages with
those they answer again and again follows every path from a last message to
the first; the best paths of a tree become one conversation each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.session import materialize

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """The text without control strings: ``<|`` gets a backslash between, and one more where it has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def many_lines(role: Column) -> Column:
    """Undoes ``one_line``; the doubled backslashes part what it wrote from what was there."""
    parts = F.split(role, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def reply_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The best ``branches`` paths of each tree from a first message to one that nobody answers.

    ``messages`` has ``tree``, ``message``, ``parent`` and ``score``. Returns a row
    for each message of a path: ``tree``, ``branch``, ``at`` (from 1) and
    ``message``. Every join of the messages with themselves doubles how far up
    each one sees, so long conversations take few rounds.
    """
    nodes = materialize(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    known = nodes.select(F.col("tree").alias("t"), F.col("message").alias("m")).distinct()
    # Per message: the one so many steps above (``up``), and number and score of those before it.
    last = materialize(nodes.join(known, F.expr("tree <=> t and parent = m"), "left").select(
        "tree", "message", F.col("m").alias("up"), F.lit(1).alias("depth"), F.col("score").alias("total")))
    steps, most = [last], nodes.count()
    while 2 ** len(steps) <= 2 * most and not last.where("up is not null").isEmpty():
        above = last.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("up").alias("next"),
                            F.col("depth").alias("more"), F.col("total").alias("rest"))
        # Messages that already see the first one are left as they are.
        further = last.where("up is not null").join(above, F.expr("tree <=> t and up = m")).select(
            "tree", "message", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("rest")).alias("total"))
        last = materialize(last.where("up is null").unionByName(further))
        steps.append(last)
    whole = last.where("up is null")
    answered = nodes.select(F.col("tree").alias("t"), F.col("parent").alias("m")).where("m is not null").distinct()
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "message")
    reached = whole.join(answered, F.expr("tree <=> t and message = m"), "left_anti") \
        .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches) \
        .select("tree", "branch", "message")
    reached = materialize(reached)
    # Back from the longest steps to the shortest, each message above is reached once.
    for step in reversed(steps):
        above = step.where("up is not null").select(F.col("tree").alias("t"), F.col("message").alias("m"), "up")
        more = reached.join(above, F.expr("tree <=> t and message = m")).select("tree", "branch", F.col("up").alias("message"))
        reached = materialize(reached.unionByName(more))
    depths = whole.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("depth").alias("at"))
    return reached.join(depths, F.expr("tree <=> t and message = m")).select("tree", "branch", "at", "message")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each reply tree, each as one formatted conversation.

    ``messages`` has the columns ``tree``, ``message`` (a number, unique in its
    tree), ``parent`` (the message it answers), ``role``, ``text`` and
    ``score``. Returns ``tree``, ``branch`` (from 1, by falling mean score, on a
    tie by the last message), ``formatted``, and ``loss_spans``: start (from 1)
    and length, in characters, of each assistant text in ``formatted``.

    Null roles and texts are empty, null scores 0. A message whose parent is
    missing begins a tree of its own kind; messages that answer each other in
    a circle have no beginning and are left out. Null trees are one tree.
    """
    chosen = reply_paths(messages, branches).select(F.col("tree").alias("t"), "branch", "at", F.col("message").alias("m"))
    turns = chosen.join(messages, F.expr("tree <=> t and message = m")).select(
        "tree", "branch", "at", F.coalesce("role", F.lit("")).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"))
    head = F.concat(F.lit(START), escaped(one_line(F.col("role"))), F.lit("\n"))
    turns = turns.withColumn("head", head).withColumn("turn", F.concat("head", "text", F.lit(END)))
    before = Window.partitionBy("tree", "branch").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head") + 1
    turns = turns.withColumn("span", F.when(F.col("role") == "assistant", F.struct(
        start.cast("int").alias("start"), F.length("text").alias("length"))))
    whole = turns.groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct("at", "turn", "span"))).alias("turns"))
    return whole.select("tree", "branch", F.array_join(F.col("turns.turn"), "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, F.length(formatted))
    body = F.transform(parts, lambda p: F.substring(p, F.lit(1), F.length(p) - len(END)))
    return F.transform(body, lambda p: F.struct(
        many_lines(unescaped(F.substring_index(p, "\n", 1))).alias("role"),
        unescaped(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations given as turns, and reads the result back.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn
    answers the one before it; equal turn numbers go by role and text, null
    ones come first. Returns, per conversation, ``n_turns``, a digest of all
    turns, length and digest of the text that training learns from, and the
    length of the formatted text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = materialize(conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"), "role", "text"))
    found = format_conversations(messages.withColumn("parent", F.col("message") - 1).withColumn("score", F.lit(0.0)))
    turns, learnt = read_turns(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select("tree", "formatted", turns.alias("turns"), learnt.alias("learnt")).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
