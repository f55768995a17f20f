"""Repairing the structure of conversations at the least cost.

1. Every turn gets its first fault: blank, duplicate (role and text were there before) or truncated (no sentence end).
   Turns become one symbol each, of role and fault; see :mod:`shopflow.llm.role_grammar` for edits and their costs.
2. Sorting all turns over all tasks and cutting them every ``BLOCK_TURNS`` gives short strings, also of a conversation
   that holds a large part of all turns.
3. Spark rounds count neighbouring symbols over all distinct strings and name the frequent pairs, which makes a grammar
   shared by all conversations. Its matrices are small, and conversations of equal symbols are repaired once a task.
4. What the edits leave is joined with its texts again. Only this and the first scan read texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopflow.llm.intermediate import checkpointed
from shopflow.llm.role_grammar import CUT_OFF, UNWANTED, WHOLE, compress, edits_of, repairer

#: Turns in one string of symbols.
BLOCK_TURNS = 1024
#: Rules named in a round, and rounds; a string of 1,024 symbols can become one symbol in ten. Both bound the grammar,
#: not what is repaired: symbols without a rule stay as they are.
ROUND_RULES, ROUNDS = 300, 10
WHITE_SPACE = " \t\n\x0b\f\r"

Rules = list[tuple[str, str]]


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Rows joined on equal keys, NULL like a value."""
    right = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    condition = F.lit(True)
    for key in keys:
        condition &= F.col(key).eqNullSafe(F.col(f"right_{key}"))
    return left.join(right, condition, how).drop(*(f"right_{key}" for key in keys))


def _turns(conversations: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    conversation, turn, role, text = (F.col(name) for name in columns)
    return conversations.select(
        conversation.alias("conversation"),
        turn.alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text")))


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """Every turn without its text, with its fault and symbol."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    keys = ["conversation", "turn", "role", "digest"]
    state = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    # Equal turns are counted first, so that none meets many copies of itself.
    distinct = turns.groupBy(*keys, F.left("text", F.lit(16)).alias("beginning"), state.alias("state")).count()
    first = distinct.groupBy("conversation", "role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("turn"))
    first = first.withColumn("is_first", F.lit(True))
    found = _join(distinct, first, keys, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    is_repeated = F.col("is_first").isNull() | (F.col("copy") > 1)
    fault = F.when(F.col("state") == "blank", "blank").when(is_repeated, "duplicate").otherwise(F.col("state"))
    kind = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    place = F.when((kind == 0) | (F.col("role") == ""), 4).otherwise(kind)
    symbols = F.when(F.col("fault") == "truncated", CUT_OFF).when(F.col("fault").isNull(), WHOLE).otherwise(UNWANTED)
    return found.withColumn("fault", fault).withColumn("symbol", F.substr(symbols, place, F.lit(1)))


def _blocks(turns: DataFrame) -> DataFrame:
    """Rows (conversation, block, turns, symbols): up to ``BLOCK_TURNS`` neighbouring turns each."""
    order = ["conversation", "turn", "role", "beginning", "digest", "copy"]
    place = F.monotonically_increasing_id()
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place)
    content = F.struct("place", "turn", "role", "digest", "fault", "symbol")
    blocks = placed.groupBy("conversation", F.expr(f"place div {BLOCK_TURNS}").alias("block"))
    blocks = blocks.agg(F.array_sort(F.collect_list(content)).alias("turns"))
    return checkpointed(blocks.withColumn("symbols", F.array_join("turns.symbol", "")))


def learn_rules(strings: DataFrame) -> Rules:
    """Names for frequent pairs of neighbouring symbols in the distinct strings of the column ``symbols``."""
    strings = checkpointed(strings.select("symbols").distinct())
    rules: Rules = []
    for _ in range(ROUNDS):
        shorter = _compressed(rules)("symbols")
        places = F.sequence(F.lit(1), F.char_length("symbols") - 1)
        pairs = F.transform(places, lambda k: F.substr("symbols", k, F.lit(2)))
        long = strings.select(shorter.alias("symbols")).where(F.char_length("symbols") > 1)
        counts = long.select(F.explode(pairs).alias("pair")).groupBy("pair").count().where("count > 1")
        frequent = counts.orderBy(F.desc("count"), "pair").limit(ROUND_RULES).collect()
        if not frequent:
            break
        rules = [*rules, *((row.pair, chr(0x100 + len(rules) + k)) for k, row in enumerate(frequent))]
    return rules


def _compressed(rules: Rules):
    def apply(strings: pa.Array) -> pa.Array:
        return pa.array([compress(s, rules) for s in strings.to_pylist()], pa.string())

    return arrow_udf(apply, "string")


EDITS = "array<struct<turn:int,edit:string,role:string>>"
REPAIR = f"struct<cost:bigint,illegal:bigint,audit:string,edits:array<{EDITS}>>"


def _repair(rules: Rules):
    """A function from a conversation's strings of symbols to its cost, audit and edits by block."""
    roles = {"s": "system", "u": "user", "a": "assistant"}
    edit = pa.struct([("turn", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
    result = pa.struct(
        [("cost", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(pa.list_(edit)))]
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        repaired = repairer(rules)
        for conversations in batches:
            found = []
            for parts in conversations.to_pylist():
                cost, illegal, audits = repaired(tuple(parts))
                edits, state = [], 0
                for part, audit in zip(parts, audits, strict=True):
                    left, state = edits_of(part, audit, state)
                    edits.append([{"turn": turn, "edit": name, "role": roles[role]} for turn, name, role in left])
                found.append({"cost": cost, "illegal": illegal, "audit": "".join(audits), "edits": edits})
            yield pa.array(found, result)

    return arrow_udf(apply, REPAIR)


def repair_conversations(
    conversations: DataFrame, columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")
) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns after the repair.

    ``columns`` name the conversation's id, the number of the turn, its role and its text; others take no part.
    Turns are taken by number, NULL first, then by role and text. NULL roles and texts count as empty; NULL ids are one
    conversation. Roles are told apart by their first letter (s, u, a).

    Report: conversation, ``gaps`` (numbers missing between the first and the last turn), ``blank``, ``duplicate``,
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles are out of order), ``cost`` and
    ``audit`` (the edits in order). Turns: conversation, ``place`` (sorts them), ``edit``, ``role``, ``text``.
    """
    turns = _turns(conversations, columns)
    blocks = _blocks(_faulty_turns(turns))
    repair = _repair(learn_rules(blocks))
    faults = ["blank", "duplicate", "truncated"]

    def number(fault: str) -> Column:
        return F.sum(F.size(F.filter("turns", lambda t: t["fault"] == fault))).cast("long").alias(fault)

    parts = F.array_sort(F.collect_list(F.struct("block", "symbols")))
    repaired = blocks.groupBy("conversation").agg(*map(number, faults), parts.alias("parts"))
    repaired = checkpointed(repaired.withColumn("repair", repair("parts.symbols")))
    numbers = turns.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = _join(numbers, repaired, ["conversation"]).select(
        F.col("conversation").alias(columns[0]), "gaps", *faults, "repair.illegal", "repair.cost", "repair.audit"
    )

    edits = repaired.select("conversation", F.explode(F.arrays_zip("parts.block", "repair.edits")).alias("part"))
    edits = edits.select("conversation", F.col("part.block").alias("block"), F.col("part.edits").alias("edits"))
    edits = _join(blocks, edits, ["conversation", "block"]).select(
        "conversation", "block", "turns", F.posexplode("edits").alias("number", "change")
    )
    source = F.get("turns", F.col("change.turn"))
    kept = edits.select(
        "conversation",
        F.struct("block", "number").alias("place"),
        "change.edit",
        F.when(F.col("change.edit") == "K", source["role"]).otherwise(F.col("change.role")).alias("new_role"),
        source["turn"].alias("turn"),
        source["role"].alias("role"),
        source["digest"].alias("digest"),
    )
    keys = ["conversation", "turn", "role", "digest"]
    texts = turns.groupBy(*keys).agg(F.any_value("text").alias("text"))
    filled = _join(kept, texts, keys, "left")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return report, filled.select(
        F.col("conversation").alias(columns[0]), "place", "edit", F.col("new_role").alias("role"), text.alias("text")
    )
