"""Logged conversations as training text, without their own earlier snapshots.

A chat service that logs the whole history with each request leaves many conversations that are only
the beginning of a longer one. Training on them would repeat the early turns. A rolling hash over
the turns names every prefix, an anti-join drops the conversations that are a prefix of another, and
only the rest are rendered. Only built-in functions are used.
"""

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.scaling import broadcast_if_small
from replenish.sources.folders import materialize

TURNS_PER_PART = 1024

_BLOCK_KEYS = ["conv_id", "block"]
# Two independent 64-bit hashes, so that even billions of prefixes do not collide.
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, role, ``after_role``, text, ``end``, ``after_turn``; here ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """``text`` with a blank inside each marker, so that it cannot open or close a turn."""
        for marker in (m for m in (self.start, self.end) if len(m) > 1):
            inside = f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            split = F.regexp_replace(text, inside, " ")
            text = F.when(text.contains(marker), split).otherwise(text)
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations among ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the code-point
    ranges, end exclusive, of the trained roles' texts with their end markers. A conversation is one
    row, or one row per ``turns_per_part`` turn numbers if it is longer, so that no task has to hold
    a runaway one. Its parts, counted from 0, concatenate to the whole. Texts are shuffled once.

    Turns compare by role and text; their numbers only order them. Of equal conversations the
    smallest id stays. Repeated rows count once, and different turns with one number all stay, in
    the order of a hash, in further parts if there are very many. A null turn number comes last, a
    null role is ``unknown`` and a null text is empty. A row without ``conv_id`` belongs to no
    conversation and is left out. Other columns are ignored, and an empty table gives no rows.
    """
    turns = _clean_turns(turns, turns_per_part)
    hashed = materialize(turns.drop("role", "text").distinct(), "hashed-turns")
    crowded = _find_oversized_blocks(hashed, turns_per_part)
    turns = _split_oversized_blocks(turns, crowded)
    blocks = _select_maximal_blocks(_split_oversized_blocks(hashed, crowded))
    entry = F.struct("unnumbered", "turn", *_HASH_COLUMNS, "role", "text")
    gathered = turns.groupBy(_BLOCK_KEYS).agg(
        F.sort_array(F.collect_set(entry)).alias("turns")
    )

    def rendered(turn: Column) -> Column:
        head = [
            F.lit(template.start),
            template.defused(turn["role"]),
            F.lit(template.after_role),
        ]
        body = [
            template.defused(turn["text"]),
            F.lit(template.end + template.after_turn),
        ]
        trained = turn["role"].isin(*template.trained_roles).alias("trained")
        return F.struct(
            F.concat(*head).alias("head"), F.concat(*body).alias("body"), trained
        )

    kept = gathered.join(blocks, _BLOCK_KEYS).withColumn(
        "turns", F.transform("turns", rendered)
    )
    whole = F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"]))
    return kept.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(whole, "").alias("text"),
        _build_training_spans(F.col("turns"), len(template.after_turn)).alias(
            "trained_spans"
        ),
    )


def _clean_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    block = F.call_function("div", F.col("turn").cast("long"), F.lit(turns_per_part))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(block, F.lit(2**63 - 1)).alias("block"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.xxhash64(F.lit(name), role, text).alias(name) for name in _HASH_COLUMNS),
        role.alias("role"),
        text.alias("text"),
    )


def _find_oversized_blocks(hashed: DataFrame, turns_per_part: int) -> DataFrame:
    """Blocks that tied or missing turn numbers overfill, and the hash bits they can spare."""
    sizes = (
        hashed.groupBy(_BLOCK_KEYS).count().filter(F.col("count") > 2 * turns_per_part)
    )
    spare_bits = 64 - F.ceil(F.log2(F.col("count") / turns_per_part)).cast("int")
    crowded = materialize(
        sizes.select(*_BLOCK_KEYS, spare_bits.alias("spare_bits")), "crowded-blocks"
    )
    return broadcast_if_small(crowded)


def _split_oversized_blocks(turns: DataFrame, crowded: DataFrame) -> DataFrame:
    """Cut the ``crowded`` blocks by turn number and hash range, which keeps the turns' order."""
    number = F.when(F.col("spare_bits").isNotNull(), F.col("turn"))
    share = F.call_function("shiftright", F.col("high"), F.col("spare_bits"))
    # With nullable fields, like a stored key. Otherwise a join casts it and must shuffle again.
    block = F.struct("block", number, share).cast(
        "struct<block: long, turn: long, share: long>"
    )
    return (
        turns.join(crowded, _BLOCK_KEYS, "left")
        .withColumn("block", block)
        .drop("spare_bits")
    )


def _select_maximal_blocks(hashed: DataFrame) -> DataFrame:
    """The blocks, numbered as ``part``, of the conversations that no other one continues."""
    placed = _with_running_totals(hashed, {"place": F.lit(1)}, F.sum, operator.add)
    terms = {name: F.xxhash64("place", name) for name in _HASH_COLUMNS}
    placed = materialize(placed.withColumns(terms), "placed-turns")
    rolling = {f"{name}_upto": F.col(name) for name in _HASH_COLUMNS}
    rolled = _with_running_totals(
        placed, rolling, F.bit_xor, lambda a, b: a.bitwiseXOR(b), order=["place"]
    )

    upto = F.struct(*(F.col(f"{name}_upto").alias(name) for name in _HASH_COLUMNS))
    before = F.struct(
        *(F.col(f"{n}_upto").bitwiseXOR(F.col(n)).alias(n) for n in _HASH_COLUMNS)
    )
    prefixes = rolled.select(
        *_BLOCK_KEYS, "place", upto.alias("upto"), before.alias("before")
    )
    prefixes = materialize(prefixes, "turn-prefixes")

    whole = prefixes.groupBy("conv_id").agg(F.max_by("upto", "place").alias("prefix"))
    distinct = whole.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.select(F.col("before").alias("prefix")).distinct()
    maximal = distinct.join(continued, "prefix", "left_anti")
    part = F.row_number().over(Window.partitionBy("conv_id").orderBy("block")) - 1
    blocks = (
        prefixes.select(_BLOCK_KEYS).distinct().join(maximal, "conv_id", "left_semi")
    )
    return blocks.withColumn("part", part)


def _with_running_totals(
    turns: DataFrame,
    values: dict[str, Column],
    total: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    order: list[str] | None = None,
) -> DataFrame:
    """Running totals along each conversation. Only one row per block meets in a single task."""
    order = order or ["turn", *_HASH_COLUMNS]
    within = (
        Window.partitionBy(_BLOCK_KEYS)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    earlier = Window.partitionBy("conv_id").orderBy("block")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy(_BLOCK_KEYS).agg(
        *(total(v).alias(name) for name, v in values.items())
    )
    carried = totals.withColumns(
        {n: F.zeroifnull(total(F.col(n)).over(earlier)) for n in values}
    )
    running = {
        name: combine(F.col(name), total(v).over(within)) for name, v in values.items()
    }
    return turns.join(carried, _BLOCK_KEYS).withColumns(running)


def _build_training_spans(turns: Column, gap: int) -> Column:
    def advance(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), (end - gap).alias("end"))
        spans = F.when(turn["trained"], F.array_append(so_far["spans"], span))
        return F.struct(
            end.alias("at"), spans.otherwise(so_far["spans"]).alias("spans")
        )

    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), advance
    )["spans"]
