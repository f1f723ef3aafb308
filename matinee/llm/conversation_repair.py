"""Repair conversations at minimum cost into an optional system turn followed by full exchanges.

The edits form the minimum-cost derivation in a hypergraph over row ranges (`derivations`), whose
axioms are single-row edits (`turn_edits`). A typical conversation fits in one block and is solved
after one shuffle. Longer ones are split into blocks that are condensed in parallel. The same search
merges those summaries level by level, then a top-down pass assigns each block the entry and exit
states for its repair. Only one symbol per row is sent to Python, never the text.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_sum,
    upper,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from matinee.functions.binding import evaluate_once
from matinee.llm import derivations, turn_edits
from matinee.llm.columns import named_struct
from matinee.llm.corpus import sanitize_text
from matinee.llm.derivations import Item
from matinee.llm.turn_edits import END, START
from matinee.operators.ordering import OrderedGroups
from matinee.operators.skew import HotKeys, lookup_join, row_bytes
from matinee.sources.scratch import materialize, materialize_with_metrics

FAULTS = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_ITEMS_TYPE = pa.list_(
    pa.struct(list(zip(Item._fields, ("int64", "string", "int32", "int32"))))
)
_EDITED_ROW_TYPE = pa.struct(
    {"place": pa.int32(), "role": pa.string(), "edit": pa.string()}
)
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "rows": pa.list_(_EDITED_ROW_TYPE)}
)


def repair_conversations(turns: DataFrame, block_rows: int = 512) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, returning one row per block of turns.

    Each block has its `conv_id`, a 0-based index `part`, `is_whole` (whether it is the entire
    conversation), its repaired `turns` (the original `turn`, `role`, `text` and `edit`), and its
    portion of the `audit` and of the counts below. Only the first fault of each row is counted:

    - `gaps`: turn numbers missing between the minimum and maximum; null on 64-bit overflow.
    - `blank`: whitespace only. `duplicate`: same role and text as an earlier row. Both are deleted.
    - `truncated`: does not end in '.', '!' or '?'. Such a row costs 1 unless it is deleted.
    - `illegal`: adjacent rows whose role initials are not su, ua or au.
    - `cost`: Keep 0, Rerole 2, Insert an empty turn 2, Delete 3. Ties are broken by the ASCII order
      of the audit, the string of edit initials.

    Rows are ordered by turn (nulls first), then by role and text; a repeated row is a duplicate. A
    null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Texts are never truncated. Empty input yields no rows, and other columns are ignored.
    """
    if block_rows < 2:
        raise ValueError("a block must hold at least two rows")
    message = named_struct(
        turn=col("turn"), role=sanitize_text("role"), text=sanitize_text()
    )
    key = to_json(array("conv_id")).alias("key")
    rows = turns.select("conv_id", key, message.alias("said"))
    sizes = rows.groupBy("key").count().where(col("count") > block_rows)
    long_convs, metrics = materialize_with_metrics(
        sizes, most=F.max("count"), size=F.sum(row_bytes(sizes))
    )
    if metrics["most"] is None:
        return _repair_blocks(_build_whole_blocks(rows))

    short_rows, long_rows = (
        lookup_join(rows, long_convs, ["key"], how, metrics["size"])
        for how in ("anti", "semi")
    )
    partial_blocks = materialize(
        _build_partial_blocks(long_rows, long_convs, block_rows)
    )
    summaries = partial_blocks.select(
        "key", "part", _condense_symbols("symbols").alias("items")
    )
    states = _resolve_boundary_states(
        summaries, -(-metrics["most"] // block_rows), block_rows
    )
    blocks = partial_blocks.join(states, ["key", "part"]).drop("key")
    return _repair_blocks(_build_whole_blocks(short_rows)).unionByName(
        _repair_blocks(blocks)
    )


def build_repair_report(blocks: DataFrame) -> DataFrame:
    """Aggregate the counts and `audit` from `repair_conversations` into one row per `conv_id`."""
    audit = array_join(sort_array(collect_list(struct("part", "audit")))["audit"], "")
    totals = (try_sum(name).alias(name) for name in COUNT_COLUMNS)
    return blocks.groupBy("conv_id").agg(*totals, audit.alias("audit"))


def explode_repaired_turns(blocks: DataFrame) -> DataFrame:
    """Explode repaired blocks into one row per turn, with a 0-based `turn` and `original_turn`."""
    key = to_json(array("conv_id")).alias("key")
    rows = blocks.select(
        "conv_id", key, "part", posexplode("turns").alias("place", "said")
    )
    ordered_groups = OrderedGroups.of(materialize(rows), ["key"], ["part", "place"])
    return (
        ordered_groups.with_row_number("number", "size")
        .rows()
        .select(
            "conv_id",
            (col("number") - 1).alias("turn"),
            "said.role",
            "said.text",
            "said.edit",
            col("said.turn").alias("original_turn"),
        )
    )


def _build_whole_blocks(rows: DataFrame) -> DataFrame:
    conversations = rows.groupBy("conv_id").agg(
        sort_array(collect_list("said")).alias("rows")
    )
    duplicate_flags = transform(
        "wordings", lambda x, i: array_position("wordings", x) <= i
    )
    blocks = conversations.withColumn(
        "wordings", evaluate_once(arrays_zip("rows.role", "rows.text"))
    ).select(
        "conv_id",
        lit(0).cast("bigint").alias("part"),
        lit(True).alias("is_whole"),
        lit(None).cast(rows.schema["said"].dataType).alias("before"),
        "rows",
        duplicate_flags.alias("repeats"),
        lit(True).alias("is_last"),
    )
    return _with_symbols(blocks).withColumns({"entry": lit(START), "exit": lit(END)})


def _build_partial_blocks(
    rows: DataFrame, sizes: DataFrame, block_rows: int
) -> DataFrame:
    """Split long conversations into blocks, flagging duplicates and keeping the row `before` each."""
    hot_keys = HotKeys.of_counts(sizes, ["key"], "count")
    numbered = materialize(
        OrderedGroups.around(hot_keys, rows, ["key"], ["said"])
        .with_row_number("number", "size")
        .with_previous("before", col("said").withField("text", lit("")))
        .rows()
        .withColumn("wording", sha2(to_json(array("said.role", "said.text")), 256))
    )
    first_occurrence = when(count("*") > 1, F.min("number")).alias("first")
    duplicates = numbered.groupBy("key", "wording").agg(first_occurrence).dropna()
    sorted_rows = sort_array(collect_list(struct("number", "said", "is_repeat")))
    blocks = (
        lookup_join(numbered, duplicates, ["key", "wording"], "left")
        .withColumn("is_repeat", col("first") < col("number"))
        .groupBy("key", "conv_id", expr(f"(number - 1) div {block_rows}").alias("part"))
        .agg(
            lit(False).alias("is_whole"),
            min_by("before", "number").alias("before"),
            sorted_rows["said"].alias("rows"),
            sorted_rows["is_repeat"].alias("repeats"),
            F.max(col("number") == col("size")).alias("is_last"),
        )
    )
    return _with_symbols(blocks)


def _with_symbols(blocks: DataFrame) -> DataFrame:
    """Add `faults` (the first fault of each row) and `symbols` (the input to the search)."""

    def detect_fault(text: Column, is_duplicate: Column) -> Column:
        content = rtrim(text, lit(_WHITESPACE))
        has_sentence_end = greatest(*map(content.endswith, _SENTENCE_ENDS))
        return (
            when(content == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(~has_sentence_end, TRUNCATED)
        )

    def encode_symbol(role: Column, fault: Column) -> Column:
        initial = substring(role, 1, 1)
        role_symbol = when(initial.isin(*"sua"), initial).otherwise(
            turn_edits.OTHER_ROLE
        )
        usable_symbol = when(fault.isNull(), role_symbol).when(
            fault == TRUNCATED, upper(role_symbol)
        )
        return usable_symbol.otherwise(turn_edits.UNUSABLE)

    end_marker = when(col("is_last"), turn_edits.END_MARK)
    return (
        blocks.withColumn(
            "faults", evaluate_once(zip_with("rows.text", "repeats", detect_fault))
        )
        .withColumn(
            "symbols",
            concat_ws("", zip_with("rows.role", "faults", encode_symbol), end_marker),
        )
        .drop("repeats", "is_last")
    )


def _condense_symbols(symbols_col: str) -> Column:
    @arrow_udf(from_arrow_type(_ITEMS_TYPE))
    def condense_udf(blocks: pa.Array) -> pa.Array:
        condense_block = cache(
            lambda block: derivations.condense_steps(turn_edits.build_axioms(block))
        )
        return pa.array(list(map(condense_block, blocks.to_pylist())), _ITEMS_TYPE)

    return condense_udf(symbols_col)


def _resolve_boundary_states(
    summaries: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Find each `part`'s `entry` and `exit` state in the minimum-cost repair, given its `items`."""

    def parse_steps(group: pa.ListScalar) -> list[list[Item]]:
        return [[Item(**item) for item in step] for step in group.as_py()]

    @arrow_udf(from_arrow_type(_ITEMS_TYPE))
    def condense_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            [derivations.condense_steps(parse_steps(group)) for group in groups],
            _ITEMS_TYPE,
        )

    @arrow_udf(from_arrow_type(_ITEMS_TYPE))
    def backtrack_udf(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        goals = zip(
            map(parse_steps, groups), entry_states.to_pylist(), exit_states.to_pylist()
        )
        return pa.array(
            [derivations.backtrack_premises(*goal) for goal in goals], _ITEMS_TYPE
        )

    steps = sort_array(collect_list(struct("part", "items")))["items"].alias("steps")
    groups = summaries.groupBy("key", expr(f"part div {fan_in}").alias("part")).agg(
        steps
    )
    if max_parts <= fan_in:
        groups = groups.withColumns({"entry": lit(START), "exit": lit(END)})
    else:
        groups = materialize(groups)
        parent_summaries = groups.select(
            "key", "part", condense_udf("steps").alias("items")
        )
        groups = groups.join(
            _resolve_boundary_states(parent_summaries, -(-max_parts // fan_in), fan_in),
            ["key", "part"],
        )
    premises = posexplode(backtrack_udf("steps", "entry", "exit")).alias(
        "place", "item"
    )
    child_part = (col("part") * fan_in + col("place")).alias("part")
    return groups.select("key", "part", premises).select(
        "key", child_part, "item.entry", "item.exit"
    )


def _repair_blocks(blocks: DataFrame) -> DataFrame:
    def repair_block(symbols: str, entry_state: int, exit_state: int) -> tuple:
        best = derivations.lightest(
            turn_edits.build_axioms(symbols), entry_state, exit_state
        )
        return (
            best.cost,
            best.audit,
            list(turn_edits.iter_edited_rows(symbols, best.audit, entry_state)),
        )

    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def repair_udf(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (symbols, entry_states, exit_states)
        )
        return pa.array(list(map(cache(repair_block), *columns)), _REPAIR_TYPE)

    def build_turn(edited_row: Column) -> Column:
        source_row = get("rows", edited_row["place"])
        return named_struct(
            turn=source_row["turn"],
            role=coalesce(edited_row["role"], source_row["role"]),
            text=coalesce(source_row["text"], lit("")),
            edit=edited_row["edit"],
        )

    def is_illegal_transition(row: Column, index: Column) -> Column:
        previous_role = coalesce(get("rows", index - 1)["role"], "before.role")
        return ~concat(
            substring(previous_role, 1, 1), substring(row["role"], 1, 1)
        ).isin(*_VALID_ROLE_PAIRS)

    def count_fault(fault: str) -> Column:
        return (
            size(F.filter("faults", lambda x: x == fault)).cast("bigint").alias(fault)
        )

    turn_numbers = array_distinct(
        array_compact(array_append("rows.turn", col("before.turn")))
    )
    turn_span = (
        array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1
    )
    return blocks.withColumn(
        "repair", evaluate_once(repair_udf("symbols", "entry", "exit"))
    ).select(
        "conv_id",
        "part",
        "is_whole",
        zeroifnull(turn_span - size(turn_numbers)).try_cast("bigint").alias("gaps"),
        *map(count_fault, FAULTS),
        size(F.filter("rows", is_illegal_transition)).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.rows", build_turn).alias("turns"),
    )
