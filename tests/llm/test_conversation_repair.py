import random
from itertools import product

import pytest

from matinee.llm import derivations, turn_edits
from matinee.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from matinee.llm.turn_edits import END, START
from matinee.sources.scratch import materialize
from tests.llm import repair_model
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_conversation(size, seed):
    """Generate synthetic chat turns with mostly alternating roles and every fault type."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([turn] * 9 + [turn + 1, None]),
            rng.choice(
                [("user", "assistant")[turn % 2]] * 8
                + ["system", "user", "agent", None]
            ),
            rng.choice(
                [f"Line {turn}."] * 4
                + [f"line {turn}", "Again?\n", " \t", None, "\xa0"]
            ),
        )
        for turn in range(size)
    ]


def check(spark, conversations, **options):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    df = add_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA).coalesce(3))
    blocks = materialize(repair_conversations(df, **options))
    expected = {
        conv_id: repair_model.report(turns) for conv_id, turns in conversations.items()
    }
    assert collect_sorted_tuples(build_repair_report(blocks)) == [
        (conv_id, *row[:-1]) for conv_id, row in expected.items()
    ]
    expected_turns = [
        (conv_id, index, *turn)
        for conv_id, row in expected.items()
        for index, turn in enumerate(row[-1])
    ]
    assert (
        collect_sorted_tuples(
            explode_repaired_turns(blocks), "conv_id", "turn", "role", "text"
        )
        == expected_turns
    )
    return blocks


@pytest.mark.parametrize(
    "alphabet, size, exhaustive", [("suaoxUA", 3, True), ("suaxU", 5, False)]
)
def test_agenda_search_finds_min_cost_repair_with_lexicographic_tiebreak(
    alphabet, size, exhaustive
):
    def make_text(index, symbol):
        return "" if symbol == "x" else f"{index}" + "." * symbol.islower()

    for symbols in map("".join, product(alphabet, repeat=size)):
        rows = [
            (index, symbol.lower(), make_text(index, symbol))
            for index, symbol in enumerate(symbols)
        ]
        best_derivation = derivations.lightest(
            turn_edits.build_axioms(symbols + "$"), START, END
        )
        assert (
            best_derivation[:2]
            == repair_model.find_min_cost_repair(rows, exhaustive)[:2]
        ), symbols


def test_edge_case_repairs_match_reference_model(spark):
    conversations = {None: generate_conversation(5, 0)} | {
        n: generate_conversation(n % 9 + 1, n) for n in range(150)
    }
    conversations[200] = [
        (-5, "user", "word " * 400_000),
        (2**62, "assistant", "Done."),
    ] * 2
    conversations[201] = [(None, None, None)]
    check(spark, conversations)


def test_long_conversations_are_repaired_in_bounded_blocks(spark, any_limits):
    conversations = {None: generate_conversation(40, 0)} | {
        n: generate_conversation(n + 1, n) for n in range(12)
    }
    conversations[20] = generate_conversation(150, 20) + [(7, "user", "Same.")] * 40
    blocks = check(spark, conversations, block_rows=4)
    assert blocks.filter("conv_id = 20").count() == 48


def test_handles_turn_gap_overflow_and_empty_input(spark):
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    df = spark.createDataFrame(rows, TURN_SCHEMA)
    assert collect_sorted_tuples(build_repair_report(repair_conversations(df))) == [
        (1, None, 0, 0, 0, 0, 0, "KK")
    ]
    assert repair_conversations(df.limit(0)).count() == 0
