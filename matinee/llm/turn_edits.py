"""Weighted axioms for the edits that make a conversation's role sequence match `(s?(ua)+)?`.

Each row is encoded as one symbol: the initial of its role (`o` for any other role), uppercased if
its text is truncated, or `x` if it must be deleted. The state is the last role in the repaired
sequence so far.
"""

from __future__ import annotations

from collections.abc import Iterator

from matinee.llm.derivations import Item

START, SYSTEM, USER, ASSISTANT, END = range(5)

OTHER_ROLE, UNUSABLE, END_MARK = "o", "x", "$"

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Maps (state, role initial or end marker) to the next state.
_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (START, END_MARK): END,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
    (ASSISTANT, END_MARK): END,
}
_ROLE_BY_STATE = {USER: "user", ASSISTANT: "assistant"}
# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTS = 2


def build_axioms(symbols: str) -> list[list[Item]]:
    """Return all axioms for each symbol: optional insertions followed by the row's own edit."""
    axioms_by_symbol = {
        symbol: list(_iter_symbol_axioms(symbol)) for symbol in set(symbols)
    }
    return [axioms_by_symbol[symbol] for symbol in symbols]


def iter_edited_rows(symbols: str, edit_script: str, state: int) -> Iterator[tuple]:
    """Apply `edit_script` and yield (index in `symbols`, new role, edit) for each output row.

    The index is None for inserted rows, and the new role is None for kept rows.
    """
    indices = iter(range(len(symbols)))
    for edit in edit_script:
        index = None if edit == INSERT else next(indices)
        if edit == KEEP:
            state = _TRANSITIONS[state, symbols[index].lower()]
            yield index, None, edit
        elif edit != DELETE:
            state = _next_expected_state(state)
            yield index, _ROLE_BY_STATE[state], edit


def _iter_symbol_axioms(symbol: str) -> Iterator[Item]:
    for entry_state in range(END):
        state = entry_state
        for n_inserts in range(_MAX_INSERTS + 1):
            for edit, exit_state in _iter_allowed_edits(state, symbol.lower()):
                edit_script = INSERT * n_inserts + edit
                penalty = TRUNCATED_COST if symbol.isupper() and edit != DELETE else 0
                yield Item(
                    sum(map(EDIT_COSTS.get, edit_script)) + penalty,
                    edit_script,
                    entry_state,
                    exit_state,
                )
            state = _next_expected_state(state)


def _iter_allowed_edits(state: int, symbol: str) -> Iterator[tuple[str, int]]:
    if (state, symbol) in _TRANSITIONS:
        yield "" if symbol == END_MARK else KEEP, _TRANSITIONS[state, symbol]
    if symbol != END_MARK:
        yield DELETE, state
    if symbol not in (END_MARK, UNUSABLE):
        yield REROLE, _next_expected_state(state)


def _next_expected_state(state: int) -> int:
    return ASSISTANT if state == USER else USER
