"""Reference conversation repair: exhaustive search, or dynamic programming for long conversations."""

import re
from itertools import pairwise

ROLE_ORDER_PATTERN = re.compile("(s?(ua)+)?")
ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def faults(rows):
    seen = set()
    for _, role, text in rows:
        content = text.rstrip(" \t\n\v\f\r")
        if not content:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if content[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(rows, exhaustive):
    """Return (cost, audit, turns). Unless `exhaustive`, prune to the best repair per last role."""

    def get_role_initials(turns):
        return "".join(role[:1] or "-" for role, _ in turns)

    def extend_repairs(repairs, edits):
        candidates = [
            (c + dc, a + da, t + dt) for c, a, t in repairs for dc, da, dt in edits
        ]
        valid = [
            repair
            for repair in candidates
            if ROLE_PREFIX_PATTERN.fullmatch(get_role_initials(repair[2]))
        ]
        best_by_last_role = {
            get_role_initials(repair[2][-1:]): repair
            for repair in sorted(valid, reverse=True)
        }
        return valid if exhaustive else list(best_by_last_role.values())

    def with_insertions(repairs):
        insertions = [(2, "I", ((role, ""),)) for role in ("user", "assistant")]
        with_one_insertion = extend_repairs(repairs, insertions)
        return (
            repairs
            + with_one_insertion
            + extend_repairs(with_one_insertion, insertions)
        )

    repairs = with_insertions([(0, "", ())])
    for (_, role, text), fault in zip(rows, faults(rows)):
        edits = [(3, "D", ())]
        if fault in (None, "truncated"):
            edits.append((bool(fault), "K", ((role, text),)))
            edits += [
                (2 + bool(fault), "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        repairs = with_insertions(extend_repairs(repairs, edits))
    return min(
        repair
        for repair in repairs
        if ROLE_ORDER_PATTERN.fullmatch(get_role_initials(repair[2]))
    )


def report(rows):
    """Return the fault counts, cost, audit and repaired turns for a conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, *_ in rows} - {None}
    turn_faults = list(faults(rows))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    fault_counts = map(turn_faults.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *fault_counts,
        invalid_transitions,
        *find_min_cost_repair(rows, len(rows) <= 3),
    )
