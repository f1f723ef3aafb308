"""Small synthetic edge-case tables that satisfy only the jobs' input contract.

The data includes negative and very large IDs, arrival times out of ID order, unknown event types
and tied timestamps. It is skewed: one user, movie and session each account for a third of the rows.
"""

from __future__ import annotations

import json
import math
import random

from tests.support import at, auth, make_snapshot_row, watch

USER_IDS = (-3, 0, 2, 5, 2**63 - 1)
MOVIE_IDS = (-1, 0, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 2**62)
SESSION_IDS = (None, "", " ", "a", "A", "fallback-7-3", *(f"s{i}" for i in range(25)))


def odd_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def random_vector(size=3):
        return [rng.uniform(-1, 1) for _ in range(size)]

    def random_minute():
        return rng.randrange(-40, 40) * 30

    def random_event_fields():
        return {
            "user": skewed_choice(7, USER_IDS),
            "session": skewed_choice("hot", SESSION_IDS),
            "minute": skewed_choice(0, [random_minute(), -50_000]),
            "arrival": random_minute(),
        }

    def random_vector_json():
        return skewed_choice(
            rng.choice([None, "[0, 0, 0]", "[1]", "[1, null]"]),
            [json.dumps(random_vector())],
        )

    edge_case_vectors = [
        [1.0, 2.0, 2.0],
        [2.0, 4.0, 4.0],
        [0.0] * 3,
        [1.0],
        None,
        [math.nan] * 3,
    ]
    run_names = [
        at(random_minute()).strftime(rng.choice(["%y", "%Y"]) + "%m%d%H%M%S")
        for _ in range(12)
    ]
    return {
        "ratings": [
            (
                skewed_choice(7, [*USER_IDS, None, rng.randrange(100, 130)]),
                skewed_choice(1, MOVIE_IDS),
                rng.choice([0.5, 3.5, 3.7, 4.0, 5.0, 5.0, math.nan, math.inf]),
                skewed_choice(
                    1_600_000_000,
                    [rng.randrange(1_500_000_000, 1_700_000_000)] * 9 + [-1],
                ),
            )
            for _ in range(500)
        ]
        + [(7, 1, 5.0, 2**63 - 1)],
        "movies": [(movie, "Title", "Drama") for movie in MOVIE_IDS[::2]],
        "movie_embeddings": [(-9, 1, random_vector())]
        + [
            (
                i,
                skewed_choice(None, MOVIE_IDS),
                skewed_choice(random_vector(), edge_case_vectors),
            )
            for i in range(60)
        ],
        "user_events": [
            watch(
                event_id,
                movie=skewed_choice(1, MOVIE_IDS),
                seconds=rng.choice([-5, 0, 9.75, 10, 45.5, 100_000]),
                kind=skewed_choice("login", ["finish", "finish", "logout"]),
                **random_event_fields(),
            )
            for event_id in range(-20, 280)
        ]
        + [watch(999, user=404, movie=404, seconds=math.nan)],
        "auth_events": [
            auth(
                event_id,
                rng.choice(["login", "login", "logout", "logout", "finish"]),
                **random_event_fields(),
            )
            for event_id in range(-20, 130)
        ]
        + [auth(999, "refresh", user=405)],
        "user_snapshots": [
            make_snapshot_row(
                snapshot_id,
                skewed_choice(7, USER_IDS),
                random_minute(),
                random_vector_json(),
                skewed_choice(None, [-5, 270]),
            )
            for snapshot_id in range(-10, 70)
        ],
        "export_runs": [(name,) for name in {*run_names, "19990101000000", "soon"}],
    }
