"""Job settings. Each group is validated on construction, before any processing starts."""

from __future__ import annotations

import math
import tomllib
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class CatalogSettings:
    top_tags: int = 15
    document_overview_chars: int = 2000


@dataclass(frozen=True)
class RatingSettings:
    """Settings for filtering ratings and splitting each user's timeline into history and future."""

    min_rating: float = 0.5
    max_rating: float = 5.0
    drop_invalid: bool = True
    keep_latest_only: bool = False
    history_ratio: float = 0.7
    min_total: int = 5
    min_history: int = 3
    min_future: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.history_ratio < 1:
            raise ValueError("history_ratio must lie between 0 and 1")


@dataclass(frozen=True)
class ProfileSettings:
    """Settings for weighting historical ratings when building user preference vectors."""

    profile_version: str = "ratings_v1"
    positive_rating: float = 4.0
    anchor_rating: float = 3.5
    half_life_days: float = 180.0
    recent_ratings: int = 10
    min_weight: float = 1e-8


@dataclass(frozen=True)
class BlendWeights:
    """Weights of the long-term and short-term vectors in a user's training vector."""

    long_term: float = 0.4
    short_term: float = 0.6

    def __post_init__(self) -> None:
        weights = (self.long_term, self.short_term)
        if not (all(weight >= 0 for weight in weights) and any(weights)):
            raise ValueError("blend weights must not be negative, and not both zero")


@dataclass(frozen=True)
class SplitSettings:
    train: float = 0.7
    val: float = 0.1
    test: float = 0.2
    rows_per_file: int = 50_000
    # Checkpoint interval: an interrupted split job reprocesses at most about this many rows.
    rows_per_step: int = 200_000_000

    def __post_init__(self) -> None:
        ratios = (self.train, self.val, self.test)
        if min(ratios) < 0 or not math.isclose(sum(ratios), 1.0, abs_tol=1e-8):
            raise ValueError(
                f"split ratios must not be negative and must sum to 1: {ratios}"
            )

    def cut_points(self, row_count: int) -> tuple[int, int]:
        """Return the zero-based row offsets at which the validation and test splits start."""
        return math.floor(row_count * self.train), math.floor(
            row_count * (self.train + self.val)
        )


@dataclass(frozen=True)
class LabelSettings:
    jitter: float = 0.1
    steepness: float = 5.0
    midpoint: float = 0.5
    watch_cap_seconds: float = 600.0
    keep_source_label: bool = True

    def __post_init__(self) -> None:
        if self.jitter < 0 or self.watch_cap_seconds <= 0:
            raise ValueError(
                "jitter must not be negative, and watch_cap_seconds must be positive"
            )


@dataclass(frozen=True)
class OnlineSettings:
    """Settings for the jobs that consume the watch event log."""

    history_hours: float | None = 720.0
    history_watches: int = 200
    min_watch_weight: float = 30.0
    snapshot_coverage: float = 0.8
    window_minutes: int = 5
    # Windows this far behind the latest watch event are evicted from streaming state.
    # Late events are still counted.
    window_state_minutes: int | None = 1440
    short_watch_seconds: float = 10.0
    popular_movies: int = 50
    # A backfill groups versions by hour or day if finer partitions would have fewer watch events
    # than this.
    partition_watches: int = 10_000
    # Maximum number of requests to reprocess if a backlog commit is interrupted.
    requests_per_commit: int = 5_000_000

    def __post_init__(self) -> None:
        if not 0 < self.snapshot_coverage <= 1:
            raise ValueError("snapshot_coverage must be above 0 and at most 1")
        if not 1 <= self.window_minutes <= 60:
            raise ValueError("window_minutes must lie from 1 to 60")


@dataclass(frozen=True)
class CandidateSettings:
    nearest: int = 10
    popular: int = 20
    approximate: bool = False


@dataclass(frozen=True)
class Settings:
    """All job settings. Defaults can be overridden by a TOML file with one table per field."""

    catalog: CatalogSettings = CatalogSettings()
    ratings: RatingSettings = RatingSettings()
    profiles: ProfileSettings = ProfileSettings()
    blend: BlendWeights = BlendWeights()
    split: SplitSettings = SplitSettings()
    labels: LabelSettings = LabelSettings()
    online: OnlineSettings = OnlineSettings()
    candidates: CandidateSettings = CandidateSettings()

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        tables = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        group_types = {field.name: type(field.default) for field in fields(cls)}
        if unknown := sorted(tables.keys() - group_types.keys()):
            raise ValueError(f"unknown tables in {path}: {', '.join(unknown)}")
        return cls(
            **{name: group_types[name](**values) for name, values in tables.items()}
        )
