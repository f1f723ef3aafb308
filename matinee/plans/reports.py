"""Job that writes a data profiling report for a version of the samples dataset."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from matinee.operators import profiling
from matinee.operators.sampling import sample_fraction
from matinee.plans.splits import Source
from matinee.plans.workspace import Workspace
from matinee.session import run_concurrently
from matinee.sources.datasets import DatasetVersion
from matinee.sources.files import Location, utc_now

# Optional report sections, included only when requested.
EXTRA_SECTIONS = {
    "activity_stats": profiling.activity_stats,
    "label_stats": profiling.label_stats,
    "vector_shapes": profiling.vector_shapes,
    "similarity_stats": profiling.similarity_stats,
    "time_extremes": profiling.time_extremes,
}


def profile_samples(
    workspace: Workspace,
    source: DatasetVersion | str | None = None,
    extra_sections: tuple[str, ...] = (),
    similarity_fraction: float = 1.0,
) -> Location:
    """Write a JSON profiling report for the given or latest offline samples and return its path.

    Each section has only a few rows, regardless of input size. If `similarity_fraction` is below 1,
    the histogram is computed from a deterministic sample of that fraction of the rows.
    """
    resolved_source = Source.find(workspace.offline_samples, source)
    histogram_input_df = resolved_source.rows
    if similarity_fraction < 1:
        histogram_input_df = sample_fraction(
            histogram_input_df, ["user_id", "movie_id"], similarity_fraction
        )
    (expected_dimension,) = resolved_source.rows.select(
        size("movie_embedding")
    ).first() or [None]
    sections = {
        "overview": profiling.overview(resolved_source.rows),
        "similarity_histogram": profiling.similarity_histogram(
            histogram_input_df, expected_dimension
        ),
        **{name: EXTRA_SECTIONS[name](resolved_source.rows) for name in extra_sections},
    }
    results = run_concurrently(
        workspace.spark, [partial(_collect_records, df) for df in sections.values()]
    )
    now = utc_now()
    report_path = (
        workspace.reports
        / f"offline_profile_{resolved_source.version or now.strftime('%Y%m%d%H%M%S')}.json"
    )
    report_path.write_json(
        {
            "created_at": now.isoformat(),
            "source": {
                "path": resolved_source.path,
                "version": resolved_source.version,
            },
            "similarity_share": similarity_fraction,
            **dict(zip(sections, results)),
        }
    )
    return report_path


def _collect_records(section: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict() for row in sorted(section.collect())]
