"""Storage layout of the datasets that jobs read and write under a single output folder."""

from __future__ import annotations

from matinee.schemas import get_table_ddl
from matinee.sources.datasets import Dataset
from matinee.sources.event_logs import EventLogs
from matinee.sources.exports import ExportStore
from matinee.sources.files import Location
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.vector_store import UserVectorStore


class Workspace:
    def __init__(self, root: Location) -> None:
        self.spark = root.spark

        self.raw_files = root / "raw"
        self.raw_tables = Dataset(root / "raw_tables")
        self.landings = Dataset(root / "landings")
        self.ratings = Dataset(root / "ratings")
        self.metadata = Dataset(root / "metadata")

        self.catalog = Dataset(root / "catalog")
        self.movie_vectors = Dataset(root / "movie_vectors")
        self.search_table = Dataset(root / "search_table")
        self.search_index = Dataset(root / "search_index")
        self.cell_index = Dataset(root / "cell_index")
        self.metric_index = Dataset(root / "metric_index")
        self.nearest_movies = Dataset(root / "nearest_movies")
        self.similar_movies = Dataset(root / "similar_movies")

        self.clean_ratings = Dataset(root / "clean_ratings")
        self.profiles = Dataset(root / "profiles")
        self.preferred_profiles = Dataset(root / "preferred_profiles")

        self.offline_samples = Dataset(root / "offline_samples")
        self.online_samples = Dataset(root / "online_samples")
        self.streamed_samples = Dataset(root / "streamed_samples")
        self.offline_splits = Dataset(root / "offline_splits")
        self.online_splits = Dataset(root / "online_splits")
        self.models = Dataset(root / "models")
        self.reports = root / "reports"

        self.ingested = root / "ingested"
        self.logs = EventLogs(root / "logs")
        self.transactions = Dataset(root / "transactions")
        self.users = KeyedTable(root / "users", ["user_id"])
        self.user_vectors = UserVectorStore(root / "user_vectors")
        self.streamed_user_vectors = UserVectorStore(root / "streamed_user_vectors")
        self.file_pointers = KeyedTable(
            root / "file_pointers", ["user_id"], get_table_ddl("user_pointers")
        )
        self.compacted_vectors = Dataset(root / "compacted_vectors")
        self.user_tables = Dataset(root / "user_tables")
        self.exports = ExportStore(root / "exports")
        self.candidates = Dataset(root / "candidates")
        self.ranked_candidates = Dataset(root / "ranked_candidates")

        # Each streaming consumer stores its cursor and tables in its own subfolder.
        self.consumers = root / "consumers"
