"""The command line: `python -m matinee <command> --data <folder> --out <folder>`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from matinee import queries
from matinee.encoders import Encoder, HashingEncoder, SentenceEncoder
from matinee.errors import InputError, ResumeError
from matinee.functions.bounded_search import METRICS
from matinee.operators.candidates import get_known_users
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.snapshots import get_current_vectors
from matinee.operators.watches import popular_movies
from matinee.plans import (
    catalog,
    compaction,
    events,
    models,
    reports,
    retention,
    runs,
    splits,
)
from matinee.plans.raw_tables import LoadedTables, load_raw_folder
from matinee.plans.recommendations import (
    publish_candidates,
    publish_similar_movies,
    serve_candidates,
)
from matinee.plans.search import publish_metric_indexes, search_metric_index
from matinee.plans.workspace import Workspace
from matinee.schemas import LOG_ID_COLUMNS
from matinee.session import create_session
from matinee.settings import Settings
from matinee.sources.files import Location, utc_now
from matinee.sources.request_queue import RequestSource
from matinee.sources.tables import Tables
from matinee.streaming import ingest, runner
from matinee.streaming.conflicts import session_conflicts
from matinee.streaming.loop import bootstrap_from_tables, turn
from matinee.streaming.service import create_online_consumers
from matinee.streaming.violations import log_violations


@dataclass(frozen=True)
class Call:
    """What a command works with."""

    options: argparse.Namespace
    tables: Tables
    out: Workspace
    settings: Settings

    def now(self) -> datetime:
        return self.options.as_of or utc_now()

    def encoder(self) -> Encoder:
        model = self.options.model
        dimension = self.options.dimension
        return SentenceEncoder(model, dimension) if model else HashingEncoder(dimension)

    def inputs(self) -> Tables:
        """The catalog and rating tables that `raw` loaded, or else the given ones."""
        loaded = self.out.raw_tables
        return LoadedTables(loaded.version()) if loaded.latest_name() else self.tables

    def requests(self) -> RequestSource:
        if self.options.lines:
            return RequestSource.of_lines(
                Location(self.tables.spark, self.options.lines)
            )
        return RequestSource.of_table(self.tables)

    def vectors_path(self) -> str:
        """The movie vectors that `prepare` published, or else the delivered ones."""
        if self.out.movie_vectors.latest_name():
            return self.out.movie_vectors.version().data_path
        return self.tables.paths("movie_embeddings")["movie_embeddings"]

    def movies(self) -> MovieVectors:
        return catalog.read_movie_vectors(self.out, self.vectors_path())

    def snapshots(self) -> DataFrame:
        """The user vectors that the jobs have published, or else the delivered ones."""
        for store in (self.out.streamed_user_vectors, self.out.user_vectors):
            if store.snapshots.latest_name():
                return store.all_snapshots()
        return self.tables.read("user_snapshots")


def raw(call: Call) -> None:
    """Verify and load the publishers' five CSV files, of any size, as typed tables."""
    load_raw_folder(call.tables.folder, call.out, call.settings.ratings)


def load(call: Call) -> None:
    """Verify and land the delivered files, then load their ratings and metadata."""
    runs.load(call.tables, call.out, call.settings)


def prepare(call: Call) -> None:
    """Build the catalog, movie vectors, search table and user profiles, loaded rows included."""
    runs.prepare(call.inputs(), call.out, call.encoder(), call.settings)


def bootstrap(call: Call) -> None:
    """Run `load`, then `prepare`."""
    load(call)
    prepare(call)


def dataset(call: Call) -> None:
    """Build offline samples and a training set from what `prepare` published."""
    runs.build_offline_dataset(call.out, call.settings)


def offline(call: Call) -> None:
    """Run `prepare`, then `dataset`."""
    runs.run_offline(call.inputs(), call.out, call.encoder(), call.settings)


def similar(call: Call) -> None:
    """Index the movie vectors by cells, and publish each movie's most similar movies."""
    catalog.build_cell_index(call.vectors_path(), call.out)
    publish_similar_movies(call.out, call.settings.candidates.nearest)


def split(call: Call) -> None:
    """Split offline samples in another way, or resume a split that was stopped."""
    arguments = call.out, call.settings, call.options.source
    if call.options.by == "user":
        splits.split_offline_per_user(*arguments)
    elif call.options.by == "time":
        splits.split_offline_by_time(*arguments, call.options.restart)
    else:
        splits.split_offline(*arguments, call.options.restart)


def profile(call: Call) -> None:
    """Write a JSON report on offline samples."""
    options = call.options
    print(
        reports.profile_samples(
            call.out, options.source, tuple(options.extra), options.share
        )
    )


def train(call: Call) -> None:
    """Fit a first model on the latest training set and score its held-out samples."""
    training_sets = (
        call.out.online_splits if call.options.online else call.out.offline_splits
    )
    models.train_ranker(training_sets.version(), call.out)


def receive(call: Call) -> None:
    """Stream all well-formed client requests into the auth and watch logs."""
    accepting = ingest.ingest_requests(call.tables.stream("ingest_requests"), call.out)
    runner.run([accepting])
    numbering = ingest.log_ingested(call.out)
    runner.run([numbering])
    print(ingest.report_rows_written(call.out))
    if call.options.continuous:
        runner.run([accepting, numbering], continuous=True)


def transact(call: Call) -> None:
    """Stream client requests into those logs as transactions that enforce session ownership."""
    call.out.logs.start(call.tables if call.options.continue_logs else None)
    committing = ingest.commit_requests(call.requests(), call.out, call.settings.online)
    runner.run([committing], call.options.continuous)
    print(call.out.logs.rows_written())


def consume(call: Call) -> None:
    """Keep users, sessions, health counts, popularity, user vectors and exports up to date."""
    source = call.out.logs if call.options.received else call.tables
    logs = [source.stream(log) for log in LOG_ID_COLUMNS]
    consumers = create_online_consumers(
        *logs, call.movies(), call.out, call.settings.online, call.now
    )
    if call.options.conflicts:
        consumers.append(session_conflicts(*logs, call.out))
    if call.options.violations:
        consumers.append(log_violations(*logs, call.out))
    runner.run(consumers, call.options.continuous)


def loop(call: Call) -> None:
    """Commit new requests, refresh popularity and their users' vectors, and recommend."""
    bootstrap_from_tables(call.tables, call.out)
    turn(call.requests(), call.movies(), call.out, call.settings, call.now)


def refresh(call: Call) -> None:
    """Publish new vectors for the users who have watched something since the last refresh."""
    watch_log = call.tables.read("user_events")
    settings = call.settings.online
    events.refresh_user_vectors(
        watch_log, call.movies(), call.out, call.now(), settings
    )


def backfill(call: Call) -> None:
    """Recompute every past user vector from the watch log, after the movie vectors changed."""
    watch_log = call.tables.read("user_events")
    events.backfill_user_vectors(
        watch_log, call.movies(), call.out, call.settings.online
    )


def compact(call: Call) -> None:
    """Gather the vectors in the files that `user_pointers` names into one snapshot."""
    if call.options.adopt or call.out.file_pointers.position() is None:
        compaction.upsert_pointers(call.tables.read("user_pointers"), call.out)
    compaction.compact_snapshots(call.out)


def purge(call: Call) -> None:
    """Remove the users last seen before a time, with their sessions, events and vectors."""
    if call.options.adopt or call.out.user_tables.latest_name() is None:
        retention.publish_user_tables(call.tables, call.out)
    retention.purge_inactive_users(call.out, call.options.before)


def export(call: Call) -> None:
    """Export the new rows of both logs on the schedule in the table `export_runs`."""
    *logs, schedule = call.tables.read_all(*LOG_ID_COLUMNS, "export_runs")
    events.export_events(dict(zip(LOG_ID_COLUMNS, logs)), schedule, call.out)


def online(call: Call) -> None:
    """Turn the new exports into online samples and a training set."""
    watches_after = call.out.exports.watches_after
    runs.run_online(
        watches_after, call.snapshots(), call.vectors_path(), call.out, call.settings
    )


def index(call: Call) -> None:
    """Publish the index for approximate recommendation, or with a metric one for `search`."""
    if metric := getattr(call.options, "metric", None):
        publish_metric_indexes(call.vectors_path(), call.out, [metric])
        return
    catalog.build_search_table(call.vectors_path(), call.out)
    catalog.build_search_index(call.out)


def search(call: Call) -> None:
    """Find every user's best movies exactly, by the metric of the latest metric index."""
    users = get_current_vectors(call.snapshots())
    source = call.out.metric_index.version()
    search_metric_index(users, source, call.out, call.settings.candidates.nearest)


def recommend(call: Call) -> None:
    """Publish a candidate list for every user in the logs."""
    auth, watch_log = call.tables.read_all(*LOG_ID_COLUMNS)
    popular = popular_movies(watch_log, call.settings.online.popular_movies)
    users = get_known_users(auth, watch_log)
    settings = call.settings.candidates
    if not settings.approximate:
        publish_candidates(
            users, call.snapshots(), call.movies(), popular, call.out, settings
        )
        return
    if call.out.search_index.latest_name() is None:
        index(call)
    serve_candidates(users, call.snapshots(), popular, call.out, settings)


def score(call: Call) -> None:
    """Put the latest candidate lists in the order that the latest model predicts."""
    models.score_candidates(call.snapshots(), call.movies(), call.out)


def query(call: Call) -> None:
    """Run a named query and write its result to <out>/<name> as Parquet."""
    result = queries.get_query_registry()[call.options.name](
        call.tables.spark, call.options.data
    )
    result.write.parquet(f"{call.options.out}/{call.options.name}")


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        "matinee", description="Data jobs for a movie recommender."
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(job: Callable[[Call], None]) -> Callable[..., argparse.Action]:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        sub.add_argument("--data", required=True, help="folder of the input tables")
        sub.add_argument(
            "--out", required=True, help="folder for everything that is published"
        )
        sub.add_argument("--settings", help="TOML file with parameters")
        return sub.add_argument

    for job in (
        raw,
        load,
        dataset,
        similar,
        backfill,
        export,
        online,
        search,
        recommend,
        score,
    ):
        command(job)
    command(index)(
        "--metric", choices=METRICS, help="keep the vectors' lengths, for exact search"
    )
    purge_option = command(purge)
    purge_option("--before", type=_instant, required=True, help="the cut-off")
    for option in (command(compact), purge_option):
        option(
            "--adopt",
            action="store_true",
            help="start again from the tables under --data",
        )
    for option in (command(prepare), command(bootstrap), command(offline)):
        option("--model", help="sentence model to encode with; word hashing without it")
        option("--dimension", type=int, default=384)
    split_option = command(split)
    profile_option = command(profile)
    for option in (split_option, profile_option):
        option("--source", help="Parquet samples to use instead of the latest version")
    split_option("--by", choices=("order", "user", "time"), default="order")
    split_option("--restart", action="store_true", help="give up a stopped run")
    profile_option("--extra", nargs="+", choices=reports.EXTRA_SECTIONS, default=())
    profile_option(
        "--share", type=float, default=1.0, help="of the samples, for the histogram"
    )
    command(train)("--online", action="store_true", help="use the online training set")
    consume_option = command(consume)
    transact_option = command(transact)
    transact_option(
        "--continue-logs", action="store_true", help="follow the logs under --data"
    )
    consume_option(
        "--received", action="store_true", help="read the logs that ingestion writes"
    )
    consume_option(
        "--conflicts", action="store_true", help="also flag use of others' sessions"
    )
    consume_option(
        "--violations", action="store_true", help="also keep a ledger of broken rules"
    )
    loop_option = command(loop)
    for option in (transact_option, loop_option):
        option("--lines", help="folder of text files with a request on each line")
    for option in (command(receive), transact_option, consume_option):
        option(
            "--continuous",
            action="store_true",
            help="keep running and wait for more input",
        )
    for option in (command(refresh), consume_option, loop_option):
        option("--as-of", type=_instant, help="fixed clock, for a replay of old events")
    command(query)("name", choices=queries.get_query_registry(), metavar="name")
    return root


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    settings = Settings.from_toml(options.settings) if options.settings else Settings()
    spark = create_session(f"matinee {options.job.__name__}")
    tables = Tables(spark, options.data)
    out = Workspace(Location(spark, options.out))
    try:
        options.job(Call(options, tables, out, settings))
    except (InputError, ResumeError) as error:
        raise SystemExit(f"matinee: {error}") from error


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)
