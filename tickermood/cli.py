"""Command-line interface for running jobs against persistent sources and sinks."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickermood import maintenance
from tickermood.learning import classifiers
from tickermood.learning.bayes import NaiveBayes
from tickermood.learning.features import with_labels
from tickermood.operators import keys
from tickermood.operators import leaderboard as boards
from tickermood.operators.enrich import Enricher
from tickermood.operators.ranking import with_global_row_number
from tickermood.operators.watchlist import WATCHLIST_SIZE, get_tracked_symbols
from tickermood.plans.catalog import QUERIES
from tickermood.retention import RetentionManager
from tickermood.session import build_session
from tickermood.sources import listing, starter
from tickermood.sources.dashboard import publish_payload
from tickermood.sources.datasets import SCHEMAS, read_stream
from tickermood.sources.dictionaries import read_sentiment_rules
from tickermood.sources.feed import stream_text_feed
from tickermood.sources.store import ConnectorStore, MentionStore
from tickermood.sources.tables import Table
from tickermood.sources.topic import encode_posts, create_topic
from tickermood.streaming.alerts import SentimentAlerts
from tickermood.streaming.application import Application, supervise
from tickermood.streaming.archive import FeedArchive
from tickermood.streaming.enrichment import start_enrichment
from tickermood.streaming.ingest import start_ingest
from tickermood.streaming.payloads import LiveDashboard, read_latest_payload
from tickermood.streaming.reach import ReachSummaries
from tickermood.streaming.reposts import RepostMatches
from tickermood.streaming.runner import Schedule, start_foreach_batch
from tickermood.streaming.windows import Bursts, SlidingWindows

# Views that ``follow`` can maintain, each mapped to its class and source schema name.
VIEWS = {
    "windows": (SlidingWindows, "mentions"),
    "bursts": (Bursts, "mentions"),
    "alerts": (SentimentAlerts, "mentions"),
    "archive": (FeedArchive, "raw_feed"),
    "reposts": (RepostMatches, "raw_feed"),
    "reach": (ReachSummaries, "raw_feed"),
}

OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "view": {"choices": VIEWS},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "a date such as 2024-01-15; a store is read for today",
    },
    "--batch-limit": {"type": int, "help": "most files, or Kafka records, per batch"},
    "--by-date": {
        "action": "store_true",
        "help": "the store is also keyed by calendar date and ticker",
    },
    "--checkpoint": {"help": "shared folder from which the stream resumes"},
    "--compact-after": {
        "type": int,
        "default": Schedule.compact_after,
        "help": "batches between compactions",
    },
    "--connector": {
        "nargs": "+",
        "metavar": "WORD",
        "help": "write to a database: its format, then key=value",
    },
    "--cutoff": {"type": date.fromisoformat, "help": "first date whose posts are kept"},
    "--data": {"help": "folder that holds the input tables as <name>.parquet"},
    "--dictionaries": {
        "help": "folder that holds lexicon, modifier_words and emoji_names"
    },
    "--drain": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "--feed": {"help": "Parquet files of feed lines"},
    "--home": {"help": "folder for the topic, store, leaderboard and checkpoints"},
    "--interval": {
        "default": Schedule.interval,
        "help": "time between batches (default: %(default)s)",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "the feed is plain JSON-lines files",
    },
    "--key": {"nargs": "+", "default": keys.LOSSLESS_KEY, "help": "key columns"},
    "--labels": {"help": "Parquet files of readers' labels"},
    "--leaderboard": {
        "help": "folder of the leaderboards and chart payloads that follow the store"
    },
    "--lexicon": {"help": "text file with a token, a tab and a valence on each line"},
    "--listing": {"help": "CSV file whose header names Symbol and Market Cap"},
    "--model": {"help": "folder of the sentiment model"},
    "--output": {"help": "folder to write to"},
    "--posts": {"help": "Parquet files of archived posts"},
    "--since": {"type": date.fromisoformat, "default": date.min, "help": "first date"},
    "--size": {
        "type": int,
        "default": WATCHLIST_SIZE,
        "help": "companies to track (default: %(default)s)",
    },
    "--source": {"help": "files or folder to read"},
    "--store": {"help": "folder of the store"},
    "--topic": {"help": "folder, or kafka://host:port/name"},
    "--totals": {"help": "folder of the daily totals of expired posts"},
    "--until": {"type": date.fromisoformat, "default": date.max, "help": "last date"},
    "--writes": {"help": "Parquet files of rows in the store's layout"},
    "--zone": {"help": "a time zone such as America/New_York"},
}

Command = Callable[[SparkSession, Namespace], None]

_COMMAND_REGISTRY: dict[Command, tuple[list[str], list[str]]] = {}
_TRIGGER_OPTIONS = "--interval --drain --batch-limit"
_STORE_OPTIONS = "--by-date --leaderboard --compact-after"


def _register_command(
    required: str, optional: str = ""
) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given :data:`OPTIONS`."""

    def register(handler: Command) -> Command:
        _COMMAND_REGISTRY[handler] = (required.split(), optional.split())
        return handler

    return register


def _read_parquet(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output, mode="errorifexists")
    else:
        df.show(truncate=False)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(
        args.interval,
        args.drain,
        getattr(args, "compact_after", Schedule.compact_after),
    )


def _get_as_of_date(args: Namespace) -> date:
    return args.as_of or date.today()


def _load_symbols(spark: SparkSession, args: Namespace) -> list[str]:
    if symbols := get_tracked_symbols(
        listing.read_listing_csv(spark, args.listing), args.size
    ):
        return symbols
    raise SystemExit(
        f"{args.listing} has no well-formed line with a Symbol and a Market Cap"
    )


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.json_lines:
        return stream_text_feed(spark, args.feed, args.batch_limit)
    return read_stream(spark, args.feed, SCHEMAS["raw_feed"], args.batch_limit)


def _open_store(spark: SparkSession, args: Namespace) -> MentionStore:
    return (
        MentionStore.by_date(spark, args.store)
        if args.by_date
        else MentionStore(spark, args.store)
    )


def _get_dashboard(store: MentionStore, args: Namespace) -> LiveDashboard | None:
    return LiveDashboard(store, args.leaderboard) if args.leaderboard else None


def _refresh_leaderboard(store: MentionStore, args: Namespace) -> None:
    if live_dashboard := _get_dashboard(store, args):
        live_dashboard.refresh()


def _compact_tables(tables: Sequence[Table]) -> None:
    for table in tables:
        table.compact(fully=True)
        for obsolete_dir in table.tidy():
            print(obsolete_dir)


@_register_command(
    "--listing --feed --dictionaries --home",
    f"--size --json-lines --topic --compact-after {_TRIGGER_OPTIONS}",
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: ingest the feed, enrich and store mentions, and publish leaderboards and chart payloads."""
    topic = create_topic(args.topic, args.batch_limit) if args.topic else None
    application = Application(spark, args.home, _build_schedule(args), topic)
    application.run(
        _read_feed_stream(spark, args),
        _load_symbols(spark, args),
        Enricher.load(spark, args.dictionaries),
    )


@_register_command(
    "--listing --feed --topic --checkpoint", f"--size --json-lines {_TRIGGER_OPTIONS}"
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed's posts about the largest listed companies to a topic."""
    feed_df = _read_feed_stream(spark, args)
    symbols = _load_symbols(spark, args)
    start_ingest(
        feed_df,
        symbols,
        create_topic(args.topic),
        args.checkpoint,
        _build_schedule(args),
    ).awaitTermination()


@_register_command(
    "--topic --dictionaries --store --checkpoint",
    f"--connector {_STORE_OPTIONS} {_TRIGGER_OPTIONS}",
)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages and upsert their mentions into the store."""
    records_df = create_topic(args.topic, args.batch_limit).subscribe(spark)
    enricher = Enricher.load(spark, args.dictionaries)
    schedule = _build_schedule(args)
    if args.connector:
        connector_format, *settings = args.connector
        options = dict(setting.split("=", 1) for setting in settings)
        connector_store = ConnectorStore(
            spark, connector_format, options, f"{args.store}/rejects"
        )
        start_enrichment(
            records_df, enricher, connector_store, args.checkpoint, schedule
        ).awaitTermination()
    else:
        store = _open_store(spark, args)
        enrichment_query = start_enrichment(
            records_df, enricher, store, args.checkpoint, schedule
        )
        supervise([enrichment_query], store, schedule, _get_dashboard(store, args))


@_register_command("--store", "--as-of --by-date --output")
def leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Rank tickers for the period containing the as-of date, reading only that store partition."""
    _write_or_show(
        boards.leaderboard(_open_store(spark, args).read_period(_get_as_of_date(args))),
        args,
    )


@_register_command("--store --output", "--as-of --by-date")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Export the leaderboard for the period containing the as-of date as a JSON chart payload."""
    leaderboard_df = boards.leaderboard(
        _open_store(spark, args).read_period(_get_as_of_date(args))
    )
    publish_payload(boards.build_chart_payload(leaderboard_df), args.output)


@_register_command("--leaderboard", "--as-of")
def payload(spark: SparkSession, args: Namespace) -> None:
    """Print the latest published JSON chart payload for the period containing the as-of date."""
    print(
        json.dumps(read_latest_payload(spark, args.leaderboard, _get_as_of_date(args)))
    )


@_register_command("--store", "--as-of --by-date --output")
def partition(spark: SparkSession, args: Namespace) -> None:
    """Read the store partition for the as-of date, numbering rows by descending time of day."""
    _write_or_show(
        with_global_row_number(
            _open_store(spark, args).read_period(_get_as_of_date(args)),
            keys.newest_first(),
        ),
        args,
    )


@_register_command(
    "--writes --store --checkpoint", f"{_STORE_OPTIONS} {_TRIGGER_OPTIONS}"
)
def stream_writes(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of scored rows into the store."""
    writes_df = read_stream(
        spark, args.writes, SCHEMAS["mention_writes"], args.batch_limit
    )
    store = _open_store(spark, args)
    schedule = _build_schedule(args)
    supervise(
        [start_foreach_batch(writes_df, store.upsert, args.checkpoint, schedule)],
        store,
        schedule,
        _get_dashboard(store, args),
    )


@_register_command("view --source --output --checkpoint", _TRIGGER_OPTIONS)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view over mentions (windows, bursts, alerts) or the feed (archive, reposts, reach)."""
    view_class, schema_name = VIEWS[args.view]
    stream_df = read_stream(spark, args.source, SCHEMAS[schema_name], args.batch_limit)
    view = view_class(spark, args.output)
    start_foreach_batch(
        stream_df, view.apply, args.checkpoint, _build_schedule(args)
    ).awaitTermination()


@_register_command("view --source", "--output")
def show(spark: SparkSession, args: Namespace) -> None:
    """Read a view written by the follow command."""
    view_class, _ = VIEWS[args.view]
    _write_or_show(view_class(spark, args.source).read(), args)


@_register_command("--source", "--since --until --output")
def reach(spark: SparkSession, args: Namespace) -> None:
    """Estimate distinct authors per ticker over a date range, using sketches written by the follow command."""
    _write_or_show(
        ReachSummaries(spark, args.source).between(args.since, args.until), args
    )


@_register_command("--source --store", "--by-date --leaderboard")
def load_store(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the store with rows that are already deduplicated on its key."""
    store = _open_store(spark, args)
    store.replace(_read_parquet(spark, args.source, "mentions"))
    _refresh_leaderboard(store, args)


@_register_command("--writes --store", "--by-date --leaderboard")
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert one batch of scored rows into the store."""
    store = _open_store(spark, args)
    store.upsert(_read_parquet(spark, args.writes, "mention_writes"))
    _refresh_leaderboard(store, args)


@_register_command("--posts --dictionaries --store", "--by-date --leaderboard")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Score archived posts and upsert their mentions into the store."""
    store = _open_store(spark, args)
    maintenance.backfill(
        _read_parquet(spark, args.posts, "posts"),
        Enricher.load(spark, args.dictionaries),
        store,
    )
    _refresh_leaderboard(store, args)


@_register_command("--store --dictionaries", "--by-date --leaderboard")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore all stored mentions with the current dictionaries."""
    store = _open_store(spark, args)
    maintenance.rescore(
        store.read(), read_sentiment_rules(spark, args.dictionaries), store
    )
    _refresh_leaderboard(store, args)


@_register_command("--store", "--by-date --leaderboard")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact upserts into the store's partitions and print the obsolete directories."""
    store = _open_store(spark, args)
    live_dashboard = _get_dashboard(store, args)
    _compact_tables(store.tables + (live_dashboard.tables if live_dashboard else ()))


@_register_command("--store --totals --cutoff", "--by-date --leaderboard")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up posts older than the cutoff into daily totals and print the obsolete directories."""
    store = _open_store(spark, args)
    for obsolete_dir in RetentionManager(store, args.totals).expire(args.cutoff):
        print(obsolete_dir)
    _refresh_leaderboard(store, args)


@_register_command("view --source")
def compact_view(spark: SparkSession, args: Namespace) -> None:
    """Compact the batches written by the follow command and print the obsolete directories."""
    view_class, _ = VIEWS[args.view]
    _compact_tables(view_class(spark, args.source).tables)


@_register_command("--writes --output", "--key")
def compact_log(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a write log and output the latest row per key."""
    maintenance.write_compacted_log(
        _read_parquet(spark, args.writes, "mention_writes"), args.output, args.key
    )


@_register_command("--writes --output")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate store writes, splitting them into accepted and quarantined rows."""
    maintenance.validate_writes(
        _read_parquet(spark, args.writes, "mention_writes"), args.output
    )


@_register_command("--posts --topic")
def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish archived posts to a topic."""
    create_topic(args.topic).publish(
        encode_posts(_read_parquet(spark, args.posts, "posts"))
    )


@_register_command("--source --output")
def load_listing(spark: SparkSession, args: Namespace) -> None:
    """Parse downloaded listing lines into a typed table and quarantine malformed lines."""
    listing.load_listing(
        _read_parquet(spark, args.source, "listing_lines"), args.output
    )


@_register_command("--output", "--lexicon")
def dictionaries(spark: SparkSession, args: Namespace) -> None:
    """Write starter dictionaries using the built-in lexicon or a lexicon file."""
    lexicon = starter.read_lexicon_file(spark, args.lexicon) if args.lexicon else None
    starter.write_dictionaries(spark, args.output, lexicon)


@_register_command("--posts --labels --model")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a sentiment model on all labelled posts and save it."""
    labels_df = _read_parquet(spark, args.labels, "post_labels")
    training_df = with_labels(_read_parquet(spark, args.posts, "posts"), labels_df)
    if training_df.isEmpty():
        raise SystemExit("no post has both a text and a label")
    NaiveBayes.fit(training_df, args.model)


@_register_command("--posts --model", "--output")
def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify posts with a saved sentiment model."""
    posts_df = _read_parquet(spark, args.posts, "posts").dropna(subset="text")
    _write_or_show(
        classifiers.classify_sentiment(posts_df, NaiveBayes(spark, args.model)), args
    )


@_register_command("name --data", "--as-of --zone --output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    query_fn = QUERIES[args.name]
    query_kwargs = {
        name: value for name in ("as_of", "zone") if (value := getattr(args, name))
    }
    if (
        unsupported_params := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} takes no {' or '.join(sorted(unsupported_params))}"
        )
    _write_or_show(query_fn(spark, args.data, **query_kwargs), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = ArgumentParser(
        prog="tickermood", description="Stock ticker mentions and sentiment on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in _COMMAND_REGISTRY.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in required + optional:
            required_kwargs = (
                {"required": option in required} if option.startswith("--") else {}
            )
            subparser.add_argument(option, **OPTIONS[option], **required_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.command(build_session(), args)
