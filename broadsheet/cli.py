"""Run the pipeline's jobs from the command line or from a scheduler."""

from __future__ import annotations

import argparse
import logging
import os
import pkgutil
import re
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.urls import ARTICLE_PATTERN
from broadsheet.plans.crawl.live import LiveCrawl
from broadsheet.plans.end_to_end import crawl_to_newsletter
from broadsheet.plans.extraction import extractors
from broadsheet.plans.extraction.replies import read_validated_calls
from broadsheet.plans.landing import archive, land
from broadsheet.plans.landing.repair import bucket_repair
from broadsheet.plans.news.load import NewsLoad
from broadsheet.plans.news.outlets import outlet_directory
from broadsheet.plans.news.store import NewsTable
from broadsheet.plans.newsletter import hosted, selection, writing
from broadsheet.plans.newsletter.release import newsletter_release
from broadsheet.session import build_session
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.database import NewsDatabase
from broadsheet.sources.hosted_model import ChatEndpoint, HostedModel
from broadsheet.sources.inputs import SCHEMAS, read_for_parsing, read_input
from broadsheet.sources.tables import Table
from broadsheet.sources.topic import DEFAULT_TOPIC, RECORDS_PER_POLL, Topic
from broadsheet.sources.web import make_http_fetcher
from broadsheet.streaming.ingestion import IngestionStats, MessageLog
from broadsheet.streaming.news import StreamingNewsLoader
from broadsheet.streaming.topic import REFRESH_SECONDS, Monitor

_OPTIONS = {
    "data": {"help": "folder of the input tables, or the --out of `fetch` and `load`"},
    "bucket": {"help": "root of the bucket that holds the page files"},
    "out": {"help": "folder for the job's tables and saved progress"},
    "pattern": {
        "default": ARTICLE_PATTERN,
        "help": "regular expression that marks article URLs",
    },
    "url": {"help": "a single start address, in place of the table of them in --data"},
    "depth": {
        "type": int,
        "default": 2,
        "help": "for --url: 1 is the page, 2 adds its links",
    },
    "model-url": {"help": "chat-completions endpoint; executors read MODEL_API_KEY"},
    "model": {"help": "name of the hosted model"},
    "jdbc-url": {
        "help": "the news database; NEWS_DB_USER and NEWS_DB_PASSWORD are read"
    },
    "brokers": {"help": "Kafka brokers; without them a table takes the topic's place"},
    "topic": {"default": DEFAULT_TOPIC},
    "stats": {
        "help": "the --out of a `stats` or `stream-load` that runs without brokers"
    },
    "batch-size": {
        "type": int,
        "default": RECORDS_PER_POLL,
        "help": "the most records per poll",
    },
    "refresh": {
        "type": float,
        "nargs": "?",
        "const": REFRESH_SECONDS,
        "help": f"keep showing it, every so many seconds ({REFRESH_SECONDS} if none are given)",
    },
    "every": {
        "help": "keep running, with a batch so often ('5 seconds'), instead of catching up"
    },
    "news": {"help": "folder of a news table that `load` has written"},
    "start": {"type": date.fromisoformat, "help": "first day; by default a week ago"},
    "end": {"type": date.fromisoformat, "help": "last day; by default today, in UTC"},
    "request-id": {
        "type": int,
        "default": 0,
        "help": "what the newsletter is stored under",
    },
    "edition": {
        "default": "first",
        "help": "the same edition resumes, a new one crawls again",
    },
    "function": {
        "help": "a ready-made run, such as plans.crawl.health.fetch_health_daily"
    },
}


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Crawl the web from the seed URLs and land the article pages in the bucket."""
    if args.url:
        seeds_df = spark.createDataFrame(
            [(0, args.url, args.depth)], SCHEMAS["crawl_starts"]
        )
    else:
        seeds_df = read_input(spark, args.data, "crawl_starts")
    job = LiveCrawl(spark, f"{args.out}/fetches/{args.edition}", make_http_fetcher())
    job.run(seeds_df)
    job.land(Bucket(spark, args.bucket), args.pattern)
    job.add_to(Table(spark, f"{args.out}/page_fetches", SCHEMAS["page_fetches"]))
    job.levels(args.pattern).show()


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl the recorded pages from the seed URLs and land the articles in the bucket."""
    land.crawl(
        read_input(spark, args.data, "crawl_starts"),
        read_for_parsing(spark, args.data, "page_fetches"),
        Bucket(spark, args.bucket),
        Table(spark, f"{args.out}/unfetched", land.UNFETCHED_SCHEMA),
        args.pattern,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Extract, store and archive pending pages, and write new articles to the database."""
    job = _build_news_load(spark, args)
    job.run()
    job.preview().show()


def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Extract, store and archive pages as they arrive, and publish their counts."""
    job = StreamingNewsLoader(
        spark, args.out, _build_news_load(spark, args), _build_topic(args)
    )
    job.follow(args.every)


def stats(spark: SparkSession, args: Namespace) -> None:
    """Publish running totals of the files and lines that arrive in the bucket."""
    job = IngestionStats(spark, args.out, _build_topic(args))
    job.follow(Bucket(spark, args.bucket), args.every)


def sweep(spark: SparkSession, args: Namespace) -> None:
    """Archive all pending files in the bucket, whether or not they were loaded."""
    archive.archive_pending_files(Bucket(spark, args.bucket))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Restore or quarantine corrupt pages, and requeue archived pages that were never stored."""
    df = bucket_repair(spark, args.data, Bucket(spark, args.bucket))
    df.groupBy("outcome", (df.final_key != df.object_key).alias("moved")).count().show()


def outlets(spark: SparkSession, args: Namespace) -> None:
    """Store a canonical outlet name for each host and article."""
    outlet_directory(spark, args.data, args.out).groupBy("basis").count().show()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Consume the statistics topic, then show the latest totals and messages."""
    job = Monitor(spark, args.out)
    if args.data:
        job.poll(f"{args.data}/topic_messages.parquet", args.batch_size, args.every)
    else:
        topic = _build_topic(args) or MessageLog(spark, f"{args.stats}/{args.topic}")
        job.run(topic.stream(spark, args.batch_size), every=args.every)
    job.view().show(truncate=80)


def show_monitor(spark: SparkSession, args: Namespace) -> None:
    """Show the latest totals and messages of a monitor, which may be running."""
    job = Monitor(spark, args.out)
    for view_df in job.watch(args.refresh) if args.refresh else [job.view()]:
        view_df.show(truncate=80)


def clear_monitor(spark: SparkSession, args: Namespace) -> None:
    """Clear the monitor's messages and totals, but keep its topic offsets."""
    Monitor(spark, args.out).clear()


def newsletter(spark: SparkSession, args: Namespace) -> None:
    """Generate, store and print the newsletter for a date range."""
    today = datetime.now(UTC).date()
    request = selection.create_single_request(
        spark, today, args.start, args.end, args.request_id
    )
    model = _build_hosted_model(spark, args)
    stages = (
        (hosted.make_model_selector(model), hosted.make_model_writer(model))
        if model
        else ()
    )
    newsletters = writing.NewsletterTable(spark, f"{args.out}/newsletters")
    issue = newsletters.build(request, _read_stored_news(spark, args), *stages).first()
    print(issue.markdown or "There is no news in this range.")


def release(spark: SparkSession, args: Namespace) -> None:
    """Validate the model's recorded newsletters and publish a valid or fallback one per request."""
    newsletter_release(spark, args.data, args.out).groupBy("outcome").count().show()


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Crawl, load, archive and generate the weekly newsletters."""
    crawl_to_newsletter(spark, args.data, args.out, args.edition).show()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run any predefined job or report on the input tables, and show or save its result."""
    result_df = pkgutil.resolve_name(f"broadsheet.{args.function}")(spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


# Required and optional flags for each command. Of flags joined by '|', exactly one is required.
_COMMAND_OPTIONS = {
    fetch: ("url|data bucket out", "depth pattern edition"),
    crawl: ("data bucket out", "pattern"),
    load: ("bucket out", "data model-url model jdbc-url"),
    stream_load: ("bucket out", "data model-url model jdbc-url brokers topic every"),
    stats: ("bucket out", "brokers topic every"),
    sweep: ("bucket", ""),
    repair: ("bucket data", ""),
    outlets: ("data out", ""),
    monitor: ("brokers|stats|data out", "topic every batch-size"),
    show_monitor: ("out", "refresh"),
    clear_monitor: ("out", ""),
    newsletter: ("news|jdbc-url|data out", "start end request-id model-url model"),
    release: ("data out", ""),
    run_all: ("data out", "edition"),
    report: ("function data", "out"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status."""
    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for handler, (required, optional) in _COMMAND_OPTIONS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for alternatives in required.split():
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in alternatives.split("|"):
                exclusive_group.add_argument(f"--{option}", **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    if "model" in args and bool(args.model) != bool(args.model_url):
        parser.error("--model-url and --model go together")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _build_news_load(spark: SparkSession, args: Namespace) -> NewsLoad:
    if model := _build_hosted_model(spark, args):
        extractor = extractors.make_model_extractor(model)
    elif args.data:
        extractor = extractors.make_replay_extractor(
            read_validated_calls(spark, args.data)
        )
    else:
        extractor = extractors.by_headings
    if database := _build_database(spark, args):
        database.create()
    return NewsLoad.into(args.out, Bucket(spark, args.bucket), extractor, database)


def _read_stored_news(spark: SparkSession, args: Namespace) -> DataFrame:
    if database := _build_database(spark, args):
        return database.read()
    if not args.news:
        return writing.read_news(spark, args.data)
    table = NewsTable(spark, args.news)
    if not table.exists():
        raise writing.NewsUnavailable(f"There is no news table in {args.news}.")
    return table.read()


def _build_hosted_model(spark: SparkSession, args: Namespace) -> HostedModel | None:
    if not args.model_url:
        return None
    reply_cache_path = f"{args.out}/replies/" + re.sub(r"\W", "-", args.model)
    return HostedModel(
        spark, ChatEndpoint(args.model_url, args.model), reply_cache_path
    )


def _build_database(spark: SparkSession, args: Namespace) -> NewsDatabase | None:
    if not args.jdbc_url:
        return None
    env_vars = {"user": "NEWS_DB_USER", "password": "NEWS_DB_PASSWORD"}
    credentials = {
        name: os.environ[var] for name, var in env_vars.items() if var in os.environ
    }
    return NewsDatabase(spark, args.jdbc_url, properties=credentials)


def _build_topic(args: Namespace) -> Topic | None:
    return Topic(args.brokers, args.topic) if args.brokers else None
