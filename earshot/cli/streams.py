"""Commands that run streaming jobs."""

from collections.abc import Callable

from earshot import schemas
from earshot.cli.commands import Call, command
from earshot.streaming import (
    alerts,
    firehose,
    landing,
    monitors,
    normalize,
    polls,
    rejections,
    routing,
)
from earshot.streaming.live_catalog import RefreshingCatalog
from earshot.streaming.topics import stream_files


def stream(required: str, optional: str = "") -> Callable:
    return command(f"{required} --checkpoint", f"{optional} --interval --start")


@stream("--source --catalog --sink")
def _capture_firehose(call: Call) -> None:
    """Forward new posts from the firehose to the matching keyword topics."""
    firehose.capture_firehose(
        call.source(), RefreshingCatalog(call.catalog), call.sink(), call.run()
    ).awaitTermination()


@command("--data --sink --checkpoint", "--interval")
def _capture_videos(call: Call) -> None:
    """Publish new videos from the poll responses arriving in --data."""
    dataset = call.data()
    polls.capture_videos(
        pages=stream_files(call.spark, dataset.path("api_pages"), schemas.API_PAGES),
        tracks=lambda: dataset.read("caption_tracks"),
        sink=call.sink(),
        run=call.run(),
    ).awaitTermination()


@stream("--source --sink")
def _parse_topics(call: Call) -> None:
    """Parse events from Bluesky keyword topics and republish their author, timestamp and text."""
    firehose.parse_topics(call.source(), call.sink(), call.run()).awaitTermination()


@stream("--source --catalog --sink", "--routes")
def _normalize_products(call: Call) -> None:
    """Merge keyword topics into one topic per product."""
    catalog = RefreshingCatalog(call.catalog)
    normalize.normalize_products(
        call.source(), catalog, call.sink(), call.run(), call.routes()
    ).awaitTermination()


@stream("--source --sink", "--lexicon")
def _route_sentiment(call: Call) -> None:
    """Route normalized events to their product's topic, keyed by sentiment."""
    routing.route_sentiment(
        call.source(), call.lexicon(), call.sink(), call.run()
    ).awaitTermination()


@stream("--source --catalog --sink", "--lexicon")
def _live_sentiment(call: Call) -> None:
    """Run the end-to-end streaming pipeline, from the firehose to sentiment-labelled product topics."""
    catalog = RefreshingCatalog(call.catalog)
    routing.live_sentiment(
        call.source(), catalog, call.lexicon(), call.sink(), call.run()
    ).awaitTermination()


@stream("--source --catalog --sink --output", "--routes")
def _dead_letters(call: Call) -> None:
    """Publish rejected messages with their rejection reason, and maintain counts by topic and reason in --output."""
    dlq = rejections.DeadLetterQueue(call.spark, call.args.output)
    dlq.start(
        call.source(),
        RefreshingCatalog(call.catalog),
        call.sink(),
        call.run(),
        call.routes(),
    ).awaitTermination()
    dlq.counts().orderBy("rejections", ascending=False).show(truncate=False)


@stream("--source --lake", "--format")
def _land_live(call: Call) -> None:
    """Stream posts and videos from all keyword topics into the lake's landing tables."""
    landing.ingest_live_posts(call.source(), call.lake(), call.run()).awaitTermination()


@stream("--source --output")
def _count_events(call: Call) -> None:
    """Maintain a running count of all messages."""
    monitors.EventCounter(call.spark, call.args.output).start(
        call.source(), call.run()
    ).awaitTermination()


@stream("--source --output")
def _recent_feed(call: Call) -> None:
    """Maintain a feed of the most recent messages."""
    monitors.RecentFeed(call.spark, call.args.output).start(
        call.source(), call.run()
    ).awaitTermination()


@stream("--source --output")
def _latest_videos(call: Call) -> None:
    """Maintain the latest record for each video in the stream."""
    monitors.LatestVideos(call.spark, call.args.output).start(
        call.source(), call.run()
    ).awaitTermination()


@stream("--source --catalog --output", "--lexicon")
def _sentiment_alerts(call: Call) -> None:
    """Aggregate hourly sentiment per product and flag alerts."""
    monitor = alerts.SentimentAlerts(call.spark, call.args.output)
    monitor.start(
        call.source(), RefreshingCatalog(call.catalog), call.lexicon(), call.run()
    ).awaitTermination()


@stream("--source --output")
def _engagement_spikes(call: Call) -> None:
    """Aggregate hourly likes and reposts per post and flag spikes."""
    alerts.EngagementSpikes(call.spark, call.args.output).start(
        call.source(), call.run()
    ).awaitTermination()
