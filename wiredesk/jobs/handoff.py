"""Publish the monitor's three snapshots from stored headlines to the paths that downstream consumers expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import MINUTE, add_seconds
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule
from wiredesk.operators import counts
from wiredesk.operators.groups import global_aggregate
from wiredesk.operators.keywords import top_keywords
from wiredesk.sources.snapshots import Snapshot
from wiredesk.storage.scratch import materialize
from wiredesk.streaming.results import TRENDING_KEYWORDS


def publish_snapshots(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    top_n: int = TRENDING_KEYWORDS,
    delay_seconds: int = 2 * MINUTE,
) -> None:
    """Overwrite the snapshots in ``output`` as if a monitor had processed ``events`` as a single backlog.

    Only the output location is shared with earlier runs. An empty result leaves the existing snapshot unchanged.
    """
    watermark = global_aggregate(
        events, add_seconds(F.max("event_time"), -delay_seconds)
    )
    results = {
        "by_source": counts.source_counts(events),
        "trending_keywords": top_keywords(counts.keyword_counts(events, rule), top_n),
        "by_window": counts.window_counts(events).filter(
            F.col("window_end") <= watermark
        ),
    }
    for name, df in results.items():
        Snapshot(events.sparkSession, output, name).publish(materialize(df))
