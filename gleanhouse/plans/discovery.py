"""Link discovery: builds new queue rows from the links on list pages.

A sweep is one crawl of a paginated list, starting from its newest page. It stops at a page of
mostly known links, because everything older has been seen before.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.functions.text import blind_key
from gleanhouse.functions.times import timestamp_ntz_literal, seconds_between
from gleanhouse.operators.joins import anti_join, skew_safe_join, make_key_prefilter
from gleanhouse.operators.ordering import assign_next_seq_no
from gleanhouse.plans import list_pages
from gleanhouse.plans.captures import CAPTURE_ORDER
from gleanhouse.plans.list_pages import LINK_ORDER, PAGE_COLUMNS, explode_links
from gleanhouse.plans.queue import CLAIMED, COLLECTING, NEWS_FLOW, PENDING, THREAD_FLOW
from gleanhouse.plans.sites import DEFAULT_FORUM, UNBOUNDED, Forum, Section
from gleanhouse.schemas import NEWS_QUEUE, TOPIC_QUEUE, Table
from gleanhouse.sources.scratch import materialize

# A sweep stops once it finds this many duplicate links on one page.
DUPLICATE_LIMIT = 30

_SECTIONS = Table(
    "sections", {"name": "string", "url_prefix": "string", "last_page": "int"}
)


@dataclass(frozen=True)
class ListFlow:
    """Configuration for enqueuing links from one type of list page.

    A link is known if it matches a queue row of ``source_type`` on the ``identity`` columns. With
    ``only_pending``, only pending rows are matched.
    """

    name: str
    read_pages: Callable[[DataFrame], DataFrame]
    queue: Table
    source_type: str
    identity: tuple[str, ...]
    only_pending: bool
    url_key: Callable[[str], Column] = F.col

    def known_links(self, queue: DataFrame) -> DataFrame:
        rows = queue.where(F.col("source_type") == self.source_type)
        rows = rows.where(F.col("status") == PENDING) if self.only_pending else rows
        return rows.withColumn("url", self.url_key("source_url")).select(*self.identity)

    def case_blind(self) -> "ListFlow":
        """Return a copy that matches URLs by ``blind_key``, keeping the raw URL in ``spelling``."""

        def normalize(link: Column) -> Column:
            return link.withField("spelling", link["url"]).withField(
                "url", blind_key(link["url"])
            )

        def read_pages(captures: DataFrame) -> DataFrame:
            return self.read_pages(captures).withColumn(
                "links", F.transform("links", normalize)
            )

        return replace(self, read_pages=read_pages, url_key=blind_key)


def build_news_flow() -> ListFlow:
    """Build the news flow. Articles never change, so each URL is enqueued only once."""
    return ListFlow(
        name="news_list",
        read_pages=list_pages.news_list_pages,
        queue=NEWS_QUEUE,
        source_type=NEWS_FLOW,
        identity=("url",),
        only_pending=False,
    )


def build_forum_flow(forum: Forum = DEFAULT_FORUM) -> ListFlow:
    """Build the forum flow.

    Threads gain comments, so a thread is enqueued unless already pending with the same count.
    """
    return ListFlow(
        name="forum_list",
        read_pages=partial(list_pages.forum_list_pages, forum=forum),
        queue=TOPIC_QUEUE,
        source_type=THREAD_FLOW,
        identity=("url", "comment_cnt"),
        only_pending=True,
    )


def deduplicate_links(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first occurrence of each link, with its occurrence count in ``sightings``."""
    first_seen = F.min(F.struct(*LINK_ORDER, *{"spelling"}.intersection(links.columns)))
    grouped = links.groupBy(*keys).agg(
        first_seen.alias("first"), F.count("*").alias("sightings")
    )
    return grouped.select(*keys, "first.*", "sightings")


def filter_new_links(links: DataFrame, known_links: DataFrame) -> DataFrame:
    """Anti-join materialized ``deduplicate_links`` output with ``known_links``, a table of keys."""
    keys = known_links.columns
    prefiltered = make_key_prefilter(links, keys)(known_links)
    return links.join(prefiltered.distinct(), keys, "left_anti")


def classify_sweep_links(
    pages: DataFrame, known_links: DataFrame, limit: int = DUPLICATE_LIMIT
) -> DataFrame:
    """Classify each sweep's links as new, duplicate or past the sweep's stop position.

    A link is a duplicate if it is in ``known_links`` or occurred earlier in its sweep. A sweep
    stops as soon as it reaches the ``limit``-th duplicate on a single page. For each page,
    ``links`` holds the new links up to the stop, ``skipped`` counts the duplicates up to and
    including it, ``ignored`` counts the links after it, and ``stop_page`` is where it occurred.

    No step processes a sweep sequentially, so one huge sweep parallelizes like many small ones.
    ``pages`` is read several times, so materialize it first.
    """
    keys = known_links.columns
    links = explode_links(pages)
    deduplicated = deduplicate_links(links, ["sweep_id", *keys])
    new_links = anti_join(
        deduplicated, make_key_prefilter(links, keys)(known_links), keys
    )
    new_positions = new_links.groupBy("capture_id").agg(
        F.collect_list("pos").alias("fresh")
    )
    annotated_pages = pages.join(new_positions, "capture_id", "left")
    annotated_pages = annotated_pages.withColumn(
        "fresh", F.coalesce("fresh", F.array())
    )

    def sort_key(pos: Column) -> Column:
        return F.struct(*CAPTURE_ORDER, pos.alias("pos"), "page_no")

    cutoff_pos = F.get(F.array_except("links.pos", "fresh"), limit - 1)
    sweep_stops = annotated_pages.groupBy("sweep_id").agg(
        F.min(F.when(cutoff_pos.isNotNull(), sort_key(cutoff_pos))).alias("stop")
    )
    stop = F.col("stop")
    scanned_links = F.filter(
        "links", lambda link: stop.isNull() | (sort_key(link["pos"]) <= stop)
    )
    accepted_links = F.filter(
        scanned_links, lambda link: F.array_contains("fresh", link["pos"])
    )
    return skew_safe_join(annotated_pages, sweep_stops, ["sweep_id"]).select(
        *PAGE_COLUMNS,
        accepted_links.alias("links"),
        (F.array_size(scanned_links) - F.array_size(accepted_links)).alias("skipped"),
        (F.array_size("links") - F.array_size(scanned_links)).alias("ignored"),
        stop["page_no"].alias("stop_page"),
    )


def compute_sweep_counters(
    flow: ListFlow, captures: DataFrame, queue: DataFrame
) -> DataFrame:
    """Count the captures and the links by classification for each sweep of a flow."""
    classified = classify_sweep_links(
        materialize(flow.read_pages(captures)), flow.known_links(queue)
    )
    new_link_count = F.array_size("links")
    return classified.groupBy("sweep_id").agg(
        F.count("*").alias("captures"),
        F.sum(new_link_count + F.col("skipped") + F.col("ignored")).alias("links"),
        F.sum(new_link_count).alias("fresh"),
        F.sum("skipped").alias("skipped"),
        F.sum("ignored").alias("ignored"),
        F.max("stop_page").alias("stop_page"),
    )


def extract_topic_candidates(
    captures: DataFrame, forum: Forum = DEFAULT_FORUM
) -> DataFrame:
    """Extract links from the latest-topics pages, their "load more" pages and the comment feed."""
    latest_pages = materialize(list_pages.parse_latest_topic_pages(captures, forum))
    sources = (
        explode_links(latest_pages),
        list_pages.extract_load_more_links(captures, latest_pages, forum),
        list_pages.extract_comment_feed_links(captures, forum),
    )
    return reduce(
        DataFrame.union, (links.select("url", *LINK_ORDER) for links in sources)
    )


def build_queue_rows(
    links: DataFrame, queue: DataFrame, source_type: str, run_time: datetime
) -> DataFrame:
    """Build queue rows for distinct links, continuing the queue's ``seq_no`` in discovery order."""
    numbered = assign_next_seq_no(queue, links, LINK_ORDER)
    url_col = "spelling" if "spelling" in links.columns else "url"
    return numbered.withColumnRenamed(url_col, "source_url").withColumns(
        {
            "source_type": F.lit(source_type),
            "create_dt": timestamp_ntz_literal(run_time),
        }
    )


def build_page_plan(
    spark: SparkSession, sections: Sequence[Section], page_limit: int = 50
) -> DataFrame:
    """Return ``(section, page_no, url)`` to fetch, capping unbounded sections at ``page_limit``."""
    seeds = _SECTIONS.rows(spark, *(section._asdict() for section in sections))
    last_page = F.when(F.col("last_page") == UNBOUNDED, page_limit).otherwise(
        F.col("last_page")
    )
    pages = seeds.where(last_page >= 1).withColumn(
        "page_no", F.explode(F.sequence(F.lit(1), last_page))
    )
    return pages.selectExpr(
        "name AS section", "page_no", "concat(url_prefix, page_no) AS url"
    )


def compute_plan_coverage(plan: DataFrame, captures: DataFrame) -> DataFrame:
    """Add the count and latest fetch time of successful captures to each planned page."""
    capture_stats = (
        captures.where(F.col("html").isNotNull())
        .groupBy("url")
        .agg(
            F.count_distinct("capture_id").alias("captures"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    coverage = plan.join(capture_stats, "url", "left").fillna({"captures": 0})
    return coverage.select(*plan.columns, "captures", "last_fetched_at")


def compute_crawl_coverage(
    links: DataFrame, queue: DataFrame, master: DataFrame
) -> DataFrame:
    """Summarize article crawl outcomes and ingestion latency by the day of first listing."""
    listed = links.groupBy("url").agg(F.min("fetched_at").alias("listed_at"))
    requests = queue.where(F.col("source_type") == NEWS_FLOW).groupBy("source_url")
    queued = requests.agg(F.bool_or(F.col("status").isin(PENDING, CLAIMED, COLLECTING)))
    stored = master.groupBy("news_url").agg(F.min("news_update"), F.lit(True))
    urls = listed.join(queued.toDF("url", "is_open"), "url", "left")
    urls = urls.join(stored.toDF("url", "stored_at", "is_stored"), "url", "left")
    outcome = (
        F.when(F.col("is_stored"), "stored")
        .when(F.col("is_open"), "waiting")
        .when(~F.col("is_open"), "lost")
        .otherwise("never_queued")
    )
    outcomes = "stored", "waiting", "lost", "never_queued"
    elapsed_seconds = seconds_between(F.col("listed_at"), F.col("stored_at")).cast(
        "long"
    )
    delay = F.when(elapsed_seconds >= 0, elapsed_seconds)
    return urls.groupBy(F.col("listed_at").cast("date").alias("listed_day")).agg(
        F.count("*").alias("listed"),
        *(F.count_if(outcome == name).alias(name) for name in outcomes),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )
