"""The crawl's two monitoring views.

They are written in Spark SQL because the catalog stores views as text. ``{queue}`` and ``{master}``
are bound to table names in the catalog and to DataFrames here, so each view is defined once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.plans.queue import CLAIMED, COLLECTING, DONE, FAILED, PENDING

STATUS_VIEW = "queue_status_view"
RECENT_VIEW = "recent_topics_view"
RECENT_TOPICS = 50

# Report labels for the status codes, and the fallback label for any other code.
STATUS_LABELS = {
    PENDING: "처리전",
    CLAIMED: "수집처리대기",
    COLLECTING: "수집중",
    FAILED: "실패",
    DONE: "수집완료",
}
OTHER_LABEL = "기타"

TOPIC_COLUMNS = (
    "seq_no",
    "topic_id",
    "news_title",
    "author",
    "vote_count",
    "comment_count",
    "news_pub_date",
    "crawl_dt",
)

_LABEL_PAIRS = ", ".join(
    f"'{code}', '{label}'" for code, label in STATUS_LABELS.items()
)

STATUS_VIEW_QUERY = f"""
    SELECT status, decode(status, {_LABEL_PAIRS}, '{OTHER_LABEL}') AS status_name, row_count
    FROM (SELECT status, count(*) AS row_count FROM {{queue}} GROUP BY status)
    ORDER BY status
"""

# Limit to the latest topics first, so both broadcast sides are bounded by that limit and the
# queue is scanned without a shuffle.
RECENT_VIEW_QUERY = f"""
    WITH newest AS (
        SELECT * FROM {{master}} ORDER BY crawl_dt DESC, seq_no DESC LIMIT {RECENT_TOPICS}
    ), origins AS (
        SELECT /*+ BROADCAST(newest) */ q.seq_no AS ready_seq_no, q.status AS ready_status
        FROM {{queue}} q LEFT SEMI JOIN newest ON q.seq_no = newest.ready_seq_no
    )
    SELECT /*+ BROADCAST(origins) */
           row_number() OVER (ORDER BY crawl_dt DESC, seq_no DESC) AS place,
           {", ".join(TOPIC_COLUMNS)}, ready_status
    FROM newest LEFT JOIN origins USING (ready_seq_no)
    ORDER BY place
"""


def count_queue_by_status(queue: DataFrame) -> DataFrame:
    """Return the row count and label for each status code, ordered by code."""
    return queue.sparkSession.sql(STATUS_VIEW_QUERY, queue=queue)


def get_recent_topics(master: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the most recently crawled topics, each with the status of its source queue row."""
    return master.sparkSession.sql(RECENT_VIEW_QUERY, master=master, queue=queue)


def get_topics_with_status(master: DataFrame, queue: DataFrame) -> DataFrame:
    """Return every stored topic with the status of its source queue row, or null if it has none."""
    queue_statuses = queue.select(
        F.col("seq_no").alias("ready_seq_no"), F.col("status").alias("ready_status")
    )
    # Thread rows have a null join key. They bypass the join to avoid skew from that hot key.
    linked = master.where(F.col("ready_seq_no").isNotNull()).join(
        queue_statuses, "ready_seq_no", "left"
    )
    unlinked = master.where(F.isnull("ready_seq_no"))
    topics = linked.unionByName(unlinked, allowMissingColumns=True)
    return topics.select(*TOPIC_COLUMNS, "ready_status")
