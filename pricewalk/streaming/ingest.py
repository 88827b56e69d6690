"""Streaming ingestion of sales."""

from pyspark.sql.streaming import StreamingQuery

from pricewalk.jobs.loading import load_sales, load_sales_lines
from pricewalk.sources.csv_files import scan_files
from pricewalk.sources.schemas import SALES_FEED
from pricewalk.sources.warehouse import Warehouse
from pricewalk.streaming.batches import Inbox, start_foreach_batch


def ingest_sales(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Append each incoming sale exactly once, and quarantine messages that cannot be loaded.

    Keys are deduplicated against the stored table rather than streaming state, so a replay is
    detected however late it arrives.
    """
    feed_df = inbox.rows(warehouse.spark, SALES_FEED)
    return start_foreach_batch(feed_df, warehouse, inbox, "ingest_sales", load_sales)


def ingest_sales_files(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Load the valid lines of incoming sales CSV files, and quarantine the invalid ones."""
    scanned_df = scan_files(inbox.reader(warehouse.spark), inbox.folder)
    return start_foreach_batch(
        scanned_df, warehouse, inbox, "ingest_sales_files", load_sales_lines
    )
