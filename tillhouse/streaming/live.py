"""Long-running order pipeline that streams messages into bronze, silver and the sales fact table as they arrive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from tillhouse.ingest.topics import stream_decoded_events
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.plans.fact import update_fact
from tillhouse.plans.silver import update_silver
from tillhouse.sources.topics import Broker
from tillhouse.streaming.runs import LiveStreams


@contextmanager
def live_orders(lake: Lakehouse, broker: Broker) -> Iterator[LiveStreams]:
    """Run the bronze, silver and fact streams until the context exits, even while no messages arrive.

    The streams share checkpoints with ``ingest_topics`` and ``refresh``, so a deployment can switch between those
    jobs and this one at any time, but must not run them concurrently. The audit log records the number of messages
    written to bronze.
    """
    with audited(lake, "live_orders") as run:
        with LiveStreams() as streams:
            streams.append(
                stream_decoded_events(lake, broker, "orders"),
                lake.table("bronze_orders"),
            )
            update_silver(
                lake, "orders", lake.stream("bronze_orders"), streams.for_each_load
            )
            update_fact(lake, streams.for_each_load)
            yield streams
        run.records_processed = streams.appended_rows
