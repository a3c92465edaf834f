"""Streaming status tracking with per-item state.

Observations are normalized tracker rows arriving page by page. Each item's
state is its last status and change time, seeded from the item's latest
history row (joined to each observation, so the first observation of an
item brings its seed along). Within a micro-batch an item's observations are
applied in order of ``updated_at``, then arrival; one older than the state is
ignored; a status different from the state's, an item without state, or two
NULL statuses count as a change. An item that no page has carried for
``FORGET_AFTER`` loses its state, and a page that arrives later than that behind the
newest one is ignored (an event-time timeout on the pages' ``captured_at``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The state function runs in Python workers; ship this module by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "item_id bigint, updated_at timestamp, status string, previous_status string"
STATE_SCHEMA = "status string, updated_at timestamp"
FORGET_AFTER = "365 days"


def _apply(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["updated_at", "captured_at", "page_no", "item_pos"], kind="stable")
    if state.exists:
        status, since = state.get
        has = True
    else:
        first = pdf.iloc[0]
        has = bool(first["seed_present"])
        status = first["seed_status"] if has and pd.notna(first["seed_status"]) else None
        since = first["seed_updated_at"] if has else None
    out = []
    for row in pdf.itertuples(index=False):
        if has and since is not None and row.updated_at < since:
            continue
        new = row.status if pd.notna(row.status) else None
        if not (has and new is not None and new == status):
            out.append((key[0], row.updated_at, new, status if has else None))
        status, since, has = new, row.updated_at, True
    state.update((status, since))
    seen_ms = int(pd.Timestamp(pdf["captured_at"].max()).timestamp() * 1000)
    # The watermark passes this time once the newest page is FORGET_AFTER ahead.
    state.setTimeoutTimestamp(max(seen_ms, state.getCurrentWatermarkMs()) + 1)
    if out:
        yield pd.DataFrame(out, columns=["item_id", "updated_at", "status", "previous_status"])


def status_change_stream(observations: DataFrame, latest: DataFrame,
                         forget_after: str = FORGET_AFTER) -> DataFrame:
    """Changes per item from a stream of normalized rows.

    ``latest`` is the latest history row per item (a static table).
    """
    seed = latest.select(F.col("item_id").alias("seed_item_id"),
                         F.col("status").alias("seed_status"),
                         F.col("updated_at").alias("seed_updated_at"),
                         F.lit(True).alias("seed_present"))
    timed = observations.withWatermark("captured_at", forget_after)
    joined = timed.join(seed, timed["item_id"] == seed["seed_item_id"], "left")
    rows = joined.select("item_id", "updated_at", "status", "captured_at", "page_no", "item_pos",
                         "seed_status", "seed_updated_at",
                         F.coalesce(F.col("seed_present"), F.lit(False)).alias("seed_present"))
    return rows.groupBy("item_id").applyInPandasWithState(
        _apply, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
