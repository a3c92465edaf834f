"""Sending lookup requests from the executors, with retries.

A *transport* is a picklable callable ``(url, headers, body) -> (status,
text)``; the HTTP client is injected, so tests use an in-process stub. Each
request is tried up to ``attempts`` times, pausing before every attempt,
until an HTTP 200; an exception counts as a failed attempt. One row per
attempt comes out, in the layout of the landed exchanges, so that the retry
rule (``lookup.chunk_outcomes``) and record parsing apply unchanged.

Requests are spread over ``parallelism`` partitions: that many requests are in
flight at once across the cluster, so it is the rate limit. Spark may rerun a
task, which sends its requests again; store the result before using it twice.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, dict, str], tuple[int, str]]
REPLY_SCHEMA = ("request_id string, tenant_id bigint, lookup_type string, request_body string, "
                "attempt int, status_code int, response_body string, received_at timestamp")
NO_RESPONSE = 0


def call_with_retries(transport: Transport, url: str, headers: dict, body: str, attempts: int,
                      pause: float) -> list[tuple[int, int, str | None]]:
    """``(attempt, status, text)`` for each attempt made, stopping at a 200."""
    out = []
    for attempt in range(1, attempts + 1):
        if pause:
            time.sleep(pause)
        try:
            status, text = transport(url, headers, body)
        except Exception as exc:
            status, text = NO_RESPONSE, f"{type(exc).__name__}: {exc}"
        out.append((attempt, int(status), text))
        if status == 200:
            break
    return out


def api_lookup(requests: DataFrame, transport: Transport, received_at: dt.datetime,
               attempts: int = 3, pause: float = 0.5, parallelism: int = 8) -> DataFrame:
    """Send every signed request; one row per attempt.

    ``requests`` carries ``request_id, tenant_id, lookup_type, request_body,
    url, x_client_id, x_signature``. ``received_at`` stamps the attempts (jobs
    read no clock).
    """
    stamp = pd.Timestamp(received_at.astimezone(dt.timezone.utc).replace(tzinfo=None))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                headers = {"X-Client-Id": r.x_client_id, "X-Signature": r.x_signature,
                           "Content-Type": "application/json"}
                for attempt, status, text in call_with_retries(
                        transport, r.url, headers, r.request_body, attempts, pause):
                    rows.append((r.request_id, r.tenant_id, r.lookup_type, r.request_body,
                                 attempt, status, text, stamp))
            out = pd.DataFrame(rows, columns=["request_id", "tenant_id", "lookup_type",
                                              "request_body", "attempt", "status_code",
                                              "response_body", "received_at"])
            out["tenant_id"] = out["tenant_id"].astype("Int64")
            yield out

    cols = ["request_id", "tenant_id", "lookup_type", "request_body", "url", "x_client_id",
            "x_signature"]
    return requests.select(*cols).repartition(parallelism).mapInPandas(send, REPLY_SCHEMA)
