"""Fetching replies from a reverse-geocoding service for pending coordinates.

The service itself is outside the library: the caller passes a ``fetch``
function ``(latitude, longitude) -> dict`` with keys status, content_type,
body and error (all optional), plus the identity and endpoint it needs.  The
requests run inside executors via ``mapInPandas``; each distinct coordinate
pair is requested once per run.

Two schedules:

* rate-limited: at most ``requests_per_second`` over the whole job, split
  evenly across the request partitions;
* concurrent: at most ``in_flight`` requests at once over the whole job, with
  a per-request timeout that counts as a transport failure.

Replies are returned as rows in the landed reply layout so that they can be
appended to the reply log before anything joins them (a retried task must not
change what a later step sees).
"""

from __future__ import annotations

import inspect
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = ("latitude double, longitude double, requested_at timestamp, status int, "
                "content_type string, body string, error string")

Fetch = Callable[[float, float], dict]


def _reply_row(lat: float, lon: float, when: pd.Timestamp, reply: dict | None, error: str | None) -> dict:
    reply = reply or {}
    return {"latitude": lat, "longitude": lon, "requested_at": when,
            "status": reply.get("status"), "content_type": reply.get("content_type"),
            "body": reply.get("body"), "error": error if error is not None else reply.get("error")}


def _call(fetch: Fetch, lat: float, lon: float) -> tuple[dict | None, str | None]:
    try:
        return fetch(lat, lon), None
    except Exception as exc:  # a failed call is recorded, never cached
        return None, f"{type(exc).__name__}: {exc}"


def _call_within(fetch: Fetch, lat: float, lon: float, timeout_s: float) -> tuple[pd.Timestamp, dict | None, str | None]:
    """One request and its start; if it took longer than ``timeout_s``, its answer doesn't count."""
    when, start = pd.Timestamp.now(tz="UTC"), time.monotonic()
    answer = _call(fetch, lat, lon)
    late = time.monotonic() - start > timeout_s
    return (when, None, f"timeout after {timeout_s:g} s") if late else (when, *answer)


def request_rate_limited(pending: DataFrame, fetch: Fetch, requests_per_second: float = 1.0,
                         partitions: int = 1) -> DataFrame:
    """One request per pending pair, at most ``requests_per_second`` overall."""
    interval = partitions / requests_per_second

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            rows = []
            for lat, lon in zip(batch["latitude"], batch["longitude"]):
                wait = last + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                reply, error = _call(fetch, float(lat), float(lon))
                rows.append(_reply_row(lat, lon, pd.Timestamp.now(tz="UTC"), reply, error))
            yield pd.DataFrame(rows, columns=["latitude", "longitude", "requested_at", "status",
                                              "content_type", "body", "error"])

    return (pending.select("latitude", "longitude").repartition(partitions)
            .mapInPandas(run, REPLY_SCHEMA))


def request_concurrent(pending: DataFrame, fetch: Fetch, in_flight: int = 10, timeout_s: float = 300.0,
                       partitions: int = 1) -> DataFrame:
    """One request per pending pair, at most ``in_flight`` at once overall.

    The bound is split across partitions (``partitions`` must not exceed
    ``in_flight``); a request that takes longer than ``timeout_s`` from its own
    start is a transport failure with a NULL status.  It keeps its place until it
    has ended, so the service never sees more requests than allowed.  A ``fetch``
    with a parameter ``timeout_s`` is told the limit, to end a request by then.
    """
    if partitions > in_flight:
        raise ValueError("more request partitions than requests allowed in flight")
    if "timeout_s" in inspect.signature(fetch).parameters:
        fetch = partial(fetch, timeout_s=timeout_s)
    workers = max(1, in_flight // partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for batch in batches:
                pairs = [(float(lat), float(lon)) for lat, lon in zip(batch["latitude"], batch["longitude"])]
                answers = pool.map(lambda pair: _call_within(fetch, *pair, timeout_s), pairs)
                rows = [_reply_row(*pair, *answer) for pair, answer in zip(pairs, answers)]
                yield pd.DataFrame(rows, columns=["latitude", "longitude", "requested_at", "status",
                                                  "content_type", "body", "error"])

    return (pending.select("latitude", "longitude").repartition(partitions)
            .mapInPandas(run, REPLY_SCHEMA))


def with_request_ids(fetched: DataFrame, first_id: int) -> DataFrame:
    """Give fetched replies unique ids above ``first_id``."""
    return fetched.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("request_id"), "*")
