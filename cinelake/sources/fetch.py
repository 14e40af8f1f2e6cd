"""Fetching article pages over HTTP into a new fetch log.

URLs are de-duplicated and spread over tasks; each task fetches its URLs
with a timeout, bounded retries for transport errors and retryable statuses,
and a per-task rate limit. The transport is a parameter, so the job can run
against any HTTP client (or a stub). Responses should be stored as a fetch
log before anything reads them, because task retries repeat requests.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "url string, status int, html string, fetched_at timestamp"
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

Transport = Callable[[str, float], tuple[int, str]]


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body). HTTP error statuses are returned, not raised."""
    request = urllib.request.Request(url, headers={"User-Agent": "cinelake-fetch/1"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _fetch_one(url: str, transport: Transport, timeout: float, retries: int, backoff: float):
    status, body = None, None
    for attempt in range(retries + 1):
        try:
            status, body = transport(url, timeout)
        except Exception:
            status, body = None, None
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < retries:
            time.sleep(backoff * (2**attempt))
    return status, body


def fetch_pages(urls: DataFrame, transport: Transport = urllib_transport, timeout: float = 10.0,
                retries: int = 2, backoff: float = 0.5, per_task_rate: float = 5.0,
                tasks: int | None = None) -> DataFrame:
    """One fetch-log row per distinct non-null URL: status (null on transport failure), body, time."""
    distinct = urls.select("url").where("url IS NOT NULL").distinct()
    if tasks:
        distinct = distinct.repartition(tasks)
    interval = 1.0 / per_task_rate if per_task_rate else 0.0

    def run(batches):
        last = 0.0
        for batch in batches:
            out = []
            for url in batch["url"]:
                wait = last + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                status, body = _fetch_one(url, transport, timeout, retries, backoff)
                out.append((url, status, body if status is not None else None,
                            datetime.now(timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["url", "status", "html", "fetched_at"]).astype({"status": "Int32"})

    return distinct.mapInPandas(run, FETCH_SCHEMA)
