"""The specifications API as a Spark source: one GET per planned make-year cell.

Requests run on the executors in ``mapInPandas`` tasks, so a plan of any size is spread
over the cluster and the partition count caps concurrency against the API quota.  The
transport is any picklable callable ``(make, year) -> (status, body)``; the API key lives
in the transport object, never in a column or a plan.  Results should be persisted (e.g.
landed) before use: a task retry or a second action would send the requests again.
"""

from __future__ import annotations

import datetime as _dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

RESPONSE_COLUMNS = "make string, year int, status int, body string, requested_at timestamp, received_at timestamp"


class HttpTransport:
    """GET ``url?make=<make>&year=<year>`` with an ``X-Api-Key`` header.

    ``timeout`` bounds each call and ``retries`` re-sends on transport errors, 429 and
    5xx answers with exponential back-off.  A call that never gets an answer reports
    status None (a transport error).
    """

    def __init__(self, url: str, api_key: str, timeout: float = 30.0, retries: int = 2,
                 backoff: float = 1.0):
        self.url, self._key, self.timeout, self.retries, self.backoff = url, api_key, timeout, retries, backoff

    def __repr__(self) -> str:
        return f"HttpTransport({self.url!r})"

    def __call__(self, make: str, year: int) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({"make": make, "year": year})
        req = urllib.request.Request(f"{self.url}?{query}", headers={"X-Api-Key": self._key})
        status, body = None, None
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
                if err.code != 429 and err.code < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError, OSError):
                status, body = None, None
            if attempt < self.retries:
                time.sleep(self.backoff * 2**attempt)
        return status, body


def _fetch_batches(transport: Callable[[str, int], tuple[int | None, str | None]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            out = []
            for make, year in zip(cells["make"], cells["year"]):
                sent = _dt.datetime.now(_dt.timezone.utc)
                try:
                    status, body = transport(make, int(year))
                except Exception:
                    status, body = None, None
                out.append((make, int(year), status, body, sent, _dt.datetime.now(_dt.timezone.utc)))
            frame = pd.DataFrame(out, columns=["make", "year", "status", "body", "requested_at", "received_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return run


def fetch_responses(grid: DataFrame, transport: Callable, partitions: int | None = None) -> DataFrame:
    """Send one request per (make, year) row of ``grid``; keep every status and body.

    ``partitions`` bounds the number of concurrent tasks calling the API.  The request
    code and the transport's class are shipped to the executors by value, so workers do
    not need this package installed.
    """
    for module in {__name__, type(transport).__module__}:
        if module in sys.modules and module not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(sys.modules[module])
    cells = grid.select("make", "year")
    if partitions:
        cells = cells.repartition(partitions)
    return cells.mapInPandas(_fetch_batches(transport), RESPONSE_COLUMNS)


def fetch_and_land(grid: DataFrame, transport: Callable, root: str, partitions: int | None = None) -> DataFrame:
    """Fetch every cell once and land the responses before anything reads them.

    The responses are written as JSON Lines in a new version folder under ``root`` and
    read back from there, so later actions, retries of downstream tasks and the split into
    usable and failed responses never send the requests again.
    """
    from specweave.sinks.files import write_json_lines
    from specweave.sources.files import read_json_lines

    path = write_json_lines(fetch_responses(grid, transport, partitions), root)
    return read_json_lines(grid.sparkSession, path, RESPONSE_COLUMNS)
