"""Calling the fare service once per planned request.

Requests are spread over ``concurrency`` partitions, and each partition's
task calls the service for its requests in Arrow batches through
``mapInPandas``; the partition count therefore bounds how many calls run at
once across the cluster. A failed call becomes a response row with its
status and body (or the error text), so one bad route never stops the run.

Spark may retry a task, which would call the service again, so responses
are landed once, through the output committer, before anything reads them;
only the committed attempt's rows ever become visible.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schemas import RESPONSES

# A transport maps a batch of requests (the columns of a request plan) to
# the same rows with ``status`` (int) and ``body`` (text) columns added.
Transport = Callable[[pd.DataFrame], pd.DataFrame]

LATEST_PRICES_PATH = "/v2/prices/latest"
_PARAMS = ["origin", "destination", "currency", "one_way", "period_type", "page", "sorting"]


class HttpTransport:
    """Plain HTTPS GET per request with a per-call timeout.

    The access token is read on the executor from the environment variable
    named by ``token_env``, so it never travels inside the plan.
    """

    def __init__(self, base_url: str, token_env: str = "FARE_SERVICE_TOKEN", timeout: float = 30.0,
                 path: str = LATEST_PRICES_PATH):
        self.base_url = base_url.rstrip("/")
        self.token_env = token_env
        self.timeout = timeout
        self.path = path

    def _one(self, params: dict) -> tuple[int, str]:
        url = f"{self.base_url}{self.path}?{urllib.parse.urlencode(params)}"
        headers = {"X-Access-Token": os.environ.get(self.token_env, "")}
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except Exception as e:  # a timeout or connection error fails only this route
            return 0, f"{type(e).__name__}: {e}"

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        results = []
        for row in batch.to_dict("records"):
            params = {k: row[k] for k in _PARAMS if k in row}
            params["limit"] = row.get("record_limit", 1000)
            results.append(self._one(params))
        out = batch.copy()
        out["status"] = [s for s, _ in results]
        out["body"] = [b for _, b in results]
        return out


def fetch_responses(
    requests: DataFrame, transport: Transport, pulled_at_utc: str, pull_date: str, concurrency: int = 8
) -> DataFrame:
    """One response row per planned request, stamped with the run; not yet landed."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = transport(batch)
            yield pd.DataFrame(
                {
                    "response_id": 0,
                    "origin": out["origin"],
                    "destination": out["destination"],
                    "currency": out["currency"],
                    "status": out["status"].astype("int32"),
                    "body": out["body"],
                    "pulled_at_utc": pulled_at_utc,
                    "pull_date": pull_date,
                }
            )

    fetched = requests.repartition(concurrency).mapInPandas(call, RESPONSES)
    rid = F.xxhash64("origin", "destination", "currency", "pulled_at_utc")
    return fetched.withColumn("response_id", rid).select(*[f.name for f in RESPONSES.fields])


def fetch_and_land(
    requests: DataFrame,
    transport: Transport,
    landing_dir: str,
    pulled_at_utc: str,
    pull_date: str,
    concurrency: int = 8,
) -> DataFrame:
    """Fetch a run, append it to the landing folder once, and return the landed run.

    A run that has already landed is returned as it is, without calling the service.
    """
    from farelake.sources.lake import append_landed, read_if_written

    spark = requests.sparkSession

    def landed() -> DataFrame:
        return read_if_written(spark, landing_dir, RESPONSES).filter(
            (F.col("pull_date") == pull_date) & (F.col("pulled_at_utc") == pulled_at_utc)
        ).select(*[f.name for f in RESPONSES.fields])

    if landed().isEmpty():
        append_landed(fetch_responses(requests, transport, pulled_at_utc, pull_date, concurrency), landing_dir)
    return landed()
