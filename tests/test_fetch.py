import io
import urllib.error

import pandas as pd

from farelake.operators.routes import build_requests, expand_routes
from farelake.schemas import ROUTE_ENTRIES
from farelake.sources import fetch
from farelake.sources.workspace import fresh_dir


class _Reply(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_builds_requests_and_keeps_errors(monkeypatch):
    seen = []

    def fake_urlopen(request, timeout):
        seen.append((request.full_url, request.headers.get("X-access-token"), timeout))
        if "SFO" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 429, "Too Many", {}, io.BytesIO(b"slow down"))
        if "BOS" in request.full_url:
            raise TimeoutError("timed out")
        return _Reply(b'{"success":true,"data":[]}')

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    # A made-up token for the test.
    monkeypatch.setenv("FARE_SERVICE_TOKEN", "test-token")
    batch = pd.DataFrame({
        "origin": ["JFK", "SFO", "BOS"], "destination": ["LHR", "NRT", "KEF"], "currency": "usd",
        "one_way": "true", "period_type": "year", "record_limit": 1000, "page": 1, "sorting": "price",
    })
    out = fetch.HttpTransport("https://fares.example", timeout=5)(batch)
    assert list(out["status"]) == [200, 429, 0]
    assert out["body"][1] == "slow down" and "timed out" in out["body"][2]
    url, token, timeout = seen[0]
    assert url.startswith("https://fares.example/v2/prices/latest?origin=JFK&destination=LHR&currency=usd")
    assert "limit=1000" in url and token == "test-token" and timeout == 5


def test_fetch_lands_each_request_once(spark):
    entries = spark.createDataFrame([(1, None, ["JFK", "BOS"], None, ["LHR", "KEF"])], ROUTE_ENTRIES)
    requests = build_requests(expand_routes(entries))

    def transport(batch):
        out = batch.copy()
        out["status"] = 200
        out["body"] = '{"success":true,"data":[]}'
        return out

    landing = fresh_dir(spark, "landing")
    landed = fetch.fetch_and_land(requests, transport, landing, "2026-09-11T15:00:00+00:00", "2026-09-11", 2)
    assert landed.count() == 4
    assert landed.select("response_id").distinct().count() == 4
    assert {r["pull_date"] for r in landed.collect()} == {"2026-09-11"}
