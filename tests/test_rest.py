"""The HTTP transport's retries and errors, with urlopen replaced by made-up answers."""

import io
import urllib.error

from specweave.sources import rest


class _Resp:
    def __init__(self, status, body):
        self.status, self._body = status, body

    def read(self):
        return self._body.encode()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def _http_error(code, body):
    return urllib.error.HTTPError("http://api.test", code, "err", {}, io.BytesIO(body.encode()))


def test_retries_then_succeeds(monkeypatch):
    answers = [_http_error(500, "Internal Server Error"), _http_error(429, '{"error": "slow down"}'),
               _Resp(200, '[{"model": "x"}]')]
    seen = []

    def fake_urlopen(req, timeout):
        seen.append((req.full_url, req.headers.get("X-api-key"), timeout))
        a = answers.pop(0)
        if isinstance(a, Exception):
            raise a
        return a

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    api = rest.HttpTransport("http://api.test/v1/motorcycles", "made-up-key", timeout=5, retries=2, backoff=0)
    assert api("Moto Mel", 2020) == (200, '[{"model": "x"}]')
    assert len(seen) == 3 and seen[0] == ("http://api.test/v1/motorcycles?make=Moto+Mel&year=2020", "made-up-key", 5)
    assert "made-up-key" not in repr(api)


def test_client_error_is_not_retried(monkeypatch):
    calls = []

    def fake_urlopen(req, timeout):
        calls.append(1)
        raise _http_error(400, '{"error": "bad make"}')

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    api = rest.HttpTransport("http://api.test", "k", retries=3, backoff=0)
    assert api("x", 2020) == (400, '{"error": "bad make"}') and len(calls) == 1


def test_transport_error_gives_no_status(monkeypatch):
    def fake_urlopen(req, timeout):
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    assert rest.HttpTransport("http://api.test", "k", retries=1, backoff=0)("x", 2020) == (None, None)


def test_fetch_keeps_failures(spark):
    def flaky(make, year):
        if make == "boom":
            raise RuntimeError("made-up failure")
        return 200, "[]"

    grid = spark.createDataFrame([("ok", 2020), ("boom", 2021)], "make string, year int")
    got = {r["make"]: (r["status"], r["body"]) for r in rest.fetch_responses(grid, flaky, partitions=2).collect()}
    assert got == {"ok": (200, "[]"), "boom": (None, None)}


def test_fetch_of_an_empty_grid_sends_nothing(spark):
    grid = spark.createDataFrame([], "make string, year int")
    assert rest.fetch_responses(grid, lambda m, y: (200, "[]")).count() == 0
