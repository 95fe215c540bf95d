"""Tests for the HTTP transport, using fake connections and no network access."""

import http.client
import socket
import ssl
import urllib.error
from types import SimpleNamespace

import pytest

from isotach.sources import downloads, web


@pytest.fixture
def connections(monkeypatch):
    """Track opened fake connections. Each simulates a server disconnect after two requests."""
    opened = []

    class FakeConnection(list):
        def __init__(self, host, timeout):
            opened.append((host, self))

        def request(self, method, path, headers):
            if len(self) == 2:
                raise http.client.RemoteDisconnected("closed while idle")
            self.append(path)
            self.sent = headers

        def getresponse(self):
            return SimpleNamespace(
                status=200, read=self[-1].encode, headers={"etag": "v1"}
            )

        def close(self):
            pass

    monkeypatch.setitem(web.CONNECTION_CLASSES, "https", FakeConnection)
    monkeypatch.setattr("urllib.request.getproxies", dict)
    return opened


def test_connection_is_reused_per_host_until_server_disconnects(connections):
    get = web.WebTransport()
    urls = ["a.test/1", "a.test/2 x", "a.test/3", "b.test/4"]
    assert [get(f"https://{url}", 1)[1] for url in urls] == [
        b"/1",
        b"/2%20x",
        b"/3",
        b"/4",
    ]
    assert connections == [
        ("a.test", ["/1", "/2%20x"]),
        ("a.test", ["/3"]),
        ("b.test", ["/4"]),
    ]


def test_sends_conditional_headers_and_returns_etag(connections):
    response = web.WebTransport()("https://a.test/1", 1, {"If-None-Match": "v0"})
    [(_, connection)] = connections
    assert (connection.sent["If-none-match"], response.header("ETag")) == ("v0", "v1")


@pytest.mark.parametrize(
    "url", ["no url", "nope://a.test/", "https:///x", "https://a.test:port/"]
)
def test_malformed_urls(url):
    with pytest.raises(web.REQUEST_ERRORS) as exc_info:
        web.WebTransport()(url, 1)
    assert web.classify_error(exc_info.value) == "malformed_url"


def test_fetch_urls_classifies_errors(spark):
    errors = {
        "name_lookup": urllib.error.URLError(socket.gaierror("no such host")),
        "tls": ssl.SSLCertVerificationError("expired"),
        "timeout": TimeoutError("too slow"),
        "connection": ConnectionRefusedError("refused"),
    }
    statuses = {
        "not_found": 404,
        "throttled": 429,
        "server_error": 503,
        "other_status": 403,
    }

    def fake_transport(url, timeout):
        if url in errors:
            raise errors[url]
        return statuses[url], b"an error page"

    urls_df = spark.createDataFrame(zip([*errors, *statuses]), "file_url string")
    source = downloads.HttpSource(1, retry_delay=0, transport=fake_transport)
    results = {
        row.file_url: row for row in downloads.fetch_urls(urls_df, source).collect()
    }
    assert (
        all(row.error == url and row.message for url, row in results.items())
        and len(results) == 8
    )
    assert (results["tls"].outcome, results["timeout"].outcome) == (
        "unreachable",
        "timeout",
    )


@pytest.mark.parametrize("status, waits", [(404, []), (503, [5.0]), (None, [5.0])])
def test_retry_backs_off_only_for_transient_errors(monkeypatch, status, waits):
    sleep_calls = []
    monkeypatch.setattr(downloads, "time", SimpleNamespace(sleep=sleep_calls.append))
    source = downloads.HttpSource(transport=lambda url, timeout: (status, None))
    assert (
        source._download({"file_url": "any"})["attempts"] == 2 and sleep_calls == waits
    )


@pytest.mark.parametrize(
    "asked, waits",
    [
        ("20", [20, 20]),
        ("1", [5, 1]),
        ("Fri, 31 Dec 9999 23:59:59 GMT", [300, 300]),
        ("Thu, 01 Jan 1970 00:00:00 GMT", [5]),
        ("soon", [5]),
    ],
)
def test_download_respects_retry_after_header(monkeypatch, asked, waits):
    sleep_calls = []
    monkeypatch.setattr(downloads, "time", SimpleNamespace(sleep=sleep_calls.append))
    source = downloads.HttpSource(
        transport=lambda *_: (429, None, {"retry-after": asked})
    )
    assert (
        source._download({"file_url": "any"})["status"] == 429 and sleep_calls == waits
    )
