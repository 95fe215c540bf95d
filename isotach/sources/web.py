"""A standard-library HTTP client and request error classification."""

import email.utils
import http.client
import socket
import ssl
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping
from typing import NamedTuple

OK, NOT_MODIFIED = 200, 304
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
CONNECTION_CLASSES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}
REQUEST_ERRORS = (OSError, ValueError, http.client.HTTPException)
# The first match wins. The standard library reports an unknown scheme as a plain string.
ERROR_CAUSES = {
    "name_lookup": socket.gaierror,
    "tls": ssl.SSLError,
    "timeout": TimeoutError,
    "malformed_url": (ValueError, http.client.InvalidURL, str),
    "connection": object,
}


class Response(NamedTuple):
    """The response to a single HTTP request."""

    status: int | None
    body: bytes | None
    headers: Mapping[str, str] = {}

    def header(self, name: str) -> str | None:
        """Return a header value using a case-insensitive lookup."""
        return {key.lower(): value for key, value in self.headers.items()}.get(
            name.lower()
        )

    def retry_after(self) -> float:
        """Return the ``Retry-After`` delay in seconds, parsed from a number or an HTTP date."""
        header_value = (self.header("Retry-After") or "").strip()
        if header_value.isdecimal():
            return float(header_value)
        try:
            return max(
                email.utils.parsedate_to_datetime(header_value).timestamp()
                - time.time(),
                0,
            )
        except (ValueError, OverflowError):
            return 0


def classify_error(error: Exception) -> str:
    """Map an exception from ``REQUEST_ERRORS`` to its key in ``ERROR_CAUSES``."""
    reason = error.reason if isinstance(error, urllib.error.URLError) else error
    return next(
        cause
        for cause, error_types in ERROR_CAUSES.items()
        if isinstance(reason, error_types)
    )


class WebTransport:
    """Sends sequential GET requests, reusing the connection while the scheme and host match.

    Redirects, proxies and non-HTTP schemes are delegated to ``urllib``.
    """

    def __init__(self):
        self._site = self._connection = None

    def __call__(
        self,
        url: str,
        timeout: float,
        conditional_headers: Mapping[str, str] | None = None,
    ) -> Response:
        encoded_url = urllib.parse.quote(url, safe="%/:?&=@+,;~!$'()*[]")
        headers = {"User-Agent": "isotach", **(conditional_headers or {})}
        request = urllib.request.Request(encoded_url, headers=headers)
        if (
            request.type in CONNECTION_CLASSES
            and request.host
            and not urllib.request.getproxies()
        ):
            direct_response = self._get(request, timeout)
            if direct_response.status not in REDIRECT_STATUSES:
                return direct_response
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return Response(
                    response.status or OK, response.read(), response.headers
                )
        except urllib.error.HTTPError as error:
            return Response(error.code, None, error.headers)

    def _get(self, request: urllib.request.Request, timeout: float) -> Response:
        reused = self._site == (request.type, request.host)
        if not reused:
            self._close()
            self._connection = CONNECTION_CLASSES[request.type](
                request.host, timeout=timeout
            )
            self._site = request.type, request.host
        try:
            self._connection.request("GET", request.selector, headers=request.headers)
            response = self._connection.getresponse()
            return Response(response.status, response.read(), response.headers)
        except REQUEST_ERRORS as error:
            self._close()
            # The server may close an idle connection at any time, so retry on a new one.
            if reused and isinstance(error, (ConnectionError, ssl.SSLEOFError)):
                return self._get(request, timeout)
            raise

    def _close(self) -> None:
        if self._connection:
            self._connection.close()
        self._site = self._connection = None
