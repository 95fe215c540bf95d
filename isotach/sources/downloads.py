"""Download a DataFrame of URLs over the network, or replay recorded responses."""

import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.names import url_host
from isotach.joins import join_files, shuffle_join
from isotach.sources.tasks import Rows, map_files
from isotach.sources.web import (
    REQUEST_ERRORS,
    NOT_MODIFIED,
    OK,
    Response,
    WebTransport,
    classify_error,
)

NOT_FOUND, THROTTLED = 404, 429
# Maps each cache validator column to its response header and conditional request header.
VALIDATORS = {
    "etag": ("ETag", "If-None-Match"),
    "last_modified": ("Last-Modified", "If-Modified-Since"),
}
ANSWER = """
    attempts int, status int, unchanged boolean, cause string, message string,
    etag string, last_modified string, content binary
"""
DOWNLOAD = ["file_url", "attempts", "status", "outcome", "error", "message"]

# Takes a URL, a timeout in seconds and, for conditional requests only, the headers. Returns the
# fields of a Response. If there is no response, it raises one of REQUEST_ERRORS, or returns
# (None, None) for a timeout.
Transport = Callable[..., tuple]


class Sink(Protocol):
    """A destination that tasks write each response to as soon as it arrives."""

    def keep(self, result: dict) -> None:
        """Store a URL's final response, which has ``file_url`` and the ``ANSWER`` columns."""

    def recall(self, url: str, max_attempts: int) -> dict | None:
        """Return the response stored by :meth:`keep` without its body, or None if absent."""


class Source(Protocol):
    """A provider of responses for URLs."""

    def answer(self, urls_df: DataFrame, sink: Sink | None) -> DataFrame:
        """Return the ``ANSWER`` columns, given distinct ``file_url`` rows and any ``VALIDATORS``."""


def fetch_urls(
    urls_df: DataFrame, source: Source, sink: Sink | None = None
) -> DataFrame:
    """Download each distinct ``file_url`` once.

    ``status`` comes from the last attempt and is null if there was no response. ``outcome`` is
    ``stored``, ``http_error``, ``timeout`` or ``unreachable``. Only ``stored`` has ``content``, so
    an error page is never mistaken for a file. Failures have a ``message`` and an ``error`` code:
    ``not_found``, ``throttled``, ``server_error``, ``other_status``, ``timeout``, ``name_lookup``,
    ``tls``, ``malformed_url``, ``connection``, or ``host_down`` if the request was skipped.

    If ``sink`` is given, each body is written to it on arrival and ``content`` is omitted. Every
    action on the result repeats the downloads, so write it once and read it back.
    """
    downloads = classify_responses(
        source.answer(urls_df.select("file_url").distinct(), sink)
    )
    return downloads.select(DOWNLOAD if sink else [*DOWNLOAD, "content"])


def refresh_urls(
    held: DataFrame, source: Source, sink: Sink | None = None
) -> DataFrame:
    """Like :func:`fetch_urls`, but use conditional requests to skip the bodies of unchanged files.

    ``held`` has the nullable ``etag`` and ``last_modified`` of each URL's cached copy, and the
    result has their current values. ``outcome`` is ``not_modified`` if the server confirms the copy
    is current. A URL whose rows have conflicting validators is requested unconditionally.
    """
    validators = F.struct(*VALIDATORS)
    consistent_validators = F.when(
        F.min(validators) == F.max(validators), F.min(validators)
    ).alias("known")
    urls_df = (
        held.groupBy("file_url")
        .agg(consistent_validators)
        .select("file_url", "known.*")
    )
    downloads = classify_responses(source.answer(urls_df, sink))
    return downloads.select(*DOWNLOAD, *VALIDATORS, *([] if sink else ["content"]))


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Derive ``outcome`` and ``error`` from the ``ANSWER`` columns, and null out error bodies."""
    status = F.col("status")
    error = (
        F.when(F.col("unchanged"), None)
        .when(status.isNull(), F.coalesce("cause", F.lit("timeout")))
        .when(status == NOT_FOUND, "not_found")
        .when(status == THROTTLED, "throttled")
        .when(status.between(500, 599), "server_error")
        .when(status != OK, "other_status")
    )
    outcome = (
        F.when(status == OK, "stored")
        .when(F.col("unchanged"), "not_modified")
        .when(status.isNotNull(), "http_error")
        .when(error == "timeout", "timeout")
        .otherwise("unreachable")
    )
    message = F.coalesce(
        "message", F.concat(F.lit("HTTP status "), status), F.lit("no answer")
    )
    derived_cols = {
        "outcome": outcome,
        "error": error,
        "message": F.when(error.isNotNull(), message),
        "content": F.when(status == OK, F.coalesce("content", F.lit(b""))),
    }
    return responses_df.withColumns(derived_cols).drop("unchanged", "cause")


def summarize_host_reliability(downloads: DataFrame) -> DataFrame:
    """Count ``files``, ``requests`` and download outcomes per ``host``.

    A high ``throttled`` count suggests lowering the :class:`HostBudget`, and a high
    ``saved_by_retry`` count suggests allowing more attempts. Each file is classified by its last
    attempt.
    """
    error = F.col("error")
    count_conditions = {
        "succeeded": error.isNull(),
        "saved_by_retry": error.isNull() & (F.col("attempts") > 1),
        "not_found": error == "not_found",
        "throttled": error == "throttled",
        "server_errors": error == "server_error",
        "other_statuses": error == "other_status",
        "unanswered": F.isnull("status"),
    }
    return downloads.groupBy(url_host("file_url").alias("host")).agg(
        F.count("*").alias("files"),
        F.sum("attempts").alias("requests"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )


@dataclass(frozen=True)
class HostBudget:
    """Per-host limits on concurrent ``connections`` and requests ``per_second``."""

    connections: int = 4
    per_second: float = float("inf")

    def __post_init__(self):
        if self.connections < 1 or not self.per_second > 0:
            raise ValueError("a host needs at least one connection and a positive rate")


@dataclass(frozen=True)
class HttpSource:
    """Downloads URLs on the executors, with at most ``concurrency`` requests at a time.

    Each host is rate limited by its entry in ``budgets``, or by ``budget`` by default. Its URLs are
    partitioned across one task per allowed connection, and each task sends one request at a time,
    so the limit holds across the cluster without coordination. Speculative execution can exceed it.

    Failed requests are retried. Transient failures back off for ``retry_delay`` seconds, or for
    the server's ``Retry-After`` (capped at ``max_delay``) if that is longer.

    An unavailable host costs one timeout per request and blocks other hosts in the same tasks.
    Setting ``patience`` enables a circuit breaker: after that many consecutive failed URLs, a task
    tries the host exponentially less often until it recovers. Skipped URLs fail as ``host_down``
    with no attempts and can be fetched by a later run.
    """

    concurrency: int = 16
    timeout: float = 60.0
    max_attempts: int = 2
    retry_delay: float = 5.0
    transport: Transport = field(default_factory=WebTransport)
    budget: HostBudget = HostBudget()
    budgets: Mapping[str, HostBudget] = field(default_factory=dict)
    max_delay: float = 300.0
    patience: int | None = None

    def __post_init__(self):
        if self.patience is not None and self.patience < 1:
            raise ValueError("patience must last for at least one failure")

    def answer(self, urls_df: DataFrame, sink: Sink | None) -> DataFrame:
        def download_partition(rows: Rows) -> Rows:
            circuit_breaker = _HostCircuitBreaker(self.patience)
            for row in rows:
                # On a task retry, skip URLs that the previous attempt already stored.
                stored_result = sink and sink.recall(row["file_url"], self.max_attempts)
                yield stored_result or _send_to_sink(
                    circuit_breaker.guard(self._download, row), sink
                )

        host = url_host("file_url")
        limits = self._share(self.budget)
        if self.budgets:
            hostnames = F.lit([name.lower() for name in self.budgets])
            overrides = F.map_from_arrays(
                hostnames, F.array(*map(self._share, self.budgets.values()))
            )
            limits = F.coalesce(F.try_element_at(overrides, host), limits)
        base_partition = F.pmod(F.xxhash64(host), self.concurrency)
        partition_id = (
            base_partition + F.pmod(F.xxhash64("file_url"), limits["lanes"])
        ) % self.concurrency
        requests_df = urls_df.withColumns({"host": host, "pause": limits["pause"]})
        partitioned_df = requests_df.repartitionById(
            self.concurrency, partition_id.cast("int")
        )
        return map_files(
            partitioned_df.sortWithinPartitions("file_url"),
            download_partition,
            ["file_url"],
            ANSWER,
        )

    def _share(self, budget: HostBudget) -> Column:
        """Return a struct of a host's task count and each task's per-request delay in seconds."""
        num_tasks = min(budget.connections, self.concurrency)
        delay = F.lit(num_tasks / budget.per_second)
        return F.struct(F.lit(num_tasks).alias("lanes"), delay.alias("pause"))

    def _download(self, row: dict) -> dict:
        for attempt in range(1, self.max_attempts + 1):
            _wait(row.get("pause"))
            result, retry_after = self._request(row)
            if result["status"] == OK or result.get("unchanged"):
                break
            # Honor Retry-After even after the last attempt, before requesting the next URL.
            base_delay = self.retry_delay if attempt < self.max_attempts else 0
            if _is_retryable(result):
                _wait(max(base_delay, min(retry_after, self.max_delay)))
        return {"file_url": row["file_url"], "attempts": attempt, **result}

    def _request(self, row: dict) -> tuple[dict, float]:
        validators = {name: row[name] for name in VALIDATORS if row.get(name)}
        header_args = (
            [{VALIDATORS[name][1]: validators[name] for name in validators}]
            if validators
            else []
        )
        try:
            response = Response(
                *self.transport(row["file_url"], self.timeout, *header_args)
            )
        except REQUEST_ERRORS as error:
            return {
                "status": None,
                "cause": classify_error(error),
                "message": str(error),
            }, 0
        unchanged = bool(validators) and response.status == NOT_MODIFIED
        result = {
            "status": response.status,
            "unchanged": unchanged,
            "content": response.body,
        }
        for name, (header, _) in VALIDATORS.items():
            result[name] = response.header(header) or (
                validators.get(name) if unchanged else None
            )
        return result, response.retry_after()


@dataclass(frozen=True)
class RecordedSource:
    """Replays a table of ``response_id``, ``url``, ``status`` and ``body``.

    A URL's rows are replayed in ``response_id`` order, one per attempt; a missing row is a timeout.
    The final attempt is selected from a narrow projection to keep unused bodies out of that
    shuffle, and each task emits only the first few rows per URL however many there are. Headers
    are not recorded, so cache validators are ignored.
    """

    responses: DataFrame
    max_attempts: int = 2

    def answer(self, urls_df: DataFrame, sink: Sink | None) -> DataFrame:
        url_window = Window.partitionBy("file_url").orderBy("response_id")
        attempt = F.col("attempts")
        final_attempts_df = (
            self.responses.select(
                F.col("url").alias("file_url"), "response_id", "status"
            )
            .withColumn("attempts", F.row_number().over(url_window))
            .filter(attempt <= self.max_attempts)
            .filter((F.col("status") == OK) | (attempt == self.max_attempts))
            .groupBy("file_url")
            .agg(
                F.min("attempts").alias("attempts"),
                F.min("response_id").alias("response_id"),
            )
        )
        requests_df = shuffle_join(
            urls_df.select("file_url"), final_attempts_df, ["file_url"], "left"
        )
        requests_df = requests_df.fillna({"attempts": self.max_attempts})
        bodies_df = self.responses.withColumnsRenamed(
            {"url": "file_url", "body": "content"}
        )
        responses_df = join_files(
            requests_df, bodies_df, ["file_url", "response_id"], "left"
        ).drop("response_id")
        null_cols = dict.fromkeys(
            ["cause", "message", *VALIDATORS], F.expr("string(NULL)")
        )
        responses_df = responses_df.withColumns(
            {**null_cols, "unchanged": F.lit(False)}
        )

        def write_partition(rows: Rows) -> Rows:
            return (_send_to_sink(row, sink) for row in rows)

        return (
            map_files(responses_df, write_partition, ["file_url"], ANSWER)
            if sink
            else responses_df
        )


class _HostCircuitBreaker:
    """Tracks host failures within a task. Each failure past ``patience`` doubles the URLs skipped."""

    def __init__(self, patience: int | None):
        self._patience = patience
        self._failures = Counter()
        self._to_pass = Counter()

    def guard(self, download_fn: Callable[[dict], dict], row: dict) -> dict:
        host = row["host"]
        if self._to_pass[host]:
            self._to_pass[host] -= 1
            message = f"not requested after {self._failures[host]} failures in a row"
            skipped_result = {
                "attempts": 0,
                "status": None,
                "cause": "host_down",
                "message": message,
            }
            return {"file_url": row["file_url"], **skipped_result}
        result = download_fn(row)
        if self._patience and _is_retryable(result):
            self._failures[host] += 1
            if self._failures[host] >= self._patience:
                self._to_pass[host] = 1 << (self._failures[host] - self._patience)
        else:
            del self._failures[host]
        return result


def _wait(seconds: float | None) -> None:
    if seconds:
        time.sleep(seconds)


def _is_retryable(result: dict) -> bool:
    if result["status"] is None:
        return result.get("cause") not in ("tls", "malformed_url")
    return result["status"] == THROTTLED or result["status"] >= 500


def _send_to_sink(result: dict, sink: Sink | None) -> dict:
    if sink:
        sink.keep(result)
        result.pop("content", None)
    return result
