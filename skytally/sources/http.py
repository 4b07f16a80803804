"""Rate-limited HTTP requests to the providers from Spark tasks."""

from __future__ import annotations

import itertools
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skytally.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Takes a URL and a timeout in seconds; returns the status and the body, or raises.
Transport = Callable[[str, float], tuple[int, str]]

CREDENTIALS_PREFIX = "SKYTALLY_CREDENTIALS_"

_RESPONSE_COLUMNS = ["response_id", "ingest_ts", "status", "body", "error"]
_FETCH_RESULT_SCHEMA = (
    "response_id bigint, run_id bigint, entry_no int, ingest_ts timestamp,"
    " source string, city string, status int, body string, error string"
)


def load_credentials(environment: Mapping[str, str]) -> dict[str, dict[str, str]]:
    """Parse each source's secret query parameters from variables like `SKYTALLY_CREDENTIALS_WEATHERAPI=key=...`."""
    return {
        name.removeprefix(CREDENTIALS_PREFIX).lower(): dict(
            urllib.parse.parse_qsl(query_string)
        )
        for name, query_string in environment.items()
        if name.startswith(CREDENTIALS_PREFIX)
    }


def http_get(url: str, timeout_sec: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. HTTP error statuses do not raise."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("Only http and https addresses are called.")
    try:
        response = urllib.request.urlopen(url, timeout=timeout_sec)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def _now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Fetcher:
    """Rate-limited HTTP client for the provider APIs.

    `calls_per_second` is the rate limit per provider, across all `workers`.
    `credentials` maps a source to secret query parameters. They are added to the URL only at
    request time, and are redacted from any response body or error message that contains them.
    """

    credentials: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    calls_per_second: float = 1.0
    workers: int = 4
    timeout_sec: float = 10.0
    transport: Transport = http_get
    clock: Callable[[], datetime] = _now

    def fetch(self, requests: DataFrame, first_id: int = 0) -> DataFrame:
        """Return one response row per request.

        The result is nondeterministic: every action or task retry resends the requests and gets
        new responses. Write it to storage as is, without a shuffle, before using it.
        """
        sort_columns = ["run_id", "entry_no", "source"]
        return (
            requests.select(*sort_columns, "city", "url")
            .repartition(self.workers, "run_id", "entry_no")
            .sortWithinPartitions(*sort_columns)
            .mapInPandas(
                lambda batches: self._call_all(batches, first_id), _FETCH_RESULT_SCHEMA
            )
        )

    def _call_all(
        self, batches: Iterator[pd.DataFrame], first_id: int
    ) -> Iterator[pd.DataFrame]:
        # Workers run in parallel, so interleave their response IDs to approximate arrival order.
        response_ids = itertools.count(
            first_id + TaskContext.get().partitionId(), self.workers
        )
        next_request_at: dict[str, float] = {}
        for requests in batches:
            responses = []
            for source, url in zip(requests["source"], requests["url"], strict=True):
                wait_sec = next_request_at.get(source, 0.0) - time.monotonic()
                if wait_sec > 0:
                    time.sleep(wait_sec)
                next_request_at[source] = (
                    time.monotonic() + self.workers / self.calls_per_second
                )
                responses.append(
                    (
                        next(response_ids),
                        *self._call(url, self.credentials.get(source, {})),
                    )
                )
            yield requests.drop(columns="url").join(
                pd.DataFrame(responses, columns=_RESPONSE_COLUMNS)
            )

    def _call(
        self, url: str, secrets: Mapping[str, str]
    ) -> tuple[datetime, int | None, str | None, str | None]:
        if secrets:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(secrets)
        try:
            status, body = self.transport(url, self.timeout_sec)
        except Exception as exc:
            return (
                self.clock(),
                None,
                None,
                _redact_secrets(f"{type(exc).__name__}: {exc}", secrets),
            )
        return self.clock(), status, _redact_secrets(body, secrets), None


def _redact_secrets(text: str, secrets: Mapping[str, str]) -> str:
    for secret in filter(None, secrets.values()):
        text = text.replace(secret, "***").replace(
            urllib.parse.quote_plus(secret), "***"
        )
    return text
