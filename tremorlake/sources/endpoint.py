"""Spark data sources for a GeoJSON feed: date-range batch reads and streaming daily polls. Requests run on executors.

An ``endpoint`` is a URL template with ``{start}`` and ``{end}`` placeholders for the request bounds. Without them, the
``starttime`` and ``endtime`` parameters of an FDSN event service are appended. Each response must fit in one task, so
lower ``hours_per_request`` for a high-volume feed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from hashlib import sha256
from itertools import accumulate, groupby
from urllib.request import urlopen

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from tremorlake.functions.dates import LOOKBACK_DAYS
from tremorlake.sources.geojson import POLL_FILE_PATTERN
from tremorlake.sources.tables import SCHEMAS

TIMEOUT_SECONDS = 120
SAVED_BYTES_PER_TASK = 16 * 2**20

_DAY_FILTER_PREDICATES = {
    EqualTo: lambda day, value: day == value,
    GreaterThan: lambda day, value: day > value,
    GreaterThanOrEqual: lambda day, value: day >= value,
    LessThan: lambda day, value: day < value,
    LessThanOrEqual: lambda day, value: day <= value,
    In: lambda day, values: day in values,
}


class FeedRequestError(OSError):
    """A feed request failed. Spark retries the task and then fails the job, so no day is silently skipped."""


@dataclass
class _Request(InputPartition):
    """An input partition: one request for a ``day``, or a batch of ``saved`` files in the ``address`` directory."""

    day: date
    address: str
    saved: Sequence[tuple[str, datetime]] | None = None

    def responses(self) -> Iterator[tuple[int, datetime, str | None]]:
        """Yield ``(poll_id, fetched_at, body)`` for each response. The body is null if it is not valid UTF-8."""
        try:
            if self.saved is None:
                with urlopen(self.address, timeout=TIMEOUT_SECONDS) as response:
                    yield _to_poll_row(
                        f"{self.day} {self.address}", datetime.now(UTC), response.read()
                    )
                return
            filesystem, _ = fs.FileSystem.from_uri(self.address)
            for path, modified_at in self.saved:
                with filesystem.open_input_stream(path) as response:
                    yield _to_poll_row(path, modified_at, response.read())
        except OSError as error:
            raise FeedRequestError(
                f"Request for {self.address} failed: {error}"
            ) from error


def _to_poll_row(
    source_name: str, fetched_at: datetime, body: bytes
) -> tuple[int, datetime, str | None]:
    poll_id = int.from_bytes(sha256(source_name.encode()).digest()[:8]) >> 1
    if match := re.search(POLL_FILE_PATTERN, source_name):
        poll_id = int(match[1])
        fetched_at = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=int(match[2])
        )
    try:
        return poll_id, fetched_at, body.decode()
    except UnicodeDecodeError:
        return poll_id, fetched_at, None


def _build_request_urls(
    options: dict[str, str], start: date, end: date
) -> Iterator[tuple[date, str]]:
    """Yield the start date and URL of each request needed to cover ``[start, end)``."""
    endpoint = options["endpoint"]
    step = timedelta(hours=int(options.get("hours_per_request", 24)))
    if "{start}" not in endpoint and "{end}" not in endpoint:
        endpoint += (
            "&" if "?" in endpoint else "?"
        ) + "starttime={start}&endtime={end}"
    time_format = "%Y-%m-%dT%H:%M:%S" if step.seconds else "%Y-%m-%d"
    start, end = datetime.combine(start, time()), datetime.combine(end, time())
    for window_start in (start + n * step for n in range(-((start - end) // step))):
        url = endpoint.replace("{start}", window_start.strftime(time_format))
        yield window_start.date(), url.replace(
            "{end}", min(window_start + step, end).strftime(time_format)
        )


class FeedSource(DataSource):
    """Batch source of responses for UTC dates in ``[start, end)``. Pushes down ``day`` filters to prune requests."""

    @classmethod
    def name(cls) -> str:
        return "geojson_feed"

    def schema(self) -> str:
        return f"day date, {SCHEMAS['feed_polls']}"

    def reader(self, schema) -> DataSourceReader:
        return _RangeReader(dict(self.options))


class _RangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        bounds = (date.fromisoformat(options[name]) for name in ("start", "end"))
        self.requests = [
            _Request(*request) for request in _build_request_urls(options, *bounds)
        ]

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for source_filter in filters:
            if (
                predicate := _DAY_FILTER_PREDICATES.get(type(source_filter))
            ) and source_filter.attribute == ("day",):
                self.requests = [
                    request
                    for request in self.requests
                    if predicate(request.day, source_filter.value)
                ]
            else:
                yield source_filter

    def partitions(self) -> list[InputPartition]:
        return self.requests

    def read(self, request: _Request | None) -> Iterator[tuple]:
        if request:
            yield from ((request.day, *response) for response in request.responses())


class PollSource(DataSource):
    """Streaming source with one poll per UTC date from ``first`` through ``last``, or through today.

    The offset is the last date polled. Each poll requests the ten days before its ``end_date``. It emits a marker row
    with a null ``poll_id``, to record that it ran, and one row per response. An endpoint ending in ``/`` is a file
    system mirror, where each request maps to a directory of response files.
    """

    @classmethod
    def name(cls) -> str:
        return "geojson_polls"

    def schema(self) -> str:
        return f"end_date date, {SCHEMAS['feed_polls']}"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _PollReader(dict(self.options))


class _PollReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def initialOffset(self) -> dict:
        return {
            "polled": str(date.fromisoformat(self.options["first"]) - timedelta(days=1))
        }

    def latestOffset(self) -> dict:
        last_due = min(self.options.get("last", str(date.max)), str(utc_today()))
        return {"polled": max(last_due, self.initialOffset()["polled"])}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        last_polled, last_due = (
            date.fromisoformat(offset["polled"]) for offset in (start, end)
        )
        return [
            request
            for day in (
                last_polled + timedelta(days=n + 1)
                for n in range((last_due - last_polled).days)
            )
            for _, url in _build_request_urls(
                self.options, day - timedelta(days=LOOKBACK_DAYS), day
            )
            for request in (
                _plan_mirror_requests(day, url)
                if url.endswith("/")
                else [_Request(day, url)]
            )
        ]

    def read(self, request: _Request) -> Iterator[tuple]:
        yield request.day, None, None, None
        yield from ((request.day, *response) for response in request.responses())


def _plan_mirror_requests(day: date, url: str) -> list[_Request]:
    """Split a mirror directory's files into task-sized partitions. A missing directory raises ``FeedRequestError``."""
    try:
        filesystem, directory = fs.FileSystem.from_uri(url)
        files = sorted(
            filesystem.get_file_info(fs.FileSelector(directory)),
            key=lambda file: file.path,
        )
    except OSError as error:
        raise FeedRequestError(f"Request for {url} failed: {error}") from error
    files = [
        file
        for file in files
        if file.is_file and not file.base_name.startswith((".", "_"))
    ]
    files_with_offsets = zip(accumulate(file.size for file in files), files)
    groups = (
        group
        for _, group in groupby(
            files_with_offsets, key=lambda pair: pair[0] // SAVED_BYTES_PER_TASK
        )
    )
    batches = [[(file.path, file.mtime) for _, file in group] for group in groups]
    return [_Request(day, url, batch) for batch in batches or [[]]]


def utc_today() -> date:
    """Return the current UTC date, which is the latest date with a complete ten-day lookback window."""
    return datetime.now(UTC).date()


def fetch_polls(
    spark: SparkSession,
    endpoint: str,
    start: date,
    end: date,
    hours_per_request: int = 24,
) -> DataFrame:
    """Fetch the feed's responses for each ``day`` in ``[start, end)`` as polls with IDs unique across fetches."""
    # Spark rejects a Python data source that implements filter pushdown unless this is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FeedSource)
    options = {
        "endpoint": endpoint,
        "start": str(start),
        "end": str(end),
        "hours_per_request": hours_per_request,
    }
    responses = spark.read.format(FeedSource.name()).options(**options).load()
    return responses.selectExpr(
        "shiftrightunsigned(xxhash64(poll_id, fetched_at), 1) AS poll_id",
        "* EXCEPT (poll_id)",
    )


def stream_polls(
    spark: SparkSession,
    endpoint: str,
    first: date,
    last: date | None,
    hours_per_request: int = 24 * LOOKBACK_DAYS,
) -> DataFrame:
    """Stream rows from a ``PollSource``. A response keeps the same ``poll_id`` when its poll is replayed."""
    spark.dataSource.register(PollSource)
    date_options = {"first": str(first), "last": str(last or date.max)}
    reader = spark.readStream.format(PollSource.name())
    return reader.options(
        endpoint=endpoint, hours_per_request=hours_per_request, **date_options
    ).load()
