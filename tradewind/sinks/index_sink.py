"""Bulk writes of document actions to a search index service.

The request lines are built with column expressions; sending happens in
``foreachPartition`` with a transport created inside each task (clients are
not serialisable and must not be shared across executors).  Actions are
hash-partitioned by ``(index, id)`` and sorted by ``seq`` inside each
partition, so every document's actions reach the service in order while
partitions send in parallel.  Each bulk holds at most ``flush_max_actions``
actions; items the service rejects, alone or with the whole bulk when it is busy, are retried with exponential backoff
(2,000 ms, then doubling) up to ``max_retries`` times, after which the task
fails and Spark re-runs it.  Upserts replace whole documents and deletes of
missing documents change nothing, so a re-run converges to the same state.
"""

from __future__ import annotations

import json
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind import schemas

DEFAULT_FLUSH_MAX_ACTIONS = 1
DEFAULT_MAX_RETRIES = 3
DEFAULT_BACKOFF_MS = 2000

#: Answers by which a service turns down a whole bulk for now.
BUSY = (429, 502, 503, 504)

log = logging.getLogger(__name__)


class Rejection(int):
    """Position of a rejected action in its bulk, with the service's ``reason``."""

    reason = "unknown"

    @classmethod
    def of(cls, position: int, reason: str) -> Rejection:
        rejection = cls(position)
        rejection.reason = reason
        return rejection


class BulkTransport(Protocol):
    def send(self, lines: Sequence[str]) -> Sequence[int]:
        """Send one bulk body (two lines per upsert, one per delete).

        Returns the positions (0-based, per action) of actions that failed
        and may be retried, as :class:`Rejection` where the reason is known;
        raises on a transport error.
        """
        ...

    def close(self) -> None: ...


def rejected_actions(answer: dict) -> list[Rejection]:
    """Positions of the actions that a service's answer to a bulk rejects.

    A delete of a missing document (404) and an upsert older than the document
    held (409) leave the service as it should be.
    """
    results = [next(iter(item.items())) for item in answer["items"]]
    return [Rejection.of(i, f"{result['status']} {json.dumps(result.get('error', ''))}") for i, (op, result) in enumerate(results)
            if result["status"] >= 300 and result["status"] != 409 and (op, result["status"]) != ("delete", 404)]


class HttpTransport:
    """Sends bulks to the index service at ``host``, such as ``http://search:9200``."""

    def __init__(self, host: str, timeout_seconds: float = 60.0) -> None:
        self.url = f"{host.rstrip('/')}/_bulk"
        self.timeout_seconds = timeout_seconds

    def send(self, lines: Sequence[str]) -> Sequence[int]:
        body = "".join(f"{line}\n" for line in lines).encode()
        request = urllib.request.Request(self.url, body, {"Content-Type": "application/x-ndjson"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
                return rejected_actions(json.load(response))
        except urllib.error.HTTPError as error:
            if error.code not in BUSY:
                raise
            return [Rejection.of(i, f"{error.code} {error.reason}") for i in range(count_actions(lines))]

    def close(self) -> None:
        """Nothing stays open between bulks."""


def count_actions(lines: Sequence[str]) -> int:
    """Number of actions in a bulk body; all but deletes have a document line."""
    at = actions = 0
    while at < len(lines):
        at += 1 if "delete" in json.loads(lines[at]) else 2
        actions += 1
    return actions


def bulk_request_lines(actions: DataFrame) -> DataFrame:
    """Per action: the bulk header line and the document line (null for deletes).

    With a column ``version``, the service keeps a document whose version is
    greater than the action's.

    An upsert without a payload stores an empty document: a header without a
    document line would make the service take the next header for it.  Line
    breaks between a payload's JSON tokens become spaces, as a document is one line.
    """
    header_op = F.when(F.col("op") == schemas.DELETE, F.lit("delete")).otherwise(F.lit("index"))
    target = [F.col("index").alias("_index"), F.col("id").alias("_id")]
    if "version" in actions.columns:
        target += [F.col("version"), F.lit("external_gte").alias("version_type")]
    header = F.to_json(F.create_map(header_op, F.struct(*target)))
    return actions.select(
        "index", "id", "seq", "op",
        header.alias("action_line"),
        F.when(F.col("op") == schemas.UPSERT, F.coalesce(F.translate("payload", "\r\n", "  "), F.lit("{}"))).alias("source_line"),
    )


class BulkFailed(RuntimeError):
    """Actions still failing after every retry."""


def send_in_bulks(
    rows: Iterable,
    transport: BulkTransport,
    flush_max_actions: int = DEFAULT_FLUSH_MAX_ACTIONS,
    max_retries: int = DEFAULT_MAX_RETRIES,
    backoff_ms: int = DEFAULT_BACKOFF_MS,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Send ordered request rows in bulks; returns the number of actions sent."""

    def body(batch: list) -> list[str]:
        out: list[str] = []
        for r in batch:
            out.append(r["action_line"])
            if r["source_line"] is not None:
                out.append(r["source_line"])
        return out

    def flush(batch: list) -> None:
        pending = batch
        for attempt in range(max_retries + 1):
            failed = list(transport.send(body(pending)))
            if not failed:
                return
            pending = [pending[i] for i in failed]
            if attempt < max_retries:
                sleep(backoff_ms * (2 ** attempt) / 1000.0)
        for row, rejection in zip(pending, failed):
            log.error("rejected %s: %s", row["action_line"], getattr(rejection, "reason", Rejection.reason))
        first = f"{pending[0]['action_line']}: {getattr(failed[0], 'reason', Rejection.reason)}"
        raise BulkFailed(f"{len(pending)} actions failed after {max_retries} retries, the first of them {first}")

    sent = 0
    batch: list = []
    held: set[tuple[str, str]] = set()
    for row in rows:
        # One action per document in a bulk: a retry must not bring back an older one.
        target = next(iter(json.loads(row["action_line"]).values()))
        document = target["_index"], target["_id"]
        if document in held:
            flush(batch)
            sent += len(batch)
            batch, held = [], set()
        batch.append(row)
        held.add(document)
        if len(batch) >= flush_max_actions:
            flush(batch)
            sent += len(batch)
            batch, held = [], set()
    if batch:
        flush(batch)
        sent += len(batch)
    return sent


def write_bulk(
    actions: DataFrame,
    transport_factory: Callable[[], BulkTransport],
    flush_max_actions: int = DEFAULT_FLUSH_MAX_ACTIONS,
    max_retries: int = DEFAULT_MAX_RETRIES,
    backoff_ms: int = DEFAULT_BACKOFF_MS,
    num_partitions: int | None = None,
) -> None:
    """Send every action of ``actions`` to the index service, per-document order kept."""
    lines = bulk_request_lines(actions)
    parts = (num_partitions,) if num_partitions else ()
    ordered = lines.repartition(*parts, "index", "id").sortWithinPartitions("seq")

    def run(rows) -> None:
        transport = transport_factory()
        try:
            send_in_bulks(rows, transport, flush_max_actions, max_retries, backoff_ms)
        finally:
            transport.close()

    ordered.foreachPartition(run)
