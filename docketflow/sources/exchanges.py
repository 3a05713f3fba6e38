"""Send requests and log responses in batches, so that few requests are resent after a failure."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, lit, pmod, xxhash64

from docketflow.sources.files import list_files, escape_glob
from docketflow.sources.http import HttpClient
from docketflow.sources.outputs import AppendOnlyTable


def record_exchanges(
    rows: DataFrame,
    client: HttpClient,
    log: AppendOnlyTable,
    keys: Sequence[str],
    label: str | None = None,
    sendable: Column | None = None,
    **send_kwargs: str,
) -> DataFrame:
    """Send each row's request, write the responses to ``log`` and return the persisted rows.

    ``keys`` uniquely identify a row; ``send_kwargs`` are passed to :meth:`HttpClient.send`.
    Calling again with the same ``label`` sends only unlogged requests, and a commit with exactly
    that label marks completion. Rows that are not ``sendable`` are neither sent nor logged, even if
    they were sendable when an earlier call queued them.

    A concurrency limit allows only a few tasks at once, so a large send could run each for days.
    Requests are therefore queued on disk and sent in batches, each committed separately.
    """
    label = label or uuid.uuid4().hex
    sendable = lit(True) if sendable is None else sendable
    batches = [("", rows)]
    if client.max_concurrency is not None:
        queue = AppendOnlyTable(rows.sparkSession, f"{log.path}/_queue")
        batch_size = client.max_concurrency * client.wave_depth
        batches = _split_into_batches(
            rows.filter(sendable), queue, keys, label, batch_size
        )
    responses = (
        (suffix, client.send(batch.filter(sendable), keys, **send_kwargs))
        for suffix, batch in batches
    )
    return log.write_series(label, responses)


def _split_into_batches(
    rows: DataFrame,
    queue: AppendOnlyTable,
    keys: Sequence[str],
    label: str,
    batch_size: int,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (label suffix, batch) pairs of about ``batch_size`` rows; the last suffix is empty.

    The queue keeps batch assignments stable on replay and stores each batch in its own partition.
    """
    num_batches = rows.select(ceil(count("*") / batch_size)).scalar()
    batched = rows.withColumn("wave", pmod(xxhash64(*keys), num_batches)).hint(
        "rebalance", "wave"
    )
    queue_dir = queue.write_folder(batched, label, partition_by=["wave"])
    *earlier_dirs, last_dir = list_files(rows.sparkSession, queue_dir, "wave=*") or [
        queue_dir
    ]
    reader = rows.sparkSession.read.schema(rows.schema)
    for batch_no, batch_dir in enumerate(earlier_dirs, 1):
        yield f"-wave{batch_no}", reader.parquet(escape_glob(batch_dir))
    yield "", reader.parquet(escape_glob(last_dir))
