"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.sources.filesystem import read_text
from patronage.sources.store import Store

Update = Callable[[Store, DataFrame], object]


def start_stream(
    stream: DataFrame,
    store: Store,
    update: Update,
    every: str = "1 minute",
    expire: bool = False,
) -> StreamingQuery:
    """Start a query that applies ``update`` to new messages at the given trigger interval until it is stopped.

    With ``expire``, each batch first deletes the folders superseded by this run's earlier batches.
    """
    return (
        _build_stream_writer(stream, store, update, expire)
        .trigger(processingTime=every)
        .start()
    )


def process_available(
    stream: DataFrame, store: Store, update: Update, expire: bool = False
) -> Store:
    """Apply ``update`` to all unprocessed messages, then stop."""
    _build_stream_writer(stream, store, update, expire).trigger(
        availableNow=True
    ).start().awaitTermination()
    if store.is_new():
        # A feed with no files triggers no batch, but readers still expect the tables to exist.
        store.apply(
            "empty",
            partial(update, store, store.spark.createDataFrame([], stream.schema)),
        )
    return store


def _build_stream_writer(
    stream: DataFrame, store: Store, update: Update, expire: bool
) -> DataStreamWriter:
    checkpoint_dir = f"{store.path}/_offsets"

    def apply_batch(messages: DataFrame, batch_id: int) -> None:
        if expire:
            store.expire()
        # After a restart Spark replays the last batch with the same id, and the store skips it if committed.
        # The query id changes if the checkpoint is lost, so new batches are never mistaken for committed ones.
        query_id = json.loads(read_text(store.spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        store.apply(f"batch-{batch_id}-of-{query_id}", partial(update, store, messages))

    return stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
