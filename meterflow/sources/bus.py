"""The message bus as a stream of envelopes.

Two sources give the same envelope columns (key, value, topic, partition,
offset, timestamp, timestampType):

- a Kafka topic, read from its earliest offset and tolerating offsets that
  expired before they were read;
- Parquet files of envelopes landing in a folder (or matching a glob), the
  offline stand-in for the topic, one micro-batch per ``files_per_batch``
  files, or a single one for all files that have arrived.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.tables import ENVELOPE_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic from its earliest offset; offsets that expired unread are skipped, not fatal.

    ``max_offsets_per_batch`` bounds a micro-batch, so the first drain of a
    long-retained topic runs as many sized batches instead of one huge one.
    """

    bootstrap_servers: str
    topic: str
    max_offsets_per_batch: int | None = None

    def options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_offsets_per_batch is not None:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.options()).load()


@dataclass(frozen=True)
class EnvelopeFiles:
    """Envelope Parquet files matching ``pattern``; new matching files are new records.

    Without ``files_per_batch``, a run takes all that has arrived as one
    micro-batch, so its cost follows the records and not the number of files.
    """

    pattern: str
    files_per_batch: int | None = 1

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.pattern)


def table_files(tables_dir: str, names: list[str], files_per_batch: int | None = None) -> EnvelopeFiles:
    """The envelope tables ``names`` inside ``tables_dir`` as one file topic.

    A table may be one file or a folder of many.  Every micro-batch looks up
    known records and rewrites the tables it updates, so by default each run
    drains its tables as one micro-batch.

    The pattern is a glob even for one table, so the stream resolves files
    relative to the folder rather than treating the file as the base path.
    """
    return EnvelopeFiles(os.path.join(tables_dir, "{" + ",".join(names) + "}.parquet"), files_per_batch)
