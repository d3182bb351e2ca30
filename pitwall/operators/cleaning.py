"""Drop empty, keyless and duplicate rows."""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_empty_rows(
    df: DataFrame, ignore_cols: Collection[str] = ("ingestion_date",)
) -> DataFrame:
    """Drop rows that are all null outside `ignore_cols`. `ingestion_date` is always set, so it's ignored by default."""
    return df.dropna(
        how="all", subset=[name for name in df.columns if name not in ignore_cols]
    )


def drop_keyless_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows where at least one of `keys` is non-null."""
    return df.dropna(how="all", subset=keys)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, however far apart duplicates arrive. Rows with equal keys must be identical.

    On a stream, `dropDuplicates` alone sends every duplicate of a row to one task. To limit skew, each Arrow
    batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
