"""Register releases in the Spark catalog. This module never writes or deletes a table's data files."""

import json
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.sizing import fits_broadcast
from pitwall.session import listing_settings, session_settings
from pitwall.sources.releases import Release

# Patch metadata columns: the index of the key on which the row supersedes all earlier rows (null for a plain insert),
# whether the row is a delete marker, and its batch number.
REPLACES = "patch_replaces"
IS_REMOVAL = "patch_is_removal"
BATCH = "patch_batch"

# Maximum number of 64-bit words in a Bloom filter of replaced keys, which bounds its broadcast size. Beyond a few keys
# per word the false positive rate rises, which shuffles more rows but does not affect results.
_FILTER_WORDS = 2**20
_IS_CANDIDATE = "patch_is_suspect"

_TABLE_SETTINGS = {
    # Discover partitions from the directory layout, so the catalog's partition metadata can never be stale.
    "spark.sql.hive.manageFilesourcePartitions": "false",
    # Opening a file costs more than processing a few rows, so avoid coalescing many small partitions into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def quote_identifier(*name_parts: str) -> str:
    """Return a backtick-quoted multipart SQL identifier. The parts may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the settings for creating and writing partitioned tables."""
    return session_settings(spark, _TABLE_SETTINGS | listing_settings(spark))


def describe_table(spark: SparkSession, identifier: str) -> dict:
    """Return the catalog metadata for a table or view, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(identifier):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {identifier} AS JSON").collect()[0][0]
    )


def get_registered_release(
    spark: SparkSession, identifier: str, description: dict
) -> Release | None:
    """Return the release that a table points to, or None for a view or a missing table."""
    if "location" not in description:
        return None
    if description["type"] == "MANAGED" and "partition_provider" in description:
        raise ValueError(
            f"Replacing {identifier} would make Spark delete its partitions; make it external first"
        )
    if description.get("provider", "").lower() != "parquet":
        raise ValueError(
            f"{identifier} is no Parquet table, so a new release of it could not be rolled back"
        )
    with session_settings(spark, listing_settings(spark)):
        schema = spark.table(identifier).schema
    return Release.of(
        description["location"], schema, description.get("partition_columns", [None])[0]
    )


def register_release(
    spark: SparkSession, catalog: str, schema: str, name: str, release: Release
) -> None:
    """Register `release` as a table or, if it has patches, as a view over `<name>_base` and `<name>_patches`."""
    identifier, base, patches = (
        quote_identifier(catalog, schema, name + suffix)
        for suffix in ("", "_base", "_patches")
    )
    description = describe_table(spark, identifier)
    if release.patches:
        patch_ddl = f"{release.columns},{REPLACES} INT,{IS_REMOVAL} BOOLEAN,{BATCH} INT"
        _point_table_at_release(spark, base, describe_table(spark, base), release)
        _point_table_at_release(
            spark,
            patches,
            describe_table(spark, patches),
            Release(release.patches, patch_ddl, BATCH),
        )
        with session_settings(spark, listing_settings(spark)):
            is_large = not fits_broadcast(spark.table(base))
        _drop_if_exists(spark, identifier, description)
        view_sql = _current_rows_sql(
            _row_versions_sql(base, patches), patches, release.keys, is_large
        )
        spark.sql(f"CREATE VIEW {identifier} AS {view_sql}")
    else:
        _point_table_at_release(spark, identifier, description, release)
        for backing_table in (base, patches):
            if backing_table in description.get("view_text", ""):
                _drop_if_exists(
                    spark, backing_table, describe_table(spark, backing_table)
                )


def read_row_versions(spark: SparkSession, base: str, patches: str) -> DataFrame:
    """Read all row versions from the base and patch tables with their batch numbers, including superseded ones."""
    with session_settings(spark, listing_settings(spark)):
        return spark.sql(_row_versions_sql(base, patches))


def filter_current_versions(
    versions_df: DataFrame, patches: str, keys: list[list[str]]
) -> DataFrame:
    """Filter rows from `read_row_versions` to those that no later batch has replaced or deleted."""
    spark = versions_df.sparkSession
    view_name = f"versions_{uuid4().hex}"
    versions_df.createTempView(view_name)
    try:
        with session_settings(spark, listing_settings(spark)):
            return spark.sql(
                _current_rows_sql(
                    f"SELECT * FROM {view_name}",
                    patches,
                    keys,
                    not fits_broadcast(versions_df),
                )
            )
    finally:
        spark.catalog.dropTempView(view_name)


def _point_table_at_release(
    spark: SparkSession, identifier: str, description: dict, release: Release
) -> None:
    """Point a table at `release`. If the layout matches, swap the location atomically so the name always resolves."""
    existing = get_registered_release(spark, identifier, description)
    has_same_layout = existing and (existing.columns, existing.partition_by) == (
        release.columns,
        release.partition_by,
    )
    location_clause = f"LOCATION {quote_string_literal(release.folder)}"
    with table_settings(spark):
        if has_same_layout and "partition_provider" not in description:
            spark.sql(f"ALTER TABLE {identifier} SET {location_clause}")
        else:
            _drop_if_exists(spark, identifier, description)
            partition_clause = (
                f"PARTITIONED BY ({quote_identifier(release.partition_by)})"
                if release.partition_by
                else ""
            )
            spark.sql(
                f"CREATE TABLE {identifier} ({release.columns}) USING parquet {partition_clause} {location_clause}"
            )


def _drop_if_exists(spark: SparkSession, identifier: str, description: dict) -> None:
    if description.get("type") == "MANAGED":
        # Dropping a managed table deletes its data, so point it at an unused location first.
        unused_location = f"{description['location']}.{uuid4().hex}"
        spark.sql(
            f"ALTER TABLE {identifier} SET LOCATION {quote_string_literal(unused_location)}"
        )
    if description:
        spark.sql(
            f"DROP {'VIEW' if description['type'] == 'VIEW' else 'TABLE'} {identifier}"
        )


def _row_versions_sql(base: str, patches: str) -> str:
    return f"""
        SELECT *, 0 AS {BATCH} FROM {base}
        UNION ALL SELECT * EXCEPT ({REPLACES}, {IS_REMOVAL}) FROM {patches} WHERE NOT {IS_REMOVAL}"""


def _current_rows_sql(
    versions_sql: str, patches: str, keys: list[list[str]], is_large: bool
) -> str:
    """Build a query for the rows of `versions_sql` that no later batch has superseded.

    For a large table, only Bloom filter candidates are joined to the replaced keys, so other rows are never shuffled.
    """
    if not is_large:
        return f"SELECT * EXCEPT ({BATCH}) FROM ({versions_sql}) stored {_join_later_batches_sql(patches, keys, 'LEFT ANTI')}"
    flagged_sql = _flag_candidates_sql(versions_sql, patches, keys)
    # Use an outer join with a null check, because Spark would push an anti join below the candidate filter.
    is_current = " AND ".join(
        f"later_{key_index}.{BATCH} IS NULL" for key_index in range(len(keys))
    )
    return f"""
        SELECT * EXCEPT ({BATCH}, {_IS_CANDIDATE}) FROM (
            SELECT * FROM ({flagged_sql}) WHERE NOT {_IS_CANDIDATE}
            UNION ALL
            SELECT stored.* FROM (SELECT * FROM ({flagged_sql}) WHERE {_IS_CANDIDATE}) stored
            {_join_later_batches_sql(patches, keys, "LEFT")} WHERE {is_current}
        )"""


def _join_later_batches_sql(patches: str, keys: list[list[str]], how: str) -> str:
    """Build a join per key from `stored` to its latest superseding batch. The first, most granular key joins last."""
    joins = ""
    for key_index, key in reversed(list(enumerate(keys))):
        columns, alias = [quote_identifier(name) for name in key], f"later_{key_index}"
        join_condition = " AND ".join(
            f"stored.{column} = {alias}.{column}" for column in columns
        )
        joins += f"""
        {how} JOIN (
            SELECT {", ".join(columns)}, max({BATCH}) AS {BATCH} FROM {patches} WHERE {REPLACES} = {key_index} GROUP BY ALL
        ) {alias} ON {join_condition} AND stored.{BATCH} < {alias}.{BATCH}"""
    return joins


def _flag_candidates_sql(versions_sql: str, patches: str, keys: list[list[str]]) -> str:
    """Build a query that flags all superseded rows, plus some false positives, using one Bloom filter per key."""
    filter_aliases = [f"filter_{key_index}" for key_index in range(len(keys))]
    joins = ""
    for key_index, (alias, key) in enumerate(zip(filter_aliases, keys)):
        (word, bits), (stored_word, stored_bits) = _bloom_position_sql(
            "patch", key
        ), _bloom_position_sql("stored", key)
        joins += f"""
        LEFT JOIN (
            SELECT {word} AS word, bit_or({bits}) AS bits, max({BATCH}) AS {BATCH}
            FROM {patches} patch WHERE {REPLACES} = {key_index} GROUP BY ALL
        ) {alias} ON {stored_word} = {alias}.word AND ({stored_bits} & ~{alias}.bits) = 0
            AND stored.{BATCH} < {alias}.{BATCH}"""
    is_candidate = " OR ".join(f"{alias}.word IS NOT NULL" for alias in filter_aliases)
    return f"""
        SELECT /*+ BROADCAST({", ".join(filter_aliases)}) */ stored.*, {is_candidate} AS {_IS_CANDIDATE}
        FROM ({versions_sql}) stored {joins}"""


def _bloom_position_sql(table_alias: str, key: list[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's Bloom filter word index and its three-bit mask within that word."""
    key_hash = (
        f"xxhash64({', '.join(quote_identifier(table_alias, name) for name in key)})"
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"({key_hash} & {_FILTER_WORDS - 1})", f"({bits})"
