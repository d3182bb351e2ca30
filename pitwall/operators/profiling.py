"""Key constraint checks and column profiling for any table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from pitwall.functions.values import is_finite


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys, with their total and distinct row counts."""
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = distinct_df.groupBy(F.col(key).alias("key_id")).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("version_count")
    )
    is_null = F.col("key_id").isNull()
    violation = (
        F.when(is_null, "null_key")
        .when(F.col("version_count") == 1, "repeated")
        .otherwise("conflicting")
    )
    return key_counts.filter(is_null | (F.col("row_count") > 1)).withColumn(
        "problem", violation
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, finite numeric range and maximum string length.

    The table is scanned once and unpivoted to (column, value) pairs. These are partially aggregated and then
    shuffled by value, so neither a column nor a frequent value overloads one task.
    """
    fields = df.schema.fields
    unpivoted_df = df.select(
        F.inline(
            F.array(
                *(_to_typed_cell(index, field) for index, field in enumerate(fields))
            )
        )
    )
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("rows")
    )
    # One zero-count row per column keeps the columns of an empty table in the profile.
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("rows")
    )

    def has_type(*types: type) -> Column:
        return F.col("place").isin(
            [
                index
                for index, field in enumerate(fields)
                if isinstance(field.dataType, types)
            ]
        )

    is_null = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()
    number = F.when(has_type(IntegralType), F.col("whole").cast("double")).when(
        is_finite(F.col("real")), F.col("real")
    )
    profile_df = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.max(F.when(has_type(StringType), F.length("text"))).alias("max_length"),
        )
    )
    return profile_df.select(
        F.get(F.lit(df.columns), "place").alias("column_name"), "*"
    ).drop("place")


def _to_typed_cell(col_index: int, field: StructField) -> Column:
    """Store a value in whichever of three struct fields holds it losslessly, to avoid casting numbers to strings."""
    value = F.col(field.name)
    match field.dataType:
        case IntegralType():
            field_values = {"whole": value}
        case DateType():
            field_values = {"whole": F.unix_date(value)}
        case TimestampType():
            field_values = {"whole": F.unix_micros(value)}
        case DoubleType() | FloatType():
            field_values = {"real": value}
        case _:
            field_values = {"text": value}
    field_types = {"whole": "bigint", "real": "double", "text": "string"}
    return F.struct(
        F.lit(col_index).alias("place"),
        *(
            field_values.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        ),
    )
