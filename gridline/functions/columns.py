"""Column expressions and small DataFrame transforms.

All helpers build JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Pattern of the race start built from a date and a time of day.
RACE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def full_name(first: Column | str, last: Column | str) -> Column:
    """Forename, one space, surname, exactly as given; null when either part is null."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def upper_case(c: Column | str) -> Column:
    """Unicode upper case of a string; null stays null."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def upper_case_struct(df: DataFrame, column: str) -> Column:
    """Upper-case every string field of a struct column, keeping its other fields."""
    st = df.schema[column].dataType
    assert isinstance(st, StructType)
    fields = [F.upper(F.col(f"{column}.{f.name}")).alias(f.name) if isinstance(f.dataType, StringType)
              else F.col(f"{column}.{f.name}").alias(f.name) for f in st.fields]
    return F.when(F.col(column).isNull(), F.lit(None)).otherwise(F.struct(*fields)).alias(column)


def combine_date_time(date: Column | str, time: Column | str) -> Column:
    """UTC timestamp from a date and an ``HH:mm:ss`` time of day.

    Null when the time is missing, empty, a placeholder or not a valid time of day (such as
    ``24:30:00`` or ``14:10``). The offset is spelled out so the session time zone does not
    shift the instant.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t, F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_PATTERN + " Z"))


def position_points(position: Column | str, top: int = 10) -> Column:
    """Score of a finish: ``top + 1 - position``, the same in every era."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(top + 1) - p).cast("int")


def flag_when(condition: Column) -> Column:
    """True where the condition holds, otherwise null (so ``count`` counts the hits)."""
    return F.when(condition, F.lit(True))


def conform_types(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast columns to a target table's types, as writing into that table does.

    Float to integer truncates toward zero; timestamp to date drops the time.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def add_lineage(df: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Stamp the delivery's source label and date as two constant string columns."""
    return df.withColumns({"data_source": F.lit(data_source), "file_date": F.lit(file_date)})


def add_ingestion_date(df: DataFrame, now=None) -> DataFrame:
    """Stamp the load time, replacing any column of that name."""
    return df.withColumn("ingestion_date", F.lit(now).cast("timestamp") if now is not None else F.current_timestamp())


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename columns; names missing from ``df`` are skipped."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    """Put ``column`` last, the order a positional insert into a partitioned table expects."""
    return df.select(*[c for c in df.columns if c != column], column)


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift a struct's fields to top-level columns next to ``keep``."""
    return df.select(*keep, f"{column}.*")
