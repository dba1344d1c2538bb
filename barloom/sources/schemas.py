"""Explicit schemas for the store tables and landed inputs. Schemas are never inferred from files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
WALL_CLOCK = TimestampNTZType()


def build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    return StructType(schema.fields + build_struct(**columns).fields)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name, dropping extra columns and adding missing ones as typed nulls."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


_OHLC = {"open": DOUBLE, "high": DOUBLE, "low": DOUBLE, "close": DOUBLE}

STORE = {
    "securities": build_struct(
        symbol=STRING,
        source_symbol=STRING,
        name=STRING,
        exchange=STRING,
        is_etf=BOOLEAN,
        security_type=STRING,
        market_category=STRING,
        financial_status=STRING,
        is_active=BOOLEAN,
        first_seen=DATE,
        last_seen=DATE,
        updated_at=WALL_CLOCK,
    ),
    "ohlcv_daily": build_struct(
        symbol=STRING, date=DATE, **_OHLC, adj_close=DOUBLE, volume=BIGINT
    ),
    "ohlcv_hourly": build_struct(symbol=STRING, ts=WALL_CLOCK, **_OHLC, volume=BIGINT),
    "load_log": build_struct(
        symbol=STRING,
        bar_interval=STRING,
        last_loaded=WALL_CLOCK,
        status=STRING,
        error=STRING,
        updated_at=WALL_CLOCK,
    ),
}

INPUTS = {
    "listing_lines": build_struct(
        line_id=BIGINT, file_id=BIGINT, feed=STRING, file_date=DATE, line=STRING
    ),
    "daily_feed": build_struct(
        seq=BIGINT,
        symbol=STRING,
        date=DATE,
        **_OHLC,
        adj_close=DOUBLE,
        volume=DOUBLE,
        fetched_at=INSTANT,
    ),
    "hourly_feed": build_struct(
        seq=BIGINT,
        symbol=STRING,
        ts=INSTANT,
        **_OHLC,
        volume=DOUBLE,
        fetched_at=INSTANT,
    ),
    "wide_frames": build_struct(
        row_id=BIGINT,
        frame_id=BIGINT,
        bar_interval=STRING,
        symbols=ArrayType(STRING),
        headers=ArrayType(build_struct(ticker=STRING, field=STRING)),
        bar_time=STRING,
        cells=ArrayType(DOUBLE),
    ),
    "fetch_failures": build_struct(
        symbol=STRING, bar_interval=STRING, failed_at=INSTANT, message=STRING
    ),
    "chart_requests": build_struct(
        request_id=BIGINT,
        symbol=STRING,
        lookback_years=INT,
        start_date=DATE,
        end_date=DATE,
        requested_on=DATE,
    ),
}

TABLES = STORE | INPUTS
