"""Builders for raw test rows. All names, addresses and text values are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DEFAULT_LANDING_DATE = date(2024, 3, 8)


def ad(**overrides: object) -> dict:
    return {
        "ad_id": "AD-1",
        "campaignid": "CMP-1",
        "event_type": "impression",
        "timestamp": "2024-03-07 09:05:00",
        "cost": "0.5",
        "device_type": "mobile",
        "car_name": "Zorbo",
        "country": "Farland",
        "landed_on": DEFAULT_LANDING_DATE,
        **overrides,
    }


def make_sale(**overrides: object) -> dict:
    return {
        "transaction_id": 1,
        "first_name": "Ada",
        "last_name": "Example",
        "country": "Farland",
        "zip_code": "01234",
        "car_name": "Zorbo",
        "car_model": "Mini",
        "car_model_year": "2020",
        "amount": "1000",
        "payment_method": "cash",
        "transaction_status": "completed",
        "transaction_date": "3/7/2024",
        "landed_on": DEFAULT_LANDING_DATE,
        **overrides,
    }


def log_line(
    time: object = "2024-03-07 09:05:00",
    ip: str = "192.0.2.1",
    endpoint: str = "/",
    status: object = 200,
    agent: str = "curl/8.0",
    action: str = "get",
) -> str:
    return (
        f"{time} - IP: {ip} - Action: {action} - Endpoint: {endpoint} - Status: {status}"
        f' - User-Agent: "{agent}"'
    )


def make_log_row(
    value: str = log_line(), landed_on: date = DEFAULT_LANDING_DATE
) -> dict:
    return {"value": value, "landed_on": landed_on}


def make_post(**overrides: object) -> dict:
    return {
        "timestamp": "2024-03-07T09:05:00.123",
        "action": "liked_post",
        "age_group": "25-34",
        "gender": "female",
        "location": "Farville",
        "car_make": "Zorbo",
        "car_model": "Mini",
        "post_content": "A great car",
        "engagement_metrics": {"likes": 1, "comments": 2, "shares": 3},
        "landed_on": DEFAULT_LANDING_DATE,
        **overrides,
    }


def make_landing_file(**overrides: object) -> dict:
    return {
        "file_id": 1,
        "sender": "agency",
        "file_name": "ad_events.csv",
        "content": "",
        "landed_on": DEFAULT_LANDING_DATE,
        **overrides,
    }


def make_passenger(**overrides: object) -> dict:
    return {
        "passengerid": 1,
        "survived": 0,
        "pclass": 3,
        "name": "Example, Ada",
        "sex": "female",
        "age": 30.0,
        "sibsp": 0,
        "parch": 0,
        "ticket": "T 1",
        "fare": 7.25,
        "cabin": "C1",
        "embarked": "V",
        **overrides,
    }


SCHEMAS = {
    table: pa.Table.from_pylist([sample_row]).schema
    for table, sample_row in {
        "ad_events": ad(),
        "car_transactions": make_sale(),
        "web_logs": make_log_row(),
        "social_posts": make_post(),
        "landing_files": make_landing_file(),
        "passengers": make_passenger(),
        "rated_posts": {"rating_id": 1, "post_content": "", "sentiment": ""},
    }.items()
} | {"sentiment_lexicon": pa.schema({"word": pa.string(), "weight": pa.int32()})}


def create_raw_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def write_raw_zone(folder: Path, **tables: list[dict]) -> str:
    """Write a raw zone with one Parquet file per table. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(table, []), schema)
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)
