"""Conversion of any table into a chat dataset, from a declared domain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators.chat import chat_messages, chat_record_json
from narrata.operators.domain import Domain, chat_texts
from narrata.plans.households import write_chat_dataset
from narrata.presets.customer import CUSTOMER
from narrata.session import scratch_path
from narrata.sources.tables import read_table


def convert_table(table: DataFrame, domain: Domain, codebooks: Mapping[str, DataFrame], keys: tuple[str, ...], path: str) -> DataFrame:
    """Write one chat record for each row as JSON lines under ``path``; returns the keys and texts."""
    texts = chat_texts(table, domain, codebooks, keys)
    messages = chat_messages(F.col("system_content"), F.col("user_content"), F.col("assistant_content"), strip=False)
    write_chat_dataset(texts.select(chat_record_json(messages).alias("record")), path)
    return texts


def customer_to_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chat records of all customers."""
    return convert_table(read_table(spark, base_dir, "customer"), CUSTOMER, {"nation": read_table(spark, base_dir, "nation")},
                         ("c_custkey",), scratch_path(spark, "customer-chat"))
