"""What the survey's chat records teach and give away: conflicting answers, recognisable families, open questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.functions.text import strip_ws
from narrata.operators.chat import chat_record_json, message
from narrata.operators.sample import STRATA
from narrata.plans.households import cleaned, households, narrated, with_absent_columns, write_chat_dataset
from narrata.presets import household as H
from narrata.session import scratch_path, spread, written


def conflicts(survey: DataFrame) -> DataFrame:
    """User texts that different records answer differently.

    Returns first_row_id, records, answers (different ones), and the smallest and largest decile of the
    records (missing ones left out). Texts are told apart by their SHA-256, so no text is shuffled, and
    equal records are counted together first, so a text that very many records share costs each task
    one row for each answer.
    """
    kept = cleaned(with_absent_columns(spread(survey, "row_id")).withColumn("decile", F.col(H.DECILE_COLUMN)))
    decile = F.when(F.col("decile") != H.NUMERIC_FILL, F.col("decile"))
    texts = H.narrate(kept, keys=("row_id", "decile")).select(
        "row_id", decile.alias("decile"), F.sha2("user_content", 256).alias("question"), F.sha2("assistant_content", 256).alias("answer"))
    by_answer = texts.groupBy("question", "answer").agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("records"), F.min("decile").alias("least"), F.max("decile").alias("most"))
    return (by_answer.groupBy("question").agg(
        F.min("row_id").alias("first_row_id"), F.sum("records").alias("records"), F.count("*").alias("answers"),
        F.min("least").alias("decile_min"), F.max("most").alias("decile_max")).where("answers > 1").drop("question"))


def conflicting_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family descriptions for which the chat dataset holds different answers."""
    return conflicts(households(spark, base_dir))


def families_alike(survey: DataFrame) -> DataFrame:
    """(row_id, families_alike): how many families the published place, size and subsidies of a record fit.

    A family is a card number; a record without one counts as a family of its own. A value of 1 means
    that these facts single the family out.
    """
    card = F.col(H.CARD_COLUMN)
    # The card number travels beside the cleaned columns, and a flag tells where there is none.
    carried = with_absent_columns(spread(survey, "row_id")).withColumns({"family": F.sha2(card, 256), "named": card.isNotNull()})
    keys = ("row_id", "family", "named")
    look = written(H.paragraphs(H.sentence_parts(cleaned(carried), keys), keys).select(
        *keys, F.sha2("demographics", 256).alias("look")), "looks")
    named = look.where("named").select("look", "family").distinct().groupBy("look").agg(F.count("*").alias("families"))
    unnamed = look.where("NOT named").groupBy("look").agg(F.count("*").alias("families"))
    # Written, so that a look that very many records share can be split in the join.
    counts = written(named.unionAll(unnamed).groupBy("look").agg(F.sum("families").alias("families_alike")), "look-counts")
    return look.join(counts, "look").select("row_id", "families_alike")


def singled_out_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each record, the number of families that its published facts fit."""
    return families_alike(households(spark, base_dir))


def write_prompts(survey: DataFrame, path: str, system_prompt: str = H.SYSTEM_PROMPT) -> DataFrame:
    """Write a system and a user message, and no answer, for each record whose decile is no label from 1 to 10.

    Returns row_id, system_content and user_content.
    """
    open_ones = survey.where(~F.coalesce(F.col(H.DECILE_COLUMN).between(1, STRATA), F.lit(False)))
    prompts = narrated(open_ones).select("row_id", strip_ws(F.lit(system_prompt)).alias("system_content"), "user_content")
    messages = F.array(message("system", F.col("system_content")), message("user", F.col("user_content")))
    write_chat_dataset(prompts.select(chat_record_json(messages).alias("record")), path)
    return prompts


def prompts_for_unlabelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prompts for the families whose national decile is unknown."""
    return write_prompts(households(spark, base_dir), scratch_path(spark, "prompts"))
