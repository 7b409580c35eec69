"""Reports on the stock of SIMs, and likely readings of ids that no master knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtally.functions import clean_category, clean_id, drop_last_char
from simtally.operators.enrich import KEY, clean_master, country_dimension, fact_counts, master_counts


def stock_tables(market: str, master: DataFrame, history: DataFrame, main: bool) -> dict[str, DataFrame]:
    """A market's master and history as a store keeps them.

    The history has one row per SIM and day, so a SIM that is activated over and over
    stays small.
    """
    days = (
        history.where(F.col("activation_date").isNotNull())
        .select(clean_id("sim_no").alias(KEY), "activation_date").where(F.col(KEY).isNotNull())
        .groupBy(KEY, F.to_date("activation_date").alias("activation_day"))
        .agg(F.max("activation_date").alias("last_activation"), F.count(F.lit(1)).alias("history_rows"))
    )
    return {f"{market}_master": master_counts(clean_master(master)) if main else country_dimension(master), f"{market}_history": days}


def stock_by_country(market: str, master: DataFrame, days: DataFrame, main: bool) -> DataFrame:
    """SIMs per country, how many were ever activated, and the latest activation, from stored tables.

    Partner histories may have a check digit that the master lacks: rows of an unknown id
    count for the id without its last character.
    """
    sims = master.where(F.col(KEY) != "").groupBy(KEY, clean_category("country").alias("country")).agg(F.lit(0).alias("_"))
    last = days.groupBy(KEY).agg(F.max("last_activation").alias("last_activation"))
    joined = sims.join(last, KEY, "left")
    if not main:
        known = master.select(KEY)
        unknown = last.where(F.length(KEY) > 1).join(known, KEY, "left_anti")
        shorter = unknown.groupBy(drop_last_char(KEY).alias(KEY)).agg(F.max("last_activation").alias("by_longer_id"))
        joined = joined.join(shorter, KEY, "left").withColumn("last_activation", F.greatest("last_activation", "by_longer_id"))
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("sims"), F.count("last_activation").alias("activated_sims"), F.max("last_activation").alias("last_activation")
    ).select(F.lit(market).alias("market"), "country", "sims", "activated_sims", "last_activation")


def suggest_ids(market: str, feed_ids: DataFrame, master: DataFrame, fallback: bool) -> DataFrame:
    """Master ids one typing error away from the feed ids that no master knows.

    Two ids differ by one edit if one is the other without a character, or if
    both are equal once the same place is left out.  So ids meet in equal
    keys, and no id is compared with all others.  ``feed_ids`` has one cleaned id per feed row.
    """
    known = master.select(clean_id("sim_no").alias("master_sim")).where(F.col("master_sim") != "").distinct()
    feed = fact_counts(feed_ids.where(F.col(KEY) != ""), [KEY], "feed_rows")
    unknown = feed.join(known, F.col(KEY) == F.col("master_sim"), "left_anti")
    if fallback:
        unknown = unknown.join(known, drop_last_char(KEY) == F.col("master_sim"), "left_anti")
    # An id with a note behind it can't match if it is longer than any master id by two characters.
    longest = known.agg(F.max(F.length("master_sim"))).first()[0] or 0
    unknown = unknown.where(F.length(KEY) <= longest + 1).select(F.col(KEY).alias("feed_sim"), "feed_rows")

    def keyed(ids: DataFrame, key: str, itself: int, lacking: int) -> DataFrame:
        """Hashed keys of an id: itself, to be met by ids that lack one character, and itself with one character left out.

        A row each from the start: lists of keys would cost time with the square of an id's length.
        """
        left_out, text = F.col("left_out"), F.col("text")
        rest = F.concat(F.substring(F.col(key), F.lit(1), left_out - 1), F.substring(F.col(key), left_out + 1, F.length(key)))
        keys = F.when(left_out == 0, F.array(F.xxhash64(F.lit(itself), text))).otherwise(
            F.array(F.xxhash64(left_out, text), F.xxhash64(F.lit(lacking), text))
        )
        places = ids.select("*", F.explode(F.sequence(F.lit(0), F.length(key))).alias("left_out"))
        return places.select("*", rest.alias("text")).select(*ids.columns, F.explode(keys).alias("key"))

    longer = F.length("master_sim") - F.length("feed_sim")
    edit = F.when(longer > 0, "insert").when(longer < 0, "delete").otherwise("replace")
    pairs = keyed(unknown, "feed_sim", -1, -2).join(keyed(known, "master_sim", -2, -1), "key")
    # Ids whose keys are equal by chance are more than one edit apart.
    pairs = pairs.where(F.levenshtein("feed_sim", "master_sim") == 1)
    return pairs.select(F.lit(market).alias("market"), "feed_sim", "master_sim", edit.alias("edit"), "feed_rows").distinct()
