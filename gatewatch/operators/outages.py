"""When a gateway's feeds went silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.eventtime import slot_start, whole_seconds_between
from gatewatch.session import saved

MAX_SILENCE_SECONDS = 6 * 3600


def outages(signals: DataFrame, max_silence: int = MAX_SILENCE_SECONDS) -> DataFrame:
    """Silences of more than ``max_silence`` seconds in each gateway's feeds.

    ``signals`` holds ``gateway_id, feed, at``; rows without a gateway don't
    count.  A feed that is still silent at the latest signal of all has no
    ``silent_until``.  ``gateway_silent`` tells whether all other feeds of
    the gateway were silent all that time too.

    Of each slot of ``max_silence`` only the first and last signal are kept:
    no outage fits into one, and one that other feeds interrupt holds the
    first or last signal of a slot of theirs.  What is put in order thus
    grows with time, not with traffic.
    """
    feed, longest = ["gateway_id", "feed"], max_silence * 1_000_000
    heard = saved(signals.dropna().groupBy(*feed, slot_start(F.col("at"), max_silence).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")), "signals")
    latest = F.lit(heard.agg(F.unix_micros(F.max("last"))).first()[0]).cast("bigint")

    following = F.lead("first").over(Window.partitionBy(*feed).orderBy("slot"))
    moments = heard.withColumn("silent_until", following).select(*feed, "silent_until", F.explode(F.array(
        F.struct(F.col("first").alias("silent_from"), F.lit(False).alias("is_last")),
        F.struct(F.col("last").alias("silent_from"), F.lit(True).alias("is_last")))).alias("moment")).select(
        *feed, "silent_until", "moment.*")
    # The feed itself says nothing during its outage, so whatever the gateway says next comes from another.
    later = Window.partitionBy("gateway_id").orderBy(-F.unix_micros("silent_from")).rangeBetween(Window.unboundedPreceding, -1)
    silence = F.coalesce(F.unix_micros("silent_until"), latest) - F.unix_micros("silent_from")
    return moments.withColumn("next_heard", F.min("silent_from").over(later)).filter(
        F.col("is_last") & (silence > longest)).select(
        *feed, "silent_from", "silent_until", whole_seconds_between(F.col("silent_until"), F.col("silent_from")).alias("seconds"),
        F.coalesce(F.col("next_heard") >= F.col("silent_until"), F.col("next_heard").isNull()).alias("gateway_silent"))
