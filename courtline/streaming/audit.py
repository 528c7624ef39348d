"""Landing audit of the game-log feed, kept current as files arrive.

Per UTC landing day: rows landed (exact copies included), distinct keys,
late rows (landed more than a day after the game) and repeat rows (a later
delivery of a key that already arrived with a smaller ``seq``).

The stream only appends: it keeps five narrow columns of every landed row in a
plain Parquet folder, through Spark's own file sink, which writes each
micro-batch exactly once.  No batch reads or rewrites what earlier ones wrote;
the report totals the rows when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import try_parse_game_date, utc_date
from courtline.streaming.game_logs import read_landed_stream


def landed_rows(raw: DataFrame) -> DataFrame:
    """What the audit keeps of each landed row: day, game, player, ``seq`` and whether it was late."""
    day = utc_date("fetched_at", raw.sparkSession.conf.get("spark.sql.session.timeZone"))
    late = F.coalesce(F.datediff(day, try_parse_game_date("GAME_DATE")) > 1, F.lit(False))
    return raw.select(day.alias("day"), F.col("Game_ID").alias("game_id"), F.col("Player_ID").alias("player_id"), "seq", late.alias("late"))


def audit_by_day(landed: DataFrame) -> DataFrame:
    """The per-day report from ``landed_rows``; exact copies are counted together before anything is sorted."""
    deliveries = landed.groupBy("day", "game_id", "player_id", "seq").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows")
    )
    first = F.min("seq").over(Window.partitionBy("game_id", "player_id"))
    flagged = deliveries.withColumn("_repeat", F.col("seq") > first)
    return (
        flagged.groupBy("day")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count_distinct("game_id", "player_id").alias("keys"),
            F.sum("late_rows").cast("long").alias("late_rows"),
            F.sum(F.when(F.col("_repeat"), F.col("rows")).otherwise(0)).cast("long").alias("repeat_rows"),
        )
        .orderBy("day")
    )


def load_audit_by_day(raw: DataFrame) -> DataFrame:
    """The same report over a whole landed feed at once (batch form)."""
    return audit_by_day(landed_rows(raw))


def run_audit_stream(spark: SparkSession, landing_dir: str, audit_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Start (or resume) the landing audit into ``audit_dir``; stops once caught up with the landed files."""
    query = (
        landed_rows(read_landed_stream(spark, landing_dir, files_per_batch))
        .writeStream.format("parquet")
        .option("path", audit_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """The report over everything that has landed so far."""
    return audit_by_day(spark.read.parquet(audit_dir))


LOAD_AUDIT_BY_DAY_SQL = """
WITH r AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, Game_ID, Player_ID, seq,
         coalesce(date_diff('day', CAST(try_strptime(GAME_DATE, '%b %d, %Y') AS DATE),
                            CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) > 1, false) AS late,
         seq > min(seq) OVER (PARTITION BY Game_ID, Player_ID) AS rep
  FROM raw_game_logs
)
SELECT day, count(*) AS rows, count(DISTINCT (Game_ID, Player_ID)) AS keys,
       count(*) FILTER (WHERE late) AS late_rows, count(*) FILTER (WHERE rep) AS repeat_rows
FROM r GROUP BY day ORDER BY day
"""
