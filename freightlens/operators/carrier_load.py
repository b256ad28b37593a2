"""Loading carrier files into the fact, with a receipt that accounts for every line.

Each line has exactly one outcome. It is *unparsed* if a field does not parse,
*repeated* if an earlier line (by file, then line number) holds the same
values, *rejected* if it breaks a rule of the fact or its id is taken, and
*loaded* otherwise. Unparsed and rejected lines go to quarantine with their
place and the reasons.

Equal lines collapse to the first one in a hash aggregate before the shuffle,
so a line that was sent very often is one row from there on. How many lines a
file repeated is what remains of its count, so they need not be found again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import validate
from freightlens.schemas import FACT_COLUMNS
from freightlens.sources import carrier_csv
from freightlens.sources.tables import Star

PLACE = ("source_file", "line_no")
ID_TAKEN = "shipment_id_in_fact"


def first_lines(parsed: DataFrame) -> DataFrame:
    """The first line of all that hold the same values, with its place."""
    first = F.min(F.struct(*PLACE)).alias("first")
    return parsed.groupBy(*FACT_COLUMNS).agg(first).select(*FACT_COLUMNS, "first.*")


def tag_lines(lines: DataFrame, star: Star) -> DataFrame:
    """``lines`` with the names of the fact's rules that each breaks, an id that the fact holds already among them.

    The fact gives only its ids that occur in the lines: it is filtered where
    it lies while the lines are few.
    """
    dimensions = [validate.admitted(getattr(star, table), table) for table in ("warehouses", "customers")]
    tagged = validate.tag_shipments(lines, *dimensions)
    taken = star.shipments.select("shipment_id").join(lines.select("shipment_id"), "shipment_id", "left_semi").distinct()
    reason = F.when(F.col("taken"), F.array(F.lit(ID_TAKEN))).otherwise(F.array().cast("array<string>"))
    return (
        tagged.join(taken.withColumn("taken", F.lit(True)), "shipment_id", "left")
        .withColumn(validate.RULES, F.sort_array(F.concat(validate.RULES, reason)))
        .select(*lines.columns, validate.RULES)
    )


def load(spark: SparkSession, lines: DataFrame, star: Star, out: str) -> DataFrame:
    """Loads ``lines`` into the fact of ``star`` and returns the receipt, one row per file.

    Writes under ``out``, a new folder: ``lines`` (as parsed), ``checked`` (the
    first of equal lines with the rules it breaks), ``quarantine`` (file, line
    and reasons), ``shipments`` (the fact with the loaded lines) and
    ``receipt``. The same input gives the same tables.
    """
    carrier_csv.write_parsed(lines, f"{out}/lines")
    parsed = carrier_csv.read_parsed(spark, f"{out}/lines")
    good = F.col(carrier_csv.PARSED_OK)
    tag_lines(first_lines(parsed.filter(good)), star).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    clean = F.size(validate.RULES) == 0

    unparsed = parsed.filter(~good).select(
        *PLACE, F.transform(carrier_csv.FAILED, lambda field: F.concat(field, F.lit("_unparsed"))).alias("reasons")
    )
    rejected = checked.filter(~clean).select(*PLACE, F.col(validate.RULES).alias("reasons"))
    unparsed.unionByName(rejected).write.parquet(f"{out}/quarantine")

    star.shipments.unionByName(checked.filter(clean).select(*FACT_COLUMNS)).write.parquet(f"{out}/shipments")

    counted = parsed.groupBy("source_file").agg(F.count("*").alias("lines"), F.count_if(~good).alias("unparsed"))
    revenue = F.sum(F.when(clean, F.col("freight_revenue_inr"))).alias("revenue")
    outcomes = checked.groupBy("source_file").agg(F.count_if(~clean).alias("bad"), F.count_if(clean).alias("good"), revenue)
    bad, loaded = (F.coalesce(F.col(c), F.lit(0)) for c in ("bad", "good"))
    counted.join(outcomes, "source_file", "left").select(
        "source_file",
        "lines",
        "unparsed",
        (F.col("lines") - F.col("unparsed") - bad - loaded).alias("repeated"),
        bad.alias("rejected"),
        loaded.alias("loaded"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("loaded_revenue_inr"),
    ).write.parquet(f"{out}/receipt")
    return spark.read.parquet(f"{out}/receipt")
