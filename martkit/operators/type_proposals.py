"""Which lakehouse type each text column could take without losing a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.conversion import DECIMAL_TEXT, INTEGER_TEXT, convert_text, is_blank

# From narrowest to widest.
CANDIDATES = ("INT", "BIGINT", "DECIMAL", "DATE", "TIMESTAMP", "STRING")


def fits(column: str, candidate: str) -> Column:
    """Whether a text that isn't blank would convert to ``candidate`` as it stands.

    Text that starts with a 0 before another digit, such as a zip code, is no number.
    """
    text = F.trim(column)
    number = ~text.rlike("^-?0[0-9]")
    if candidate == "STRING":
        return F.lit(True)
    if candidate == "DECIMAL":
        return number & text.rlike(DECIMAL_TEXT) & (F.length(F.translate(text, "-.", "")) <= 38)
    if candidate in ("INT", "BIGINT"):
        return number & text.rlike(INTEGER_TEXT) & text.try_cast(candidate.lower()).isNotNull()
    return convert_text(column, candidate).isNotNull()


def propose_types(table: DataFrame, name: str) -> DataFrame:
    """``table_name, column_name, candidate_type, fitting_values, other_values, proposed`` for each text column.

    One pass over the table counts everything. The narrowest type that fits every value is proposed;
    null and blank texts count for nothing, and a column without values stays text.
    """
    columns = [c for c, kind in table.dtypes if kind == "string"]
    named = table.sparkSession.createDataFrame([(c, None) for c in columns], "column_name string, text string")
    texts = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])))
    counts = named.unionByName(texts).groupBy("column_name").agg(
        *[F.count_if(~is_blank("text") & fits("text", t)).alias(t) for t in CANDIDATES])
    complete = F.array(*[(F.col(t) == F.col("STRING")) & ((F.col("STRING") > 0) | F.lit(t == "STRING")) for t in CANDIDATES])
    return counts.select("column_name", "STRING", F.array_position(complete, True).alias("first"), F.posexplode(F.array(*[
        F.struct(F.lit(t).alias("candidate_type"), F.col(t).alias("fitting_values")) for t in CANDIDATES])).alias("at", "c")).select(
        F.lit(name).alias("table_name"), "column_name", "c.candidate_type", "c.fitting_values",
        (F.col("STRING") - F.col("c.fitting_values")).alias("other_values"), (F.col("first") == F.col("at") + 1).alias("proposed"))
