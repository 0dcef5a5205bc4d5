"""Writing daily batch rows as the header-less CSV lines the history append reads.

Fields are the twelve observation fields in order, then location_id. NULL is
an empty field, doubles are written as the shortest decimal that reads back
to the same value (17.0, not 17), integers plain, days as yyyy-MM-dd. A city
holding a comma, quote or line break is double-quoted with inner quotes
doubled. Reading such a line back gives the same values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.schema import INTEGER_MEASURES, MEASURES


def csv_quote(text: Column) -> Column:
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(needs, quoted).otherwise(text)


def _field(c: str) -> Column:
    x = F.col(c)
    if c in INTEGER_MEASURES:
        return x.cast("string")
    return x.cast("double").cast("string")


def batch_lines(batch: DataFrame) -> DataFrame:
    """One `line` per batch row."""
    fields = (
        [csv_quote(F.col("city")), F.date_format("date", "yyyy-MM-dd")]
        + [_field(m) for m in MEASURES]
        + [F.col("location_id").cast("string")]
    )
    return batch.select(F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line"))
