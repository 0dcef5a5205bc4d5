"""Reading the day of an observation from the text it arrived as."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day is written year-month-day with a four-digit year; month and day may
# have one or two digits.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def valid_day(text) -> Column:
    """The trimmed text as a real calendar date, else NULL; never fails.

    Blank text, impossible days such as 2023-02-30 and other layouts such as
    31/12/2022 all give NULL, so one bad row cannot stop a job.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DAY_TEXT_PATTERN), F.try_to_date(trimmed, "yyyy-M-d"))
