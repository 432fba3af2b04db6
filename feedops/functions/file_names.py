"""What the names of monthly archives, like `Crash_2024Nov.zip`, say.

The functions read the columns `feed`, `family`, `side`, `file_name` and `period` of the row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    date_add,
    date_format,
    find_in_set,
    get,
    length,
    lit,
    lower,
    make_date,
    regexp_substr,
    split,
    struct,
    substr,
    substring_index,
    trunc,
    unix_date,
    when,
)

# Day offsets from the check date that select the months to probe on servers without a directory listing.
PROBE_OFFSET_DAYS = (-60, -30, 0, 30, 60)

_MONTH_TOKEN_PATTERN = "[0-9]{4}[A-Za-z]{3}"
MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def extract_month_token() -> Column:
    """Extract the month token from the file name: the first pattern match for ftp, the last segment for sms."""
    first_match = regexp_substr("file_name", lit(f"(?<=_){_MONTH_TOKEN_PATTERN}"))
    last_segment = substring_index(substring_index("file_name", "_", -1), ".", 1)
    return when(col("family") == "ftp", first_match).otherwise(last_segment)


def parse_month(token: Column) -> Column:
    """Parse a case-insensitive token like `2025Feb` to the first day of that month, or null if it is invalid."""
    is_month = token.rlike(rf"(?i)\A(?!0000)[0-9]{{4}}({'|'.join(MONTH_NAMES)})\z")
    month = find_in_set(lower(token.substr(5, 3)), lit(",".join(MONTH_NAMES)))
    return when(is_month, make_date(token.substr(1, 4).cast("int"), month, lit(1)))


def build_archive_name(period: Column) -> Column:
    """Build the feed's archive file name for the given month."""
    return concat("feed", lit("_"), date_format(period, "yyyyMMM"), lit(".zip"))


def latest_first_sort_key() -> Column:
    """Return a sort key that orders by month descending, nulls last, then by file name ascending."""
    return struct(col("period").isNull(), -unix_date("period"), "file_name")


def is_eligible() -> Column:
    """Check whether the file name is eligible for a refresh. Remote names may have a suffix after `.zip`."""
    name = col("file_name")
    has_prefix = name.startswith(concat("feed", lit("_")))
    remote_eligible = has_prefix & substr(name, length("feed") + 2).rlike(
        rf"\A{_MONTH_TOKEN_PATTERN}\.zip"
    )
    local_eligible = name.endswith(".zip") & ((col("family") == "sms") | has_prefix)
    return when(col("side") == "remote", remote_eligible).otherwise(local_eligible)


def is_removable() -> Column:
    """Check whether a newer archive supersedes this local file: any file for ftp, only ZIP files for sms."""
    return (col("family") == "ftp") | col("file_name").endswith(".zip")


def target_name() -> Column:
    """Return the name of the text file expected in the archive, or null if the archive name does not yield one."""
    second_segment = substring_index(get(split("file_name", "_"), 1), ".", 1)
    sms_member = concat("feed", lit("_"), extract_month_token(), lit(".txt"))
    ftp_member = concat(second_segment, lit("_"), "feed", lit(".txt"))
    return when(col("family") == "sms", sms_member).otherwise(ftp_member)


def candidate_months(check_date: Column) -> Column:
    """Return the distinct months to probe on a date. The 30-day steps can skip a month, e.g. February on 31 March."""
    return array_distinct(
        array(
            *(trunc(date_add(check_date, days), "month") for days in PROBE_OFFSET_DAYS)
        )
    )
