"""Infer a draft layout table from feed data, so that hundreds of columns need not be declared by hand.

Every field in each feed's latest tabular snapshot is matched against each candidate type's pattern. Match counts are
pre-aggregated by column before the shuffle, so a large feed is spread across all tasks. Each column gets the narrowest
type that enough of its values match, using the same validation rules as the load. Only lossless types are inferred:
numbers are never floating point, and a column containing a zero-padded code such as 00501 remains a string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    format_string,
    length,
    lit,
    nullif,
    posexplode,
    size,
    split_part,
    struct,
    when,
)

from feedops.plans.layouts import TYPE_PATTERNS
from feedops.plans.snapshots import (
    SNAPSHOT_KEY,
    parse_header_names,
    open_snapshots,
    read_snapshot_blocks,
    split_rows,
    unquote,
)
from feedops.sources.folders import written_down
from feedops.sources.inputs import read_input

# Maximum number of digits on each side of the decimal point for inferred numeric types.
_MAX_DIGITS = 18
_INTEGER_PATTERN = rf"-?\d{{1,{_MAX_DIGITS}}}"

# Candidate types and the regex their values must match, narrowest type first.
_CANDIDATE_TYPE_PATTERNS = {
    "boolean": TYPE_PATTERNS["boolean"],
    "bigint": _INTEGER_PATTERN,
    "decimal": rf"{_INTEGER_PATTERN}(?:\.\d{{1,{_MAX_DIGITS}}})?",
    "date": TYPE_PATTERNS["date"],
    "timestamp_ntz": TYPE_PATTERNS["timestamp_ntz"],
}


def infer_layouts(snapshots: DataFrame, min_percent: int = 95) -> DataFrame:
    """Infer a layout table for `load_by_layout`, with `records`, `filled` and `misfits` counts for each column.

    Inference uses each feed's latest snapshot that is not empty, HTML or JSON, and only records whose field count
    matches the header. A column gets a type if at least `min_percent` percent of its non-empty values match it;
    `misfits` counts the rest, which a load would reject. A column is required if every record has a value for it.
    Columns with no values become optional strings, unnamed columns are skipped, and the first occurrence of a
    duplicate name is used. A truncated file produces no layout.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    opened_snapshots = open_snapshots(snapshots)
    csv_headers = parse_header_names(opened_snapshots).filter(
        ~col("names")[0].rlike(r"\A\s*+[<{\[]")
    )
    latest_headers = csv_headers.groupBy("feed").agg(
        F.max(struct("version_ts", "names")).alias("newest")
    )
    headers = written_down(latest_headers.select("feed", "newest.*"), "drafted-headers")

    latest_snapshots = opened_snapshots.join(
        headers.select(*SNAPSHOT_KEY, size("names").alias("field_count")), SNAPSHOT_KEY
    )
    name = col("column_name")
    position = col("place")
    columns = (
        headers.select(
            "feed", "names", posexplode("names").alias("place", "column_name")
        )
        .filter((name != "") & (array_position("names", name) == position + 1))
        .drop("names")
    )
    return _choose_types(
        columns.join(
            _count_type_matches(read_snapshot_blocks(latest_snapshots)),
            ["feed", "place"],
        ),
        min_percent,
    )


def _count_type_matches(blocks: DataFrame) -> DataFrame:
    """Count matches for each candidate type and profile numeric formats, by `feed` and column position (`place`)."""
    text = col("text")
    is_record = col("record_no") > 0

    def matches_type(type_name: str) -> Column:
        matches_pattern = text.rlike(rf"\A(?:{_CANDIDATE_TYPE_PATTERNS[type_name]})\z")
        return (
            matches_pattern & text.try_cast(type_name).isNotNull()
            if type_name in ("date", "timestamp_ntz")
            else matches_pattern
        )

    is_number = col("decimal")
    scale = length(split_part(text, lit("."), lit(2)))
    return (
        split_rows(blocks)
        .filter(size("fields") == col("field_count"))
        .select("feed", "record_no", posexplode("fields").alias("place", "field"))
        .withColumn("text", when(is_record, nullif(unquote(col("field")), lit(""))))
        .withColumns(
            {
                type_name: matches_type(type_name)
                for type_name in _CANDIDATE_TYPE_PATTERNS
            }
        )
        .groupBy("feed", "place")
        .agg(
            count_if(is_record).alias("records"),
            count(text).alias("filled"),
            *(
                count_if(type_name).alias(type_name)
                for type_name in _CANDIDATE_TYPE_PATTERNS
            ),
            F.min(when(is_number, scale)).alias("least_decimals"),
            F.max(when(is_number, scale)).alias("decimals"),
            bool_or(is_number & text.startswith("-")).alias("is_signed"),
            bool_or(is_number & text.rlike(r"\A0\d++\z")).alias("is_code"),
        )
    )


def _choose_types(column_stats: DataFrame, min_percent: int) -> DataFrame:
    """Choose each column's type. Numeric columns get a `pattern` only if the unsigned, fixed-scale default won't match."""
    non_null_count = col("filled")
    max_scale = col("decimals")
    is_signed = col("is_signed")

    def build_candidate(type_name: str, match_count: Column) -> Column:
        return struct(lit(type_name).alias("kind"), match_count.alias("fitting"))

    choice = when(
        (non_null_count == 0) | col("is_code"),
        build_candidate("string", non_null_count),
    )
    for type_name in _CANDIDATE_TYPE_PATTERNS:
        choice = choice.when(
            100 * col(type_name) >= min_percent * non_null_count,
            build_candidate(type_name, col(type_name)),
        )

    inferred_type = col("choice.kind")
    needs_pattern = is_signed | (col("least_decimals") < max_scale)
    sql_type = when(
        inferred_type == "decimal",
        format_string("decimal(%d,%d)", _MAX_DIGITS + max_scale, max_scale),
    )
    pattern = when(
        (inferred_type == "decimal") & needs_pattern,
        format_string(rf"{_INTEGER_PATTERN}(?:\.\d{{1,%d}})?", max_scale),
    )
    return column_stats.withColumn(
        "choice", choice.otherwise(build_candidate("string", non_null_count))
    ).select(
        "feed",
        "column_name",
        sql_type.otherwise(inferred_type).alias("sql_type"),
        ((non_null_count > 0) & (non_null_count == col("records"))).alias("required"),
        pattern.when((inferred_type == "bigint") & is_signed, _INTEGER_PATTERN).alias(
            "pattern"
        ),
        "records",
        "filled",
        (non_null_count - col("choice.fitting")).alias("misfits"),
    )


def draft_layouts(
    spark: SparkSession, tables_dir: str, min_percent: int = 95
) -> DataFrame:
    """Infer each feed's columns, types and required fields from its latest tabular snapshot, for use by `layout_load`."""
    return infer_layouts(read_input(spark, tables_dir, "csv_snapshots"), min_percent)
