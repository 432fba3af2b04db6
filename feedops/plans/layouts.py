"""Load feeds with different schemas in a single run, driven by a layout table.

The layout table has one row per feed and column: `feed`, `column_name`, `sql_type`, whether a value is `required`,
and an optional `pattern` that overrides the type's default regex. Fields are mapped to columns by exact header name,
in any order; the first occurrence of a duplicate name is used. Validation is generated from those rows alone, as
native Spark expressions, once per distinct layout. A store contains these tables:

    snapshots             every snapshot from each feed's latest load, with its missing and undeclared columns, and
                          a `reason` if the entire snapshot was rejected
    records/<layout_id>   the records for one layout, partitioned into 'valid' (typed) and 'quarantine'

`snapshots` is written last and determines which records are committed, so changes to a feed's rows and layout are
atomic.
"""

import json
import re
import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    every,
    exists,
    get,
    lit,
    nullif,
    nvl2,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from feedops.operators.side_jobs import side_jobs
from feedops.plans.snapshots import (
    SNAPSHOT_KEY,
    parse_header_names,
    open_snapshots,
    read_snapshot_blocks,
    split_rows,
    unquote,
)
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    new_load_path,
    new_scratch_path,
    new_shared_path,
    written_down,
)
from feedops.sources.inputs import read_input
from feedops.sources.leases import sole_writer

LAYOUTS_SCHEMA = (
    "feed string, column_name string, sql_type string, required boolean, pattern string"
)
LOADED_SNAPSHOTS_SCHEMA = (
    "feed string, version_ts timestamp_ntz, load_id string, layout_id string, layout string, missing array<string>,"
    " undeclared array<string>, reason string"
)
_RECORD_KEY_SCHEMA = "_feed string, _version_ts timestamp_ntz, _record_no bigint"
_METADATA_SCHEMA = "_load_id string, _reason string, _bad_value string, section string"

# Default validation regex for each type. A cast alone would also accept signs, whitespace and other date formats.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TYPE_PATTERNS = {
    "string": None,
    "boolean": "true|false",
    "int": r"\d{1,9}",
    "bigint": r"\d{1,18}",
    "double": r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?",
}
_DECIMAL_TYPE_RE = re.compile(r"decimal\((\d+), ?(\d+)\)")

_MAX_CONCURRENT_LAYOUTS = 8


@dataclass(frozen=True)
class _ColumnSpec:
    name: str
    sql_type: str
    required: bool
    form: str | None
    stored_as: str

    @property
    def stored(self) -> Column:
        return col("`" + self.stored_as.replace("`", "``") + "`")


def _parse_layout(layout_json: str) -> list[_ColumnSpec]:
    """Parse a layout into column specs. Spark names are case-insensitive, so colliding names get a numeric suffix."""
    used_names, columns = (
        set(StructType.fromDDL(f"{_RECORD_KEY_SCHEMA}, {_METADATA_SCHEMA}").names),
        [],
    )
    used_names |= {"millions", "thousands", "load_no", "attempt"}
    for column in json.loads(layout_json):
        name, sql_type = column.get("column_name"), column.get("sql_type", "string")
        if not name or name in (other.name for other in columns):
            raise ValueError(f"a layout has an empty or repeated column name: {name!r}")
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        stored_as = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(stored_as.lower())
        default_pattern = _get_default_pattern(sql_type)
        columns.append(
            _ColumnSpec(
                name,
                sql_type,
                column["required"],
                column.get("pattern", default_pattern),
                stored_as,
            )
        )
    return columns


def _get_default_pattern(sql_type: str) -> str | None:
    if decimal_match := _DECIMAL_TYPE_RE.fullmatch(sql_type):
        precision, scale = map(int, decimal_match.groups())
        return rf"\d{{1,{max(precision - scale, 1)}}}" + (
            rf"\.\d{{{scale}}}" if scale else ""
        )
    if sql_type not in TYPE_PATTERNS:
        raise ValueError(
            f"a layout has the type {sql_type!r}; known are {', '.join(TYPE_PATTERNS)} and decimal(p,s)"
        )
    return TYPE_PATTERNS[sql_type]


def _build_table_schema(columns: list[_ColumnSpec]) -> str:
    data_schema = StructType(
        [
            StructField(column.stored_as, DataType.fromDDL(column.sql_type))
            for column in columns
        ]
    )
    return f"{_RECORD_KEY_SCHEMA}, {data_schema.toDDL()}, {_METADATA_SCHEMA}"


def _match_headers(opened_snapshots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per snapshot with its feed's layout, column positions (`places`) and any rejection `reason`."""
    layouts = layouts.to(StructType.fromDDL(LAYOUTS_SCHEMA)).fillna({"required": False})
    column_spec = struct("column_name", "sql_type", "required", "pattern")
    feed_layouts = layouts.groupBy("feed").agg(
        sort_array(collect_set(column_spec)).alias("columns")
    )
    body_flags = opened_snapshots.select(
        *SNAPSHOT_KEY, col("opening").isNotNull().alias("has_body")
    )
    headers = (
        parse_header_names(opened_snapshots)
        .unionByName(body_flags, allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            coalesce(F.max("names"), array()).alias("names"),
            F.max("has_body").alias("has_body"),
        )
    )

    declared_names = col("columns.column_name")
    header_names = col("names")
    is_missing_required = exists(
        "columns",
        lambda spec: spec["required"]
        & ~array_contains(header_names, spec["column_name"]),
    )
    reason = (
        when(~col("has_body"), "no_body")
        .when(col("columns").isNull(), "no_layout")
        .when(is_missing_required, "missing_required_column")
        .when(~arrays_overlap(declared_names, header_names), "no_declared_column")
    )
    return headers.join(feed_layouts.hint("rebalance"), "feed", "left").select(
        *SNAPSHOT_KEY,
        substring(sha2(to_json("columns"), 256), 1, 32).alias("layout_id"),
        to_json("columns").alias("layout"),
        transform(
            declared_names,
            lambda name: array_position(header_names, name).cast("int") - 1,
        ).alias("places"),
        size(header_names).alias("field_count"),
        array_except(declared_names, header_names).alias("missing"),
        sort_array(
            array_except(
                array_remove(header_names, ""), coalesce(declared_names, array())
            )
        ).alias("undeclared"),
        reason.alias("reason"),
    )


def _parse_records(blocks: DataFrame, columns: list[_ColumnSpec]) -> DataFrame:
    """Parse and validate one layout's records. Invalid ones get null values, the first failed rule and the bad text."""
    text_exprs, value_exprs = {}, {}
    has_wrong_field_count = size("fields") != col("field_count")
    reason = when(has_wrong_field_count, "field_count")
    bad_value = when(has_wrong_field_count, col("row"))
    for index, column in enumerate(columns):
        text = col(f"text_{index}")
        value = col(f"value_{index}")
        text_exprs[f"text_{index}"] = nullif(
            unquote(get("fields", col("places")[index])), lit("")
        )
        matches_pattern = (
            text.rlike(rf"\A(?:{column.form})\z") if column.form else lit(True)
        )
        value_exprs[f"value_{index}"] = when(
            matches_pattern, text.try_cast(column.sql_type)
        )
        is_invalid = (
            value.isNull() if column.required else value.isNull() & text.isNotNull()
        )
        reason = reason.when(is_invalid, column.name)
        bad_value = bad_value.when(is_invalid, text)

    is_valid = col("_reason").isNull()
    return (
        split_rows(blocks)
        .filter(col("record_no") > 0)
        .withColumns(text_exprs)
        .withColumns(value_exprs)
        .withColumns({"_reason": reason, "_bad_value": bad_value})
        .select(
            *(
                col(name).alias(f"_{name}")
                for name in (*SNAPSHOT_KEY, "record_no", "load_id")
            ),
            *(
                when(is_valid, col(value_name)).alias(column.stored_as)
                for value_name, column in zip(value_exprs, columns)
            ),
            "_reason",
            "_bad_value",
            when(is_valid, "valid").otherwise("quarantine").alias("section"),
        )
    )


@sole_writer
def load_by_layout(snapshots: DataFrame, layouts: DataFrame, store: str) -> None:
    """Load each snapshot once, overwriting the existing rows of its feed and leaving other feeds untouched.

    A quarantined record's reason is 'field_count' if its field count differs from the header's, and otherwise the
    first column, in name order, that fails validation. A snapshot is rejected with 'no_body', 'no_layout',
    'missing_required_column', 'no_declared_column' or 'unreadable'; if all of a feed's snapshots are rejected, the
    feed keeps its existing rows. A layout with an unknown type or a duplicate column name raises `ValueError` before
    the store is modified.
    """
    spark = snapshots.sparkSession
    opened_snapshots = open_snapshots(snapshots)
    load_id = uuid.uuid4().hex
    matched_headers = written_down(
        _match_headers(opened_snapshots, layouts).withColumn("load_id", lit(load_id)),
        "matched-headers",
    )
    valid_headers = matched_headers.filter(col("reason").isNull())
    used_layouts = _collect_used_layouts(valid_headers)

    # Split the text into blocks once and partition by layout, so each layout's job reads only its own blocks.
    snapshots_to_load = opened_snapshots.join(
        valid_headers.select(
            *SNAPSHOT_KEY, "load_id", "layout_id", "places", "field_count"
        ),
        SNAPSHOT_KEY,
    )
    blocks, blocks_path = read_snapshot_blocks(snapshots_to_load), new_scratch_path(
        spark, "layout-blocks"
    )
    blocks.write.partitionBy("layout_id").parquet(blocks_path)
    blocks = spark.read.schema(blocks.schema).parquet(blocks_path)

    def write_layout_records(layout_id: str) -> None:
        records = _parse_records(
            blocks.filter(col("layout_id") == layout_id), used_layouts[layout_id]
        )
        records.write.partitionBy("section").parquet(
            new_load_path(spark, f"{store}/records/{layout_id}")
        )

    with side_jobs(spark, _MAX_CONCURRENT_LAYOUTS) as submit:
        for layout_id in used_layouts:
            submit(write_layout_records, layout_id)

    load_results = matched_headers.join(
        blocks.select(*SNAPSHOT_KEY, "fault").dropna(), SNAPSHOT_KEY, "left"
    )
    load_results = load_results.withColumn(
        "reason", nvl2("fault", lit("unreadable"), col("reason"))
    )
    previous_snapshots = read_loaded_snapshots(spark, store).filter(
        col("reason").isNull()
    )
    failed_feeds = (
        load_results.groupBy("feed")
        .agg(every(col("reason").isNotNull()).alias("failed"))
        .filter("failed")
    )
    snapshot_index = load_results.select(*previous_snapshots.columns).unionByName(
        previous_snapshots.join(failed_feeds, "feed", "left_semi")
    )
    snapshot_index.write.parquet(new_load_path(spark, f"{store}/snapshots"))

    compact_loads(spark, f"{store}/snapshots", LOADED_SNAPSHOTS_SCHEMA, ["feed"])
    for layout_id, columns in used_layouts.items():
        table_path = f"{store}/records/{layout_id}"
        compact_loads(
            spark,
            table_path,
            _build_table_schema(columns),
            (),
            ["section"],
            lambda rows: _filter_committed_records(rows, store),
        )


def _collect_used_layouts(snapshots: DataFrame) -> dict[str, list[_ColumnSpec]]:
    """Collect only the distinct layouts in use to the driver, since each one needs its own table schema."""
    distinct_layouts = (
        snapshots.filter(col("reason").isNull())
        .select("layout_id", "layout")
        .distinct()
    )
    return {
        layout_id: _parse_layout(layout_json)
        for layout_id, layout_json in distinct_layouts.collect()
    }


def _filter_committed_records(records: DataFrame, store: str) -> DataFrame:
    committed_snapshots = read_loaded_snapshots(records.sparkSession, store).filter(
        col("reason").isNull()
    )
    join_keys = ["_feed", "_version_ts", "_load_id"]
    return records.join(
        committed_snapshots.select(*SNAPSHOT_KEY, "load_id").toDF(*join_keys),
        join_keys,
        "left_semi",
    )


def _read_layout_records(
    spark: SparkSession, store: str, layout_id: str, columns: list[_ColumnSpec]
) -> DataFrame:
    return read_current_rows(
        spark, f"{store}/records/{layout_id}", _build_table_schema(columns), []
    )


def read_loaded_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Return the snapshots of each feed's latest load, with `missing` and `undeclared` columns and any rejection `reason`."""
    return read_current_rows(
        spark, f"{store}/snapshots", LOADED_SNAPSHOTS_SCHEMA, ["feed"]
    )


def feed_table(spark: SparkSession, store: str, feed: str) -> DataFrame:
    """Return a feed's valid records as `_version_ts` and `_record_no` followed by its typed columns."""
    for layout_id, columns in _collect_used_layouts(
        read_loaded_snapshots(spark, store).filter(col("feed") == feed)
    ).items():
        is_valid_feed_record = (col("section") == "valid") & (col("_feed") == feed)
        records = _filter_committed_records(
            _read_layout_records(spark, store, layout_id, columns).filter(
                is_valid_feed_record
            ),
            store,
        )
        return records.select(
            "_version_ts", "_record_no", *(column.stored for column in columns)
        )
    raise KeyError(f"no snapshot of {feed} has been loaded into {store}")


def loaded_cells(spark: SparkSession, store: str) -> DataFrame:
    """Return all records in a common schema: `column_names` plus either string `cell_values` or `reason` and `bad_value`."""
    schema = f"{_RECORD_KEY_SCHEMA}, _load_id string, names array<string>, reason string, cells array<string>, bad_value string"
    layout_dfs = [spark.read.schema(schema).parquet()]
    for layout_id, columns in _collect_used_layouts(
        read_loaded_snapshots(spark, store)
    ).items():
        column_names = lit([column.name for column in columns])
        cell_values = when(
            col("_reason").isNull(),
            array(*(column.stored.cast("string") for column in columns)),
        )
        records = _read_layout_records(spark, store, layout_id, columns)
        layout_dfs.append(
            records.select(
                *layout_dfs[0].columns[:4],
                column_names,
                "_reason",
                cell_values,
                "_bad_value",
            )
        )
    records = _filter_committed_records(
        reduce(DataFrame.union, layout_dfs), store
    ).drop("_load_id")
    return records.toDF(
        *SNAPSHOT_KEY, "record_no", "column_names", "reason", "cell_values", "bad_value"
    )


def layout_load(
    spark: SparkSession, tables_dir: str, layout_table: str, store: str | None = None
) -> DataFrame:
    """Load each feed's latest snapshot using `layout_table` and report how each snapshot matched its layout.

    `layout_table` is either a `.csv` file with the header feed,column_name,sql_type,required,pattern or a Parquet
    table with those columns, such as the output of `draft_layouts`.
    """
    store = store or new_shared_path(spark, "layout-load")
    snapshots = read_input(spark, tables_dir, "csv_snapshots")
    if layout_table.lower().endswith(".csv"):
        layouts = spark.read.csv(
            layout_table, LAYOUTS_SCHEMA, header=True, escape='"', mode="FAILFAST"
        )
    else:
        layouts = spark.read.schema(LAYOUTS_SCHEMA).parquet(layout_table)

    latest_versions = (
        snapshots.dropna("all", subset=["body", "path"])
        .groupBy("feed")
        .agg(F.max("version_ts"))
    )
    load_by_layout(
        snapshots.join(latest_versions.toDF(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi"),
        layouts,
        store,
    )
    return read_loaded_snapshots(spark, store).drop("load_id", "layout")
