from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, isnotnull, lit, schema_of_variant

from feedops.functions import file_names, times
from feedops.functions.json_values import parse_strict_json, get_typed_value
from feedops.plans.downloads import with_rates
from tests.awkward import START, timestamp_at
from tests.comparison import assert_rows


def test_derives_month_eligibility_and_target_member_from_file_name(spark):
    november = date(2024, 11, 1)
    cases = [
        (
            "Crash",
            "ftp",
            "remote",
            "Crash_2024Nov.zip",
            november,
            True,
            "2024Nov_Crash.txt",
        ),
        (
            "Crash",
            "ftp",
            "remote",
            "Crash_2024NOV.zip.bak",
            november,
            True,
            "2024NOV_Crash.txt",
        ),
        (
            "Crash",
            "ftp",
            "local",
            "Crash_2024Nov.zip.bak",
            november,
            False,
            "2024Nov_Crash.txt",
        ),
        (
            "Crash",
            "ftp",
            "remote",
            "Crash_2024Xyz.zip",
            None,
            True,
            "2024Xyz_Crash.txt",
        ),
        (
            "Crash",
            "ftp",
            "remote",
            "Crash_0000Nov.zip",
            None,
            True,
            "0000Nov_Crash.txt",
        ),
        (
            "Crash",
            "ftp",
            "remote",
            "Crash_x_2024Nov.zip",
            november,
            False,
            "x_Crash.txt",
        ),
        ("Crash", "ftp", "local", "Crash.zip", None, False, None),
        (
            "C.ash",
            "ftp",
            "remote",
            "Crash_2024Nov.zip",
            november,
            False,
            "2024Nov_C.ash.txt",
        ),
        ("A_B", "sms", "remote", "A_B_2024Nov.zip", november, True, "A_B_2024Nov.txt"),
        ("A_B", "sms", "local", "A_B_2024Nov_old.zip", None, True, "A_B_old.txt"),
    ]
    files_df = spark.createDataFrame(
        [case[:4] for case in cases],
        "feed string, family string, side string, file_name string",
    )
    period = file_names.parse_month(file_names.extract_month_token())
    assert_rows(
        files_df.select(
            "*", period, file_names.is_eligible(), file_names.target_name()
        ),
        cases,
    )


def test_parse_month_is_case_insensitive_and_rejects_invalid_tokens(spark):
    months = [date(2024, number, 1) for number in range(1, 13)]
    cases = [
        (to_case(month.strftime("%Y%b")), month)
        for month in months
        for to_case in (str, str.upper, str.lower)
    ]
    cases += [
        (token, None)
        for token in ("2024anf", "2024Sept", "24Jan", "2024Jan\n", "", None)
    ]
    tokens_df = spark.createDataFrame([case[:1] for case in cases], "token string")
    assert_rows(tokens_df.select("token", file_names.parse_month(col("token"))), cases)


@pytest.mark.parametrize(
    ("day", "months"),
    [
        ("2024-01-31", ["2023Dec", "2024Jan", "2024Mar"]),
        ("2024-11-11", ["2024Sep", "2024Oct", "2024Nov", "2024Dec", "2025Jan"]),
    ],
)
def test_candidate_months_use_30_day_steps_and_can_skip_a_month(spark, day, months):
    candidates = (
        spark.range(1)
        .select(file_names.candidate_months(lit(date.fromisoformat(day))))
        .first()[0]
    )
    assert [month.strftime("%Y%b") for month in candidates] == months


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    start_ts, end_ts = (
        lit(text).cast("timestamp_ntz")
        for text in ("2025-03-09 01:00:00", "2025-03-09 02:30:00.25")
    )
    columns = [
        times.seconds_between(start_ts, end_ts),
        times.floor_timestamp(end_ts, timedelta(hours=1)),
        times.format_iso_timestamp(end_ts, fraction=False),
        times.format_display_time(end_ts),
        times.from_epoch_micros(times.epoch_micros(end_ts)),
    ]
    assert spark.range(1).select(*columns).first() == (
        5400.25,
        datetime(2025, 3, 9, 2),
        "2025-03-09T02:30:00",
        "Mar 9, 2025, 02:30 AM",
        datetime(2025, 3, 9, 2, 30, 0, 250000),
    )


def test_download_rate_uses_minimum_elapsed_time_of_100_ms(spark):
    chunks_df = spark.createDataFrame(
        [(START, timestamp_at(0.05), 2**20), (START, timestamp_at(0.5), 3 * 2**20)],
        "started_at timestamp_ntz, ts timestamp_ntz, total_bytes bigint",
    )
    assert_rows(
        with_rates(chunks_df).select("mb", "mb_per_s"), [(1.0, 10.0), (3.0, 6.0)]
    )


def test_parse_strict_json_accepts_only_a_single_well_formed_object(spark):
    # The invalid documents are synthetic test data.
    invalid = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"a":1}',
        '{"a":1}], "_seal": 0}',
        '{"a":01}',
        "{'a':1}",
        '{"a":1,}',
    ]
    invalid += [
        '{"b":NaN,"a":1}',
        '{"b":"\\q","a":1}',
        '{"b":"\t","a":1}',
        '\ufeff{"a":1}',
    ]
    invalid += [
        '[{"a":1}]',
        "null",
        "",
        None,
        '{"a":5}], "x": [1',
        '{"a":5}], "values": [{"a":6}',
    ]
    valid = [
        (' {"a":1}\n', "BIGINT", 1),
        ('{"a":1.0}', "DECIMAL(1,0)", None),
        ('{"a":"1"}', "STRING", None),
    ]
    valid += [
        ('{"a":null}', "VOID", None),
        ('{"A":1,"b":{"a":1}}', None, None),
        ('{"a":[]}', "ARRAY<VOID>", None),
    ]
    valid += [('{"b":[1], "a":2}', "BIGINT", 2)]
    raw_df = spark.createDataFrame(
        [(text,) for text in invalid + [case[0] for case in valid]], "text string"
    )
    parsed_df = raw_df.withColumn(
        "document", parse_strict_json(col("text"), "struct<a variant>")
    )
    value = col("document.a")
    assert_rows(
        parsed_df.select(
            "text",
            schema_of_variant(value),
            get_typed_value(value, "bigint"),
            isnotnull("document"),
        ),
        [(text, None, None, False) for text in invalid]
        + [(*case, True) for case in valid],
    )
