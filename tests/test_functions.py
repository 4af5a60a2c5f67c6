"""Test column functions on edge cases. The malformed JSON and CSV inputs are synthetic."""

import csv
import io
from datetime import UTC, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from cellmeter.functions.fields import (
    split_csv_records,
    csv_values,
    json_text_sql,
    with_json_fields,
)
from cellmeter.functions.numbers import is_finite, parse_decimal, parse_integer
from cellmeter.functions.tariffs import BILLING_TARIFF, LIVE_TARIFF, Tariff
from cellmeter.functions.times import parse_compact_time, parse_iso_time, window_start
from tests.builders import at, table
from tests.compare import assert_rows


def assert_maps(spark, data_type, column_fn, cases):
    input_df = table(spark, {"value": data_type}, [(value,) for value in cases])
    assert_rows(
        input_df.select("value", column_fn(F.col("value")).alias("result")),
        cases.items(),
    )


def test_window_start_floors_timestamps_before_and_after_epoch(spark):
    cases = {
        at(899.999999): at(0),
        at(900): at(900),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC): datetime(1969, 12, 31, 23, 45),
        None: None,
    }
    assert_maps(spark, "timestamp", lambda ts: window_start(ts, 900), cases)
    with pytest.raises(ValueError, match="at least a second"):
        window_start("value", 0)


def test_parse_iso_time(spark):
    malformed = [
        "2024",
        "2024-2-19",
        "2023-02-29",
        "0000-01-01",
        "2024-02-19Z",
        "2024-02-19 10:00",
    ]
    malformed += [
        "2024-02-19 24:00:00",
        "2024-02-19 23:59:60",
        "2024-02-19\n",
        " 2024-02-19",
        "",
        None,
    ]
    malformed += [
        "2024-02-19 00:00:00.1234567",
        "2024-02-19 00:00:00+02:00",
        "٢٠٢٤-02-19",
    ]
    cases = {
        "2024-02-19": at(0),
        "2024-02-19T00:00:01.5Z": at(1.5),
        "2024-02-19 00:00:00.000001": at(0.000001),
        **dict.fromkeys(malformed),
    }
    assert_maps(spark, "string", parse_iso_time, cases)


def test_ignore_offset_preserves_wall_clock_time(spark):
    cases = {"2024-02-19 00:00:01-09:30": at(1), "2024-02-19+02:00": None}
    assert_maps(
        spark, "string", lambda text: parse_iso_time(text, ignore_offset=True), cases
    )


def test_parse_compact_time(spark):
    malformed = [
        "2024-02-19",
        "20240230000000",
        "2024021900000",
        "00000101000000",
        "20240219000000\n",
    ]
    assert_maps(
        spark,
        "string",
        parse_compact_time,
        {"20240219000059": at(59), **dict.fromkeys(malformed)},
    )


def test_parse_integer(spark):
    cases = {"+5": 5, "-0": 0, "007": 7, str(2**63 - 1): 2**63 - 1}
    assert_maps(
        spark,
        "string",
        parse_integer,
        cases | dict.fromkeys([str(2**63), "1.0", " 1", "", "1e3"]),
    )


def test_parse_decimal_rounds_half_up_and_returns_null_on_overflow(spark):
    cases = {
        "1.0000005": Decimal("1.000001"),
        "-1.0000005": Decimal("-1.000001"),
        "1.0E-5": Decimal("0.00001"),
        "9999.9999994": Decimal("9999.999999"),
        "1e-999999999": Decimal(0),
        **dict.fromkeys(["9999.9999995", "1,5", "NaN", " 1", "1e999999999"]),
    }
    assert_maps(
        spark, "string", lambda text: parse_decimal(text, "decimal(10,6)"), cases
    )


def test_is_finite(spark):
    cases = {0.0: True, float("-inf"): False, float("nan"): False, None: None}
    assert_maps(spark, "double", is_finite, cases)


def test_tariff_costs_with_binary_and_decimal_gigabytes(spark):
    assert_maps(spark, "bigint", LIVE_TARIFF.data_cost, {2**30: 49.0, None: 0.0})
    assert_maps(
        spark, "bigint", BILLING_TARIFF.data_cost, {2**30: 52.613349376, 1: 49 / 10**9}
    )
    assert_maps(spark, "bigint", BILLING_TARIFF.voice_cost, {1: 1 / 60, -90: -1.5})


def test_charges_round_half_away_from_zero(spark):
    cases = {
        5_000_000: Decimal("0.25"),
        4_999_999: Decimal("0.24"),
        -5_000_000: Decimal("-0.25"),
        10**18 + 4_999_999: Decimal("49000000000.24"),
    }
    assert_maps(spark, "bigint", BILLING_TARIFF.data_charge, cases)


def test_exact_units_match_costs_for_custom_tariff(spark):
    tariff = Tariff(zar_per_minute=0.79, zar_per_gb=12.5, bytes_per_gb=1024**3)
    cases = {value: value * (0.79 / 60 + 12.5 / 1024**3) for value in (1, -7, 2**62)}
    assert_maps(
        spark, "bigint", lambda value: tariff.to_zar(tariff.units(value, value)), cases
    )


def test_json_parsing_requires_single_well_formed_object(spark):
    malformed = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"a":2}',
    ]
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":01}', '"{}"']
    malformed += [
        '{"a":1},{"a":2}]',
        '{"a":1},{"":"end"}]',
        '{"a":1},null]',
        "{1:2}",
        '{"a":1.}',
        '{"a":-}',
    ]
    cases = {
        "{}": "{}",
        '{"a":1.50,"b":1e3,"c":-0,"d":1e999}': '{"a":"1.50","b":"1e3","c":"-0","d":"1e999"}',
        '{"a":true,"b":[1,{"c":2}],"d":"true","e":"#[]"}': '{"a":null,"b":null,"d":"true","e":"#[]"}',
        r'{"x\":1" : "\\", "y":"\": 2"}': r'{"x\":1":"\\","y":"\": 2"}',
        '{"a":['
        + '"b",' * 50_000
        + '1],"c":"'
        + "\\n" * 50_000
        + '"}': '{"a":null,"c":"'
        + "\\n" * 50_000
        + '"}',
        ' {"a": 1, "b": "1", "c": null} ': '{"a":"1","b":"1","c":null}',
        '{"a":1,"b":2,"a":null}': '{"a":null,"b":"2"}',
        **dict.fromkeys(malformed),
    }
    parsed_df = with_json_fields(table(spark, {"text": "string"}, zip(cases)), "text")
    text_fields = F.expr(
        f"transform_values(fields, (name, value) -> {json_text_sql('value')})"
    )
    assert_rows(parsed_df.select("text", F.to_json(text_fields)), cases.items())


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = Random(0)
    tokens = ["a", "é ", ",", ",", '"', '""', "\n", "\r\n"]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(2000)}
    texts.add('"' + 'long ""text"", ' * 20_000 + '",' + "x," * 20_000)
    cases = {
        text: [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for text in texts
        if len(text) < csv.field_size_limit()
    }
    cases[max(texts, key=len)] = [['long "text", ' * 20_000, *["x"] * 20_000, ""]]
    assert_maps(
        spark,
        "string",
        lambda text: F.transform(split_csv_records(text), csv_values),
        cases,
    )
