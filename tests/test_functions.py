import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rinkside.functions import dates, documents
from rinkside.session import create_local_df
from tests.league import at


def apply_column_function(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, ((value,) for value in inputs), f"value {data_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def malformed_documents():
    """A made-up document, cut off or corrupted on purpose in a few thousand ways."""
    valid_json = '{"n": 12, "team": {"code": "A\\"B", "id": 3}, "items": [{"x": 1.5}, null], "z": true}'
    rng = random.Random(1)
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)]
    payloads += [
        valid_json + suffix
        for suffix in (" \n", "x", "{}", ",{}", "]", "}", ',"a":1', "]}")
    ]
    payloads += [
        "null",
        "[]",
        f"[{valid_json}]",
        '"{}"',
        "{'n': 1}",
        '{"n": NaN}',
        '{"n": 1, "n": 2}',
    ]
    payloads += [
        f'{valid_json},{{"_end_of_text":{marker}}}]}} junk' for marker in (0, 1, "null")
    ]
    for _ in range(4000):
        start = rng.randrange(len(valid_json))
        noise, end = rng.choice('{}[]",:\\x1 \t'), start + rng.randrange(3)
        payloads.append(valid_json[:start] + noise + valid_json[end:])
    return payloads


@pytest.mark.parametrize(
    "schema",
    [
        {},
        {
            "n": "int",
            "team": {"code": "string", "id": "int"},
            "items": documents.RAW_ITEMS,
        },
    ],
    ids=["no fields", "nested fields"],
)
def test_parse_object_accepts_only_valid_json_objects(spark, schema):
    payloads = malformed_documents()
    parsed = apply_column_function(
        spark, lambda text: documents.parse_object(text, schema).isNotNull(), payloads
    )
    results = zip(payloads, parsed, strict=True)
    assert [
        text for text, accepted in results if accepted != is_json_object(text)
    ] == []


@pytest.mark.parametrize(
    ("declared", "sent", "expected"),
    [
        ("int", ["3", '"3"', "3.5", "true", "[3]", "3000000000"], [3] + [None] * 5),
        ("string", ['"x"', '""', "3", "{}", "null"], ["x", "", None, None, None]),
        (
            "decimal(10,6)",
            ["0.1234565", "-0.0000005", "2", '"0.5"', "1e9"],
            [Decimal("0.123457"), Decimal("-0.000001"), Decimal(2), None, None],
        ),
        ({"a": "int"}, ['{"a": 1}', '"a"', "[1, [2]]"], [(1,), (None,), (None,)]),
    ],
)
def test_type_mismatch_yields_null_without_affecting_other_fields(
    spark, declared, sent, expected
):
    schema = {"value": declared, "next": "int"}
    json_df = create_local_df(
        spark, ((f'{{"value": {s}, "next": 1}}',) for s in sent), "text string"
    )
    parsed_df = json_df.select(
        documents.parse_object(F.col("text"), schema).alias("sent")
    )
    rows = [
        row
        for (row,) in parsed_df.select(documents.cast_field("sent", schema)).collect()
    ]
    assert rows == [(value, 1) for value in expected]


def test_parse_instant_requires_timezone_and_converts_to_utc(spark):
    cases = {
        "2024-01-05T19:00:00Z": at("2024-01-05 19:00"),
        "2024-01-05T19:00Z": at("2024-01-05 19:00"),
        "2024-01-05T19:00:00.250+05:30": at("2024-01-05 13:30:00.250"),
        "2024-01-05T22:00:00-0500": at("2024-01-06 03:00"),
        "2024-03-10T02:30:00Z": at("2024-03-10 02:30"),
        "2024-11-03T06:30:00Z": at("2024-11-03 06:30"),
        "2024-01-05T19:00:00": None,
        "2024-02-30T19:00:00Z": None,
        "2024-01-05": None,
        "TBD": None,
        "": None,
    }
    assert apply_column_function(spark, dates.parse_instant, cases) == list(
        cases.values()
    )


def test_default_cutoff_is_noon_on_previous_day(spark):
    start_times = [
        at("2024-03-11 00:00"),
        at("2024-03-11 23:59"),
        at("2024-03-01 12:00"),
    ]
    cutoffs = apply_column_function(
        spark,
        lambda start: dates.iso_utc(dates.default_cutoff(start)),
        start_times,
        "timestamp_ntz",
    )
    assert cutoffs == ["2024-03-10T12:00:00+00:00"] * 2 + ["2024-02-29T12:00:00+00:00"]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_dt = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_literal(aware_dt)).first()[0] == at(
        "2024-12-31 23:00"
    )
