"""Edge-case tests for each cleaning rule. Malformed values are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.sample_data import make_df
from tillhouse.functions import csv_text, numbers, text, times

CASES = {
    text.identifier: {
        " 7 ": "7",
        "007": "007",
        "7\t": "7\t",
        "7\u00a0": "7\u00a0",
        "  ": "",
    },
    text.lowered: {" Mobile APP ": "mobile app", "ÉTÉ": "été", "\t X": "\t x"},
    text.capitalised: {
        "  o'BRIEN mary-ann  VAN dyke": "O'brien Mary-ann  Van Dyke",
        "élise ИВАНОВА": "Élise Иванова",
        "ann\tlee": "Ann\tlee",
        "ǆa ﬁn": "Ǆa FIn",
        "": "",
    },
    text.place_name: {
        "toronto 12": "Toronto",
        "1st  j0ohn": "St  John",
        "42": "",
        "a٣": "A٣",
    },
    text.province_code: {
        " ontario ": "ON",
        "??": None,
        " ?? ": None,
        "qc": "QC",
        "": "",
    },
    text.is_email: {
        "a@b": True,
        "a.b+c_d-e@x-y.ca": True,
        "a b@c": False,
        "a@b\n": False,
        "a@@b": False,
        "é@b": False,
        "": False,
    },
    numbers.integer: {
        " 12 ": 12,
        "+5": 5,
        "-1\t": -1,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(
            ["2147483648", "30.0", "12.7", "1,200", "1_000", "1e3", "", "+", "٣"]
        ),
    },
    numbers.amount: {
        "1,234.50": 1234.5,
        "64,90": 6490.0,
        "2.5e2": 250.0,
        " 12\t": 12.0,
        "12d": 12.0,
        "-.5": -0.5,
        "1e999": math.inf,
        "-inf": -math.inf,
        "+Infinity": math.inf,
        "nan": math.nan,
        **dict.fromkeys(["$5", "", ".", "0x1p3", "1e", "12\u00a0", "-NaN", "twelve"]),
    },
    numbers.price: {
        "CAD 12.50": 12.5,
        "12": 12.0,
        "0": 0.0,
        "7.": 7.0,
        "CAD CAD 3": 3.0,
        **dict.fromkeys(
            ["CAD12", "cad 3", "USD 3", "-4", "12.5 ", "12\n", "1.2.3", ".", "1,049"]
        ),
    },
    numbers.worded_flag: {
        **dict.fromkeys(["1", "true", "Y", "y"], True),
        **dict.fromkeys(["0", "false", "N", "n"], False),
        **dict.fromkeys(["TRUE", "yes", "1.0", " Y", ""]),
    },
    numbers.numeric_flag: {
        **dict.fromkeys(["1", "1.0", " 1\t", "+1.00"], True),
        **dict.fromkeys(["0", "0.0", "-0"], False),
        **dict.fromkeys(["true", "Y", "2", "NaN", ""]),
    },
    times.calendar_date: {
        "2024/01/05 ": date(2024, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2024-1-5", "2023-02-29", "2024-01/05", "2024-01-05 10:00:00"]
        ),
        **dict.fromkeys(["13/05/2023", "0000-01-01", "2024-01-05\t", "20240105"]),
    },
    times.millis_or_date: {
        "1714608000000": datetime(2024, 5, 2),
        "20240105": datetime(1970, 1, 1, 5, 37, 20, 105_000),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "-62135596800000": datetime.min,
        " 2024-03-09 ": datetime(2024, 3, 9),
        **dict.fromkeys(
            ["253402300800000", "9223372036854775807", "9" * 30, "2024/03/09"]
        ),
    },
    times.millis_or_iso: {
        " 1714608000000\t": datetime(2024, 5, 2),
        "2024-05-02": datetime(2024, 5, 2),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-5-2T7:5": datetime(2024, 5, 2, 7, 5),
        "2024-05-02T07:05:09.1234567Z": datetime(2024, 5, 2, 7, 5, 9, 123_456),
        "2024-05-02T23:30-05:00": datetime(2024, 5, 3, 4, 30),
        "2024-05-02 00:10:00+0530": datetime(2024, 5, 1, 18, 40),
        **dict.fromkeys(
            ["2024-02-30", "2024-05", "02/05/2024", "10:30:00", "now", "today", ""]
        ),
        **dict.fromkeys(
            ["2024-05-02 24:00:00", "9999-12-31T23:30:00-05:00", "12024-05-02"]
        ),
    },
}


@pytest.fixture(
    scope="module", params=["true", "false"], ids=["ansi", "legacy_in_toronto"]
)
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    if request.param == "false":
        session.conf.set("spark.sql.session.timeZone", "America/Toronto")
    return session


def apply_rule(session, rule, inputs, data_type="string") -> dict:
    df = make_df(session, {"raw": data_type}, [(value,) for value in inputs])
    return dict(df.select("raw", rule(F.col("raw"))).collect())


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_handles_edge_cases(session, rule):
    expected = CASES[rule] | {None: None}
    actual = apply_rule(session, rule, expected)
    assert {k: repr(v) for k, v in actual.items()} == {
        k: repr(v) for k, v in expected.items()
    }


def test_long_invalid_input_is_rejected_without_backtracking(spark):
    invalid_inputs = ["1" * 200_000 + "x", " " * 200_000 + "x"]
    for rule in (numbers.amount, numbers.price, numbers.integer, times.millis_or_iso):
        assert set(apply_rule(spark, rule, invalid_inputs).values()) == {None}


def test_watermark_text_preserves_microsecond_precision(session):
    expected = {
        datetime(2025, 3, 9, 2, 30): "2025-03-09 02:30:00.000000",
        datetime(1900, 1, 1, 0, 0, 0, 120): "1900-01-01 00:00:00.000120",
        None: None,
    }
    assert (
        apply_rule(session, times.watermark_text, expected, "timestamp_ntz") == expected
    )


def test_timezone_round_trip_preserves_timestamp_in_dst_gap(session):
    def round_trip(timestamp):
        return times.ltz_to_ntz(times.ntz_to_ltz(timestamp))

    gap_time = datetime(2025, 3, 9, 2, 30)
    assert apply_rule(session, round_trip, [gap_time], "timestamp_ntz") == {
        gap_time: gap_time
    }


def test_csv_lines_are_parsed_strictly(spark):
    expected = {
        "a, b ": ("a", " b "),
        '"1,200","say ""hi"""': ("1,200", 'say "hi"'),
        ',""': (None, None),
        '"""",\\': ('"', "\\"),
        '"a\\",#b': ("a\\", "#b"),
        "\ufeffa,b\rc": ("\ufeffa", "b\rc"),
        "é\0é,\0\0": ("é\0é", "\0\0"),
        f'"{"x" * 100_000}",b': ("x" * 100_000, "b"),
        **dict.fromkeys(["a", "a,b,c", 'a",b', '"a"x,b', '"a,b', ' "a",b']),
    }

    def parse_line(line):
        fields = csv_text.parse_fields(line)
        return F.when(csv_text.has_field_count(line, 2), F.struct(fields[0], fields[1]))

    assert apply_rule(spark, parse_line, expected) == expected
