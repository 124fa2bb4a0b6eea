"""Test column functions on hand-computed cases. JSON inputs are synthetic and often malformed."""

import math
import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

from pyspark.sql import functions as F

from tablewright.functions.json_records import parse_json_number, parse_json_object
from tablewright.functions.statistics import (
    sample_kurtosis,
    sample_skewness,
    sample_std,
)
from tablewright.plans.sales import compute_amount_in_cents
from tests.comparison import assert_rows_equal


def test_amounts_match_decimal_arithmetic_at_any_magnitude(table):
    rng = random.Random(0)
    line_items = [
        (
            Decimal(rng.randrange(10 ** rng.randint(1, 11))) / 100,
            rng.randint(1, 500),
            Decimal(d),
        )
        for d in (
            "0",
            "0.05",
            "0.15",
            "0.5",
            "0.125",
            "0.1234567",
            "0.30000000000000004",
            "-12.5",
        )
        for _ in range(400)
    ]
    edge_cases = [
        ("5000", 199),
        ("5000", 200),
        ("1e12", 3),
        ("0.05", 1),
        ("0.125", 1),
        ("-0.35", 3),
    ]
    for discount in ("0", "0.1234567", "0.30000000000000004", "0.5"):
        line_items += [
            (Decimal(price), quantity, Decimal(discount))
            for price, quantity in edge_cases
        ]
    df = table(
        "p double, q int, d double",
        *[(float(p), q, float(d)) for p, q, d in line_items],
    )
    cents = [
        row[0]
        for row in df.select(compute_amount_in_cents(*map(F.col, "pqd"))).collect()
    ]
    with localcontext(prec=60):
        expected = [
            (100 * p * q * (1 - d)).to_integral_value(ROUND_HALF_EVEN)
            for p, q, d in line_items
        ]
    assert cents == expected


def test_moments_are_bias_corrected(table):
    df = table("x int", (1,), (2,), (3,), (10,), (None,))
    moments = df.agg(sample_std("x"), sample_skewness("x"), sample_kurtosis("x"))
    assert_rows_equal(moments, [(4.0824829, 1.76363261, 3.228)])


def test_constant_column_moments_are_exactly_zero(spark):
    df = spark.range(0, 1001, numPartitions=7).select(F.lit(0.1).alias("x"))
    moments = df.agg(sample_std("x"), sample_skewness("x"), sample_kurtosis("x"))
    assert tuple(moments.first()) == (0.0, 0.0, 0.0)


def test_parse_json_object_requires_single_well_formed_object(table):
    valid = ["{}", ' {"age": 1, "age": 2}\n']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{},{}",
        "{}]",
        '{"age": 1',
        "{'age': 1}",
    ]
    invalid += ['{"age": 1}] junk }', '{},{"_seal": "x"}] }', '{"age": [{}', "{} {}"]
    df = table("body string", *zip(valid + invalid))
    assert_rows_equal(
        df.filter(parse_json_object("body", ["age"]).isNotNull()), zip(valid)
    )


def test_numbers_may_be_quoted_but_must_be_finite_and_in_range(table):
    cases = {
        "40.0": (40, 40),
        '" 1e1 "': (10, 10),
        '".5"': (0.5, None),
        "76": (76, None),
        **dict.fromkeys(
            ["-1", "1e999", '"12d"', '"NaN"', "true", "null", "[1]"], (None, None)
        ),
    }
    df = table(
        "text string, body string", *[(text, f'{{"x": {text}}}') for text in cases]
    )
    field = parse_json_object("body", ["x"]).x
    parsed_cols = [
        parse_json_number(field, 0, math.inf),
        parse_json_number(field, 0, 75, whole=True),
    ]
    assert_rows_equal(
        df.select("text", *parsed_cols),
        [(text, *expected) for text, expected in cases.items()],
    )
