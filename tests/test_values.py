from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tickloom.functions import values
from tickloom.functions.wire_text import printable

# The malformed strings and invalid bytes below are synthetic test data.
CASES = {
    values.amount: {
        "190.5": Decimal("190.5"),
        "1e-05": Decimal("0.00001"),
        "2.5E+3": Decimal(2500),
        "0.000000005": Decimal("1e-8"),
        "1e-12": Decimal(0),
        "-3": Decimal(-3),
        "99999999999999999999.99999999": Decimal("99999999999999999999.99999999"),
        **dict.fromkeys(
            [
                None,
                "",
                "None",
                "nan",
                "inf",
                "190,5",
                "1e+30",
                "１２",
                "xe-1000",
                "1e2147483647",
            ]
        ),
        **dict.fromkeys(["1e-999", "1e-1000", "1e-999999999", "0e1000"], Decimal(0)),
    },
    values.epoch_millis: {
        "1741564800000": 1741564800000,
        "0000000000000": 0,
        "9999999999999": 9999999999999,
        **dict.fromkeys(
            [None, "", "1741564800", "17415648000000", "+741564800000", "-741564800000"]
        ),
        **dict.fromkeys(
            [
                " 741564800000",
                "174156480000 ",
                "1741564800000\n",
                "17415648000.0",
                "１741564800000",
            ]
        ),
    },
    values.trade_day: {
        "1741651199999": "2025-03-10",
        "1741651200000": "2025-03-11",
        "0": "unknown",
        None: "unknown",
    },
    values.condition_list: {
        "['1', '12', '1']": ["1", "12", "1"],
        "[]": [],
        str(["Z9"] * 20_000): ["Z9"] * 20_000,
        **dict.fromkeys([None, "", "None", "['1', '1", '["1"]', "['1']\n", "[1]"]),
    },
    values.symbol_name: {
        "AAPL": "AAPL",
        " aapl": " aapl",
        "": None,
        "None": None,
        None: None,
    },
    printable: {
        None: "None",
        b"": "",
        '"Ä€😀"\n'.encode(): '"Ä€😀"\n',
        b"\xffa\xc3\xa4\xfe": "\ufffdaä\ufffd",
        b"cut \xe2\x82": "cut \ufffd\ufffd",
        b"\xed\xa0\x80\n\xf0\x9f\x98\x80": "\ufffd\ufffd\ufffd\n😀",
        "ü".encode() * 50_000 + b"\xc3": "ü" * 50_000 + "\ufffd",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_converts_inputs_to_expected_values(spark, function):
    input_type = "binary" if function is printable else "string"
    input_df = spark.createDataFrame(
        [(text,) for text in CASES[function]], f"text {input_type}"
    )
    actual = [row[0] for row in input_df.select(function(col("text"))).collect()]
    assert dict(zip(CASES[function], actual)) == CASES[function]
