"""Test column expressions against hand-computed results. All contact details are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import struct

from careroster.functions import codes, contacts, dates, text
from careroster.operators.frames import alias_columns

CASES = {
    text.is_missing: {None: True, "": True, " ": False, "a": False},
    text.is_blank: {None: True, "": True, "  ": True, "\t": False, "\xa0": False},
    text.is_spaces: {None: False, "": False, "  ": True, " a": False},
    text.folded: {None: None, "  ": None, " ÉLO ": "élo"},
    text.ascii_lower: {"ÉA": "Éa"},
    text.ascii_upper: {"éaß": "éAß"},
    text.capitalized: {
        "MARY ANN": "Mary ann",
        "o'NEIL": "O'neil",
        "éLO": "Élo",
        " AL": " al",
        "": "",
        None: None,
    },
    text.digits: {"+1 (555) ٣": "1555", None: None},
    codes.split_codes: {
        ",A,, B 1, ,A": ["A", "B1", "A"],
        "A;B\t": ["A;B\t"],
        "": [],
        None: None,
    },
    codes.loose_code: {" e11.9\t": "E119", "é.;": ""},
    codes.category: {"E11.9": "E11", "Z0": "Z0"},
    contacts.usable_phone: {
        "(555) 010-0001": "5550100001",
        "+1 555.010.0001": "5550100001",
        "1550100001": "1550100001",
        "2 555 010 0001": None,
        "555-010-0001 x12": None,
        "000-000-0000": None,
        "1 000 000 0000": None,
        "1111111111": None,
        "1000000000": "1000000000",
        None: None,
    },
    contacts.is_usable_email: {
        "a@b": True,
        "a@": False,
        "a@b@c": False,
        "a @b": False,
        "NONE@example.com": False,
        None: False,
    },
    contacts.loose_mrn: {" 0 0a70": "A70", "000": "", "ch007": "CH007", None: None},
    dates.strict_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2023-2-3": None,
        "2023-02-03 ": None,
        "2023-02-03\n": None,
        "0000-01-01": None,
        None: None,
    },
}


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression(spark, function):
    assert evaluate(spark, function("value"), CASES[function]) == CASES[function]


def test_parse_name_splits_on_last_comma(spark):
    expected = {
        "Lee, Ann": ("Ann", "Lee"),
        "Lee, Jr., Bo ": ("Bo", "Lee, Jr."),
        "Lee": (None, "Lee"),
        " , ": (None, None),
        None: (None, None),
    }
    assert (
        evaluate(spark, struct(*alias_columns(contacts.parse_name("value"))), expected)
        == expected
    )


def test_parse_address_requires_full_match(spark):
    unparsed = (None,) * 4
    expected = {
        "1 Elm St, Apt 2, Alto, GA 01234": ("1 Elm St, Apt 2", "Alto", "GA", "01234"),
        "Gate B\n1 Elm\nAlto, GA 01234-5678": (
            "Gate B\n1 Elm",
            "Alto",
            "GA",
            "01234-5678",
        ),
        "Alto, GA 01234": unparsed,
        "1 Elm, Alto, ga 01234": unparsed,
        "1 Elm, Alto, GA 01234\n": unparsed,
        None: unparsed,
    }
    assert (
        evaluate(
            spark, struct(*alias_columns(contacts.parse_address("value"))), expected
        )
        == expected
    )
