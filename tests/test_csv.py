"""Test CSV expressions against a character-level reference parser. Malformed inputs are synthetic."""

from itertools import product

from pyspark.sql.functions import col, transform, when

from careroster.functions import csv
from tests.brute_force import parse_csv


def parsed(spark, texts):
    text_col = col("text")
    records_col = when(
        csv.is_valid_csv(text_col), transform(csv.records(text_col), csv.fields)
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return df.select(
        text_col,
        records_col.alias("records"),
        csv.has_no_records(text_col).alias("empty"),
    ).collect()


def test_matches_reference_parser_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    for text, records, is_empty in parsed(spark, texts):
        assert records == parse_csv(text), repr(text)
        assert is_empty == (records == []), repr(text)


def test_preserves_field_values(spark):
    ((_, records, _),) = parsed(spark, ['007, a ,,"","x,""y""\r\nz",c:\\,"😀\\"\r\n\n'])
    assert records == [["007", " a ", None, "", 'x,"y"\r\nz', "c:\\", "😀\\"]]


def test_large_files_and_fields_do_not_overflow_stack(spark):
    many_records = 'a,"b""c"\n' * 50_000
    many_quotes = '"' + '""x' * 100_000 + '"'
    results = parsed(spark, [many_records, many_quotes, many_records + '"open'])
    assert [row.records for row in results] == [
        [["a", 'b"c']] * 50_000,
        [['"x' * 100_000]],
        None,
    ]
