"""Unit tests for column expressions, using hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firmlake.functions import nested, values
from firmlake.functions.spells import (
    any_active_on,
    latest_end,
    valid_spells,
    value_as_of,
)
from firmlake.operators.hits import decode_hits
from firmlake.schemas import COMPANY, LONG, TEXT, struct_type
from tests.compare import collect_rows
from tests.documents import make_spell


def apply_to_texts(spark, column_fn, texts):
    df = spark.range(1).select(
        F.explode(F.lit(list(texts)).cast("array<string>")).alias("text")
    )
    return dict(collect_rows(df.select("text", column_fn("text"))))


def test_day_parses_iso_dates(spark):
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "2020-12-31+01:00": date(2020, 12, 31),
        "2020-12-31T23:30:00-05:00": date(2020, 12, 31),
        **dict.fromkeys(
            [
                "2021-02-29",
                "0000-01-01",
                "2020",
                "2020-1-1",
                " 2020-01-01",
                "31-12-2020",
                "",
                None,
            ]
        ),
    }
    assert apply_to_texts(spark, values.day, cases) == cases


def test_instant_parses_timestamps_with_offsets(spark):
    cases = {
        "2021-01-01T00:30:00+01:00": datetime(2020, 12, 31, 23, 30),
        "2021-01-01T00:30:00.123456789Z": datetime(2021, 1, 1, 0, 30, 0, 123456),
        **dict.fromkeys(
            [
                "2021-01-01",
                "2021-01-01T00:30:00",
                "2021-01-01T24:00:00Z",
                "2021-01-01T00:30:00Z\n",
                None,
            ]
        ),
    }
    assert apply_to_texts(spark, values.instant, cases) == cases


def test_utc_date_before_and_after_epoch(spark):
    cases = {
        "2021-01-01T00:30:00+01:00": date(2020, 12, 31),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert (
        apply_to_texts(spark, lambda text: values.utc_date(values.instant(text)), cases)
        == cases
    )


def test_number_parses_only_plain_decimals(spark):
    cases = {
        "\t-1.50\r\n": -1.5,
        "+007": 7.0,
        **dict.fromkeys(["1e3", ".5", "5.", "1,5", "NaN", "1d", "٣", "", None]),
    }
    assert apply_to_texts(spark, values.number, cases) == cases


def test_strict_year_raises_only_on_malformed_dates(spark):
    cases = {"2020-06-30": 2020, "": None, None: None}
    assert apply_to_texts(spark, values.strict_year, cases) == cases
    with pytest.raises(PySparkException, match="Not a date: ukendt"):
        apply_to_texts(spark, values.strict_year, ["ukendt"])


def test_clean_tag_strips_namespace_and_whitespace(spark):
    cases = {"{urn:a}Assets\t\n": "Assets", " Note.Total": "Note.Total"}
    assert apply_to_texts(spark, values.clean_tag, cases) == cases


def test_runs_treat_null_as_a_value(spark):
    df = spark.sql(
        "SELECT transform(array(1, 1, NULL, NULL, 1), (v, i) -> struct(v, i)) AS items"
    )
    boundaries_df = df.select(
        nested.first_of_runs("items", "v")["i"], nested.last_of_runs("items", "v")["i"]
    )
    assert collect_rows(boundaries_df) == [([0, 2, 4], [1, 3, 4])]


def test_value_as_of_falls_back_to_earlier_spell_after_later_spell_ends(spark):
    names = [
        make_spell("2015-01-01", "2015-12-31", navn="interlude"),
        make_spell("2010-01-01", "junk", navn="listed first"),
        make_spell("2010-01-01", navn="listed last"),
        make_spell("2016-01-01", "2012-01-01", navn="reversed"),
    ]
    df = spark.createDataFrame([(names,)], struct_type(navne=COMPANY["navne"].dataType))
    history = valid_spells(F.col("navne"), value="navn")
    as_of_dates = [
        F.lit(date.fromisoformat(text))
        for text in ("2009-12-31", "2010-01-01", "2015-12-31", "2016-01-01")
    ]
    assert collect_rows(
        df.select([value_as_of(history, as_of) for as_of in as_of_dates])
    ) == [(None, "listed last", "interlude", "listed last")]
    assert collect_rows(
        df.select(any_active_on(history, as_of_dates[0]), latest_end(history))
    ) == [(False, None)]


def test_decode_hits_requires_a_single_valid_json_object(spark):
    # The malformed inputs are synthetic.
    malformed = [
        None,
        "",
        " ",
        "7",
        "null",
        '"x"',
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
    ]
    malformed += [
        '{"a":1},{"a":2}',
        '{"a":1},7',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"z":{"y":tru},"a":1}',
        '{"a":1,}',
    ]
    malformed += ['{"a":1}],"x":[1', '{"a":1}],"closed":true}', '{"b":"tab\there"}']
    cases = dict.fromkeys(malformed, (False, None, None)) | {
        "{}": (True, None, None),
        ' {"b": "\\u00e6", "a": 1}\n': (True, 1, "æ"),
        '{"a":"1","b":"kept"}': (True, None, "kept"),
        '{"a":{"deep":[1]},"b":"kept"}': (True, None, "kept"),
        '{"a":1,"a":2}': (True, 2, None),
    }
    raw_df = spark.createDataFrame([(text,) for text in cases], "hit string")
    decoded_df = decode_hits(raw_df, struct_type(a=LONG, b=TEXT)).select(
        "hit", "readable", "a", "b"
    )
    assert {row[0]: row[1:] for row in collect_rows(decoded_df)} == cases
