"""Edge cases of the cell-cleaning expressions."""

import pytest
from pyspark.sql import functions as F

from fieldtally.functions import cells as C


def _eval(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_header(spark):
    got = _eval(spark, C.normalize_header, ["﻿ block ", "1st\nfoliar", "Plot\nCode", "7", None, "a \tb"])
    assert got == ["BLOCK", "1ST FOLIAR", "PLOT CODE", "7", None, "A B"]


def test_strip_matches_python(spark):
    values = [" x ", " x　", "\x1cx\x1f", "\tx\n", "x", ""]
    assert _eval(spark, C.strip, values) == [v.strip() for v in values]


def test_strip_sees_whitespace_at_either_end(spark):
    values = [a + b + c for a in ("", " ", "\x1f", "\u3000", "\xa0", "\xe9") for b in ("a b", "~", "!", "\x7f") for c in ("", "\n", "\x85", "\u2003", "\xe9")]
    assert _eval(spark, C.strip, values) == [v.strip() for v in values]


def test_cells_that_hold_a_code(spark):
    values = [" bn ", "nan", " NaN\t", "NA", " NA", " ", "\u3000", "", "0", "nano", "x\nnan", None]
    assert _eval(spark, C.holds_code, values) == [v is not None for v in _eval(spark, C.clean_code, values)]


def test_missing_tokens(spark):
    values = ["NA", "n/a", "", " ", "nan", "Nan", None, "#N/A N/A"]
    assert _eval(spark, C.is_missing, values) == [True, True, True, False, True, False, True, True]


def test_count_value(spark):
    values = ["2*", "5*", "*", None, "1,5", "3 *", "nan*", "2d", "1 2", "2*3", "1,200", "x", "0.5",
              "-1", "1e1", "inf", "1_000", "１２", "NA", "1__0", "1D", "0x1p3"]
    want = [2, 5, 0, 0, 15, 3, 0, 0, 0, 23, 1200, 0, 0.5, -1, 10, float("inf"), 1000, 12, 0, 0, 0, 0]
    assert _eval(spark, C.count_value, values) == want


def test_cover_block(spark):
    assert _eval(spark, C.cover_block, ["2", "2.0", "B2", "2D", " 01 ", "2.5", "-3", None]) == [2, 2, None, None, 1, None, -3, None]


def test_density_block(spark):
    got = _eval(spark, C.density_block, ["01", "1.0", "1.5", "2f", "Nan", " 1d", "", "NAN", "1e1"])
    assert got == ["1", "1", "1.5", "2F", None, "1D", None, None, "10"]


def test_clean_codes(spark):
    assert _eval(spark, C.clean_code, [" bn ", "nan", "NA", " ", "0"]) == ["BN", None, None, None, "0"]
    assert _eval(spark, lambda c: C.clean_code_with_default(c, "0"), [None, "", "nan", " ab "]) == ["0", "0", "0", "AB"]
    assert _eval(spark, C.clean_species, ["nan", "NAN", "Nan", " Poa sp. ", "unknown"]) == [None, None, "Nan", "Poa sp.", "unknown"]


def test_number_texts(spark):
    assert _eval(spark, C.truncated_number_text, ["2023.9", "2023", "-0.5", "spring", "2023.0"]) == ["2023", "2023", "0", None, "2023"]
    assert _eval(spark, C.whole_number_text, ["2023.0", "2023.9", "007", "+4"]) == ["2023", None, "7", "4"]


def test_numbers_beyond_64_bits_are_whole(spark):
    assert _eval(spark, C.is_fractional_block, ["99999999999999999999", "1e20", "2.5"]) == [False, False, True]
    assert _eval(spark, C.density_block, ["1e20"]) == ["100000000000000000000"]


def test_casefold_is_full(spark):
    assert _eval(spark, C.casefold, ["Straße", "STRASSE", None]) == ["strasse", "strasse", None]
