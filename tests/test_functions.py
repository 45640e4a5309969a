"""Column functions on hand-made edge values (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labelaudit.functions import labels as LB
from labelaudit.functions import text as TX


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("value,want", [
    ("  abc  ", "abc"), ("\t\n abc\r\n", "abc"), (" abc　", "abc"), ("a b", "a b"),
    (" ", ""), (None, None)])
def test_strip_ws(spark, value, want):
    assert _one(spark, TX.strip_ws, value, "string") == want


@pytest.mark.parametrize("value,want", [
    ("123456789", False), (" 1234567890 ", True), ("\t\t12345\t", False), (None, False),
    ("😀" * 10, True), ("😀" * 9, False)])
def test_enough_text(spark, value, want):
    assert _one(spark, TX.enough_text, value, "string") == want


@pytest.mark.parametrize("value,want", [
    (0.7, "(+0.7)"), (-0.3, "(-0.3)"), (0.0, "(0.0)"), (-0.0, "(0.0)"), (None, None), (1.0, "(+1.0)")])
def test_signed_one_decimal(spark, value, want):
    assert _one(spark, LB.signed_one_decimal, value, "double") == want


@pytest.mark.parametrize("value,want", [
    (4, "Positive"), (3, "Neutral"), (2, "Negative"), (None, None), (5, "Positive"), (1, "Negative")])
def test_score_label(spark, value, want):
    assert _one(spark, LB.score_label, value, "int") == want


@pytest.mark.parametrize("value,want", [(3.5, "Positive"), (2.5, "Neutral"), (2.49, "Negative")])
def test_score_label_rounds_halves_up(spark, value, want):
    assert _one(spark, LB.score_label, value, "double") == want


@pytest.mark.parametrize("value,want", [
    (0.5, "neutral"), (0.51, "positive"), (-0.5, "neutral"), (-0.51, "negative"), (None, None)])
def test_band(spark, value, want):
    assert _one(spark, LB.band, value, "double") == want


@pytest.mark.parametrize("value,want", [(1.5, 1.0), (-1.25, -1.0), (0.25, 0.3), (-0.25, -0.3), (0.04, 0.0)])
def test_step_clamp(spark, value, want):
    assert _one(spark, LB.step_clamp, value, "double") == want


@pytest.mark.parametrize("value,irr,nu", [
    ("useful", False, False), ("profane but useful", False, True), ("nonsense or irrelevant", True, True),
    ("Useful", False, True), ("useful ", False, True), (None, None, True)])
def test_relevancy_rules(spark, value, irr, nu):
    assert _one(spark, LB.is_irrelevant, value, "string") == irr
    assert _one(spark, LB.is_not_useful, value, "string") == nu


def test_evaluation_key_is_sha256_of_id_and_model(spark):
    import hashlib

    got = _one(spark, lambda c: TX.evaluation_key(c, "human_validation_v1_legacy"), "4100000000001", "string")
    assert got == hashlib.sha256(b"4100000000001_human_validation_v1_legacy").hexdigest()
