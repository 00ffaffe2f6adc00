"""A request body is accepted only if the whole text is one JSON value."""

import pytest
from pyspark.sql import functions as F

from syncbridge.functions import jsonx
from syncbridge.operators import mirror

# Made-up bodies: each is valid JSON or not, whatever it holds.
VALID = ['[{"Id":"A"}]', ' ["A"] ', '{"a":1,"a":2}', "null", "12", '[1,2]']
INVALID = ['[{"Id":"A"}] junk', '["A"] ["B"]', '["A"]]', "1,2", "", "[", '["A"],', None]


def test_whole_text_has_to_be_one_value(spark):
    rows = spark.createDataFrame([(body,) for body in VALID + INVALID], "body string")
    found = rows.select(jsonx.parse(F.col("body")).isNotNull().alias("ok")).collect()
    assert [row.ok for row in found] == [True] * len(VALID) + [False] * len(INVALID)


def test_last_value_of_a_repeated_member_counts(spark):
    rows = spark.createDataFrame([('{"a":1,"b":0,"a":2}',)], "body string")
    assert rows.select(F.to_json(jsonx.parse(F.col("body"))).alias("v")).first().v == '{"a":2,"b":0}'


@pytest.mark.parametrize("entity, method, body, check", [
    ("account", "POST", '[{"Id":"A"}]', mirror.validate),
    ])
def test_text_after_the_array_refuses_the_request(spark, entity, method, body, check):
    rows = spark.createDataFrame([(1, entity, method, body), (2, entity, method, body + " x")],
                                 "batch_seq long, entity string, method string, body string")
    assert [row.reason for row in check(rows).orderBy("batch_seq").collect()] == [None, "not_json"]


# Each line spells one value in several ways.
EQUAL = [["1e10", "10000000000", "1.0E+10"], ["0.00001", "1e-5", "10e-6"], ["100", "1e2", "100.0", "100.00"], ["0", "-0", "0.0", "0e5"],
         ["-12.5", "-1.25e1", "-12.50"], ['{"a":[1e10,{"b":"1e3 0.0"}]}', '{"a":[10000000000,{"b":"1e3 0.0"}]}'], ['"1e2"'], ['"100"'],
         ['["a\\"1.0",2e0]', '["a\\"1.0",2]'], ["1e300"], ["true"], ["null"], ["123456789012345678901234567890"]]


def test_numbers_compare_by_value_at_every_depth(spark):
    rows = spark.createDataFrame([(i, text) for i, line in enumerate(EQUAL) for text in line], "line int, body string")
    found = rows.select("line", jsonx.comparable_text(jsonx.parse(F.col("body"))).alias("text")).distinct().collect()
    assert len(found) == len({row.text for row in found}) == len(EQUAL)
