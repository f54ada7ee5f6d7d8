"""Export files that are not exactly one JSON array, and safe saves of a model.

The file contents are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from parley.sources import export as ex

ONE = '[{"ts": "1.5", "text": "a"}]'


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (ONE, 1),
        ("[]", 0),
        (f"\n {ONE} \n", 1),
        ('[{"ts": 1550781219.984341, "text": "x ] } [ \\" end"}, {"a": {"b": [1, 2]}}]', 2),
        ('[{"text": "first", "text": "second"}]', 1),
        (ONE + ONE, None),
        (ONE + " <html>502</html>", None),
        (ONE[:-1], None),
        ("[{'ts': '1.0'}]", None),
        ('[{"ts": NaN}]', None),
        ('[{"ts": "1.0"}],"x":[{"ts": "2.0"}]', None),
        ('[{"ts": "1.0"}],"d":[{"ts": "9"}]', None),
        (f"{ONE},{ONE}", None),
        (f"{ONE},[]],[[1]", None),
        ("[{ts: 1}]", None),
        ("[1, 01]", None),
        ("[[1], 2, null]", 3),
        ("\ufeff[]", 0),
        ('{"ts": "1.5"}', None),
        ("", None),
        (None, None),
    ],
)
def test_only_whole_arrays_are_valid(spark, content, rows):
    files = spark.createDataFrame([(content,)], "content string")
    got = ex.with_document(files).select("valid", F.size("elements").alias("n")).first()
    assert got["valid"] == (rows is not None)
    if rows is not None:
        assert got["n"] == rows


def test_numeric_times_keep_six_digits(spark):
    files = spark.createDataFrame([('[{"ts": 1550781219.984340}, {"ts": 1550781219}]',)], "content string")
    got = [r[0] for r in ex.elements(files).orderBy("position").select(ex.ts_text(F.col("element"))).collect()]
    assert got == ["1550781219.984340", "1550781219.000000"]
