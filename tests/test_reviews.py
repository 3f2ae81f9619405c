"""The review file import, with made-up records in odd spellings."""

import os
import tempfile

import pytest

from nodepulse.plans import pipelines
from nodepulse.schemas import INPUT_SCHEMAS
from nodepulse.sources.files import write_csv

HEADER = "bp|full_name|branch|product|amount|review_date\n"


@pytest.fixture()
def warehouse(spark):
    return pipelines.Warehouse(spark, tempfile.mkdtemp(prefix="nodepulse-reviews-"))


@pytest.fixture()
def master(spark):
    return spark.createDataFrame([("1", "A"), ("1", "B"), (" 2", "A")], INPUT_SCHEMAS["bp_master"])


def test_values_survive_the_file(spark, master, warehouse):
    odd = ['a|b', 'say "x"', '"', "two\nlines", "cr\r\nlf", "one\rtwo", "  padded ", " ", "back\\slash", "\\", "SIN INFORMACION", "#x", "é "]
    rows = [("1", text, text, None, "-12.50", "2024-02-29") for text in odd] + [(" 2", "", None, "p", None, ""), (None,) * 6, ("2", "x", "x", "x", "7", None)]
    path = os.path.join(tempfile.mkdtemp(prefix="nodepulse-file-"), "f")
    write_csv(spark.createDataFrame(rows, INPUT_SCHEMAS["bp_records"]).repartition(3), path, sep="|")
    counts = pipelines.import_review_file(spark, path, master, warehouse)
    assert counts == {"accepted": len(rows), "rejected": 0, "matched": len(odd) + 1}
    known = {"1", " 2"}
    want = [(*(v or None for v in r[:4]), float(r[4]) if r[4] else None, r[5] or None, r[0] in known) for r in rows]
    got = [(*r[:5], r[5] and str(r[5]), r[6]) for r in warehouse.reviews().read().collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_unreadable_records_are_set_aside(spark, master, warehouse):
    bad = {
        "1|a|b|c|1,5|2024-01-01": "amount is not a number",
        "1|a|b|c|1e3|": "amount is not a number",
        "1|a|b|c| 1|": "amount is not a number",
        "1|a|b|c|.5|": "amount is not a number",
        '1|a|b|c|"5\n"|': "amount is not a number",
        "1|a|b|c|٣|": "amount is not a number",
        "1|a|b|c||2023-02-29": "review_date is not a date",
        "1|a|b|c||2024-1-01": "review_date is not a date",
        "1|a|b|c||2024-01-01 ": "review_date is not a date",
        "1|a|b": "wrong number of fields",
        "1|a|b|c|1|2024-01-01|x": "wrong number of fields",
    }
    path = os.path.join(tempfile.mkdtemp(prefix="nodepulse-file-"), "reviews.txt")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(HEADER + "\n".join([*bad, "1|ok|||0|"]) + "\n")
    counts = pipelines.import_review_file(spark, path, master, warehouse)
    assert counts == {"accepted": 1, "rejected": len(bad), "matched": 1}
    assert sorted(r.reason for r in warehouse.rejected_reviews().read().collect()) == sorted(bad.values())


def test_a_file_with_other_columns_fails(spark, master, warehouse):
    path = os.path.join(tempfile.mkdtemp(prefix="nodepulse-file-"), "reviews.txt")
    with open(path, "w", encoding="utf-8") as file:
        file.write(HEADER.replace("amount", "total") + "1|a|b|c|1|\n")
    with pytest.raises(Exception):
        pipelines.import_review_file(spark, path, master, warehouse)
    assert not warehouse.reviews().exists()
