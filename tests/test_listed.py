"""Names in record cells, against Python's own reading of the same text."""

import ast

import pytest

from reelwright.functions.listed import record_names

RECORDS = [
    [], [{"id": 18, "name": "Drama"}], [{"name": "A, {'name': 'B'}", "id": 1}, {"iso": "fr", "name": "Français"}],
    [{"id": 1, "name": "O'Neil"}, {"id": 2, "name": "both ' and \""}, {"id": 3, "name": "back\\slash\\\\n"}],
    [{"id": None, "name": "tab\tline\nbell\a"}, {"name": "\x01\xa0​\U000e0001𝄞"}, {"id": 5}, {"name": None}, {"name": ""}],
    [{"name": f"Company {k}", "id": k} for k in range(3000)], [{"id": 1, "name": "x" * 100_000}],
]
OTHER = [None, "", "0", "[{'id': 1, 'name': 'a'}", "[{'id': 1, 'name': 'a'}, 5]", "[{'id': 1, 'name': 'a'} {'name': 'b'}]",
         "x[{'name': 'a'}]", "{'name': 'a'}", "[{'name': 'a]"]


def test_lists_of_records(spark):
    cells = [repr(r) for r in RECORDS] + OTHER
    rows = spark.createDataFrame(list(enumerate(cells)), "n int, cell string")
    got = [r[0] for r in rows.orderBy("n").select(record_names(rows.cell)).collect()]
    want = [[d["name"] for d in ast.literal_eval(c) if d.get("name") is not None] for c in cells[:len(RECORDS)]]
    assert got == want + [None] * len(OTHER)


@pytest.mark.parametrize("cell,names", [("{'id': 1, 'name': \"It's\", 'poster': None}", ["It's"]), ("[{'name': 'a'}]", None), ("1.5", None)])
def test_single_records(spark, cell, names):
    rows = spark.createDataFrame([(cell,)], "cell string")
    assert rows.select(record_names(rows.cell, single=True)).first()[0] == names
