"""JSON properties of cells; all values are made up for the test, some of them broken on purpose."""

import pytest

from cellflow.operators import properties as J
from test_audits import _cells


@pytest.mark.parametrize(
    "text,expected",
    [
        ("{}", []),
        (' {"a" : 1.50 , "b":"x y"}\n', [("a", "number", "1.50"), ("b", "string", "x y")]),
        ('{"a":1,"b":null,"a":true}', [("a", "boolean", "true"), ("b", "null", None)]),
        ('{"a":[1, "b \\" c", {"d" : -0e5}]}', [("a", "array", '[1,"b \\" c",{"d":-0e5}]')]),
        ('{"\\u0061:":"","o":{ }}', [("a:", "string", ""), ("o", "object", "{}")]),
        ('{"a":"\\ud83d\\ude00\\ud83d"}', [("a", "string", "\U0001f600�")]),
        ('{"a":' + "9" * 5000 + "}", [("a", "number", "9" * 5000)]),
    ],
)
def test_members_are_kept_as_written(text, expected):
    assert [tuple(m.values()) for m in J.members(text)] == expected


@pytest.mark.parametrize("text", ["{", '{"a":1}}', '{"a":1,}', "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":"\t"}', '{"a":1} x', "\u00a0{}", "[1]", '{"a":' + "[" * 200_000])
def test_broken_objects_have_no_members(text):
    assert J.members(text) is None


def test_only_the_newest_value_of_a_cell_is_flattened(spark):
    key = "2024-01-02 00:00:00"
    rows = [(key, "p", 1, '{"old":1}'), (key, "p", 2, "{broken"), (key, "q", 1, '{"a":"1","b":2}'), (key, "r", 1, "text"), ("no key", "q", 1, '{"a":1}')]
    found, broken = J.flatten(J.read_objects(_cells(spark, rows + rows[2:3])))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(key, "f", "q", "a", "string", "1"), (key, "f", "q", "b", "number", "2")]
    assert [tuple(r)[1:] for r in broken.collect()] == [(key, "f", "p", "{broken")]
