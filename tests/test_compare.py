"""Two datasets compared on literal lines, against equality of the parsed values."""

from narrata.operators.compare import differences

# Lines made up for the test: each group holds spellings of one value.
EQUAL = [
    ['{"a": 1.50, "b": [1, null]}', '{"b":[1.0,null],"a":15e-1}', '  {"a":9,"b":[10E-1,null],"a":0.0150e2}'],
    ['{"b":[null,1],"a":1.5}'],
    ['"caf\\u00e9 1.0"', '"café 1.0"'], ['"café 1"'], ["0", "-0.0", "0e7"], ["100", "1e2", "1.00E+2"], ["-100"],
    ["1" + "0" * 400, "1e400"], ["1" + "0" * 399 + "1"], ["NaN"], ["Infinity"], ["-Infinity"],
    ["{'a': 1}", "{'a': 1} "], ["{'a':1}"], ["01"], ["[1] x"], ["{}"], ["[]"], ['"narrata-numbe 1e0"'], ["1"],
]


def table(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")


def test_equal_records_differ_in_nothing(spark):
    first, last = [group[0] for group in EQUAL], [group[-1] for group in EQUAL]
    assert differences(table(spark, "a", first), table(spark, "b", last[::-1] + ["", "  "])).count() == 0


def test_each_record_is_counted_once_for_all_its_spellings(spark):
    lines = [line for group in EQUAL for line in group]
    found = differences(table(spark, "b", lines), table(spark, "a", [EQUAL[0][1], "true"])).collect()
    starts = {("b", lines.index(group[0]) + 1): (len(group), 0) for group in EQUAL[1:]}
    assert {(r.file_name, r.line_no): (r.old_count, r.new_count) for r in found} == starts | {("a", 1): (3, 1), ("a", 2): (0, 1)}
    assert len(found) == len(EQUAL) + 1
