"""The case register: each line is shuffled once, and ids that are very common are merged apart."""

from epiflow.operators.register import case_register
from epiflow.sources.lines import NOTIFICATION_LINES, read_table


def test_each_line_is_shuffled_once(spark, sf01):
    plan = case_register(read_table(spark, sf01, NOTIFICATION_LINES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_common_ids_copies_and_lines_without_id(spark):
    # The notifications are made up for this test, some of them broken on purpose.
    def line(case, age):
        return f"2010-05-06,201018,18,2010,2010-05-06,F,{age},22,2006523,6002925,{case},1"

    texts = [line("everyone", i % 40) for i in range(500)] + [line(i % 1900, i % 7) for i in range(2000)]
    texts += [line("", 5)] * 20 + ["too,short", None, line("everyone", 3)]
    rows = [(f"f{i % 3}.csv", i + 2, text) for i, text in enumerate(texts)]
    rows += [("f1.csv", 1, line("header", 1)), *rows[::100], *rows[2500:2510], ("f0.csv", None, line(3, 3)), (None, 9000, line(7, 7))]
    expected = {}
    for name, number, text in rows:
        if number and number > 1 and text and text.count(",") == 11:
            expected.setdefault(text.split(",")[10] or (name, number), []).append((name or "", number, text))
    expected = {(*max(v), min((x[0] for x in v if x[0]), default=None), len(v), len({x[2] for x in v})) for v in expected.values()}
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = case_register(frame).collect()
    columns = ("notification_id", "age_years", "first_file", "n_lines", "n_versions")
    assert {(r.file_name or "", r.line_no, *(r[c] for c in columns)) for r in found} == {
        (name, number, text.split(",")[10], int(text.split(",")[6]), *counts) for name, number, text, *counts in expected
    }
    assert len(found) == len(expected)
    assert "Union" in case_register(frame)._jdf.queryExecution().toString()
    assert case_register(frame.limit(0)).count() == 0
