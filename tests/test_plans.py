"""Plan checks: the core jobs stay in the JVM and never pull raw rows into
one task."""

import re

import pytest

from reelscope.plans import catalog, inputs, reports


def _tree(plan: str):
    """(depth, text) per operator line of a physical plan string."""
    nodes = []
    for line in plan.splitlines():
        m = re.match(r"^([\s:|+-]*)([A-Z][A-Za-z]+.*)$", line)
        if m:
            nodes.append((len(m.group(1)), m.group(2)))
    return nodes


def _single_partition_inputs(plan: str):
    """For each single-partition exchange, the operators below it down to the
    next exchange or scan."""
    nodes = _tree(plan)
    out = []
    for i, (depth, text) in enumerate(nodes):
        if text.startswith("Exchange SinglePartition"):
            below = []
            for d, t in nodes[i + 1:]:
                if d <= depth:
                    break
                below.append(t)
                if t.startswith(("Exchange", "FileScan", "Scan")):
                    break
            out.append(below)
    return out


JOBS = {
    "read_block_ratings": lambda s, d: inputs.block_ratings(s, d),
    "avg_ratings": lambda s, d: inputs.avg_ratings(s, d),
    "unified": lambda s, d: inputs.unified(s, d),
    "catalog_overlap": lambda s, d: catalog.catalog_overlap(s, d),
    "title_match_report": lambda s, d: reports.title_match_report(s, d),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_raw_rows_in_one_task(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.01")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "EvalPython" not in plan and "ArrowEval" not in plan
    for below in _single_partition_inputs(plan):
        # A single-task step may only see an aggregated (small) table.
        assert any(t.startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate", "Scan ExistingRDD"))
                   for t in below), below


def test_scans_prune_columns(spark, data_root):
    df = inputs.review_ratings(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<product_title:string,star_rating:string>"


def test_check_catches_a_global_window(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    lines = inputs.dump_lines(spark, f"{data_root}/sf0.01")
    bad = lines.withColumn("n", F.row_number().over(Window.orderBy("file_name", "line_no")))
    bad.write.format("noop").mode("overwrite").save()
    plan = bad._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    found = _single_partition_inputs(plan)
    assert found and not any(
        t.startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate")) for below in found for t in below
    )
