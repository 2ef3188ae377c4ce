"""Physical plans have the shape the design relies on."""

import re

from huescope.plans import images, search
from huescope.operators import search as S
from huescope.plans import inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_plan_shape(spark, small):
    # The job stores its result, so the plan is that of the search it runs.
    index, centers = search.corpus_index(spark, small)
    plan = _plan(S.search(inputs.queries(spark, small), index, centers))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    assert "FlatMapCoGroupsInArrow" in plan
    # Only the columns the search needs are read from the inputs.
    schemas = set(re.findall(r"ReadSchema: (struct<[^ ]*>)", plan))
    assert schemas == {"struct<seq:bigint,value:string>", "struct<value:string>"}


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(images.manifest_resolve(spark, small))
    # The file listing is joined on paths only; image bytes are never read.
    schemas = re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)
    assert "struct<path:string>" in schemas
    assert all("content" not in s for s in schemas)


def test_routing_has_no_shuffle_of_rows(spark, small):
    centers = inputs.centers(spark, small)
    routed = S.probes_for(inputs.corpus(spark, small).select(
        "features", *S.vector_key()), centers, 3)
    plan = _plan(routed)
    assert "MapInArrow" in plan
    assert "BroadcastNestedLoopJoin" not in plan
