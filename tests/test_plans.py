"""Physical plans: scoring stays in the JVM, top-k avoids a global sort, and
nested scans read only the fields they use."""

from itemsim.operators import activity_stats, similarity
from itemsim.plans import common


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_seed_scoring_has_no_python_or_global_sort(spark, tiny_dir):
    vectors = common.vectors(spark, tiny_dir)
    df = similarity.recommend(vectors, "Skyforge Arena")
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "Exchange rangepartitioning" not in plan


def test_nested_review_scan_is_pruned(spark, tiny_dir):
    df = activity_stats.review_stats_by_item(common.raw(spark, tiny_dir, common.USER_REVIEWS))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read, plan
    schema = read[0].split("ReadSchema:")[1]
    for used in ("item_id", "review", "posted", "recommend"):
        assert used in schema
    for unused in ("helpful", "funny", "last_edited", "user_url"):
        assert unused not in schema


def test_library_scan_reads_only_used_columns(spark, tiny_dir):
    df = activity_stats.owners_per_item(common.raw(spark, tiny_dir, common.USER_LIBRARIES))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0].split("ReadSchema:")[1]
    assert "item_name" not in schema and "account_id" not in schema and "user_url" not in schema
