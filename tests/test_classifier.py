"""The intent classifier: held-out quality and invariance to case and spacing."""

from pyspark.sql import functions as F

from keyloom.operators.classify import predict_intent, train_intent_model
from keyloom.plans import query_log


def test_held_out_quality_and_outputs(spark, sf001):
    labels = query_log.intent_labels(spark, sf001)
    rows = query_log.requests(spark, sf001, "query", "intension").where(F.col("query").isNotNull())
    held = rows.where(F.col("intension").isNotNull() & (F.size("intension") > 0)).where(
        F.substring("request_id", -1, 1).isin("0", "1", "2")
    )
    joined = held.join(labels, "request_id")
    assert joined.count() == held.count()
    right = joined.where(F.array_contains("intension", F.col("label"))).count()
    assert right >= 0.7 * joined.count()
    unlabelled = rows.where(F.col("intension").isNull()).select("request_id")
    assert unlabelled.join(labels, "request_id", "left_anti").count() == 0
    assert labels.select("request_id").distinct().count() == labels.count()
    metrics = {r["label"]: r for r in query_log.intent_metrics(spark, sf001).collect()}
    assert sum(r["n_correct"] for r in metrics.values()) == right


def test_case_and_spaces_do_not_change_the_label(spark):
    # made-up labelled queries for the test
    train = spark.createDataFrame(
        [("天气 today", ["weather"]), ("明天天气", ["weather"]), ("外卖 餐厅", ["food"]), ("菜谱 recipe", ["food"])] * 3,
        "query string, intension array<string>",
    )
    model = train_intent_model(train, "query", "intension")
    probe = spark.createDataFrame(
        [(1, "Today 天气"), (2, "  TODAY 天气  "), (3, "菜谱 Recipe"), (4, "菜谱 RECIPE   ")], "k int, query string"
    )
    got = {r["k"]: r["label"] for r in predict_intent(model, probe, "query").collect()}
    assert got[1] == got[2] == "weather" and got[3] == got[4] == "food"
