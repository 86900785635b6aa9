from pyspark.sql import functions as F
from inboxlens.plans import jobs


def test_subject_lines_one_per_campaign(spark, odd):
    out = jobs.generate_subject_lines(spark, odd)
    camps = spark.read.parquet(f"{odd}/compaigns.parquet")
    assert out.count() == camps.count() == out.select("compaign_id").distinct().count()
    assert out.where(F.col("subject_line").isNull() | F.col("subject_line").contains("\n")).count() == 0
    again = jobs.generate_subject_lines(spark, odd)
    assert out.exceptAll(again).count() == 0


def test_feedback_text_keeps_every_row(spark, odd):
    src = spark.read.parquet(f"{odd}/feedbacks.parquet")
    out = jobs.generate_feedback_text(spark, odd)
    assert out.count() == src.count()
    assert out.where(F.col("feedbacks").isNull()).count() == 0
    assert out.select("compaign_id", "contact_id").exceptAll(src.select("compaign_id", "contact_id")).count() == 0
