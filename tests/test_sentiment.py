"""The sentiment model scores held-out messages well enough."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quire import storage
from quire.plans import messages, sentiment


def test_held_out_accuracy_and_saved_model(spark, sf001):
    writes = messages.read_message_writes(spark, sf001)
    predicted = sentiment.message_sentiment_model(spark, sf001)
    truth = sentiment.labeled_writes(writes).where("held_out")
    joined = predicted.join(truth, ["batch_no", "seq"])
    assert joined.count() == truth.count() == predicted.count()
    accuracy = joined.agg(F.avg((F.col("predicted") == F.col("label_text")).cast("double"))).first()[0]
    assert accuracy >= 0.75
    # Held-out labels are never seen in training.
    train_keys = sentiment.labeled_writes(writes).where(~F.col("held_out")).select("batch_no", "seq")
    assert train_keys.join(truth, ["batch_no", "seq"]).count() == 0


def test_model_round_trip(spark, sf001):
    writes = messages.read_message_writes(spark, sf001)
    model = sentiment.train(writes)
    path = storage.fresh_folder(spark, "sentiment-test")
    model.write().save(path)
    again = PipelineModel.load(path)
    sample = sentiment.labeled_writes(writes).where("held_out").drop("label")
    a = sentiment.score(model, sample).select("batch_no", "seq", "predicted")
    b = sentiment.score(again, sample).select("batch_no", "seq", "predicted")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_the_saved_model_scores_new_messages(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    scored = sentiment.message_sentiment_model(spark, sf001, path).count()
    writes = sentiment.read_message_writes(spark, sf001)
    again = sentiment.score(PipelineModel.load(path), writes.select("body"))
    assert 0 < scored < again.count() and {r[0] for r in again.select("predicted").distinct().collect()} <= {"pos", "neg"}
