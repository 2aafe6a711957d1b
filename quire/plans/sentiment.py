"""Message sentiment: learn ``pos``/``neg`` from the body and score messages.

Training data are the distinct labeled message writes; the label is the
stored ``sent`` trimmed and lower-cased when it is ``pos`` or ``neg``.  Writes
whose ``batch_no`` is divisible by five are held out: their labels are never
used for training, and they are the rows scored by
:func:`message_sentiment_model`.

The model is a Spark ML pipeline: bodies are lower-cased and split on white
space only (``sick!`` and ``sick.`` stay different features), words and word
pairs are hashed together into one sparse vector, and a multinomial naive
Bayes model is fitted: one pass to count terms per label.  Everything runs distributed; the fitted pipeline is saved to the
shared folder so new messages can be scored later with :func:`score`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import storage
from quire.functions.text import WHITESPACE_CLASS
from quire.plans.messages import read_message_writes, sentiment_label

LABELS = ["neg", "pos"]
FEATURES = 1 << 18


def labeled_writes(writes: DataFrame) -> DataFrame:
    """Distinct writes with a ``pos``/``neg`` label, ``held_out`` flag and index."""
    distinct = writes.select("batch_no", "seq", "body", "sent").dropDuplicates(["batch_no", "seq"])
    labeled = distinct.withColumn("label_text", sentiment_label()).where(F.col("label_text").isNotNull())
    return labeled.select(
        "batch_no",
        "seq",
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        "label_text",
        (F.col("label_text") == "pos").cast("double").alias("label"),
        (F.col("batch_no") % 5 == 0).alias("held_out"),
    )


def sentiment_pipeline() -> Pipeline:
    tokens = RegexTokenizer(
        inputCol="body", outputCol="words", pattern=WHITESPACE_CLASS + "+", gaps=True, toLowercase=True
    )
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    terms = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    features = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES)
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    label_text = SQLTransformer(
        statement="SELECT *, CASE WHEN prediction = 1.0 THEN 'pos' ELSE 'neg' END AS predicted FROM __THIS__"
    )
    return Pipeline(stages=[tokens, pairs, terms, features, model, label_text])


def train(writes: DataFrame) -> PipelineModel:
    """Fit the pipeline on the labeled writes that are not held out."""
    data = labeled_writes(writes)
    return sentiment_pipeline().fit(data.where(~F.col("held_out")))


def score(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add ``predicted`` (``pos`` or ``neg``) to messages with a ``body`` column."""
    prepared = messages.withColumn("body", F.coalesce(F.col("body"), F.lit("")))
    return model.transform(prepared)


def message_sentiment_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on the labeled writes, save the model, score the held-out writes.

    ``PipelineModel.load(model_path)`` gets the model back for :func:`score`.
    Without a path it is saved in a new folder below the shared one.
    """
    writes = read_message_writes(spark, folder)
    model = train(writes)
    model.write().save(model_path or storage.fresh_folder(spark, "sentiment-model", lasting=True))
    held_out = labeled_writes(writes).where(F.col("held_out"))
    return score(model, held_out.drop("label")).select("batch_no", "seq", "predicted")
