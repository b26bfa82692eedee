"""Query intent classification with Spark ML (multinomial naive Bayes over
hashed standard terms). Training aggregates per label across the cluster and
prediction is a vectorised transform, so both scale with the log."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import ngram_terms, standard_terms, strip_space

NUM_FEATURES = 1 << 18


def with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Features of a query: its standard terms plus character bigrams of the
    lower-cased, trimmed text (Chinese queries run words together and Latin
    words get glued, so bigrams carry the word pieces). Case and surrounding
    spaces of the text do not change them."""
    text = F.lower(strip_space(F.col(text_col)))
    empty = F.array().cast("array<string>")
    words = F.coalesce(standard_terms(text), empty)
    grams = F.coalesce(ngram_terms(text, 2, 2), empty)
    return df.withColumn("terms", F.concat(words, grams))


def train_intent_model(examples: DataFrame, text_col: str, labels_col: str, smoothing: float = 0.3):
    """Fit on rows with a label array: each distinct label is one training
    example of the row's terms. A (text, label) example repeated many times,
    as a crawler repeats its queries, counts once, so noisy repeats do not
    outvote the rest of the log."""
    rows = (
        with_terms(examples, text_col)
        .select("terms", F.explode(F.array_distinct(F.col(labels_col))).alias("label_text"))
        .where(F.col("label_text").isNotNull())
        .dropDuplicates(["terms", "label_text"])
    )
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label")
    return Pipeline(stages=[indexer, tf, nb]).fit(rows)


def predict_intent(model: PipelineModel, rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``label``: the most probable label seen in training."""
    indexer = model.stages[0]
    scored = model.stages[2].transform(model.stages[1].transform(with_terms(rows, text_col)))
    to_text = IndexToString(inputCol="prediction", outputCol="label", labels=indexer.labels)
    return to_text.transform(scored).drop("terms", "features", "rawPrediction", "probability", "prediction")
