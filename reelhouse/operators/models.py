"""Genre models: predict a title's primary genre from its type and synopsis.

One Spark ML pipeline per title type (hashed term counts, IDF weights,
multinomial naive Bayes), so a model can only ever predict a genre seen in
training for that type.  Training and scoring are distributed Spark jobs;
fitted pipelines are saved so later jobs can score without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import strip_ws
from reelhouse.functions.text import terms
from reelhouse.operators.cleaning import TITLE_TYPES


def labelled_rows(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Rows a genre model can learn from: exact type, id, synopsis and a non-blank genre."""
    label = strip_ws("genre")
    return clean.where(
        F.col("type").isin(*types)
        & F.col("show_id").isNotNull()
        & F.col("description").isNotNull()
        & F.coalesce(label != "", F.lit(False))
    ).withColumn("label_genre", label)


def is_holdout(show_id: F.Column | str = "show_id") -> F.Column:
    """Held-out rows: the digits of the id, read as a number, end in 0."""
    digits = F.regexp_replace(F.col(show_id) if isinstance(show_id, str) else show_id, "[^0-9]", "")
    return F.coalesce((digits != "") & digits.endswith("0"), F.lit(False))


def _pipeline(num_features: int, smoothing: float) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_genre", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def fit_genre_models(
    train: DataFrame,
    types: tuple[str, ...] = TITLE_TYPES,
    num_features: int = 1 << 18,
    smoothing: float = 0.1,
) -> dict[str, PipelineModel]:
    """One fitted pipeline per title type that has training rows."""
    with_terms = train.withColumn("terms", terms("description"))
    taught = {row["type"] for row in train.where(F.col("type").isin(*types)).select("type").distinct().collect()}
    return {
        t: _pipeline(num_features, smoothing).fit(with_terms.where(F.col("type") == t)) for t in types if t in taught
    }


def predict_genres(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_genre`` from the model of each row's type; types without a model are left out."""
    scored = rows.where(F.lit(False)).withColumn("predicted_genre", F.lit(None).cast("string"))
    with_terms = rows.withColumn("terms", terms("description"))
    for t, model in models.items():
        labels = model.stages[0].labelsArray[0]
        part = model.transform(with_terms.where(F.col("type") == t))
        part = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=labels).transform(part)
        scored = scored.unionByName(part.select(*rows.columns, "predicted_genre"))
    return scored


def save_models(models: dict[str, PipelineModel], folder: str) -> None:
    """Save each type's fitted pipeline under ``folder``, replacing earlier ones."""
    for t, model in models.items():
        model.write().overwrite().save(f"{folder}/{_slug(t)}")


def load_models(folder: str, types: tuple[str, ...] = TITLE_TYPES) -> dict[str, PipelineModel]:
    """Load the pipelines saved by :func:`save_models`."""
    return {t: PipelineModel.load(f"{folder}/{_slug(t)}") for t in types}


def _slug(title_type: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in title_type.lower())
