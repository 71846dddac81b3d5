"""Topics of texts: clusters of hashed word frequencies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.stages import stored


def with_topics(documents: DataFrame, text_column: str = "text", topics: int = 8, features: int = 512,
                keep_text: bool = True) -> DataFrame:
    """``documents`` with the column ``topic``, 0 to ``topics`` - 1, which is
    replaced if it exists, and without the texts if not ``keep_text``. The
    clusters are fitted on all texts, each as often as it occurs. Null and empty
    texts have a topic too. Texts are read once; their word counts are stored."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c != "topic" and (keep_text or c != text_column)]
    if documents.isEmpty():
        return documents.select(*kept, F.lit(0).alias("topic"))
    words = F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"\s+")
    rows = documents.select(F.struct(*kept).alias("document"), words.alias("words"))
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=features).transform(rows)
    scaled = Normalizer(inputCol="counts", outputCol="features").transform(
        stored(counted.select("document", "counts"), "topic-features"))
    model = KMeans(k=topics, seed=1, maxIter=10, predictionCol="topic").fit(scaled.select("features"))
    return model.transform(scaled).select("document.*", "topic")
