"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each classifier sees the words of a text and the
probabilities of all earlier categories. For training, those come from models that have not seen the
document (out-of-fold predictions), so a later classifier learns how far to trust an earlier one on new texts.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.tables import documents, stored
from clickfunnel.sources import tables


@dataclass
class CategoryChain:
    """Fitted steps that turn a text into one probability for each category, in order."""

    categories: list[str]
    words: PipelineModel
    links: list[PipelineModel]


def _probability(name: str) -> str:
    return f"{name}_probability"


def _second(chances: str) -> Column:
    return vector_to_array(chances)[1]


def _length() -> Column:
    return F.log1p(F.size("words").cast("double")).alias("length")


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 20_000, folds: int = 3, least_chance: float = 0.05
) -> CategoryChain | None:
    """Train on the texts of about ``sample_rows`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a 0 or 1 for each of ``categories``. Labels
    are sampled by a hash of the id and then looked up in one scan of the texts, which stay where they are.
    Rows with a null text or label are skipped. Equal texts share a fold. The classifiers use the words whose
    difference between the classes of a category is no accident: a single word chosen by chance has probability
    ``least_chance``. The length of the text is an input too. A category needs both classes; without them there is no
    chain and the result is ``None``.
    """
    usable = labels.select("doc_id", *[F.col(x).cast("double").alias(x) for x in categories]).na.drop()
    share = sample_rows / max(usable.count(), sample_rows)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample's size bounds what is broadcast.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").drop("doc_id")
    sample = stored(sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds))), "labelled-sample")
    if any(sample.select(x).distinct().count() < 2 for x in categories):
        return None

    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+")
    counts = CountVectorizer(inputCol="words", outputCol="counts", binary=True, minDF=3, vocabSize=1 << 16)
    words = PipelineModel([tokens, counts.fit(tokens.transform(sample))])
    rows = words.transform(sample).select("counts", _length(), "fold", *categories).persist()
    links, earlier = [], []
    for name in categories:
        telling = UnivariateFeatureSelector(featuresCol="counts", outputCol="telling", labelCol=name, selectionMode="fwe")
        telling = telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(least_chance).fit(rows)
        inputs = VectorAssembler(inputCols=["telling", "length", *earlier], outputCol="inputs")
        regression = LogisticRegression(
            featuresCol="inputs", labelCol=name, probabilityCol="chances", regParam=1e-5, maxIter=100, standardization=False
        )
        ready = inputs.transform(telling.transform(rows))
        links.append(PipelineModel([telling, inputs, regression.fit(ready)]))
        if name != categories[-1]:
            unseen = [regression.fit(ready.where(F.col("fold") != x)).transform(ready.where(F.col("fold") == x)) for x in range(folds)]
            rows = unseen[0]
            for more in unseen[1:]:
                rows = rows.union(more)
            earlier.append(_probability(name))
            rows = rows.withColumn(earlier[-1], _second("chances")).select("counts", "length", "fold", *categories, *earlier).persist()
    return CategoryChain(categories, words, links)


def predict_chain(docs: DataFrame, chain: CategoryChain | None, categories: list[str]) -> DataFrame:
    """Probability of every category for each row: ``doc_id`` and ``<category>_probability``.

    Null and empty texts are judged by no word, so they get the share of an average text. Without a chain
    all probabilities are null. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names = [_probability(x) for x in categories]
    if chain is None:
        return docs.select("doc_id", *[F.lit(None).cast("double").alias(x) for x in names])
    found = chain.words.transform(docs).select("doc_id", "counts", _length())
    for i, link in enumerate(chain.links):
        found = link.transform(found).withColumn(names[i], _second("chances")).select("doc_id", "counts", "length", *names[: i + 1])
    return found.select("doc_id", *names)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the stored documents, judged after their quality, learned from the stored labels."""
    categories = ["quality", "toxic"]
    docs = documents(spark, folder).select("doc_id", "text")
    labels = tables.table(spark, folder, "labels").select("doc_id", *categories)
    chain = fit_chain(docs, labels, categories)
    found = predict_chain(docs, chain, categories)
    return found.withColumn("toxic", F.coalesce(F.col("toxic_probability") >= 0.5, F.lit(False)))
