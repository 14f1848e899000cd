"""Train a quality classifier on a bounded sample of labelled texts and score a full corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    xxhash64,
)

from scrubline.llm.kernels import arrays, subword_model
from scrubline.llm.kernels.subword_model import SubwordModel
from scrubline.llm.runtime import prepare_workers, scratch_tables


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = 4000,
    max_bytes: int = 32 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> pa.Table:
    """Sample up to ``max_examples`` untruncated texts, totalling at most ``max_bytes``.

    The result has ``text`` and ``label`` columns. Labelled ids in ``docs`` are selected in hash
    order, so the sample is independent of partitioning, and selection shuffles only the id column.
    Null ids and labels other than 0 and 1 are ignored. Conflicting labels are resolved by majority
    vote, with ties going to 1. If an id has several texts, the one with the smallest hash is used.
    Null text is treated as empty.
    """
    texts = docs.select(id_column, coalesce(text_column, lit(""))).toDF("id", "text")
    labelled_ids = labels.select(id_column, col(label_column).cast("double")).toDF(
        "id", "label"
    )
    labelled_ids = (
        labelled_ids.filter("label IN (0, 1)")
        .groupBy("id")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .withColumn("turn", xxhash64("id"))
    )
    with scratch_tables(docs.sparkSession) as store:
        sampled_ids = store(labelled_ids.orderBy("turn", "id").limit(max_examples))
        examples = store(
            texts.join(broadcast(sampled_ids), "id")
            .filter(octet_length("text") <= max_bytes)
            .groupBy("turn", "id", "label")
            .agg(min_by("text", xxhash64("text")).alias("text"))
        )
        sizes = examples.select("turn", octet_length("text").alias("size")).toArrow()
        sizes = sizes.sort_by("turn")
        over_limit_hashes = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_bytes
        ]
        if len(over_limit_hashes):
            examples = examples.filter(col("turn") < int(over_limit_hashes[0]))
        sample = examples.toArrow().sort_by(
            [("turn", "ascending"), ("id", "ascending")]
        )
    return sample.select(["text", "label"])


def train_classifier(
    sample: pa.Table,
    bucket_bits: int = 19,
    dimensions: int = 8,
    epochs: int = 4,
    learning_rate: float = 6.0,
    seed: int = 0,
) -> SubwordModel:
    """Train a classifier with hashed word, word bigram and character n-gram embeddings.

    ``sample`` is the output of :func:`sample_labelled_texts`. Small samples get extra epochs to
    ensure enough training steps. With an empty sample, the model scores every text 0.5.
    """
    min_steps = 4000
    epochs = max(epochs, min_steps // max(len(sample), 1))
    texts = arrays.to_single_array(sample["text"])
    labels = sample["label"].to_numpy()
    return subword_model.fit(
        texts, labels, bucket_bits, dimensions, epochs, learning_rate, seed
    )


def quality_score(spark: SparkSession, model: SubwordModel, text: Column) -> Column:
    """Return the predicted probability of label 1, using the full text as the only input.

    Null, empty and blank texts are scored from the model's bias alone. Identical texts get the same
    score. The broadcast has a fixed size of one value per bucket, and no shuffle is needed.
    """
    scorer_bc = prepare_workers(spark).sparkContext.broadcast(model.scorer())

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scorer_bc.value.score(texts))

    return score(text)
