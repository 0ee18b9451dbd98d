"""Join documents with their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlake.llm.batches import readable
from marketlake.operators.lookup import broadcast_if_small


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents whose ``label_col`` is 0 or 1.

    Labels are deduplicated. Labels with a null id and conflicting labels are dropped.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    doc_labels = int_labels.filter("label IN (0, 1)").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = broadcast_if_small(
        doc_labels.filter("label = highest").drop("highest")
    )
    examples = docs.select("doc_id", "text").join(consistent_labels, "doc_id")
    return examples.withColumn("text", readable("text"))
