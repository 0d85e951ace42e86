"""From raw documents to training batches, one stage after the other.

Run it with ``python corpus_pipeline.py DATA_DIR``; the folder holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm.corpus import read_corpus
from trendlens.llm.decontamination import without_benchmark
from trendlens.llm.line_dedup import without_passages
from trendlens.llm.packing import pack_stage
from trendlens.llm.quality import good_documents
from trendlens.llm.simhash import one_of_each_group
from trendlens.session import run_folder

#: Each stage gets what the one before kept: documents first, training batches from the last.
STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_passages),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the training batches.

    Every stage's result is written as Parquet to the shared folder, so a lost
    executor never sets the pipeline back by more than one stage.
    """
    folder = run_folder(spark, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).show()
