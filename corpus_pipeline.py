"""Five-stage pipeline that turns a table of documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. The first four stages only filter rows and leave all
columns unchanged. Every stage accepts empty input and processes texts without truncation.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.llm.decontamination import drop_contaminated
from wavetally.llm.jaccard.join import drop_near_duplicates
from wavetally.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    NUM_SHARDS,
    fit_balanced_mixture,
    train_toxicity_model,
)
from wavetally.llm.sharding import assign_shards, write_shards
from wavetally.llm.toxicity import drop_toxic
from wavetally.session import build_session
from wavetally.sources.tables import read_table
from wavetally.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a classifier trained on `labels`. Null texts are treated as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (lowest ID), plus all rows with no ID or no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. Null is its own category."""
    return fit_balanced_mixture(docs).sample()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (`shard`, `slot`) pair, overwriting those columns if present."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages on a data folder and write the shards."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data), args.out)


if __name__ == "__main__":
    main()
