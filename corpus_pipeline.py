"""From raw documents to token ids for training: filter, remove near copies, mix the sources, encode.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the corpus directory. It consumes the
full output of the previous stage, and every stage except the last preserves its input columns, regardless
of their names. Null text is treated as empty, and empty input produces empty output. See the operators'
docstrings for how null and duplicate ids are handled.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orbitloom.llm import quality_rules, queries
from orbitloom.llm.bpe import BytePairEncoding
from orbitloom.llm.mixing import plan_mix
from orbitloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from orbitloom.llm.quality_classifier import drop_low_quality
from orbitloom.llm.tables import read_corpus_table
from orbitloom.llm.tokenizing import resolve_tokenizer_path
from orbitloom.session import build_session
from orbitloom.sources.scratch import IterationCheckpoint


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter with a quality classifier trained on the corpus's labelled documents. Keep all rows if there are none."""
    return drop_low_quality(
        docs, queries.train_corpus_quality_model(spark, sf_dir), queries.SCORE_THRESHOLD
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard quality policy. Texts under 50 words, including null and empty ones, are dropped."""
    return quality_rules.filter_by_policy(docs, quality_rules.STANDARD_POLICY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixing recipe, so each appears zero, one or two times."""
    return plan_mix(docs, queries.RECIPE).documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the ids and the decoded text."""
    tokenizer = BytePairEncoding(spark, resolve_tokenizer_path(queries.TOKENIZER))
    return queries.with_token_digests(tokenizer.encode(docs, with_decoded=True))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table.

    Each stage's output is written to the shared checkpoint directory and read back, so losing an executor
    recomputes only part of one stage. Each checkpoint is deleted once the next one is complete.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
