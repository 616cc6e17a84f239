"""Predefined queries that each apply one corpus operator, with production settings, to a full corpus table.

Queries never modify the corpus. Any output files go to a new directory under the checkpoint directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2

from orbitloom.llm import quality_rules, warc
from orbitloom.llm.bpe import BytePairEncoding
from orbitloom.llm.content_archive import ContentArchive
from orbitloom.llm.embedding_duplicates import find_embedding_groups
from orbitloom.llm.mixing import MixConfig, cycling_weights, plan_mix
from orbitloom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from orbitloom.llm.quality_classifier import QualityModel, fit_quality_model
from orbitloom.llm.site_templates import extract_main_text, learn_templates
from orbitloom.llm.tables import read_corpus_table
from orbitloom.llm.token_files import read_token_files, write_token_files
from orbitloom.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from orbitloom.llm.toxicity import fit_toxicity_model
from orbitloom.sources.scratch import scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SCORE_THRESHOLD = 0.7
RECIPE = MixConfig(cycling_weights([5, 2, 1]), volume=1.5, max_epochs=2)


@dataclass(frozen=True)
class Holdout:
    """Train/holdout split for a column of `labels`. Holds out rows where `crc32(doc_id) % modulus == remainder`."""

    label: str
    modulus: int
    remainder: int

    def _held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return `doc_id` and `label` for the training split."""
        labels = read_corpus_table(spark, data_dir, "labels")
        return labels.filter(~self._held_out()).select(
            "doc_id", col(self.label).alias("label")
        )

    def report(self, scored: DataFrame) -> DataFrame:
        """Add `held_out` and `predicted` columns alongside `doc_id` and `score`."""
        predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
        other_columns = scored.drop("doc_id", "score").columns
        return scored.select(
            "doc_id",
            self._held_out().alias("held_out"),
            "score",
            predicted,
            *other_columns
        )


TOXICITY = Holdout("toxic", modulus=3, remainder=1)
QUALITY = Holdout("quality", modulus=4, remainder=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    scored = docs.select("doc_id", model.verdict(spark, col("text")).alias("verdict"))
    return TOXICITY.report(scored.select("doc_id", "verdict.*"))


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the training split of a corpus."""
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        QUALITY.training_labels(spark, data_dir),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    score = train_corpus_quality_model(spark, data_dir).score(col("text"))
    return QUALITY.report(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", score.alias("score")
        )
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    location = scratch_folder(spark, "tokens").location
    write_token_files(
        docs, location, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, export the archive as WARC files with revisit records, and list the exported pages."""
    folder = scratch_folder(spark, "crawl")
    records = warc.build_response_records(read_corpus_table(spark, data_dir, "pages"))
    archive = ContentArchive(spark, (folder / "archive").location).store(records)
    files = warc.write_warc(
        archive.deduplicated(min_payload_bytes=0), (folder / "export").location
    )
    return warc.list_pages(warc.read_warc(files))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and results under the base and standard policies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    results = quality_rules.apply_policy(
        quality_rules.write_quality_ledger(
            docs, scratch_folder(spark, "ledger").location
        )
    )
    base_failed = (~quality_rules.BASE_POLICY.keeps(col("failed_bits"))).alias(
        "base_failed"
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *metric_columns, base_failed, "kept", "failed_bits", "policy"
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the SHA-256 digests of `ids` and `decoded`, and the original `ids`."""
    return encoded.select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoding = BytePairEncoding(spark, resolve_tokenizer_path(TOKENIZER))
    return with_token_digests(encoding.encode(docs, with_decoded=True)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, learn_templates(pages))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_elements",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), RECIPE).usage()


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group at a cosine similarity threshold of 0.9."""
    return find_embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


QUERIES = (
    toxicity_scores,
    quality_scores,
    near_duplicate_texts,
    token_file_checksums,
    archived_pages,
    rule_verdicts,
    token_digests,
    page_texts,
    source_mix,
    near_duplicate_embeddings,
)
