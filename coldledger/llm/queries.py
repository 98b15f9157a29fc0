"""The corpus jobs: each reads its table, applies one operator, and returns a result row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.llm.backoff_scoring import score_documents
from coldledger.llm.decontamination import find_items
from coldledger.llm.language_id import fit_languages, identify_languages
from coldledger.llm.mixing import by_length, cyclic_weights, mix_sources, word_count
from coldledger.llm.partition_search import search
from coldledger.llm.repeat_removal import remove_repeats
from coldledger.llm.secret_scan import PATTERN_KINDS, of_kinds, scan_secrets, spans_text
from coldledger.llm.sharding import assign_shards, number_slots
from coldledger.llm.simhash_dedup import near_duplicates
from coldledger.llm.spelling_variants import count_words, group_variants
from coldledger.llm.tables import saved, table
from coldledger.llm.url_filter import Rule, judge_urls
from coldledger.llm.vector_codes import encode_vectors, learn_codebooks
from coldledger.llm.vector_dedup import link_vectors

# Hosts and paths that are decided before any vocabulary.
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Weights of the sources, in order and repeating.
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 24
# Vectors with this cosine are near copies.
COPY_COSINE = 0.98
# One document in five is held out from what language identification learns.
FOLDS = 5


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    docs = table(spark, folder, "documents")
    size = word_count(F.col("text"))
    mixed = mix_sources(docs, size, cyclic_weights(docs, "source", SOURCE_WEIGHTS), prefer=by_length(size))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.sha2(spans_text(of_kinds(F.col("secrets"), PATTERN_KINDS)), 256)
    counts = [F.size(of_kinds(F.col("secrets"), (k,))).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS]
    return found.select("doc_id", *counts, base.alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 50-byte strings that an earlier one holds."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of each."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def held_out(id_column: str = "doc_id"):
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't held out."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the rest of the corpus makes the words of each document."""
    return score_documents(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = number_slots(assign_shards(docs, "doc_id", SHARDS), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule or terms that decide it."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules=URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies of each vector under the same label: their number, and the group they form."""
    return link_vectors(table(spark, folder, "embeddings"), COPY_COSINE)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as four codebook entries, with the error this makes, also summed by label."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    coded = saved(encode_vectors(vectors, books).select("vec_id", "label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    pairs = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(pairs, "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(books.text()).cast("binary"), 256).alias("codebooks_sha256"),
    )


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words that occur more than once, with the usual spelling of those that look mistyped."""
    words = count_words(table(spark, folder, "documents"))
    return group_variants(words.where("n >= 2")).select("word", "form", "root", "n", "n_near", "form_n")
