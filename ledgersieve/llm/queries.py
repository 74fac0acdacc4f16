"""Queries that run the operators with production settings on the standard tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, regexp_extract, size

from ledgersieve.llm.decontamination import find_contamination
from ledgersieve.llm.jaccard_join import cluster_by_jaccard
from ledgersieve.llm.language_id import identify_languages, train_language_model
from ledgersieve.llm.neighbours import VectorIndex
from ledgersieve.llm.packing import pack_chunks, tokenize_and_chunk
from ledgersieve.llm.sharding import assign_shards
from ledgersieve.llm.substring_dedup import remove_repeated_passages
from ledgersieve.llm.suffix_dedup import remove_repeated_bytes
from ledgersieve.llm.token_store import read_token_store, write_token_store
from ledgersieve.llm.tokenizing import resolve_tokenizer_path
from ledgersieve.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    with_host_and_path,
)
from ledgersieve.queries.tables import load
from ledgersieve.sources.storage import scratch_folder

EOS_TOKEN_ID = 2
MAX_SEQUENCE_TOKENS = 1024
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# DuckDB SQL equivalent of the rule-matching step in url_verdicts.
URL_RULE_MATCHES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the label purity of its path template.

    A page whose path ends in the id of a labelled document inherits that document's label.
    """
    path_doc_id = regexp_extract("path", r"/([0-9]+)(?:/|\.\w+)?$", 1).try_cast("long")
    pages = with_host_and_path(
        load(spark, data_dir, "pages").select("page_id", "url")
    ).withColumn("doc_id", path_doc_id)
    labels = (
        load(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(expr("bool_or(quality = 0 OR toxic = 1) AS bad"))
    )
    pages_with_id = pages.filter("doc_id IS NOT NULL").join(labels, "doc_id", "left")
    return classify_urls(
        pages_with_id.unionByName(
            pages.filter("doc_id IS NULL"), allowMissingColumns=True
        ),
        URL_RULES,
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to an entropy-coded token store, then read back each one's offset, length and checksum."""
    store_path = scratch_folder(spark, "tokens")
    write_token_store(
        load(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    return read_token_store(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return counts and a checksum for each document."""
    deduplicated = remove_repeated_bytes(load(spark, data_dir, "documents"), length=100)
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names or units."""
    return find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% holdout set."""
    documents = load(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    predictions = predictions.withColumns(
        {"held_out": is_held_out(), "n_spans": size("spans")}
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "n_spans")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and return counts and a checksum for each document."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir, "documents"), length=50
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating duplicate texts."""
    assignments = assign_shards(
        load(spark, data_dir, "documents"), shards=16
    ).withColumn("law", lit("bytes"))
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is a multiple of 50, with the calibrated recall."""
    embeddings = load(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    visits, recall = index.calibrate(queries, k=5)
    return index.search(queries, k=5, visits=visits).withColumn(
        "calibrated_recall", lit(recall)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return sequence_layout(load(spark, data_dir, "documents"))


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack documents with the production settings, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_chunk(
        documents,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        MAX_SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_TOKENS
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
