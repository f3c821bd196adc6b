"""Entry points that apply the text operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.alignment import LINK_BYTES, align_tokenizers, link_support
from matchform.llm.byte_pairs import token_bytes, token_ids
from matchform.llm.centroids import cluster_vectors, whole_components
from matchform.llm.common import staged, text_or_empty, word_count
from matchform.llm.exact_dedup import mark_duplicates
from matchform.llm.mixing import mix_documents
from matchform.llm.nearest import scaled, top_inner_products
from matchform.llm.ngram_quality import quality_scores
from matchform.llm.packing import cut_pieces, document_ids, pack_pieces
from matchform.llm.repeated_text import remove_repeats
from matchform.llm.secret_scan import scan_secrets, spans_text
from matchform.llm.sharding import balanced_shards, text_link
from matchform.llm.simhash import near_duplicates
from matchform.sources.tables import read_table

MIX_WEIGHTS = (5.0, 2.0, 1.0)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, their digest, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    kinds = ("assign", "access", "hex")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (found.withColumn("base", base).select(
        "doc_id", *[count(k) for k in kinds],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("words")), "document-words")
    mixed = mix_documents(sized, F.col("words"), MIX_WEIGHTS, keep=["doc_id"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", token_ids(spark, "text").alias("ids"))
    decoded = encoded.withColumn("decoded", token_bytes(spark, "ids"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row of its equal texts stays."""
    marked = mark_duplicates(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return marked.select("doc_id", "duplicate.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("near.fingerprint"), 16, "0")).alias("fingerprint"), "near.component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with equal row counts that keep copies of a text together."""
    docs = read_table(spark, data_dir, "documents")
    text = text_or_empty("text")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        text_link("text").alias("link"))
    placed = balanced_shards(sized, F.col("link"), keep=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.shard", "place.slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, vector=scaled("embedding", 64.0))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of good documents, and whether it is accepted."""
    return quality_scores(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document and leaves of it."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every 64-component vector among eight, with its distance and the clusters' sums."""
    vectors = read_table(spark, data_dir, "embeddings")
    assigned, centroids = cluster_vectors(vectors, whole_components("embedding", 1024.0, 64))
    total = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # over one row per centroid
    centroids = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(total).alias("inertia"),
                                 F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies cut every document: common cuts, and links with how often their ids are linked in all documents."""
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"), ["doc_id"])
    aligned = staged(aligned.select("kept.doc_id", "n_a", "n_b", "n_shared", "links", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")),
                     "token-links")
    n_links = (F.octet_length("links") / LINK_BYTES).cast("long")
    # Every group ends with one link, since both sides' last tokens end there.
    return aligned.withColumn("support", link_support(aligned)).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "support.n_best", "support.count_sum", "groups_sha256", "n_shared")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or of its pieces, in training sequences of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", document_ids(spark, "text").alias("ids"))
    pieces = docs.select("doc_id", F.inline(cut_pieces("ids"))).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    packed = pack_pieces(staged(pieces, "document-pieces"), ["doc_id", "piece"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
