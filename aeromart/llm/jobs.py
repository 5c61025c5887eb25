"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm import (
    decontamination,
    embedding_duplicates,
    near_duplicates,
    packing,
    sharding,
    toxicity,
    warc,
)
from aeromart.llm.main_text import with_main_text
from aeromart.llm.minhash import MinHash
from aeromart.llm.surrogates import replace_personal_data
from aeromart.llm.toxicity_training import fit_toxicity
from aeromart.sources.scratch import new_scratch_path

SHARD_LAYOUT = sharding.ShardLayout(24, ("lang", "source", "n_chars"))

# Hold out the labels of 20% of the documents from training so they can be used to evaluate the toxicity model.
_HOLDOUT_FILTER = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {_HOLDOUT_FILTER}"
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk to a position in a 2048-token sequence, with a checksum of its token ids."""
    chunks = packing.tokenize_and_split(docs)
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (same label, cosine similarity of at least 0.98) and its duplicate group."""
    return embedding_duplicates.embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def pseudonymise_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace the PII in each document with surrogate values and count the replacements."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least 80% of a benchmark item's five-word shingles, and list the leaked items."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_leaks(docs, benchmark_items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("leaks.containment")).alias("containment"),
        "leaks",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard similarity threshold of 0.85."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(similarity=0.85)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    output_path = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), output_path)
    records = warc.read_archive(spark, output_path, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to 24 shards of equal row count, clustered by language, source and length.

    Returns one row per document. `size` is the text length in bytes plus 8 for the id, and `law` is the balancing
    criterion. `grown_shard` is always null because adding a shard would shift every shard boundary.
    """
    output_path = output_dir or new_scratch_path(spark, "shards")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(
        read_table(spark, data_dir, "documents"), output_path, SHARD_LAYOUT
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passages."""
    scored = toxicity.with_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        F.expr(_HOLDOUT_FILTER).alias("held_out"),
        "score",
        predicted,
        "passages",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = with_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


JOBS = (
    group_similar_embeddings,
    pseudonymise_documents,
    find_benchmark_leaks,
    group_similar_documents,
    archive_pages,
    shard_documents,
    pack_documents,
    score_toxicity,
    extract_articles,
)
