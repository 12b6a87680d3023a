"""Named queries that apply this subpackage's operators to whole tables of a folder.

Each function takes a session and a folder of Parquet tables (``documents``,
``labels``, ``pages``, ``benchmark``, ``conversations``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.char_ngrams import held_out
from folio.llm.chat import format_conversations
from folio.llm.decontamination import find_contamination
from folio.llm.katz import score_texts
from folio.llm.language_id import fit_languages, identify_language
from folio.llm.near_duplicates import near_duplicates
from folio.llm.packing import cut_pieces, pack_pieces
from folio.llm.search import build_index, search, text_queries
from folio.llm.secret_scan import find_secrets, secret_report
from folio.llm.simple8b import read_token_files, write_token_files
from folio.llm.storage import stored
from folio.llm.token_ids import id_encoder, tokenizer_path, with_token_ids
from folio.llm.toxicity import fit_toxicity, score_toxicity
from folio.llm.warc import plan_records, read_records, reassemble, write_archives
from folio.session import new_run_dir
from folio.sources.tables import read_table

# Ids that mark a document's end in packed sequences and in token-id files.
PACKED_END, STORED_END = 1, 2
SEQUENCE_LENGTH = 4096


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out("doc_id", 4)))
    found = identify_language(docs.select("doc_id", "text", held_out("doc_id", 4).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 4))
    found = score_toxicity(docs.select("doc_id", "text", held_out("doc_id", 4).alias("held_out")), fit_toxicity(docs, labels))
    return found.select("doc_id", "held_out", "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of at most 4096 token ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = cut_pieces(with_token_ids(docs, tokenizer_path(), PACKED_END), SEQUENCE_LENGTH)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests, SEQUENCE_LENGTH, ["doc_id", "piece"])


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files in id order and digest what the files give back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    path = new_run_dir(spark, "token-ids")
    write_token_files(ordered, path, id_encoder(spark, tokenizer_path(), STORED_END))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates by word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat turn with its repaired role and rendered text."""
    return format_conversations(read_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and digest each payload.

    A revisit has no payload of its own; its size is that of the payload it refers to.
    """
    path = new_run_dir(spark, "archives")
    write_archives(plan_records(read_table(spark, folder, "pages")), path)
    found = reassemble(read_records(spark, path)).select(
        "record_id",
        "page_id",
        F.length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.col("refers_to").alias("record_there"),
    )
    found = stored(found, "archived-pages")
    sizes = found.where("own_bytes is not null").select(
        F.col("record_id").alias("record_there"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("there")
    )
    return found.join(sizes, "record_there", "left").select(
        "page_id", F.coalesce("own_bytes", "there").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs, learn=~held_out("doc_id", 7))
    return scores.select(
        "doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the whole text of every twentieth document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = build_index(docs)
    return search(index, text_queries(docs.where("doc_id % 20 = 0"), index))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, among them parts that only count together."""
    return secret_report(find_secrets(read_table(spark, folder, "documents")))
