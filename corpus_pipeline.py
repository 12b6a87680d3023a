"""Turn a folder's ``documents`` into packed training sequences, one written stage at a time.

Toxic documents go first, then those in no known language, then all but one of
each class of near-duplicates, then documents that contain a benchmark item.
The rest is laid out in sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.decontamination import find_contamination
from folio.llm.language_id import fit_languages, identify_language
from folio.llm.near_duplicates import linked_rows
from folio.llm.packing import cut_pieces, pack_pieces
from folio.llm.queries import PACKED_END, SEQUENCE_LENGTH
from folio.llm.storage import free_name, numbered, stored
from folio.llm.token_ids import tokenizer_path, with_token_ids
from folio.llm.toxicity import fit_toxicity, score_toxicity
from folio.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier, trained on all labels, does not flag."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are near enough to a language learned from the labelled ones."""
    return identify_language(docs, fit_languages(docs)).where("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    row = free_name(docs)
    rows = numbered(docs, row)
    compared = rows.select(F.col(row).alias("id"), F.col("doc_id").alias("key"), "text")
    repeated = linked_rows(compared).where("id <> first").select(F.col("id").alias(row))
    return rows.join(repeated, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no benchmark item is found."""
    row = free_name(docs)
    rows = numbered(docs, row)
    found = find_contamination(rows.select(row, "text"), read_table(spark, sf_dir, "benchmark"), key=row)
    return rows.join(found.select(row).distinct(), row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out every remaining document's token ids in sequences: which piece goes where."""
    pieces = cut_pieces(with_token_ids(docs.select("doc_id", "text"), tokenizer_path(), PACKED_END), SEQUENCE_LENGTH)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH, ["doc_id", "piece"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to all documents of a folder; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
