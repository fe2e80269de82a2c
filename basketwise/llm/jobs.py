"""Jobs that run each text operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.chat import format_chats
from basketwise.llm.embeddings import find_near_duplicate_vectors
from basketwise.llm.extraction import extract_main_text, fit_block_tree
from basketwise.llm.fingerprints import fingerprint
from basketwise.llm.jaccard import find_similar_groups
from basketwise.llm.labelled_pages import generate_labelled_pages
from basketwise.llm.packing import pack_documents, packed_sequences
from basketwise.llm.pii import find_personal_data
from basketwise.llm.records import read_records, write_records
from basketwise.llm.segmentation import sample_segmentations
from basketwise.llm.tables import read_table
from basketwise.llm.tokens import resolve_tokenizer_path
from basketwise.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from basketwise.sources.tables import Data
from basketwise.sources.workspace import output_folder

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE = "piece_bpe_32k.model"

_REPORTED_PII_KINDS = ("email", "ip", "card", "phone")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document chunk, with its token ids replaced by their CRC-32."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), payload=checksum
    )


def packing_plan(
    spark: SparkSession, data_dir: Data, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each chunk."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: Data, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the token ids of each sequence."""
    docs = read_table(spark, data_dir, "documents")
    return packed_sequences(
        pack_documents(docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    )


def formatted_chats(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Render all conversations with the instruction template and build assistant message masks."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def fingerprint_table(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Fingerprint every document so later versions can be compared without the full text."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def embedding_duplicates(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.9 and flag one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_record_export(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents' token ids as indexed binary records and read them back as checksums."""
    output_path = f"{output_folder(spark, output_dir)}/token_records"
    docs = read_table(spark, data_dir, "documents")
    write_records(
        docs, output_path, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), end_id
    )
    return (
        read_records(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def personal_data_report(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count emails, IP addresses, cards and phone numbers per document, and list all PII spans.

    ``spans`` is a comma-separated list of ``kind:start:end``. ``base_sha256`` is the digest of that
    list restricted to the four counted kinds, whose detection does not depend on context.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _REPORTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_REPORTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Group documents connected by Jaccard similarity >= 0.75 on five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )


def page_texts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Extract the main text of every web page."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    return extract_main_text(read_table(spark, data_dir, "pages"), tree).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: Data, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of every document and decode each to verify it."""
    docs = read_table(spark, data_dir, "documents")
    return sample_segmentations(
        docs, resolve_tokenizer_path(SENTENCEPIECE, tokenizer_dir), seed=seed
    )
