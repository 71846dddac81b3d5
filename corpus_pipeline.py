"""From raw documents to token ids for training a language model.

Stages run in order, each on all that the one before it kept:

1. toxicity: documents that score as toxic go.
2. line dedup: lines that many documents share stay in the last of them only.
3. near-duplicates: of each group of nearly equal documents one stays.
4. mixing: documents are drawn so that sources, languages and topics meet
   their target shares of the tokens.
5. pieces: what is left is encoded with a SentencePiece model.

All but the last return the columns of ``documents``, whatever they are called.
Rows with null texts or labels pass through all stages as the stages' operators
define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import toxicity
from markbook.llm.jobs import table, tokenizer_file, toxicity_model
from markbook.llm.lines import without_shared_lines
from markbook.llm.mixing import with_mix, word_count
from markbook.llm.near_duplicates import near_duplicates
from markbook.llm.pieces import with_pieces
from markbook.llm.stages import stored
from markbook.llm.topics import with_topics


def apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns and ``text``, and all but the text in ``document``,
    where no operator's own columns can take their place."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    return docs.select(others, *needed, "text")


def together(parts: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, from what ``apart`` made of them."""
    return parts.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the threshold, by a model of the labelled ones."""
    model = toxicity_model(docs, table(spark, sf_dir, "labels"))
    return together(toxicity.with_toxicity(apart(docs), model).where(F.col("score") < toxicity.THRESHOLD), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that at least five of them share, and with
    ``n_chars`` of what is left."""
    cleaned = together(without_shared_lines(apart(docs, "doc_id")), docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles,
    the one with the smallest id. Repeated rows stay once; rows without an id
    stay if one of them would."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    # by id, so that what the join has dealt out needn't be dealt again
    known = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    unknown = (docs.where(F.col("doc_id").isNull())
                   .join(kept.where(F.col("doc_id").isNull()), docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi"))
    return known.select(docs.columns).unionByName(unknown.dropDuplicates(["text"]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their
    flattened shares of the words."""
    labelled = with_topics(apart(docs, "doc_id", "source", "lang").withColumn("tokens", word_count("text")))
    drawn = with_mix(labelled, ["source", "lang", "topic"], F.col("tokens"))
    return together(drawn.where("selected"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their pieces."""
    return with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
