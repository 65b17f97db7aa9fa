"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of input
tables. Every stage except the last preserves its input columns and keeps ``n_chars`` in sync with
the text. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers
from tierline.llm.jaccard_join import drop_near_duplicates
from tierline.llm.mixing import mix_sources
from tierline.llm.packing import pack_documents
from tierline.llm.quality import calibrate, apply_quality_rules, measure_quality
from tierline.llm.queries import SOURCE_WEIGHTS
from tierline.llm.suffix_dedup import remove_repeated_strings
from tierline.llm.tokenizing import TextEncoder
from tierline.session import build_session
from tierline.sources.data_folder import DataFolder
from tierline.staging import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality, using per-language cutoffs calibrated on the ``labels`` table.

    Null and empty texts are dropped. Each row is evaluated independently on its full text, so
    duplicate rows are preserved.
    """
    metrics_df = measure_quality(
        _select_with_row_struct(docs, "doc_id", "lang", "text")
    )
    calibration = calibrate(metrics_df, DataFolder(spark, sf_dir).read("labels"))
    return apply_quality_rules(metrics_df, calibration).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Clusters are the connected components of pairs with a Jaccard similarity of at least 0.8 over
    five-word shingles. Texts without words are all kept. Rows with a null id are dropped, and
    duplicate ids resolve to the maximum text value.
    """
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurs earlier in the corpus.

    Documents are kept even if they become empty, and null texts remain null. Rows with a null id
    are dropped, and duplicate ids resolve to the maximum text value.
    """
    deduped_df = remove_repeated_strings(
        _select_with_row_struct(docs, "doc_id", "text"), length=100
    )
    updated_df = deduped_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return _recompute_n_chars(updated_df.select("row.*"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same word count, cycling through source weights of 5, 2 and 1.

    A document appears once per epoch that samples it (at most three), trimmed to the sampled words.
    Texts without words and rows with a null id are dropped, and duplicate ids resolve to the
    maximum text value.
    """
    return _recompute_n_chars(
        mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with token ids and a CRC32.

    Every row is packed, including duplicates. A null or empty text yields only the separator token.
    """
    segments_df = pack_documents(docs, TextEncoder.from_file(), capacity=1024)
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = DataFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input from name collisions."""
    return docs.select(
        *columns, F.struct(*quote_identifiers(docs.columns)).alias("row")
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
