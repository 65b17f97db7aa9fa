"""Each operator configured with its production parameters, callable as ``query(spark, data_dir)``.

A ``<NAME>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL,
limited to the columns that SQL can express. The tests compare the two results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.jaccard_join import cluster_near_duplicates
from tierline.llm.language_id import identify_languages, train_language_model
from tierline.llm.mixing import mix_sources
from tierline.llm.nearest import top_k_inner_products
from tierline.llm.packing import pack_documents
from tierline.llm.quality import calibrate, apply_quality_rules, measure_quality
from tierline.llm.substring_dedup import remove_repeated_passages
from tierline.llm.suffix_dedup import remove_repeated_strings
from tierline.llm.tokenizing import TextEncoder
from tierline.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tierline.sources.data_folder import DataFolder
from tierline.staging import materialize

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SPACING = 50

# Hostname keywords that indicate gambling, adult, pharmacy, spam and advertising sites.
_UNWANTED_HOST_WORDS = ("casino", "bets", "adult", "porn", "pills", "spam", "ads")

URL_RULES = (
    UrlRule.site(ALLOW, "org", "/"),
    UrlRule.site(BLOCK, "example.org", "/es/"),
    UrlRule.site(BLOCK, "example.org", "/en/1"),
    UrlRule.site(ALLOW, "com", "/fr/"),
    UrlRule.site(BLOCK, "com", "/de/"),
    *(
        UrlRule(BLOCK, f"*{before}{word}{after}**")
        for word in _UNWANTED_HOST_WORDS
        for before in ".-"
        for after in ".-"
    ),
)

_WORDS_SQL = r"""words AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages across documents; return word counts and a kept-text hash."""
    texts = _documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(texts, window=50)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_SQL},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next AS passage, count(*) OVER next AS length
    FROM placed
    WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (
    SELECT doc_id, place FROM windows WHERE length = 50
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        _documents(spark, data_dir), words=4, similarity=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to host keywords."""
    verdicts = apply_url_rules(DataFolder(spark, data_dir).read("pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(site, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, site || prefix AS rule,
    coalesce(verdict, if(
        regexp_matches(host, '(^|[.-])({"|".join(_UNWANTED_HOST_WORDS)})[.-]'), 'block', 'allow'
    )) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training."""
    documents = _documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents.filter(~is_held_out))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return byte and span counts and a kept-bytes hash."""
    texts = _documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_strings(texts, length=100)
    span_count = F.size("removed_spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by inner product."""
    vectors = DataFolder(spark, data_dir).read("embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return top_k_inner_products(queries, vectors, k=5, scale=256)


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % {QUERY_SPACING} = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's thresholds."""
    texts = _documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics = materialize(measure_quality(texts).drop("text"))
    verdicts = apply_quality_rules(
        metrics, calibrate(metrics, DataFolder(spark, data_dir).read("labels"))
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return verdicts.select("doc_id", *base_cols, "kept", "rejected_by")


QUALITY_MEASURES_SQL = rf"""
WITH {_WORDS_SQL},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
triples AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, place FROM triples WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(
        split(text, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
    FROM words)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    return mix_sources(
        _documents(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    ).usage()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each chunk's location and checksum."""
    chunks = pack_documents(
        _documents(spark, data_dir), TextEncoder.from_file(), capacity=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    location_cols = ["sequence_id", "offset"]
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *location_cols
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("documents")
