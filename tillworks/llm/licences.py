"""Licence detection by canonical text digest, using only built-in Spark functions.

Normalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list markers, copyright
lines, the holder's name within a disclaimer and differences between equivalent spellings. Any other change, even a
single word, produces a different digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
)

from tillworks.llm.licence_texts import DIGESTS, get_built_in_licences
from tillworks.operators.lookup import lookup
from tillworks.scratch import measure

# Matches a copyright line and an optional "all rights reserved" after it. "Copyright" must be followed by a symbol, a
# year or a placeholder, since lines in the licence body may also begin with that word.
COPYRIGHT_LINE = (
    r"(?:copyright:?[ \t]*+(?:\(c\)|©|\d{4}|[\[<{])|©|c\)[ \t]*+(?:\d{4}|copyright))[^\n]*+"
    r"(?:\n\W{0,40}all rights reserved)?"
)
LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
IGNORED_AT_LINE_START = rf"\n[^\n\p{{L}}\p{{N}}©]*+(?:{COPYRIGHT_LINE}|{LIST_MARKER})"

# Spelling variants, as stems, mapped to their canonical form.
SPELLING_REPLACEMENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Equivalent phrases, matched after spaces are removed, including across a line break.
PHRASE_REPLACEMENTS = {
    "copyrightowner": "copyrightholder",
    "copyright\nowner": "copyright\nholder",
}

# The normalised prefix and suffix around each copyright holder name, and the maximum length of that name.
HOLDER_FIELDS = {
    "neitherthename": "contributorsmaybeused",
    "thissoftwareisprovidedby": "asisandany",
    "innoeventshall": "beliable",
}
MAX_HOLDER_LENGTH = 120


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match ``docs`` (doc_id, text) against ``catalogue`` (licence, text), which defaults to the built-in licences.

    Returns each document's canonical ``digest``, the ``licence`` matching its full text (null if none, the smallest
    identifier if several match), and ``notices``, the sorted licences matching whole lines. Partial matches are not
    reported. Text that is null or empty after normalisation gets the empty string's digest and no licence. Rows are
    deduplicated by id and digest, and a null id is treated as a regular id. Other columns are ignored.
    """
    known_digests = (
        _load_built_in_digests(docs.sparkSession)
        if catalogue is None
        else _build_digest_lookup(catalogue)
    )
    valid_digests = known_digests.filter(
        col("unit") != _compute_digest(lit(""))
    ).dropna()
    digest_lookup = measure(
        valid_digests.groupBy("unit").agg(F.min("licence").alias("licence"))
    )

    normalized = docs.select("doc_id", _normalize_lines(col("text")).alias("lines"))
    hashed = normalized.withColumn("digest", _compute_digest(col("lines")))
    # Normalised text starts with a newline, so position 0 is always empty and can represent the full text.
    lines = hashed.select(
        "doc_id", "digest", posexplode_outer(split("lines", "\n"))
    ).filter("pos = 0 OR col != ''")
    units = lines.selectExpr(
        "doc_id",
        "digest",
        "pos = 0 AS entire",
        "if(pos = 0, digest, sha2(col, 256)) AS unit",
    )
    return (
        lookup(units, unit=digest_lookup)
        .filter("entire OR licence IS NOT NULL")
        .groupBy("doc_id", "digest")
        .agg(
            expr("min(licence) FILTER (WHERE entire) AS licence"),
            expr(
                "sort_array(collect_set(licence) FILTER (WHERE NOT entire)) AS notices"
            ),
        )
    )


def load_built_in_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts and notices as a (licence, text) DataFrame."""
    return _create_literal_df(spark, get_built_in_licences()).toDF("licence", "text")


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Read a (licence, text) catalogue from a directory with one file per licence, such as ``Apache-2.0.txt``."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("licence", "text")


def _load_built_in_digests(spark: SparkSession) -> DataFrame:
    return _build_digest_lookup(load_built_in_licences(spark)).union(
        _create_literal_df(spark, DIGESTS)
    )


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Compute two lookup digests per catalogue entry: one for full-text matches and one for single-line matches."""
    normalized = catalogue.select(
        "licence", _normalize_lines(col("text")).alias("lines")
    )
    line_digest = sha2(_replace_all(col("lines"), {"\n": ""}), 256)
    return normalized.select(
        "licence",
        explode(array(_compute_digest(col("lines")), line_digest)).alias("unit"),
    )


def _create_literal_df(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """Build a DataFrame from literal pairs, avoiding the Python task that ``createDataFrame`` would need."""
    serialized = lit("\f".join(map("\t".join, pairs)))
    entries = spark.range(1, numPartitions=1).select(
        explode(split(serialized, "\f")).alias("entry")
    )
    return entries.selectExpr(
        r"split_part(entry, '\t', 1)", r"split_part(entry, '\t', 2)"
    )


def _normalize_lines(text: Column) -> Column:
    """Reduce each non-ignored line to lowercase alphanumerics in canonical spelling, prefixed with a newline."""
    lowercased = lower(
        concat_ws("", lit("\n"), _replace_all(text, {"\r\n": "\n", "\r": "\n"}))
    )
    normalized = _replace_all(
        regexp_replace(lowercased, IGNORED_AT_LINE_START, "\n"), SPELLING_REPLACEMENTS
    )
    return _replace_all(
        regexp_replace(normalized, r"[^a-z\n\p{L}\p{N}]+", ""), PHRASE_REPLACEMENTS
    )


def _compute_digest(lines: Column) -> Column:
    """Compute the SHA-256 digest of the full text, ignoring line breaks and copyright holder names."""
    text = _replace_all(lines, {"\n": ""})
    for prefix, suffix in HOLDER_FIELDS.items():
        text = regexp_replace(
            text, f"{prefix}.{{1,{MAX_HOLDER_LENGTH}}}?{suffix}", prefix + suffix
        )
    return sha2(text, 256)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )
