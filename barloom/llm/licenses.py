"""Detect each file's license from its own notice or from the nearest license file up the directory tree."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from barloom.functions.logic import any_of
from barloom.llm.columns import pack_columns, unpack_columns, sanitized_text
from barloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from barloom.operators.skew import join_lookup, join_salted
from barloom.session import checkpoint_rows

UNRECOGNISED = "NOASSERTION"
# A passage must contain at least one of these to be a candidate notice.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
)

_TERM = "[a-z]+|[0-9]+(?:[.][1-9][0-9]*)?"
# A version's trailing ".0" and the copyright year and holder do not affect which license applies.
_IGNORED = r"(?m)(?<=[0-9])[.]0(?![0-9])|copyright[ (c)©]*[0-9]{4}.{0,100}?(?=all rights|licen|$)"
_VERSION = "[0-9]+[.][0-9]+"
_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un|mit-)?licen[sc]e|copying)(?:[-_][^/.]*+(?:\.[0-9]++)?)?"
    r"(?:\.(?:apache|bsd|mit|l?gpl|lesser|lib)[v0-9]*+)?(?:\.(?:txt|md|rst))?$"
)
# A copyright line or a horizontal rule starts the next notice.
_SECTION_BREAK = (
    r"\n(?=[^a-z0-9\n]*+copyright *+(?:\(c\)|©|[0-9]{4}))|\n[-=*_]{3,}+(?=\r?\n)"
)
_COMMENT_BLOCK = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\n?)++"
_PARAGRAPH_BREAK = r"\n[^a-z0-9\n]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?])[ \t]"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each file's ``license``, its ``similarity`` to the template, and the ``license_path`` that declares it.

    ``files`` must have a ``/``-separated ``path`` and a ``text``; ``templates`` are (license, notice text) pairs.
    The entire text is scanned. Notices for bundled works come after a file's own, so the match sharing the most
    terms in the first section with a grant is used. ``stated_licenses`` lists all licenses the text grants, if any.

    A file without a notice inherits from the nearest folder containing license files, such as ``LICENSE`` or
    ``COPYING.txt``. If none of those is recognized, the license is ``NOASSERTION``, with no fallback to a parent
    folder. ``license_origin`` is ``own`` or ``inherited``; if neither applies, all five columns are null.
    A null or empty text can only inherit, and a null path cannot. Rows with duplicate paths each use their own text.
    """
    file_key = concat_ws(":", "path", xxhash64("text"))
    folder = regexp_extract("path", "(?s)^(.*/)", 1)
    texts = files.select(
        file_key.alias("key"), "path", lower(sanitized_text()).alias("text")
    )
    is_license_file = col("path").rlike(_LICENSE_FILE)
    detected = checkpoint_rows(
        _summarize_matches(
            match_templates(
                _extract_passages(texts, is_license_file), templates, threshold
            )
        )
    )

    license_files = files.where(is_license_file).select(
        file_key.alias("key"), folder.alias("folder"), "path"
    )
    folder_licenses = (
        license_files.join(detected, "key", "left")
        .groupBy("folder")
        .agg(F.max(struct("own", "path")).alias("above"))
    )
    inherited = checkpoint_rows(
        _resolve_inherited_licenses(
            files.select(folder.alias("folder")).distinct(),
            checkpoint_rows(folder_licenses),
        )
    )

    packed = pack_columns(files, key=file_key, folder=folder, path=col("path"))
    packed = join_lookup(
        join_lookup(packed, detected, ["key"], "left"), inherited, ["folder"], "left"
    )
    has_notice = col("own").isNotNull()
    can_inherit = col("above").isNotNull()
    return unpack_columns(
        packed,
        license=coalesce(
            "own.license", "above.own.license", when(can_inherit, UNRECOGNISED)
        ),
        similarity=coalesce("own.similarity", "above.own.similarity"),
        stated_licenses=coalesce("own", "above.own")["granted"],
        license_path=when(has_notice, col("path")).otherwise(col("above.path")),
        license_origin=when(has_notice, "own").when(can_inherit, "inherited"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return rows whose lowercase ``text`` has a TF-IDF cosine similarity of at least ``threshold`` to a template.

    Adds the best template's ``license`` and ``similarity``, and the number of shared ``terms``. A template that
    includes its license version only matches passages containing that version. Passages tied between two licenses
    are dropped. Headers are often duplicated, so each distinct text is scored once, using a sparse dot product
    over shared terms.
    """
    vocabulary, oov_idf = _build_template_index(passages.sparkSession, templates)
    terms = regexp_extract_all(regexp_replace("text", _IGNORED, ""), lit(_TERM), 0)
    passages = checkpoint_rows(passages.withColumn("digest", unhex(sha2("text", 256))))
    distinct_texts = passages.select("digest", "text").dropDuplicates(["digest"])
    grouped_terms = distinct_texts.select(
        "digest", explode(terms).alias("term")
    ).groupBy("digest", "term")
    tf_idf = (1 + log("count")) * coalesce("idf", lit(oov_idf))
    vectors = (
        grouped_terms.count()
        .join(broadcast(vocabulary), "term", "left")
        .withColumn("weight", tf_idf)
    )
    norms = vectors.groupBy("digest").agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))
    postings = vectors.select("digest", "weight", "term", inline("postings"))
    dot_products = postings.groupBy("digest", "template", "license").agg(
        F.sum(col("weight") * col("unit_weight")).alias("dot"),
        F.count("*").alias("terms"),
        bool_or(coalesce("version", "term") == col("term")).alias("same_version"),
    )
    cosine = F.round(col("dot") / col("norm"), 6)
    scores = (
        dot_products.where("same_version")
        .join(norms, "digest")
        .withColumn("similarity", cosine)
    )
    best_matches = (
        scores.where(col("similarity") >= threshold)
        .groupBy("digest")
        .agg(
            F.max(struct("similarity", "license", "terms")).alias("best"),
            F.min(struct(-col("similarity"), "license"))["license"].alias("rival"),
        )
    )
    return join_salted(
        passages,
        best_matches.where("best.license = rival").select("digest", "best.*"),
        ["digest"],
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, float]:
    """Return an inverted index of the templates (``term``, ``idf``, ``postings``) and the out-of-vocabulary IDF.

    Document frequency is counted over licenses rather than the corpus, where the distinguishing terms are common.
    """
    term_counts = [Counter(_tokenize(text)) for _, text in templates]
    spdx_ids = [spdx for spdx, _ in templates]
    doc_freqs = Counter(
        term
        for _, term in {
            (spdx, term)
            for spdx, counts in zip(spdx_ids, term_counts)
            for term in counts
        }
    )

    def idf(term: str | None) -> float:
        return math.log((2 + len(set(spdx_ids))) / (1 + doc_freqs[term]))

    postings = {term: [] for term in doc_freqs}
    for template_id, (spdx, counts) in enumerate(zip(spdx_ids, term_counts)):
        weights = {
            term: (1 + math.log(count)) * idf(term) for term, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        version = next(
            (
                term
                for term in _tokenize(" ".join(re.findall(_VERSION, spdx)))
                if term in counts
            ),
            None,
        )
        for term, weight in weights.items():
            postings[term].append((template_id, spdx, version, weight / norm))
    posting_type = (
        "STRUCT<template: INT, license: STRING, version: STRING, unit_weight: DOUBLE>"
    )
    schema = f"term STRING, idf DOUBLE, postings ARRAY<{posting_type}>"
    return spark.createDataFrame(
        [(term, idf(term), entries) for term, entries in postings.items()], schema
    ), idf(None)


def _tokenize(text: str) -> list[str]:
    return re.findall(_TERM, re.sub(_IGNORED, "", text.lower()))


def _has_license_keyword(text: Column) -> Column:
    return any_of(text.contains(keyword) for keyword in LICENSE_KEYWORDS)


def _extract_passages(texts: DataFrame, is_license_file: Column) -> DataFrame:
    """Extract candidate notices, with a ``section`` index and an ``excerpt`` flag for parts of a license file.

    Candidates are sentences, lines, paragraphs and comment blocks. License files also contribute each section
    and the full text, which is ordered last.
    """
    texts = texts.where(_has_license_keyword(col("text")))
    sections = split("text", _SECTION_BREAK)
    whole_files = texts.where(is_license_file).select(
        "key", size(sections), lit(False), "text"
    )
    comments = regexp_extract_all("text", lit(_COMMENT_BLOCK), 0)
    passages = concat(
        split("text", _SENTENCE_BREAK),
        split("text", _PARAGRAPH_BREAK),
        comments,
        split(array_join(comments, "\n"), _PARAGRAPH_BREAK),
        array(when(is_license_file, col("text"))),
    )
    section_rows = texts.select(
        "key", "path", posexplode(sections).alias("section", "text")
    )
    passage = explode(array_distinct(F.filter(passages, _has_license_keyword))).alias(
        "text"
    )
    return section_rows.select(
        "key", "section", is_license_file.eqNullSafe(True).alias("excerpt"), passage
    ).union(whole_files)


def _summarize_matches(matches: DataFrame) -> DataFrame:
    """Select each text's primary notice as ``own``, along with all licenses ``granted`` anywhere in the text."""
    is_grant = col("license") != ALL_RIGHTS_RESERVED
    notice = struct(
        is_grant.alias("grants"),
        (-col("section")).alias("earliness"),
        "terms",
        "similarity",
        "license",
    )
    granted = when(
        bool_or(is_grant), sort_array(collect_set(when(is_grant, col("license"))))
    )
    # Ignore "All rights reserved" in license file excerpts: it often precedes a grant, which may match no template.
    valid_matches = matches.where(is_grant | ~col("excerpt"))
    return valid_matches.groupBy("key").agg(
        F.max(notice).dropFields("earliness").withField("granted", granted).alias("own")
    )


def _resolve_inherited_licenses(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Resolve each folder's license (``above``) from its nearest ancestor with a license file, including itself."""
    depths = sequence(lit(0), regexp_count("folder", lit("/")))
    ancestors = folders.select("folder", explode(depths).alias("depth"))
    prefix = concat(
        call_function("substring_index", "folder", lit("/"), "depth"), lit("/")
    )
    ancestors = ancestors.withColumn(
        "ancestor", when(col("depth") > 0, prefix).otherwise("")
    )
    ancestor_licenses = join_lookup(
        ancestors, folder_licenses.withColumnRenamed("folder", "ancestor"), ["ancestor"]
    )
    return ancestor_licenses.groupBy("folder").agg(
        max_by("above", "depth").alias("above")
    )
