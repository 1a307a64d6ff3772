"""Licence detection for every file in a directory tree, using only built-in SQL functions.

Headers and licence files are compared with templates by TF-IDF cosine similarity, once per distinct
passage. A file that declares no licence inherits one from the nearest ancestor directory with a
licence file, resolved by a join on paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.documents import join_packed, alias_columns, unpack
from hustings.llm.license_matching import TemplateIndex
from hustings.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
    iter_license_templates,
)
from hustings.operators.frames import create_local_df
from hustings.operators.joins import skew_join
from hustings.sources.workspace import temporary_steps, materialize

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/.]*(?:\.\d+)*)?"
    r"(?:\.(?:txt|md|rst|lesser))?\z"
)
_COMMENT_PATTERN = (
    r"(?m)(?:^[ \t]*+(?://|#|--|;|%).*+\R?)++"
    r'|(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z))'
)
_FILE_KEY = ["path", "digest"]
_RESULT_COLUMNS = ("license", "cosine", "origin", "license_path")


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum similarity for a match (``min_cosine``) and a confident match (``sure_cosine``).

    Passages shorter than ``short_chars`` characters require a confident match, because two or three
    words dominate their vectors.
    """

    min_cosine: float = 0.5
    sure_cosine: float = 0.7
    short_chars: int = 24


def default_templates(spark: SparkSession) -> DataFrame:
    return create_local_df(
        spark,
        iter_license_templates(),
        "license string, text string, names array<string>",
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add ``license``, ``cosine``, ``origin`` and ``license_path`` to rows of ``path``, ``text``.

    ``templates`` has the schema described in :class:`TemplateIndex`, with any number of rows per
    licence. Any line or comment, anywhere in a file, is treated as a header. Licence files are
    identified by file name and are also compared as a whole and by paragraph. Each passage is
    assigned the licence of its most similar template; a notice that names no known licence is
    assigned ``UNKNOWN_LICENSE``.

    A file's passages are ranked by priority: confident matches to a known licence, confident
    unknown notices, "all rights reserved", then all others. Within a priority, the passage with the
    highest dot product with its template is selected. Ties go to the licence that sorts last.

    ``origin`` is ``header``, ``license_file`` or ``inherited``, and ``license_path`` is the file
    that declares the licence. If a directory has several licence files, the one with the highest
    cosine is used, with ties going to the last by licence and path. A licence file that matches no
    template is also ``UNKNOWN_LICENSE`` and overrides those in ancestor directories. All four
    columns are null if no licence applies.

    Paths are separated by ``/``. A file with null or empty text can only inherit a licence, and one
    with a null or empty path cannot inherit. Returns one row per input row.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    join_keys = {"path": F.coalesce("path", F.lit("")), "digest": F.xxhash64("text")}
    with temporary_steps() as keep:
        index = TemplateIndex(templates)
        listing = materialize(
            _list_files_and_passages(
                files.select(*alias_columns(join_keys), "text"), index, thresholds
            )
        )
        direct_licenses = materialize(
            _detect_direct_licenses(listing, index, thresholds)
        )
        results = keep(
            direct_licenses.drop("is_license_file").unionByName(
                _inherit_licenses(listing, direct_licenses)
            )
        )
    return unpack(
        join_packed(files, results, join_keys),
        **{name: F.col(name) for name in _RESULT_COLUMNS},
    )


def _list_files_and_passages(
    files: DataFrame, index: TemplateIndex, thresholds: MatchThresholds
) -> DataFrame:
    """Return one row per file with a null ``text``, plus one row per candidate passage."""
    text = F.coalesce("text", F.lit(""))
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    headers = F.concat(
        F.split(text, "\n"), F.regexp_extract_all(text, F.lit(_COMMENT_PATTERN), 0)
    )
    license_file_passages = F.concat(
        F.array(text), F.split(text, r"\n[ \t\r]*\n"), headers
    )
    passages = F.array_append(
        F.when(is_license_file, license_file_passages).otherwise(headers), None
    )
    return (
        files.withColumn("is_license_file", is_license_file)
        .select(*_FILE_KEY, "is_license_file", F.explode(passages).alias("text"))
        .filter(
            F.isnull("text") | index.may_reach(F.col("text"), thresholds.min_cosine)
        )
    )


def _detect_direct_licenses(
    listing: DataFrame, index: TemplateIndex, thresholds: MatchThresholds
) -> DataFrame:
    """Return the best match for each licence file and each other file with a matching header."""
    passages = listing.dropna(subset="text").withColumn("passage", F.xxhash64("text"))
    cosines = index.cosines(passages.select("passage", "text").distinct())
    passage_licenses = materialize(
        _resolve_passage_licenses(cosines, thresholds.min_cosine)
    )
    is_known = F.col("license") != UNKNOWN_LICENSE
    is_confident = F.col("cosine") >= thresholds.sure_cosine
    matches = (
        skew_join(passages, passage_licenses, ["passage"], "inner", _FILE_KEY)
        .filter(is_confident | (F.length("text") >= thresholds.short_chars))
        .unionByName(
            listing.filter("is_license_file AND text IS NULL"), allowMissingColumns=True
        )
    )
    priority = F.when(F.col("license") == ALL_RIGHTS_RESERVED, 1).when(
        is_confident, 2 + is_known.cast("int")
    )
    sort_key = F.struct(priority, "shared", "cosine", "license")
    return (
        matches.groupBy(*_FILE_KEY, "is_license_file")
        .agg(F.max(sort_key).alias("best"))
        .select(
            *(*_FILE_KEY, "is_license_file", "best.cosine"),
            F.coalesce("best.license", F.lit(UNKNOWN_LICENSE)).alias("license"),
            F.expr("IF(is_license_file, 'license_file', 'header') AS origin"),
            F.col("path").alias("license_path"),
        )
    )


def _resolve_passage_licenses(cosines: DataFrame, min_cosine: float) -> DataFrame:
    """Assign each passage the most similar licence whose required terms it contains.

    Licence notices without such a match fall back to ``UNKNOWN_LICENSE``.
    """
    has_required_terms = F.col("is_named")
    is_known = F.col("license") != UNKNOWN_LICENSE
    match = F.struct(
        (has_required_terms & is_known).alias("is_meant"), "cosine", "shared", "license"
    )
    is_similar = F.col("cosine") >= min_cosine
    is_notice = has_required_terms & ~is_known
    best_matches = (
        cosines.filter(is_similar | is_notice)
        .groupBy("passage")
        .agg(
            F.max(F.when(is_similar, match)).alias("nearest"),
            F.max(is_notice).alias("is_notice"),
        )
    )
    license_id = F.when(F.col("nearest.is_meant"), F.col("nearest.license")).otherwise(
        UNKNOWN_LICENSE
    )
    return best_matches.filter(
        "nearest.is_meant OR (is_notice AND nearest IS NOT NULL)"
    ).select("passage", "nearest.cosine", "nearest.shared", license_id.alias("license"))


def _inherit_licenses(listing: DataFrame, direct_licenses: DataFrame) -> DataFrame:
    """Resolve files missing from ``direct_licenses`` using the nearest ancestor's licence file."""
    license_info = F.struct("cosine", "license", "license_path")
    licenses_by_dir = direct_licenses.filter("is_license_file").groupBy(
        _parent_directory("path").alias("ancestor")
    )
    unmatched_files = (
        listing.filter("text IS NULL")
        .select(_FILE_KEY)
        .distinct()
        .join(direct_licenses, _FILE_KEY, "left_anti")
    )
    unmatched_files = unmatched_files.withColumn(
        "directory", _parent_directory("path")
    ).dropna()
    directories = (
        listing.select(_parent_directory("path").alias("directory")).dropna().distinct()
    )
    inherited_licenses = _find_nearest_licensed_ancestor(
        directories, licenses_by_dir.agg(F.max(license_info).alias("inherited"))
    )
    return skew_join(
        unmatched_files, inherited_licenses, ["directory"], "inner", _FILE_KEY
    ).select(*_FILE_KEY, "inherited.*", F.lit("inherited").alias("origin"))


def _find_nearest_licensed_ancestor(
    directories: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """Return the licence ``inherited`` from each directory's deepest licensed ancestor or itself."""
    depths = directories.selectExpr(
        "*", "explode(sequence(1, size(split(directory, '/')))) AS n"
    )
    ancestors = depths.selectExpr(
        "directory", "substring_index(directory, '/', n) AS ancestor"
    )
    licensed_ancestors = skew_join(
        ancestors, directory_licenses, ["ancestor"], "inner", ["directory"]
    )
    nearest_license = F.max_by("inherited", F.length("ancestor")).alias("inherited")
    return materialize(licensed_ancestors.groupBy("directory").agg(nearest_license))


def _parent_directory(path_col: str) -> Column:
    """Return the parent directory, e.g. ``/a/b``: empty at the root, null for a null or empty path."""
    absolute_path = F.concat(F.lit("/"), F.nullif(F.col(path_col), F.lit("")))
    return F.regexp_replace(
        F.regexp_replace(absolute_path, r"/(?:\.?/)++", "/"), r"/[^/]*+\z", ""
    )
