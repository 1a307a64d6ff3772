"""Extract the main text of web pages by inferring each host's template.

This follows Arasu and Garcia-Molina (SIGMOD 2003). Tokens that a template emits together occur
equally often on every page, so they share an *occurrence vector* and form an equivalence class. The
classes that are frequent, consistently ordered and properly nested make up the template, and the
rest of a page fills its slots. The slot that usually holds the most text identifies the template's
article node, and all slots under that node are extracted.

Vectors are compared by checksums that are aggregated page by page, so a host's pages never need to
be collected in one task. Template inference and block selection both run on outlines, which hold
only hashes and sizes. The block texts are shuffled just once, to join them to the selection.

A layout that is too rare to affect its host's template gets a separate template, inferred from only
the pages with that layout.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hustings.llm.articles import ClassifiedToken
from hustings.llm.documents import (
    join_packed,
    alias_columns,
    hint_shuffle_hash,
    apply_text_udf,
    read_table,
    unpack,
)
from hustings.llm.markup import tokenize
from hustings.llm.templates import Template, compute_layout_hashes
from hustings.operators.joins import skew_join
from hustings.sources.workspace import temporary_steps, materialize

_TOKEN_COLUMNS = ("roles", "sizes", "marks")
_OUTLINE_SCHEMA = """
    roles array<long>, sizes array<long>, marks array<short>,
    counts map<long, int>, layouts array<long>"""
_BLOCK_SELECTION_SCHEMA = "blocks array<int>, fits boolean"
_PAGE_ANALYSIS_SCHEMA = """
    arrangements array<struct<group long, roles array<long>, parent long, gap int, loose boolean>>,
    votes array<struct<slot long, won boolean, belies boolean>>"""
_PAGE_KEY = ["host", "page"]
# A scope is the set of pages a template is inferred from: one layout's, or the whole host's.
_SCOPE_KEY = ["host", "layout"]
_HOST_WIDE_LAYOUT = -1


@dataclass(frozen=True)
class TemplateInferenceConfig:
    """Thresholds for deciding which equivalence classes belong to a template.

    A class must occur on at least ``min_pages`` pages and on ``min_share`` of its host's pages,
    which bounds the template size by the host's mean page length. It is valid if it has the same
    arrangement on ``min_agreement`` of its pages. Text with no enclosing markup of its own must
    reach that fraction of all the host's pages; otherwise it is treated as repeated content.

    For a layout with at least ``min_pages`` pages but less than ``min_share`` of the host's, the
    same thresholds are applied to that layout's pages alone.
    """

    min_pages: int = 4
    min_share: float = 0.1
    min_agreement: float = 0.9


def infer_templates(
    pages_df: DataFrame, config: TemplateInferenceConfig = TemplateInferenceConfig()
) -> DataFrame:
    """Return ``host``, ``layout`` and ``template`` (JSON) for scopes with enough distinct pages.

    Host-wide templates have a ``layout`` of -1.
    """
    with temporary_steps() as keep_result:
        return keep_result(
            _infer_from_outlines(materialize(_build_outlines(pages_df)), config)
        )


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Add ``text`` and ``n_chars`` to rows that have ``url`` and ``html`` columns.

    ``text`` contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed to single spaces. Template text and slots outside the article
    are excluded, as are forms, menus and similar boilerplate. A class or id such as "sidebar" is
    only a hint, and is overridden if most of the host's pages have their article there.
    Templates are inferred from ``pages_df`` unless ``templates_df`` is given.

    A page that does not match its host's template falls back to its layout's template, and then to
    extracting around the container with the most text. Ties between slots go to the first on the
    page. Null or empty HTML produces empty text. URLs that are null or have no host are grouped as
    one host. Duplicate pages count once for template inference, but every row gets its text.
    """

    @F.arrow_udf("string")
    def assemble_text(compressed_pages: pa.Array, selections: pa.Array) -> pa.Array:
        texts = []
        for compressed_page, block_indices in zip(
            compressed_pages.to_pylist(), selections.to_pylist()
        ):
            blocks = zlib.decompress(compressed_page).decode().split("\n")
            texts.append("\n".join(blocks[i] for i in block_indices or ()))
        return pa.array(texts, pa.string())

    with temporary_steps() as keep_result:
        outlines_df = materialize(_build_outlines(pages_df))
        templates_df = (
            materialize(_infer_from_outlines(outlines_df, TemplateInferenceConfig()))
            if templates_df is None
            else templates_df
        )
        selected_blocks_df = keep_result(_select_blocks(outlines_df, templates_df))
    compressed_df = pages_df.withColumn(
        "text", apply_text_udf(_compress_blocks, "binary", "html")
    )
    joined_df = join_packed(
        compressed_df, hint_shuffle_hash(selected_blocks_df), _page_key()
    )
    joined_df = joined_df.withColumn("text", assemble_text("row.text", "blocks"))
    return unpack(joined_df, text=F.col("text"), n_chars=F.length("text").cast("long"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of every page."""
    extracted_df = extract_main_text(read_table(spark, input_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def _build_outlines(pages_df: DataFrame) -> DataFrame:
    outline = apply_text_udf(_parse_outline, _OUTLINE_SCHEMA, "html").alias("outline")
    outlines_df = pages_df.where(F.col("html") != "").select(
        *alias_columns(_page_key()), outline
    )
    return outlines_df.select(*_PAGE_KEY, "outline.*").dropDuplicates(_PAGE_KEY)


def _infer_from_outlines(
    outlines_df: DataFrame, config: TemplateInferenceConfig
) -> DataFrame:
    outlines_df = _explode_scopes(outlines_df, config)
    tokens_df = materialize(_find_frequent_tokens(outlines_df, config))
    scope_tokens_df = tokens_df.groupBy(_SCOPE_KEY).agg(
        _collect_sorted(F.struct("role", "group", "times"), "tokens")
    )
    joined_df = skew_join(
        outlines_df,
        materialize(_serialize_templates(scope_tokens_df)),
        _SCOPE_KEY,
        "inner",
        ["page"],
    )
    analysis = _apply_page_udf(
        lambda template, page: (template.arrangements(page), template.votes(page)),
        _PAGE_ANALYSIS_SCHEMA,
    )
    analysis_df = materialize(joined_df.select(*_SCOPE_KEY, analysis.alias("found")))
    templates_df = scope_tokens_df.join(
        _find_valid_classes(analysis_df, tokens_df, config), _SCOPE_KEY, "left"
    )
    return _serialize_templates(
        templates_df.join(_article_slots(analysis_df), _SCOPE_KEY, "left")
    )


def _select_blocks(outlines_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Select each page's ``blocks`` by its host's template, or else its coarsest matching layout."""
    is_host_wide = F.col("layout") == _HOST_WIDE_LAYOUT
    selection = _apply_page_udf(Template.read, _BLOCK_SELECTION_SCHEMA).alias("reading")
    candidates_df = skew_join(
        outlines_df, templates_df.where(is_host_wide), ["host"], "left", ["page"]
    )
    host_blocks_df = materialize(
        candidates_df.select(*_PAGE_KEY, selection).select(*_PAGE_KEY, "reading.*")
    )

    unmatched_df = outlines_df.join(
        host_blocks_df.where("NOT fits"), _PAGE_KEY, "left_semi"
    )
    candidates_df = unmatched_df.select(
        "*", F.posexplode("layouts").alias("level", "layout")
    )
    candidates_df = skew_join(
        candidates_df, templates_df.where(~is_host_wide), _SCOPE_KEY, "inner", ["page"]
    )
    matches_by_page = (
        candidates_df.select(*_PAGE_KEY, "level", selection)
        .where("reading.fits")
        .groupBy(_PAGE_KEY)
    )
    layout_blocks_df = materialize(
        matches_by_page.agg(F.min_by("reading.blocks", "level").alias("better"))
    )
    joined_df = host_blocks_df.join(layout_blocks_df, _PAGE_KEY, "left")
    return joined_df.select(*_PAGE_KEY, F.coalesce("better", "blocks").alias("blocks"))


def _explode_scopes(
    outlines_df: DataFrame, config: TemplateInferenceConfig
) -> DataFrame:
    """Return one row per page for its host, plus one for each rare ``layout`` that the page has."""
    exploded_df = outlines_df.withColumn("layout", F.explode("layouts"))
    layout_counts_df = (
        exploded_df.groupBy(_SCOPE_KEY)
        .count()
        .where(F.col("count") >= config.min_pages)
    )
    host_thresholds_df = outlines_df.groupBy("host").agg(
        (config.min_share * F.count("*")).alias("needed")
    )
    rare_layouts_df = skew_join(
        layout_counts_df, host_thresholds_df, ["host"], "inner", ["layout"]
    ).where("count < needed")
    rare_outlines_df = skew_join(
        exploded_df,
        materialize(rare_layouts_df.select(_SCOPE_KEY)),
        _SCOPE_KEY,
        "left_semi",
        ["page"],
    )
    return outlines_df.withColumn("layout", F.lit(_HOST_WIDE_LAYOUT)).unionByName(
        materialize(rare_outlines_df)
    )


def _find_frequent_tokens(
    outlines_df: DataFrame, config: TemplateInferenceConfig
) -> DataFrame:
    """Return each frequent ``role`` with its equivalence class in ``group``.

    ``times`` is the number of occurrences on each page that has the role, or 0 if that varies. When
    it is constant, each occurrence is a separate role whose vector records only which pages have it.
    """

    def checksum(*columns: str) -> Column:
        return F.bit_xor(F.xxhash64(*columns))

    count_per_page = F.when(F.min("n") == F.max("n"), F.min("n")).otherwise(0)
    tokens_df = (
        outlines_df.select(*_SCOPE_KEY, "page", F.explode("counts").alias("role", "n"))
        .groupBy(*_SCOPE_KEY, "role")
        .agg(
            F.count("*").alias("support"),
            count_per_page.alias("times"),
            F.when(count_per_page > 0, checksum("page"))
            .otherwise(checksum("page", "n"))
            .alias("group"),
        )
        .where(F.col("support") >= config.min_pages)
    )
    page_counts_df = outlines_df.groupBy(_SCOPE_KEY).agg(F.count("*").alias("n_pages"))
    tokens_df = skew_join(tokens_df, page_counts_df, _SCOPE_KEY, "inner", ["role"])
    return tokens_df.where(F.col("support") >= config.min_share * F.col("n_pages"))


def _apply_page_udf(
    func: Callable[[Template, list[ClassifiedToken]], tuple], return_type: str
) -> Column:
    """Apply ``func`` to each outline's ``template`` and its tokens as classified by that template."""
    spark_type = DataType.fromDDL(return_type)

    @F.arrow_udf(spark_type)
    def apply(template_jsons: pa.Array, *token_columns: pa.Array) -> pa.Array:
        load_template = lru_cache(1024)(Template)
        results = []
        for template_json, *outline in zip(template_jsons, *token_columns):
            template = load_template(template_json.as_py())
            tokens = zip(*(field.values.to_numpy().tolist() for field in outline))
            results.append(func(template, template.place(tokens)))
        return pa.array(results, to_arrow_type(spark_type))

    return apply.asNondeterministic()("template", *_TOKEN_COLUMNS)


def _find_valid_classes(
    analysis_df: DataFrame, tokens_df: DataFrame, config: TemplateInferenceConfig
) -> DataFrame:
    arrangements_df = analysis_df.select(*_SCOPE_KEY, F.inline("found.arrangements"))
    counts_df = arrangements_df.groupBy(arrangements_df.columns).count()
    classes_df = tokens_df.select(*_SCOPE_KEY, "group", "support", "n_pages").distinct()
    expected_count = F.when(F.col("loose"), F.col("n_pages")).otherwise(
        F.col("support")
    )
    valid_df = skew_join(
        counts_df, classes_df, [*_SCOPE_KEY, "group"], "inner", ["roles"]
    ).where(F.col("count") >= config.min_agreement * expected_count)
    placement = F.struct("group", "parent", "gap")
    return valid_df.groupBy(_SCOPE_KEY).agg(_collect_sorted(placement, "classes"))


def _article_slots(analysis_df: DataFrame) -> DataFrame:
    """Find the slots that hold the most text on over half of their pages, one per layout of a host.

    Also return ``hints``, marking a hint as overruled if over half of its pages contradict it.
    """
    votes_df = analysis_df.select(*_SCOPE_KEY, F.inline("found.votes"))
    slots_df = votes_df.groupBy(*_SCOPE_KEY, "slot").agg(
        F.expr("avg(int(won)) > 0.5 AS won"),
        F.expr("avg(int(belies)) > 0.5 AS overruled"),
    )
    return slots_df.groupBy(_SCOPE_KEY).agg(
        _collect_sorted(F.expr("IF(won, slot, NULL)"), "article_slots"),
        _collect_sorted(
            F.expr("IF(overruled IS NULL, NULL, struct(slot, overruled))"), "hints"
        ),
    )


def _parse_outline(page: bytes) -> tuple:
    tokens = tokenize(page)
    roles, sizes, marks, _ = zip(*tokens)
    return (
        roles,
        sizes,
        marks,
        list(Counter(roles).items()),
        compute_layout_hashes(tokens),
    )


def _compress_blocks(page: bytes) -> bytes:
    """Compress the token texts, one per line, with zlib, which far outperforms the shuffle codec."""
    return zlib.compress("\n".join(token.text for token in tokenize(page)).encode(), 1)


def _page_key() -> dict[str, Column]:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    return {"host": host, "page": F.xxhash64("html")}


def _collect_sorted(column: Column | str, alias: str) -> Column:
    return F.sort_array(F.collect_list(column)).alias(alias)


def _serialize_templates(scopes_df: DataFrame) -> DataFrame:
    template_struct = F.struct(*scopes_df.drop(*_SCOPE_KEY).columns)
    return scopes_df.select(*_SCOPE_KEY, F.to_json(template_struct).alias("template"))
