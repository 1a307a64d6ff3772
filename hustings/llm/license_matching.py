"""Sparse TF-IDF cosine similarity of passages and licence templates, using only built-in SQL.

Terms are unigrams and bigrams, with log-scaled term frequencies. IDF is computed over the
templates; an out-of-vocabulary term does not help identify a licence, so it gets the lowest weight.
Terms are counted within each passage's row, and only those that occur in a template are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.sources.workspace import materialize

# Maximum number of terms to inline as literals in a query plan.
MAX_KEY_TERMS = 20_000


class TemplateIndex:
    """TF-IDF index of ``templates``, with columns ``license``, ``text`` and optionally ``names``.

    ``names`` lists required phrases from the text, such as the licence's title and version. A
    passage that is missing any of their unigrams or bigrams does not match that licence.
    """

    def __init__(self, templates: DataFrame):
        names = F.col("names") if "names" in templates.columns else F.lit(None)
        phrases = F.array_compact(F.coalesce(names.cast("array<string>"), F.array()))
        required_terms = F.flatten(
            F.transform(F.transform(phrases, _tokenize), _terms)
        ).alias("required")
        templates = (
            templates.select("license", "text", required_terms).dropna().distinct()
        )
        templates = materialize(
            templates.withColumn("template", F.xxhash64(*templates.columns))
        )

        term_freqs = templates.select("*", F.inline(_term_frequencies("text")))
        idf = 1 + F.log((1 + templates.count()) / (1 + F.count("*")))
        self._rarity = materialize(term_freqs.groupBy("term").agg(idf.alias("idf")))
        template_window = Window.partitionBy("template")
        weight = F.col("tf") * F.col("idf")
        is_required = F.array_contains("required", F.col("term"))
        self._vectors = materialize(
            skew_join(term_freqs, self._rarity, ["term"], "inner", ["template"]).select(
                *("template", "license", "term"),
                weight.alias("template_weight"),
                F.sqrt(F.sum(weight**2).over(template_window)).alias("template_norm"),
                is_required.alias("is_required"),
                F.count_if(is_required).over(template_window).alias("n_required"),
            )
        )

    def cosines(self, passages: DataFrame) -> DataFrame:
        """Score each ``passage`` (an id) against every template that shares a term with its ``text``.

        Each row has the ``license``, the ``cosine`` and the dot product ``shared``. Both scores are
        rounded so that ties do not depend on summation order. ``is_named`` indicates whether the
        passage contains all of the template's required terms.
        """
        terms = passages.select("passage", F.inline(_term_frequencies("text")))
        known_terms = skew_join(terms, self._rarity, ["term"], "inner", ["passage"])
        # plain_mass is the squared norm with idf = 1 for all terms; add the known terms' extra weight.
        idf_correction = F.expr(
            "sum(tf * tf * (idf * idf - 1)) OVER (PARTITION BY passage)"
        )
        passage_vectors = known_terms.withColumn(
            "norm", F.sqrt(F.col("plain_mass") + idf_correction)
        )
        dot_product = F.expr("sum(tf * idf * template_weight)")
        return (
            skew_join(passage_vectors, self._vectors, ["term"], "inner", ["passage"])
            .groupBy("passage", "template", "license")
            .agg(
                F.round(dot_product / F.expr("max(norm * template_norm)"), 9).alias(
                    "cosine"
                ),
                F.round(dot_product, 6).alias("shared"),
                F.expr("count_if(is_required) = max(n_required) AS is_named"),
            )
            .drop("template")
        )

    def may_reach(self, text: Column, min_cosine: float) -> Column:
        """Build a prefilter that is false only if ``text`` cannot match any template.

        A match reaches ``min_cosine`` and has all of the template's required terms, so it must
        contain at least one of the template's key terms. If there are more than ``MAX_KEY_TERMS``
        key terms in total, the prefilter accepts every text and filtering is left to the join.
        """
        key_term_rows = self._key_terms(min_cosine).limit(MAX_KEY_TERMS + 1).collect()
        if len(key_term_rows) > MAX_KEY_TERMS:
            return F.lit(True)
        key_terms = sorted(term for (term,) in key_term_rows)
        first_words = sorted({term.partition(" ")[0] for term in key_terms})

        def has_key_term(words: Column) -> Column:
            def starts_key_term(word: Column, i: Column) -> Column:
                return word.isin(first_words) & (
                    word.isin(key_terms) | _bigram_at(words, i).isin(key_terms)
                )

            return F.size(F.filter(words, starts_key_term)) > 0

        return F.exists(F.array(_tokenize(text)), has_key_term)

    def _key_terms(self, min_cosine: float) -> DataFrame:
        """Select each template's longest required term or, if it has none, its longest words.

        By Cauchy-Schwarz, the squared cosine is at most the fraction of the template's squared norm
        that comes from shared terms. Words are therefore selected until the remaining ones could
        not produce a match. Each bigram's weight is attributed to its longer word.
        """
        required_by_template = self._vectors.filter("is_required").groupBy("template")
        longest_required = required_by_template.agg(
            F.expr("max_by(term, struct(length(term), term)) AS term")
        )

        longer_word = F.expr(
            "array_max(transform(split(term, ' '), w -> struct(length(w), w))).w"
        )
        grouped_words = self._vectors.filter("n_required = 0").groupBy(
            "template", longer_word.alias("term")
        )
        word_weights = grouped_words.agg(
            F.expr("sum(pow(template_weight / template_norm, 2)) AS mass")
        )
        length_window = Window.partitionBy("template").orderBy(F.length("term"), "term")
        cumulative_weights = word_weights.withColumn(
            "mass", F.sum("mass").over(length_window)
        )
        key_words = cumulative_weights.filter(F.col("mass") >= min_cosine**2 - 1e-6)
        return (
            longest_required.select("term").union(key_words.select("term")).distinct()
        )


def _tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase words, normalizing versions such as 2.0 to 2."""
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(
        normalized, F.lit(r"([\p{L}\d]++(?:\.(?!0\b)\d++)*+)(?:\.0\b)*+"), 1
    )


def _bigram_at(words: Column, i: Column) -> Column:
    return F.concat(F.get(words, i), F.lit(" "), F.get(words, i + 1))


def _terms(words: Column) -> Column:
    return F.concat(
        words, F.array_compact(F.transform(words, lambda _, i: _bigram_at(words, i)))
    )


def _term_frequencies(text: str) -> Column:
    """Return each distinct ``term`` with its ``tf`` and ``plain_mass``, the sum of squared tfs."""

    def count_sorted_terms(terms: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(terms))
        run_boundaries = F.filter(
            indices, lambda i: ~F.get(terms, i - 1).eqNullSafe(F.get(terms, i))
        )
        term_freqs = F.zip_with(
            run_boundaries,
            F.slice(run_boundaries, 2, F.size(terms)),
            lambda start, end: F.struct(
                F.get(terms, start).alias("term"), (1 + F.log(end - start)).alias("tf")
            ),
        )
        return F.filter(term_freqs, lambda entry: entry.term.isNotNull())

    def add_squared_norm(term_freqs: Column) -> Column:
        squared_norm = F.aggregate(
            term_freqs, F.lit(0.0), lambda acc, entry: acc + entry.tf**2
        )
        squared_norms = F.array_repeat(squared_norm, F.size(term_freqs))
        return F.zip_with(
            term_freqs,
            squared_norms,
            lambda entry, value: entry.withField("plain_mass", value),
        )

    # Apply each step to a single-element array so that its input is evaluated once, not per use.
    result = F.array(_tokenize(F.col(text)))
    for step in (
        _terms,
        lambda terms: F.sort_array(terms),
        count_sorted_terms,
        add_squared_norm,
    ):
        result = F.transform(result, step)
    return result[0]
