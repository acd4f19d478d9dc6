"""License detection by template matching, with inheritance from parent folders.

Passages are scored against templates by the cosine similarity of their unigram and bigram TF-IDF
vectors. The dot product is sparse: each term joins only to the templates that contain it. An upper
bound on the similarity, derived from the template vocabulary, prunes passages that cannot match
before the shuffle. Duplicate passages are scored once. Only built-in Spark expressions are used.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.frames import with_column_evaluated_once, from_records
from driftload.functions.columns import collection_literal, let, replace, struct_of
from driftload.llm.corpus import document_key, sanitize_text
from driftload.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from driftload.operators.skew import salted_lookup_join
from driftload.sources.scratch import Scratch, materialize

# Copyright lines often appear next to a license notice but are not part of it.
_COPYRIGHT_NOTICE = r"(?i)^\W*(copyright\W+(c\W+)?[0-9]|all rights reserved)"
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?\z"
)

# Tokens are words or decimal numbers. A trailing ".0" is stripped to normalize version numbers.
_TERM = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_POINT_ZERO = r"\.0(?<=[0-9]\.0)(?![0-9])"

# Exceeds the largest increase in cosine similarity that rounding can cause.
_ROUNDING_TOLERANCE = 1e-6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, path, license, cosine, origin, license_path)`` per row, keeping duplicates.

    ``files`` has ``doc_id``, ``path`` and ``text``; ``templates`` are ``(license, text)`` pairs.
    The best match anywhere in a file's text is reported with ``origin`` header or license_file.
    A file with no match inherits from the nearest ancestor folder with a license file, reported in
    ``license_path``. An unrecognized license file propagates null rather than being skipped.

    Candidate passages are lines, paragraphs, runs of lines that use the template vocabulary, and
    the full text of license files.

    Ties are broken by license name, then path. A null or empty text has no direct match, and a file
    with a null path neither inherits nor propagates a license.
    """
    spark, text = files.sparkSession, sanitize_text()
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    with Scratch(spark, "licenses") as scratch:
        index = _TemplateIndex(spark, templates, scratch)
        candidates = index.with_vocabulary(
            lambda vocabulary: _candidate_passages(text, vocabulary, min_cosine)
        )
        full_text = F.array_compact(F.array(F.when(is_license_file, text)))
        file_passages = files.select(
            document_key("path").alias("key"),
            "path",
            _folder(F.col("path")).alias("folder"),
            is_license_file.alias("is_license_file"),
            F.array_distinct(F.concat(candidates, full_text)).alias("passages"),
        )
        file_passages = scratch.table(file_passages)
        direct_matches = _find_direct_matches(file_passages, index, min_cosine, scratch)
        file_matches = scratch.table(
            salted_lookup_join(
                file_passages.drop("passages"), direct_matches, ["key"], "path"
            )
        )
        resolved = salted_lookup_join(
            file_matches,
            scratch.table(_find_inherited_licenses(file_matches)),
            ["folder"],
            "key",
        )
        declares_license = F.isnotnull("own") | F.col("is_license_file")
        match = F.when(declares_license, F.col("own")).otherwise(F.col("above.own"))
        origin = F.when(F.col("is_license_file"), "license_file").when(
            declares_license, "header"
        )
        result = resolved.select(
            "key.doc_id",
            "path",
            match["license"].alias("license"),
            (-match["distance"]).alias("cosine"),
            origin.when(F.isnotnull("above"), "inherited").alias("origin"),
            F.when(declares_license, F.col("path"))
            .otherwise(F.col("above.path"))
            .alias("license_path"),
        )
        return materialize(result, "licenses")


class _TemplateIndex:
    """Inverted index from each term to its IDF and its L2-normalized weight in each template."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        scratch: Scratch,
    ):
        records = (
            {"template": {"license": license, "number": template_id}, "passage": text}
            for template_id, (license, text) in enumerate(templates)
        )
        schema = "template struct<license string, number int>, passage string"
        self._unseen = 1 + math.log(1 + len(templates))
        idf = self._unseen - F.log1p(F.count("*").over(Window.partitionBy("term")))
        weight = F.col("frequency") * F.col("rarity")
        norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
        self._terms = scratch.table(
            _term_frequencies(from_records(spark, records, schema), "template")
            .withColumn("rarity", idf)
            .withColumn("unit", weight / norm)
            .groupBy("term", "rarity")
            .agg(F.collect_list(F.struct("template", "unit")).alias("postings"))
        )
        # A term's maximum contribution to the dot product with any template. Map lookups in Spark
        # are linear scans, so terms are hashed into small maps, about one bucket per term.
        max_score = F.col("rarity") * F.array_max("postings.unit")
        vocabulary = self._terms.select(F.hash("term"), "term", max_score).collect()
        buckets = [{} for _ in range(len(vocabulary) + 1)]
        for term_hash, term, score in vocabulary:
            buckets[term_hash % len(buckets)][term] = score
        self._gains = collection_literal(buckets, "array<map<string,double>>")

    def with_vocabulary(self, build_expr: Callable[["_Vocabulary"], Column]) -> Column:
        """Return ``build_expr(vocabulary)``.

        The vocabulary literal is parsed only once per row when Spark does not constant-fold it.
        """
        return let(
            self._gains,
            lambda max_scores: build_expr(_Vocabulary(max_scores, self._unseen)),
        )

    def cosines(self, passages: DataFrame) -> DataFrame:
        """Return ``(digest, template, cosine)`` for passage-template pairs that share a term.

        All aggregations are per passage, so terms need no shuffle after repartitioning by digest.
        """
        term_frequencies = _term_frequencies(passages.repartition("digest"), "digest")
        weight = F.col("frequency") * F.coalesce("rarity", F.lit(self._unseen))
        terms = salted_lookup_join(term_frequencies, self._terms, ["term"], "digest")
        # A posting with a null template computes the passage's squared norm in the same aggregation.
        norm_posting = struct_of(template=None, unit=weight)
        postings = F.concat(F.coalesce("postings", F.array()), F.array(norm_posting))
        dot_products = (
            terms.select("digest", weight.alias("weight"), F.inline(postings))
            .groupBy("digest", "template")
            .agg(F.sum(F.col("weight") * F.col("unit")).alias("product"))
        )
        squared_norm = F.max(F.when(F.isnull("template"), F.col("product")))
        cosine = F.col("product") / F.sqrt(
            squared_norm.over(Window.partitionBy("digest"))
        )
        # Round so that floating-point summation order cannot affect tie-breaking.
        return dot_products.withColumn("cosine", F.round(cosine, 9)).where(
            F.isnotnull("template")
        )


class _Vocabulary:
    """Template vocabulary as a column expression, used to bound similarity without a join."""

    def __init__(self, max_scores: Column, unseen_idf: float):
        self._gains, self._unseen = max_scores, unseen_idf

    def sorted_out(self, words: Column) -> Column:
        """Split words into ``known`` (in-vocabulary) and ``unknown`` (out-of-vocabulary) arrays.

        ``known`` preserves positions, with null in place of each unknown word.
        """
        known = F.transform(words, lambda word: F.when(self._knows(word), word))
        return let(
            known,
            lambda known_words: struct_of(
                known=known_words, unknown=F.array_except(words, known_words)
            ),
        )

    def overlap(self, known: Column, unknown: Column) -> Column:
        """Return distinct term counts and an upper bound on the cosine similarity.

        The ``known`` count is exact and the ``unknown`` count is a lower bound. The upper bound,
        ``ceiling``, gives each known term its maximum weight in any template and log-scales the
        mean count instead of each count, which never underestimates. Its norm counts every term
        once, using the minimum possible IDF for known terms. It is null if no term is known.
        """

        def bigram_at(word: Column, i: Column) -> Column:
            return F.when(
                word.isNotNull(), F.concat(word, F.lit(" "), F.get(known, i + 1))
            )

        def sum_max_scores(terms: Column) -> Column:
            return F.aggregate(
                terms, F.lit(0.0), lambda acc, term: acc + self._gain(term)
            )

        def compute_term_stats(terms: Column) -> Column:
            def build_stats(distinct_terms: Column) -> Column:
                # Each unknown word starts an unknown bigram, unless it is the last word.
                min_unknown_terms = F.greatest(2 * F.size(unknown) - 1, F.lit(0))
                return struct_of(
                    n=F.size(distinct_terms),
                    others=min_unknown_terms,
                    once=sum_max_scores(distinct_terms),
                    all=sum_max_scores(terms),
                )

            return let(F.array_distinct(terms), build_stats)

        def compute_upper_bound(stats: Column) -> Column:
            dot_product = stats["once"] * (
                1 + F.ln(F.try_divide(stats["all"], stats["once"]))
            )
            norm = F.sqrt(stats["n"] + stats["others"] * self._unseen**2)
            upper_bound = F.try_divide(dot_product, norm)
            return struct_of(
                known=stats["n"], unknown=stats["others"], ceiling=upper_bound
            )

        terms = F.array_compact(F.concat(known, F.transform(known, bigram_at)))
        return let(
            let(F.filter(terms, self._knows), compute_term_stats), compute_upper_bound
        )

    def _knows(self, term: Column) -> Column:
        return F.isnotnull(self._gain(term))

    def _gain(self, term: Column) -> Column:
        bucket = F.get(self._gains, F.pmod(F.hash(term), F.size(self._gains)))
        return F.try_element_at(bucket, term)


def _candidate_passages(
    text: Column, vocabulary: _Vocabulary, min_cosine: float
) -> Column:
    """Return the lines, paragraphs and blocks whose similarity bound reaches ``min_cosine``."""

    def may_match(overlap: Column) -> Column:
        return overlap["ceiling"] >= min_cosine - _ROUNDING_TOLERANCE

    def annotate_line(line: Column) -> Column:
        def build_line_struct(words: Column) -> Column:
            known, unknown = words["known"], words["unknown"]
            overlap = vocabulary.overlap(known, unknown)
            return struct_of(text=line, known=known, unknown=unknown, terms=overlap)

        return let(let(_words(line), vocabulary.sorted_out), build_line_struct)

    def tokenize_lines(paragraph: Column) -> Column:
        lines = F.transform(F.split(paragraph, "\n"), annotate_line)
        return F.filter(lines, lambda line: F.size(line["known"]) > 0)

    def is_multiline_candidate(lines: Column) -> Column:
        unknown = F.array_distinct(F.flatten(lines["unknown"]))
        overlap = let(
            F.flatten(lines["known"]), lambda known: vocabulary.overlap(known, unknown)
        )
        return (F.size(lines) > 1) & may_match(overlap)

    def select_candidates(paragraphs: Column) -> Column:
        lines = F.flatten(paragraphs)
        blocks = F.flatten(F.transform(F.array_append(paragraphs, lines), _blocks))
        multiline_candidates = F.filter(
            F.concat(paragraphs, blocks), is_multiline_candidate
        )
        return F.concat(
            F.filter(lines, lambda line: may_match(line["terms"]))["text"],
            F.transform(
                multiline_candidates,
                lambda passage: F.array_join(passage["text"], "\n"),
            ),
        )

    return let(
        F.transform(F.split(text, r"\n[ \t\r]*\n"), tokenize_lines), select_candidates
    )


def _blocks(lines: Column) -> Column:
    """Return each run of lines whose terms are at least half known, plus the span of all runs.

    Each block is also emitted with its adjacent lines, where its sentences may start or end.
    """

    def is_license_line(line: Column) -> Column:
        is_mostly_known = line["terms"]["known"] >= line["terms"]["unknown"]
        return is_mostly_known & ~line["text"].rlike(_COPYRIGHT_NOTICE)

    def find_runs(line_numbers: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            return F.array_except(
                line_numbers, F.transform(line_numbers, lambda n: n - direction)
            )

        run_starts = F.array_append(find_boundaries(-1), F.array_min(line_numbers))
        run_ends = F.array_append(find_boundaries(1), F.array_max(line_numbers))
        runs = F.zip_with(
            run_starts, run_ends, lambda first, last: struct_of(first=first, last=last)
        )
        return F.filter(runs, lambda run: F.isnotnull(run["first"]))

    def expand_run(run: Column) -> Column:
        starts = run["first"], F.greatest(run["first"] - 1, F.lit(1))
        ends = run["last"] + 1, run["last"] + 2
        return F.array(
            *(F.slice(lines, start, end - start) for start in starts for end in ends)
        )

    license_line_numbers = F.transform(
        lines, lambda line, i: F.when(is_license_line(line), i + 1)
    )
    return F.flatten(
        F.transform(let(F.array_compact(license_line_numbers), find_runs), expand_run)
    )


def _words(passage: Column) -> Column:
    normalized = F.regexp_replace(
        replace(F.lower(passage), "licenc", "licens"), _POINT_ZERO, ""
    )
    return F.regexp_extract_all(normalized, F.lit(_TERM), 0)


def _with_bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def _term_frequencies(passages: DataFrame, id_col: str) -> DataFrame:
    """Return ``(id_col, term, frequency)`` for unigrams and bigrams, with sublinear TF scaling."""
    tokenized = with_column_evaluated_once(passages, "words", _words(F.col("passage")))
    return (
        tokenized.select(id_col, F.explode(_with_bigrams(F.col("words"))).alias("term"))
        .groupBy(id_col, "term")
        .agg((1 + F.ln(F.count("*"))).alias("frequency"))
    )


def _find_direct_matches(
    file_passages: DataFrame, index: _TemplateIndex, min_cosine: float, scratch: Scratch
) -> DataFrame:
    """Return ``(key, own)`` with the best match per matching file. Better matches sort first."""
    passages = file_passages.select("key", F.explode("passages").alias("passage"))
    passages = passages.withColumn("digest", F.unhex(F.md5("passage")))
    match = struct_of(
        only_reserves=F.col("template.license") == ALL_RIGHTS_RESERVED,
        distance=-F.col("cosine"),
        license=F.col("template.license"),
    )
    best_matches = (
        index.cosines(scratch.table(passages.select("digest", "passage").distinct()))
        .where(F.col("cosine") >= min_cosine)
        .groupBy("digest")
        .agg(F.min(match).alias("own"))
    )
    passage_matches = salted_lookup_join(
        passages.drop("passage"),
        scratch.table(best_matches),
        ["digest"],
        "key",
        "inner",
    )
    return scratch.table(passage_matches.groupBy("key").agg(F.min("own").alias("own")))


def _folder(path: Column) -> Column:
    """Return the path segments of a file's parent folder as an array."""
    segments = F.split(F.regexp_replace(path, r"(^|/)[^/]*\z", ""), "/")
    return F.filter(segments, lambda segment: ~segment.isin("", "."))


def _find_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """Return ``(folder, above)``: the best license file in each folder or its nearest ancestor."""
    license_file = struct_of(
        is_unknown=F.isnull("own"), own=F.col("own"), path=F.col("path")
    )
    folder_licenses = (
        file_matches.where("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min(license_file).alias("above"))
    )
    ancestors = (
        file_matches.select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    )
    return (
        salted_lookup_join(ancestors, folder_licenses, ["ancestor"], "folder", "inner")
        .groupBy("folder")
        .agg(F.max_by("above", "depth").alias("above"))
    )
