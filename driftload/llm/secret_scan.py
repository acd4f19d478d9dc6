"""Secret scanning using a high-recall regex and a random forest to filter out false positives.

Candidates are long runs of token characters and the values of assignments. Features include length,
character class transitions, dictionary coverage, the file path and surrounding words. Scanning uses
only built-in expressions. Reporting shuffles only the candidates, and redaction needs no shuffle.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.frames import with_column_evaluated_once
from driftload.functions.columns import alias_columns, let, struct_of
from driftload.llm.corpus import document_key, sanitize_text
from driftload.llm.forest import Forest, train_forest
from driftload.llm.thresholds import collect_training_matrix

_ASSIGNMENT = r"""[=:][ \t]*+["']?"""
_QUOTED, _BARE = r"""["'][^\s"']{8,}+""", r"(?!//)[\w+/.~!#$%^*-]{8,}+"

# "=" followed by a value is an assignment, not padding. "==" before a space or tab is always padding.
_PADDING = rf"(?:==(?=[ \t])|(?:=(?![ \t]*+(?:{_QUOTED}|{_BARE}))){{0,2}})"
_CANDIDATE = (
    rf"[=:][ \t]*+(?:{_QUOTED}|{_BARE}{_PADDING})|(?<![\w+/-])[\w+/-]{{20,}}+{_PADDING}"
)

# Maximum characters of same-line context on each side of a candidate.
_CONTEXT_CHARS = 48

# Alternating gap and match segments needed to cover the context, as matches exceed eight characters.
_CONTEXT_PIECES = 2 * (_CONTEXT_CHARS // 8)

# Candidate fields used for feature extraction.
_CANDIDATE_FIELDS = ("path", "value", "before", "after")

# Keywords in the path or context that help classify a value.
_PATH_HINTS = {
    "in_tests": "tests?|specs?|fixtures?|mocks?|examples?|samples?|docs|readme",
    "in_generated": "lock|sum|min|dist|vendor|checksums?",
    "in_settings": "env|conf|config|settings|secrets?|credentials|deploy|prod|properties",
}
_WORD_HINTS = {
    "secret": "secret|token|passw(or)?d|pwd|pass|key|apikey|auth|authorization|bearer|credentials?",
    "identifier": "id|uuid|guid|hash|sha|md|digest|checksum|commit|revision|etag|integrity|trace",
    "placeholder": "example(?![.][a-z])|sample|dummy|fake|placeholder|test|todo|replace",
}

# Common words in prose, code and placeholders. A larger dictionary can be passed when training.
COMMON_WORDS = tuple("""
    abstract access account action admin all and api app application auth base bean buffer build
    builder cache change class client code config configuration connection content context
    controller count create current data database default delete demo description dummy element
    enable enter environment error event example exception factory false field file filter for
    format from function get handler header here host http index info input insert instance
    interface internal item json key length list listener load local localhost log manager max
    message method model module name new not null number object option output page password path
    placeholder pool private process production property provider proxy public query read replace
    request resource response result sample secret server service session set settings size source
    start state static status stream string system table test text the this time timeout token
    true type update user util value version view with write your
    """.split())


@dataclass(frozen=True)
class SecretModel:
    """A fitted forest and its training dictionary. Without a forest, all candidates are reported."""

    forest: Forest | None
    dictionary: tuple[str, ...]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a ``(path, value, before, after)`` struct is a secret."""
        if self.forest is None:
            return F.lit(1.0)
        return self.forest.probability(
            list(_extract_features(candidate, self.dictionary).values())
        )


def find_candidates(files_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, path, start, end, value, before, after)`` for each potential secret.

    ``files_df`` must have ``doc_id``, ``path`` and ``text``; rows identical in all three are
    deduplicated. Offsets are in code points and ``end`` is exclusive. Null and empty texts have no
    candidates.
    """

    def build_candidate(segments: Column, idx: Column) -> Column:
        offset_delta = F.length(F.get(segments, idx - 1)) + F.length(
            F.get(segments, idx)
        )
        return struct_of(advance=offset_delta, **_describe_candidate(segments, idx))

    texts_df = files_df.select(document_key("path"), "path", sanitize_text()).toDF(
        "key", "path", "text"
    )
    candidates = let(
        _split_on_candidates(F.col("text")),
        lambda segments: _map_matches(segments, build_candidate),
    )
    exploded_df = texts_df.select("key", F.posexplode(candidates)).select(
        "key", "pos", "col.*"
    )
    end = F.sum("advance").over(Window.partitionBy("key").orderBy("pos"))
    start = (F.col("end") - F.length("value")).alias("start")
    offsets_df = exploded_df.distinct().withColumn("end", end)
    return offsets_df.select(
        "key.doc_id", "path", start, "end", "value", "before", "after"
    )


def train_secret_model(
    findings_df: DataFrame,
    max_examples: int = 20_000,
    dictionary: Collection[str] = COMMON_WORDS,
    num_trees: int = 32,
    seed: int = 0,
) -> SecretModel:
    """Fit a random forest on :func:`find_candidates` output labelled with ``is_secret``.

    Training uses up to ``max_examples`` hash-sampled rows and ignores null labels. Unless both
    classes are present, no forest is trained and the model reports every candidate.
    """
    words = tuple(sorted({word.lower() for word in dictionary}))
    features = _extract_features(F.struct(*_CANDIDATE_FIELDS), words)
    train_df = findings_df.select(*alias_columns(features), "is_secret")
    feature_matrix, is_secret = collect_training_matrix(
        train_df, list(features), "is_secret", max_examples, seed
    )
    has_both_classes = 0 < is_secret.sum() < len(is_secret)
    forest = (
        train_forest(feature_matrix, is_secret, num_trees, seed=seed)
        if has_both_classes
        else None
    )
    return SecretModel(forest, words)


def scan_secrets(
    files_df: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, path, start, end, preview, probability, is_secret)`` for each candidate.

    ``preview`` shows only three characters to avoid leaking secrets in the report. See
    :func:`find_candidates` for candidate extraction and edge cases. A null path matches no hints.
    """
    probability = model.probability(F.struct(*_CANDIDATE_FIELDS))
    scored_df = with_column_evaluated_once(
        find_candidates(files_df), "probability", probability
    )
    return scored_df.select(
        "doc_id",
        "path",
        "start",
        "end",
        F.concat(F.left("value", F.lit(3)), F.lit("...")).alias("preview"),
        "probability",
        (F.col("probability") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    files_df: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    mask: str = "[secret]",
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` would report in ``text`` with ``mask``.

    Rows are redacted independently and all are retained, including duplicates. Null text stays null.
    """

    def redact_and_append_gap(segments: Column, idx: Column) -> Column:
        match = F.get(segments, idx)
        probability = let(
            struct_of(**_describe_candidate(segments, idx)), model.probability
        )
        replacement = F.when(
            probability >= threshold, F.concat(_assignment_prefix(match), F.lit(mask))
        )
        return F.concat(replacement.otherwise(match), F.get(segments, idx + 1))

    def rebuild_text(segments: Column) -> Column:
        full_text = F.concat_ws(
            "", segments[0], _map_matches(segments, redact_and_append_gap)
        )
        return F.when(F.size(segments) > 1, full_text)

    redacted = let(_split_on_candidates(sanitize_text()), rebuild_text)
    return files_df.withColumn("text", F.coalesce(redacted, "text"))


def _assignment_prefix(match: Column) -> Column:
    return F.regexp_extract(match, f"^{_ASSIGNMENT}", 0)


def _split_on_candidates(text: Column) -> Column:
    """Split text into alternating unmatched gaps and matches, starting and ending with a gap."""

    def interleave_gaps(matches: Column) -> Column:
        pairs = F.zip_with(
            F.split(text, pattern), matches, lambda gap, match: F.array(gap, match)
        )
        segments = F.array_compact(F.flatten(pairs))
        return F.when(F.size(matches) > 0, segments).otherwise(F.array(text))

    pattern = F.lit(_CANDIDATE)
    return let(F.regexp_extract_all(text, pattern, 0), interleave_gaps)


def _map_matches(segments: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``func(segments, idx)`` for each match index in ``segments``."""
    match_indices = F.filter(
        F.sequence(F.lit(0), F.size(segments) - 1), lambda idx: idx % 2 == 1
    )
    return F.transform(match_indices, lambda idx: func(segments, idx))


def _describe_candidate(segments: Column, idx: Column) -> dict[str, Column]:
    """Return a match's path, value and same-line context, which may include other matches."""
    match = F.get(segments, idx)
    context_start = F.greatest(idx - _CONTEXT_PIECES, F.lit(0))
    left_context = F.concat_ws(
        "",
        F.slice(segments, context_start + 1, idx - context_start),
        _assignment_prefix(match),
    )
    right_context = F.concat_ws("", F.slice(segments, idx + 2, _CONTEXT_PIECES))
    return {
        "path": F.col("path"),
        "value": F.substr(match, F.length(_assignment_prefix(match)) + 1),
        "before": F.substring_index(
            F.right(left_context, F.lit(_CONTEXT_CHARS)), "\n", -1
        ),
        "after": F.substring_index(
            F.left(right_context, F.lit(_CONTEXT_CHARS)), "\n", 1
        ),
    }


def _extract_features(
    candidate: Column, dictionary: tuple[str, ...]
) -> dict[str, Column]:
    path, value, before, after = (
        F.coalesce(candidate[name], F.lit("")) for name in _CANDIDATE_FIELDS
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def has_keyword(text: Column, keywords: str, at_end: bool = False) -> Column:
        normalized = F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        return normalized.rlike(
            f"(?<![a-z])({keywords})" + (r"[^a-z]*\z" if at_end else "(?![a-z])")
        )

    subwords = F.regexp_extract_all(value, F.lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    dictionary_words = F.filter(subwords, lambda word: F.lower(word).isin(*dictionary))
    context = F.concat_ws(" ", before, after)
    return {
        "length": length,
        "case_changes": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "sign_changes": match_ratio(r"[\p{L}0-9](?=[^\p{L}0-9])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "vowels": match_ratio("[AEIOUaeiou]"),
        "dictionary_coverage": F.length(F.concat_ws("", dictionary_words)) / length,
        "is_assigned": before.rlike(rf"{_ASSIGNMENT}\z"),
        **{name: has_keyword(path, keywords) for name, keywords in _PATH_HINTS.items()},
        **{
            f"follows_{name}": has_keyword(before, keywords, True)
            for name, keywords in _WORD_HINTS.items()
        },
        **{
            f"near_{name}": has_keyword(context, keywords)
            for name, keywords in _WORD_HINTS.items()
        },
    }
