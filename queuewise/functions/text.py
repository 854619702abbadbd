"""Column expressions for ticket text: missing values, whitespace, tokens, n-grams.

Everything here is a built-in Spark expression, so it runs inside the JVM and
(except for the higher-order array functions) inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that a CSV export writes for "no value"; each one is read as null.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
]

# One run of whitespace: ASCII controls TAB..CR, the four information separators,
# NEL and every Unicode separator (category Z). Zero-width space is not included.
WHITESPACE_RUN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"

# A token: two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Default English stop words removed before n-grams are formed.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "have", "in", "is",
    "it", "not", "of", "on", "or", "our", "the", "this", "to", "was", "we", "with", "you",
]


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """The value, or null when it is exactly one of the missing-value tokens."""
    c = as_col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def is_missing(c: str | Column) -> Column:
    """True when the value is null or a missing-value token."""
    c = as_col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def known_text(c: str | Column) -> Column:
    """The text as written; null or missing token -> ''."""
    return F.coalesce(null_if_missing(as_col(c).cast("string")), F.lit(""))


def clean(c: str | Column) -> Column:
    """Null or missing token -> ''; each whitespace run -> one space; edges trimmed."""
    return F.trim(F.regexp_replace(known_text(c), WHITESPACE_RUN, " "))


def join_tag_columns(tags: Sequence[str | Column]) -> Column:
    """The tags in column order, one space apart, then cleaned; repeats stay."""
    return clean(F.concat_ws(" ", *[known_text(t) for t in tags]))


def group_label(c: str | Column, unknown: str = "unknown") -> Column:
    """Lower-cased, trimmed grouping key; null and missing tokens become `unknown`."""
    c = as_col(c)
    return F.when(is_missing(c), F.lit(unknown)).otherwise(F.trim(F.lower(c)))


def tokenize(c: str | Column) -> Column:
    """Lower-case the text and extract its tokens, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(F.coalesce(as_col(c), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens: str | Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Drop every token that equals a stop word; order and repeats of the rest stay."""
    words = sorted(set(stop_words))
    if not words:
        return as_col(tokens)
    return F.filter(as_col(tokens), lambda t: ~t.isin(words))


def ngrams(tokens: str | Column, n: int) -> Column:
    """All runs of n adjacent tokens joined by one space; empty when fewer than n tokens."""
    toks = as_col(tokens)
    if n == 1:
        return toks
    size = F.size(toks)
    if n == 2:
        tail = F.greatest(size - 1, F.lit(0))
        grams = F.zip_with(F.slice(toks, 1, tail), F.slice(toks, 2, tail),
                           lambda a, b: F.concat(a, F.lit(" "), b))
    else:
        starts = F.slice(toks, 1, F.greatest(size - n + 1, F.lit(0)))
        grams = F.transform(starts, lambda _, i: F.array_join(F.slice(toks, i + 1, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_range_terms(tokens: str | Column, n_min: int, n_max: int) -> Column:
    """Every n-gram with n_min <= n <= n_max, unigrams first."""
    if n_min < 1 or n_max < n_min:
        raise ValueError(f"invalid n-gram range ({n_min}, {n_max})")
    parts = [ngrams(tokens, n) for n in range(n_min, n_max + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)
