"""Text cleaning for the review corpus, as JVM-side expressions.

The steps, in order: lower case (accents kept), delete ASCII punctuation
without inserting a space, delete the digits 0-9, split on runs of Unicode
white space, drop stop words, and stem by suffix removal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarlens.functions.columns import col

# Suffixes removed by the default stemmer, longest match first when applied.
DEFAULT_SUFFIXES = (
    "mente", "ções", "ção", "ados", "adas", "idos", "idas", "ado", "ada", "ido", "ida",
    "os", "as", "es", "o", "a", "s", "e",
)


def lowercase(c: str | Column) -> Column:
    return F.lower(col(c))


def strip_punctuation(c: str | Column) -> Column:
    r"""Delete ASCII punctuation; ``\p{Punct}`` in Java regex is ASCII only."""
    return F.regexp_replace(col(c), r"\p{Punct}", "")


def strip_digits(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "[0-9]", "")


def tokenize(c: str | Column) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces."""
    return F.array_remove(F.split(col(c), r"(?U)\s+"), "")


def stopword_list(language: str = "portuguese") -> list[str]:
    """Spark ML's default stop-word list for ``language``."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords(language))


def remove_stopwords(tokens: str | Column, words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word; order and repeats of the rest stay."""
    stop = sorted(set(words))
    return F.filter(col(tokens), lambda t: ~t.isin(stop))


def stem(token: str | Column, suffixes: Sequence[str] = DEFAULT_SUFFIXES,
         min_stem: int = 3) -> Column:
    """Remove the longest listed suffix whose removal leaves ``min_stem`` characters.

    Lengths are counted in Unicode code points. A token that no suffix fits is
    returned unchanged.
    """
    token = col(token)
    ordered = sorted(set(suffixes), key=lambda s: (-len(s), s))
    candidates = F.array(*[F.lit(s) for s in ordered])
    fitting = F.filter(
        candidates,
        lambda s: token.endswith(s) & (F.char_length(token) - F.char_length(s) >= min_stem),
    )
    best = F.try_element_at(fitting, F.lit(1))
    return F.when(best.isNull(), token).otherwise(
        F.substring(token, F.lit(1), F.char_length(token) - F.char_length(best))
    )


def map_text(c: str | Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``Column -> Column`` transforms to a text column, in order."""
    out = col(c)
    for step in steps:
        out = step(out)
    return out


def clean_tokens(c: str | Column, stopwords: Iterable[str]) -> Column:
    """The default cleaning chain, from raw text to a token array."""
    text = map_text(c, lowercase, strip_punctuation, strip_digits)
    return remove_stopwords(tokenize(text), stopwords)
