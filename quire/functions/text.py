"""Word and token expressions over string columns.

Two notions of "word" exist in the jobs:

* plain words: the pieces of a line between runs of white space, with
  punctuation kept attached (``the,`` differs from ``the``);
* search tokens: maximal runs of letters, digits and underscores, optionally
  joined by an apostrophe or a period (``don't``, ``u.s``), as a full-text
  analyzer would produce for Latin scripts.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s defines it: space, tab, LF, VT, FF, CR.  Written
# out so that the same class reads identically in Spark and in DuckDB tests.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Search token pattern: letters, digits and underscore, with inner
# apostrophes (straight or curly) and periods kept inside the token.
TOKEN_PATTERN = "[\\p{L}\\p{N}_]+(?:['’.][\\p{L}\\p{N}_]+)*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: Column | str, lowercase: bool = False, keep_empty: bool = False) -> Column:
    """Array of the white-space separated words of ``text``.

    Empty pieces (from leading white space) are dropped unless
    ``keep_empty`` is set.  With ``lowercase`` each word is lower-cased with
    full Unicode mapping.
    """
    c = _col(text)
    if lowercase:
        c = F.lower(c)
    parts = F.split(c, WHITESPACE_CLASS + "+")
    if keep_empty:
        return parts
    # array_remove is code-generated, unlike a lambda filter.
    return F.array_remove(parts, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Number of white-space separated words of ``text`` (0 for null)."""
    return F.coalesce(F.size(split_words(text)), F.lit(0))


def search_tokens(text: Column | str) -> Column:
    """Lower-cased search tokens of ``text`` in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def wildcard_to_like(pattern: str) -> str:
    """Translate a search wildcard into a SQL LIKE pattern.

    ``*`` matches any run of characters, ``?`` exactly one; every other
    character is literal, so LIKE's own ``%``, ``_`` and escape character
    are escaped first.  The pattern is lower-cased, as bodies are.
    """
    out = []
    for ch in pattern.lower():
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", "\\"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def any_token_like(tokens: Column | str, pattern: str) -> Column:
    """True when some element of the token array matches the wildcard."""
    like = wildcard_to_like(pattern)
    return F.exists(_col(tokens), lambda t: t.like(like))


def text_may_match(text: Column | str, pattern: str) -> Column:
    """Cheap necessary condition for :func:`any_token_like`.

    A token that matches the wildcard is a substring of the lower-cased text,
    so that text itself matches the wildcard padded with ``%``.  Evaluated before
    tokenizing, it skips the regular expression for most rows.
    """
    return F.lower(_col(text)).like("%" + wildcard_to_like(pattern) + "%")
