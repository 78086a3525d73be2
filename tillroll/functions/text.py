"""Text standardisation expressions.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a value: the Unicode white space
# characters (tab, line feed, vertical tab, form feed, carriage return, the
# four information separators U+001C-U+001F, space, next line U+0085, no-break
# space U+00A0, Ogham space U+1680, the spaces U+2000-U+200A, line and
# paragraph separators U+2028-U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000).  Plain ``trim``
# only removes the ASCII space.
WHITESPACE_CHARS = "".join(
    chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
                     *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

# Runs of cased letters (upper, lower, title case) and runs of everything else.
_CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
# Plain labels that are in title case already.
_TITLED = r"^[A-Z][a-z]*( [A-Z][a-z]*)*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is untouched.

    Trimming a set of characters is slow, so values that begin and end with a visible
    ASCII character, as most do, are taken as they are.
    """
    value = _col(c)
    last = F.substring(value, -1, 1)
    visible = (value >= "!") & (value < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(visible, value).otherwise(F.trim(value, F.lit(WHITESPACE_CHARS)))


def blank_to_null(c: Column | str) -> Column:
    """Strip white space and turn an empty result into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def normalize_id(c: Column | str, stripped: bool = False) -> Column:
    """Identifier as stripped upper-case text; null or blank becomes null."""
    s = _col(c) if stripped else strip_ws(c)
    return F.upper(F.nullif(s, F.lit("")))


def normalize_id_or_empty(c: Column | str) -> Column:
    """Identifier normalised with null and blank both mapped to ``''``.

    Contract checks compare keys this way, so missing values form one group.
    """
    return F.coalesce(normalize_id(c), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Title-case: a cased letter is upper-cased at the start of the value or
    after a character without case, every other cased letter is lower-cased.

    ``initcap`` only capitalises after white space (``O'neil``); splitting the
    value into cased and uncased runs gives ``O'Neil`` and ``Müller-Straub``.
    Plain labels that need no change aren't split, which is slow.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUNS), F.lit(0))
    titled = F.array_join(
        F.transform(runs, lambda r: F.concat(_capital(F.substring(r, 1, 1)), F.lower(F.translate(F.substring(r, 2, 1 << 30), "İ", "i")))),
        "",
    )
    return F.when(_col(c).rlike(_TITLED), _col(c)).otherwise(titled)


def _capital(letter: Column) -> Column:
    """The upper-case form; of one with several letters (``ß``, ``ﬁ``) only the first is a capital."""
    upper = F.upper(letter)
    return F.concat(F.substring(upper, 1, 1), F.lower(F.substring(upper, 2, 8)))


def clean_label(c: Column | str, fallback: str, stripped: bool = False) -> Column:
    """Strip, replace a null or blank value with ``fallback``, then title-case."""
    s = _col(c) if stripped else strip_ws(c)
    return title_case(F.coalesce(F.nullif(s, F.lit("")), F.lit(fallback)))
