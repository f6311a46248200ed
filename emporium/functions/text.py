"""Text standardisation expressions.

``title_case`` capitalises every letter, mark or digit that starts the text or
follows a character that is none of these, and lower-cases the rest.  Spark's
``initcap`` only starts words after spaces, so ``mogi-guacu`` and ``d'oeste``
would keep a lower-case second word.  Text whose only separators are spaces
goes straight to ``initcap``; other text first gets a marker (a control
character and a space) after every separator, so ``initcap`` starts a word
there, and the markers are removed afterwards.  Every step is a built-in
expression with generated code, so the projection stays in whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not a letter, mark or digit, captured so a marker can follow it.
SEPARATOR = r"([^\p{L}\p{M}\p{N}])"

# Text made only of letters, marks, digits and spaces.
SPACE_SEPARATED = r"^[\p{L}\p{M}\p{N} ]*$"

# Inserted after each separator.  Every original separator is followed by a
# marker, so an original control character is never directly followed by an
# original space and removing the markers restores the text exactly.
_MARKER = "\u0001 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Title-case text; trailing spaces go, NULL becomes the empty string.

    Word starts take their title-case form, which is the upper-case letter
    except for the few characters that differ (``ß``, ligatures, ``ǅ``-style
    digraphs).
    """
    text = F.rtrim(_col(c))
    marked = F.regexp_replace(text, SEPARATOR, "$1" + _MARKER)
    any_separator = F.replace(F.initcap(marked), F.lit(_MARKER), F.lit(""))
    cased = F.when(text.rlike(SPACE_SEPARATED), F.initcap(text)).otherwise(any_separator)
    return F.coalesce(cased, F.lit(""))


def normalised(c: Column | str) -> Column:
    """Lower-case with trailing spaces removed: how status and payment names compare."""
    return F.lower(F.rtrim(_col(c)))


def is_status(c: Column | str, name: str) -> Column:
    """True when the status equals ``name`` ignoring case and trailing spaces."""
    return normalised(c) == F.lit(name)


def text_length(c: Column | str) -> Column:
    """Length in code points after trailing spaces are removed."""
    return F.length(F.rtrim(_col(c)))


def digest(c: Column | str) -> Column:
    """16 bytes that stand for a value where it is only compared; NULL stays NULL."""
    return F.unhex(F.md5(_col(c).cast("string")))
