"""Case folding, Unicode normalization and word sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase letters that share an uppercase form with another letter, and their canonical equivalents:
# micro sign, dotless i, long s, Greek variant forms, old Cyrillic variant forms and dotted long s.
VARIANT_LETTERS = "µıſͅςϐϑϕϖϰϱϵᲀᲁᲂᲃᲄᲅᲆᲇᲈẛι"
CANONICAL_LETTERS = "μisισβθφπκρεвдосттъѣꙋṡι"
# The only uppercase letter whose lowercase form is two characters long.
DOTTED_CAPITAL_I = "İ"


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def fold_case(text: Column) -> Column:
    """Case-fold the text character by character, preserving its length.

    Σ, σ and ς fold together, as do I, İ, ı and i, while ß remains distinct from SS.
    """
    lowered = F.lower(F.replace(text, F.lit(DOTTED_CAPITAL_I), F.lit("i")))
    return F.when(is_ascii(text), F.lower(text)).otherwise(
        F.translate(lowered, VARIANT_LETTERS, CANONICAL_LETTERS)
    )


def fold_name(name: str) -> str:
    """Case-fold a Python string using the same rules as :func:`fold_case`."""
    return (
        name.replace(DOTTED_CAPITAL_I, "i")
        .lower()
        .translate(str.maketrans(VARIANT_LETTERS, CANONICAL_LETTERS))
    )


def normalize_nfc(text: Column) -> Column:
    """Normalize the text to Unicode NFC. Spark has no built-in function for this, but it bundles the ICU library."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(~is_ascii(text), normalized).otherwise(text)


def word_set(*texts: Column) -> Column:
    """Return the distinct case-folded words across all texts, split on spaces and commas."""
    words = F.split(fold_case(F.concat_ws(" ", *texts)), "[ ,]+")
    return F.array_remove(F.array_distinct(words), "")
