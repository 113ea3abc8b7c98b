"""Text cleaning, normalization and tokenization."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps accented lowercase Latin letters to their ASCII base letters.
_ACCENTED = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x1F00))
    if (plain := unicodedata.normalize("NFD", letter)[0]) in ascii_lowercase
}


def strip_text(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def or_empty(text: Column | str) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the regex, otherwise null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def preview(text: Column | str, length: int = 50) -> Column:
    """Truncate to ``length`` characters and always append '...'; return '' for null."""
    return or_empty(F.concat(F.substring(text, 1, length), F.lit("...")))


def loose_key(text: Column | str) -> Column:
    """Lowercase A-Z and trim trailing spaces to match a case-insensitive PAD SPACE collation."""
    return F.translate(F.rtrim(text), ascii_uppercase, ascii_lowercase)


def blind_key(text: Column | str) -> Column:
    """Normalize text by lowercasing it and removing Latin accents and trailing spaces."""
    normalized = F.translate(
        F.lower(F.rtrim(text)), "".join(_ACCENTED), "".join(_ACCENTED.values())
    )
    return F.regexp_replace(normalized, r"(?<=[a-z])[\u0300-\u036f]+", "")


def terms(text: Column | str, min_length: int = 2) -> Column:
    """Split text into lowercase alphanumeric tokens, in order; return an empty array for null."""
    tokens = F.regexp_extract_all(
        or_empty(text), F.lit(rf"[\p{{L}}\p{{N}}]{{{min_length},}}"), 0
    )
    return F.transform(tokens, lambda token: F.lower(token))


def format_comment_digest(comments: Column | str) -> Column:
    """Join an array of comments as '- text' lines, skipping nulls; return '' if there are none."""
    return F.concat_ws(
        "", F.transform(comments, lambda c: F.concat(F.lit("- "), c, F.lit("\n")))
    )


def split_digest(digest: Column | str) -> Column:
    """Split a digest into trimmed comments, ignoring any preamble. Comments may span lines."""
    parts = F.split(digest, r"(?:\A|\n)- ")
    return F.transform(F.filter(parts, lambda _, index: index > 0), strip_text)
