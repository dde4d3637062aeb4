"""Tolerant HTML scanning with built-in regular expressions.

Crawled pages are cut off, unbalanced and sometimes huge. Each pattern here is possessive or accepts the end of the
text, so matching takes linear time and constant stack on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    element_at,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from webcorpus.functions.basics import ColumnOrName, as_column, null_if_empty

# The entities that are decoded. `&amp;` is last, so that `&amp;lt;` is decoded once and not twice.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}

_NAME_END = r"(?=[\s/>]|\z)"
_COMMENT = r"!--.*?(?:-->|\z)"
_QUOTED_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')"""
_ATTRIBUTES = rf"(?:[^>=]++|{_QUOTED_VALUE}|=)*+"


def _element_pattern(name: str) -> str:
    """Pattern for what follows the `<` of a whole element; an unclosed one runs to the end of the page."""
    return rf"{name}{_NAME_END}.*?(?:</{name}\s*+>|\z)"


def _extract_matches(html: ColumnOrName, pattern: str) -> Column:
    """The first group of every match in which it took part."""
    return array_remove(regexp_extract_all(html, lit(pattern), 1), "")


def decode_entities(text: ColumnOrName) -> Column:
    """Decode the common entities once and leave all others."""
    decoded = as_column(text)
    for entity, character in ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return decoded


def strip_boilerplate(html: ColumnOrName) -> Column:
    """The page with each comment and each script, style and nav element replaced by a space."""
    hidden = "|".join([_COMMENT, *map(_element_pattern, ("script", "style", "nav"))])
    return regexp_replace(html, rf"<(?is:{hidden})", " ")


def plain_text(markup: ColumnOrName) -> Column:
    """Markup as one line of text: tags become spaces, entities are decoded and white space is collapsed."""
    untagged = regexp_replace(markup, r"\G((?>[^<]*))<(?>[^>]*)>", "$1 ")
    # A lone space, by far the most common white space, is not matched and so not rewritten.
    return trim(regexp_replace(decode_entities(untagged), r"\s(?:\s++|(?<! ))", " "))


def word_count(text: ColumnOrName) -> Column:
    """Number of words in the output of `plain_text`."""
    text = as_column(text)
    spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return when(text == "", 0).otherwise(spaces + 1)


def first_element_text(html: ColumnOrName, name: str) -> Column:
    """Plain text of the first element of that name; null if it is missing, unclosed or empty."""
    pattern = rf"<(?is:{name}{_NAME_END}[^>]*+(?:>(.*?)</{name}\s*+>)?)"
    return null_if_empty(plain_text(regexp_extract(html, pattern, 1)))


def after_head(html: ColumnOrName) -> Column:
    """Everything after the first `</head>`, or the whole page if there is none."""
    return element_at(split(html, r"</(?i:head)\s*+>", 2), -1)


def first_start_tag(html: ColumnOrName, name: str) -> Column:
    """The first complete start tag of that name, or the empty string."""
    return regexp_extract(
        html, rf"<(?is:({name}{_NAME_END}{_ATTRIBUTES}>)|{name}{_NAME_END})", 1
    )


def _extract_from_start_tags(html: ColumnOrName, name: str, inside: str) -> Column:
    """What `inside` captures in each complete start tag of that name, outside comments and scripts."""
    return _extract_matches(
        html,
        rf"<(?is:{name}{_NAME_END}(?:{inside}>|{_ATTRIBUTES}>|.*+)|{_COMMENT}|{_element_pattern('script')})",
    )


def _attribute_value_pattern(name: str) -> str:
    """Pattern for a tag's attributes up to the first quoted one of that name.

    The opening quote is captured with the value, which tells an empty value from a missing one.
    """
    assignment = rf"""(?<=[\s/"']){name}\s*+=\s*+(?=["'])"""
    skipped = rf"(?:(?!{assignment})(?:{_QUOTED_VALUE}|[^>]))*+"
    return rf"""{skipped}{assignment}("[^"]*+(?=")|'[^']*+(?='))["']"""


def start_tags(html: ColumnOrName, name: str) -> Column:
    """The attributes of each complete start tag of that name that has some, as text and in page order."""
    return _extract_from_start_tags(html, name, f"({_ATTRIBUTES})")


def attribute(tag: ColumnOrName, name: str) -> Column:
    """Undecoded value of a start tag's quoted attribute; null if the attribute is missing or unquoted."""
    return substr(
        get(_extract_matches(tag, rf"(?i)\A{_attribute_value_pattern(name)}"), 0),
        lit(2),
    )


def attribute_values(html: ColumnOrName, tag: str, name: str) -> Column:
    """The distinct values that `attribute` gives for the `start_tags`, in one pass over the page."""
    quoted = array_distinct(
        _extract_from_start_tags(
            html, tag, _attribute_value_pattern(name) + _ATTRIBUTES
        )
    )
    return transform(quoted, lambda value: substr(value, lit(2)))


def script_bodies(html: ColumnOrName, script_type: str) -> Column:
    """Contents of the closed script elements of a given lower-case type outside comments, in page order."""
    opening = rf"script{_NAME_END}"
    scripts = _extract_matches(
        html,
        rf"<(?is:({opening}{_ATTRIBUTES}>.*?)</script\s*+>|{opening}.*+|{_COMMENT})",
    )
    wanted = F.filter(
        scripts, lambda script: lower(attribute(script, "type")) == script_type
    )
    return transform(
        wanted, lambda script: regexp_extract(script, rf"(?s)\A{_ATTRIBUTES}>(.*)", 1)
    )
