"""Split text into complete candidate secret values and the gaps between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from matinee.functions.binding import let
from matinee.llm.columns import named_struct, with_fields
from matinee.llm.secret_features import CREDENTIAL_WORDS

_ASSIGNMENT_OPERATOR = r"[:=]{1,2}+>?+[ \t]*+"
_ASSIGNMENT = _ASSIGNMENT_OPERATOR + """["']?"""
_CREDENTIAL_NAME_LOOKBEHIND = rf"""(?<=(?i:{CREDENTIAL_WORDS})["']?[ \t]{{0,8}})"""
# Exclude URLs and PEM key blocks, whose secrets are matched by other patterns.
_VALUE_EXCLUSIONS = r"(?!//|[0-9]{1,5}/[a-z]{2}|[a-z][a-z0-9+.:-]{1,30}://|-----BEGIN )"

# Match a PEM key block through its END line or, if that is missing, through its headers and base64
# lines. Line breaks may be escaped, as in JSON.
_KEY_BLOCK_SEPARATOR = r"(?:\s|\\[rn])++"
_KEY_BLOCK = (
    r"-----BEGIN [A-Z0-9 ]++-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----"
    rf"|(?:{_KEY_BLOCK_SEPARATOR}(?:[A-Za-z-]++: [^\r\n\\]*+|[A-Za-z0-9+/=]{{16,}}+))++"
    rf"""(?:{_KEY_BLOCK_SEPARATOR}[A-Za-z0-9+/=]++(?=[\r\n"'\\]|\z))?+)"""
)

# A quoted credential value extends to its closing quote. In an unquoted value, punctuation is a
# terminator only at the end of a word or before the next `key=` pair.
_CREDENTIAL_VALUES = [
    rf'"{_VALUE_EXCLUSIONS}(?:[^"\\\r\n]|\\.){{6,}}+(?=")',
    rf"'{_VALUE_EXCLUSIONS}(?:[^'\\\r\n]|\\.){{6,}}+(?=')",
    rf"""{_VALUE_EXCLUSIONS}(?=[^\s"'`]{{6}})(?:[^\s"'`,;&()]++|[,;&()](?![\w-]*+=|[\s"'`]|\z))++""",
]

# In addition to credential values, match URL passwords, assigned values and long base64-like tokens.
_ASSIGNMENT_PATTERNS = [
    f"{_CREDENTIAL_NAME_LOOKBEHIND}(?<!://[\\w-]{{1,40}}){_ASSIGNMENT_OPERATOR}(?:{'|'.join(_CREDENTIAL_VALUES)})",
    r":[^\s:@/]{4,}+(?=@)",
    rf"""{_ASSIGNMENT}{_VALUE_EXCLUSIONS}[^\s"'`,;()?&]{{6,}}+""",
]
_LONG_TOKEN = (
    r"""(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}(?:={1,2}+(?!["']?[\w+/-]))?"""
)
_CANDIDATE = f"{_KEY_BLOCK}|(?=[:=])(?:{'|'.join(_ASSIGNMENT_PATTERNS)})|{_LONG_TOKEN}"


def with_candidates(df: DataFrame) -> DataFrame:
    """Add the n candidate `values` in each `text` and the n + 1 `gaps` of text around them."""

    def split_text(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split("text", _CANDIDATE)).otherwise(
            array("text")
        )
        values = transform(
            matches, lambda match: regexp_replace(match, f"^{_ASSIGNMENT}", "")
        )
        return named_struct(
            values=values, gaps=zip_with(gaps, matches, append_assignment)
        )

    def append_assignment(gap: Column, match: Column) -> Column:
        return concat_ws("", gap, regexp_extract(match, f"^{_ASSIGNMENT}", 0))

    return with_fields(
        df, let(regexp_extract_all("text", lit(_CANDIDATE), 0), split_text)
    )


def in_context(value: Column, at: Column) -> Column:
    """Build a finding struct for the candidate at index `at`, with surrounding text and `path`."""
    values, gaps = col("values"), col("gaps")
    before = concat_ws("", get(gaps, at - 1), get(values, at - 1), gaps[at])
    return named_struct(
        value=value, before=before, after=gaps[at + 1], path=col("path")
    )
