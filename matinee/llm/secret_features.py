"""Feature extraction for the secret classifier, based on a finding's value, context and path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    get,
    greatest,
    left,
    lit,
    regexp_count,
    regexp_replace,
    right,
    size,
    split,
    transform,
)

from matinee.functions.binding import let

# Size of the context window searched for keywords before and after a value.
CHARS_BEFORE, CHARS_AFTER = 48, 24

# Words that are common in placeholders, identifiers and prose.
DICTIONARY = """
    able access account admin and api application auth base cache change client code config
    connection content data default demo dummy enabled enter env environ error example factory fake
    false field file for from get handler here hidden index ing input insert ion key list local
    manager ment mock name none not null object optional pass path placeholder process provider put
    redacted replace request required response sample secret server service session set settings
    string test that the this tion todo token true type undefined user value with word xxx your
""".split()

# Context keywords that indicate a credential, and those that indicate a false positive.
CREDENTIAL_WORDS = (
    "secret|token|passw(?:or)?d|passphrase|pwd|key|credentials?|auth|bearer|basic"
)
BENIGN_WORDS = (
    "sha\\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|id|integrity|public"
)

# Prefixes of well-known API keys, JWTs and PEM private key blocks.
ISSUER_PREFIXES = (
    "AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|[rs]k_live_|sk-|xox[abprs]-|eyJ"
    "|-----BEGIN [A-Z ]*PRIVATE"
)

# Prefixes of variables, template placeholders, redaction masks, and dotted or snake_case names.
VARIABLE_REFERENCES = (
    r"\$[{(A-Z]|\{\{|%\(|<[\w -]+>|\[[A-Z]+\]|[a-z_]+\.[A-Za-z_]{3}|[a-z]+_[a-z_]+$"
)

# Path patterns for files that typically hold credentials, and for generated or dummy values.
CREDENTIAL_PATHS = r"\.env|credential|secret|\.pem|\.key|\.netrc|id_rsa"
BENIGN_PATHS = r"test|example|sample|fixture|docs?/|lock|\.sum|\.svg"


def features(finding: Column) -> Column:
    """Build a numeric feature array from a struct of `value`, `before`, `after` and `path`.

    Null fields are treated as empty strings.
    """
    value, before, after, path = (
        coalesce(finding[name], lit(""))
        for name in ("value", "before", "after", "path")
    )
    before = right(before, lit(CHARS_BEFORE))
    after = left(after, lit(CHARS_AFTER))
    length = greatest(F.length(value), lit(1))

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def sequential_char_rate(codes: Column) -> Column:
        return (
            size(F.filter(codes, lambda code, i: get(codes, i + 1) == code + 1))
            / length
        )

    characters = split(value, "")
    benign_word_pattern = f"(?i)(?<![a-z])(?:{BENIGN_WORDS})(?![a-z])"
    columns = [
        length,
        # Character transitions and composition.
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_rate("(.)(?=\\1)"),
        let(
            transform(characters, lambda character: F.ascii(character)),
            sequential_char_rate,
        ),
        size(array_distinct(characters)),
        match_coverage("[0-9]"),
        match_coverage("[0-9a-fA-F]"),
        match_coverage("[aeiouAEIOU]"),
        match_coverage("[^a-zA-Z0-9]"),
        # Dictionary words and known prefixes.
        match_coverage(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
        value.rlike(f"^(?:{ISSUER_PREFIXES})"),
        value.rlike(f"^(?:{VARIABLE_REFERENCES})"),
        # Surrounding context and path.
        before.rlike(f"(?i)(?:{CREDENTIAL_WORDS})\\W*$|://[^\\s/:]*:$"),
        before.rlike(f"(?i){CREDENTIAL_WORDS}"),
        before.rlike(f"{benign_word_pattern}(?:.key)?\\W*$"),
        before.rlike("[:=]\\s*[\"']?$"),
        before.rlike(f"(?i)(?:{CREDENTIAL_WORDS})\\W*[:=>]\\s*[\"']$"),
        after.rlike(benign_word_pattern),
        path.rlike(f"(?i){CREDENTIAL_PATHS}"),
        path.rlike(f"(?i){BENIGN_PATHS}"),
    ]
    return array([column.cast("double") for column in columns])
