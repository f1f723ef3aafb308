"""Synthetic labelled findings to bootstrap the secret classifier until reviewed data is available.

Findings are generated deterministically. Positives are row id hashes formatted as credentials;
negatives are the digests, placeholders, identifiers and long words that scanners mistake for them.
`generate_injected_findings` injects them into corpus text and extracts them with the scanner, so
that training examples go through the same extraction as real findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    right,
    sha2,
    substring,
    transform,
    unhex,
    upper,
    xxhash64,
)

from matinee.llm.columns import large_literal, named_struct
from matinee.llm.corpus import sanitize_text
from matinee.llm.secret_candidates import in_context, with_candidates
from matinee.llm.secret_features import DICTIONARY
from matinee.sources.scratch import materialize

# Each constant is a pipe-delimited list of choices.
_CREDENTIAL_NAMES = (
    "token|TOKEN|api_key|apiKey|secret|SECRET_KEY|client_secret|access_token|AUTH_TOKEN|password"
    "|DB_PASSWORD|passwd|pwd|private_key|credentials|Authorization: Bearer"
)
_DIGEST_NAMES = (
    "sha1|sha256|md5|commit|checksum|digest|etag|request_id|uuid|integrity|public_key"
)
_OTHER_NAMES = (
    "name|title|type|class|Note|version|date|phone|email|url|color|status|total"
)
_ASSIGNMENTS = ' = "| = \'|=|: |": "| := "'
_PLACEHOLDERS = (
    "your_api_key_here|YOUR_TOKEN_HERE|<your-password>|${SECRET_VALUE}|$API_TOKEN|{{password}}"
    "|changeme|example|********|xxxxxxxxxxxxxxxxxxxxxxxx|ghp_XXXXXXXXXXXXXXXXXXXXXXXX|[REDACTED]"
    "|0123456789abcdef0123456789abcdef|abcdefghijklmnopqrstuvwxyz|00000000000000000000000000000000"
    "|process.env.TOKEN|os.environ[|settings.SECRET_KEY|required|undefined|Enter your password"
    "|get_token(user|the secret of this client|%(password)s|Password must not be empty"
)
_WORDS = "|".join(DICTIONARY)
_SYLLABLES = "an|ber|ch|con|de|eau|en|er|heit|in|keit|la|le|lich|mente|on|ou|que|re|sch|st|th|ung"
_ISSUER_PREFIXES = "ghp_|gho_|glpat-|hf_|npm_|sk-|sk_live_|xoxb-|AIza"
_CREDENTIAL_URLS = (
    "https://example.org/a?api_key=|GET /v1/list?page=2&token=|/login?user=me&secret="
)
_PLAIN_PATHS = (
    "|crawl|forum|src/app/main.py|deploy/values.yaml|notes.txt|tests/test_api.py"
)
_CREDENTIAL_PATHS = ".env|config/credentials|deploy/secrets.txt|server.key"
_GENERATED_PATHS = (
    "package-lock.json|go.sum|docs/guide.md|tests/fixtures/a.json|logo.svg"
)


def generate_injected_findings(
    docs: DataFrame, count: int = 6000, max_excerpts: int = 300
) -> DataFrame:
    """Inject synthetic findings between excerpts of `docs` and return the extracted candidates.

    Excerpts are sampled by hash from at most `max_excerpts` texts and only provide context.
    """
    excerpts_df = docs.select(substring(sanitize_text(), 40, 60).alias("bit"))
    excerpts = [
        excerpt
        for (excerpt,) in excerpts_df.orderBy(xxhash64("bit"))
        .limit(max_excerpts)
        .collect()
    ] or [""]

    def pick_excerpt(salt: int) -> Column:
        index = pmod(xxhash64("before", "value", lit(salt)), lit(len(excerpts)))
        return large_literal(excerpts, "array<string>")[index.cast("int")]

    text = concat_ws(
        " ", pick_excerpt(0), concat("before", "value", "after"), pick_excerpt(1)
    ).alias("text")
    synthetic_df = materialize(generate_synthetic_findings(docs.sparkSession, count))
    candidates_df = with_candidates(
        synthetic_df.select(text, "path", "is_secret", col("value").alias("planted"))
    )
    findings_df = candidates_df.select(
        "is_secret", "planted", inline(transform("values", in_context))
    )
    return findings_df.filter(
        "contains(planted, value) OR contains(value, planted)"
    ).drop("planted")


def generate_synthetic_findings(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `count` deterministic findings with the schema that `fit_secret_forest` expects."""
    fields_df = spark.range(count).select("id", *_random_field_columns())
    secret_context, digest_context, other_context, prose = map(
        col, ("named", "digested", "other", "prose")
    )
    hexadecimal, opaque, plain_path = map(col, ("hexadecimal", "opaque", "anywhere"))
    # Each template is (is_secret, preceding text, value, path).
    templates = [
        (True, secret_context, hexadecimal, plain_path),
        (True, secret_context, upper(hexadecimal), plain_path),
        (True, secret_context, opaque, plain_path),
        (True, secret_context, col("uuid"), plain_path),
        (True, secret_context, col("password"), plain_path),
        (True, col("quoted"), col("password"), plain_path),
        (True, col("quoted"), _random_column(col("word"), col("letters")), plain_path),
        (
            True,
            concat(prose, _random_choice(_CREDENTIAL_URLS)),
            _random_column(hexadecimal, opaque),
            plain_path,
        ),
        (True, concat(prose, lit("postgres://admin:")), col("password"), plain_path),
        (True, _random_column(secret_context, prose), col("issued"), plain_path),
        (
            True,
            _random_column(other_context, digest_context),
            col("issued"),
            plain_path,
        ),
        (
            True,
            _random_column(secret_context, prose),
            _random_key_block("PRIVATE KEY|RSA PRIVATE KEY"),
            plain_path,
        ),
        (
            True,
            _random_column(other_context, prose),
            opaque,
            _random_choice(_CREDENTIAL_PATHS),
        ),
        (False, digest_context, hexadecimal, plain_path),
        (False, digest_context, _random_column(opaque, col("uuid")), plain_path),
        (False, _random_column(other_context, prose), hexadecimal, plain_path),
        (False, prose, _random_column(opaque, col("uuid")), plain_path),
        (
            False,
            _random_column(other_context, prose),
            opaque,
            _random_choice(_GENERATED_PATHS),
        ),
        (False, prose, _random_key_block("PUBLIC KEY|CERTIFICATE"), plain_path),
        (False, secret_context, _random_choice(_PLACEHOLDERS), plain_path),
        (
            False,
            secret_context,
            _random_choice(_PLACEHOLDERS, 1),
            _random_column(plain_path, _random_choice(_CREDENTIAL_PATHS)),
        ),
        (False, _random_column(secret_context, prose), col("identifier"), plain_path),
        (
            False,
            other_context,
            col("identifier"),
            _random_column(plain_path, _random_choice(_CREDENTIAL_PATHS)),
        ),
        (False, _random_column(other_context, prose), col("word"), plain_path),
        (
            False,
            concat(prose, _random_choice("the key: |a secret: |token: ")),
            col("word"),
            plain_path,
        ),
        (False, _random_column(other_context, prose), col("number"), plain_path),
    ]
    options = [
        named_struct(is_secret=lit(is_secret), before=before, value=value, path=path)
        for is_secret, before, value, path in templates
    ]
    selected = array(options)[(col("id") % len(templates)).cast("int")]
    closing_quote = regexp_extract("before", "[\"']?\\z", 0)
    after = concat(
        closing_quote,
        _random_choice(", |\n| "),
        _random_choice(_SYLLABLES, 9),
        _random_choice("| and| (id 4)| hash"),
    )
    return (
        fields_df.select("id", inline(array(selected)))
        .withColumn("after", after)
        .drop("id")
    )


def _random_field_columns() -> list[Column]:
    hex_digest = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(hex_digest)), r"[\s=]", "")
    alphanumeric = regexp_replace(base64, "[+/]", "")
    prose = concat_ws(
        " ",
        _join_random_choices(_SYLLABLES, "1|2|3"),
        _join_random_choices(_WORDS, "1|2", " "),
    )
    prose = concat(prose, _random_choice(" |. |\n"))
    issuer_tokens = [
        concat(
            _random_choice(_ISSUER_PREFIXES),
            left(alphanumeric, _random_int("20|32|36|48")),
        ),
        concat(lit("AKIA"), upper(left(alphanumeric, lit(16)))),
        concat(lit("eyJ"), regexp_replace(alphanumeric, "(.{26})(?=.{12})", "$1.")),
    ]
    phrase = _join_random_choices(_WORDS, "2|3|4|5|6", " ")
    identifiers = [
        replace(phrase, lit(" "), _random_choice("_|-|.|/")),
        replace(upper(phrase), lit(" "), lit("_")),
        replace(initcap(phrase), lit(" ")),
    ]
    columns = {
        "prose": prose,
        "named": concat(
            prose,
            _random_choice(_CREDENTIAL_NAMES),
            _random_choice(_ASSIGNMENTS + "| "),
        ),
        "quoted": concat(
            prose,
            _random_choice(_CREDENTIAL_NAMES),
            _random_choice(' = "| = \'|": "|="'),
        ),
        "letters": left(
            regexp_replace(alphanumeric, _random_choice("[0-9]|[^a-z]"), ""),
            _random_int("8|12|18"),
        ),
        "digested": concat(
            prose, _random_choice(_DIGEST_NAMES), _random_choice(_ASSIGNMENTS + "| ")
        ),
        "other": concat(
            prose, _random_choice(_OTHER_NAMES), _random_choice(_ASSIGNMENTS)
        ),
        "anywhere": _random_choice(_PLAIN_PATHS),
        "hexadecimal": left(hex_digest, _random_int("24|32|40|64")),
        "opaque": left(
            _random_column(base64, alphanumeric, salt=1),
            _random_int("20|24|32|40|44|64"),
        ),
        "uuid": regexp_replace(
            hex_digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "password": concat(
            _random_column(
                left(alphanumeric, _random_int("7|9|12|15")),
                initcap(_join_random_choices(_SYLLABLES, "3|4")),
            ),
            _random_choice("1|42|2019|7!|#9|$5|(4;|8)&|,2%|^3*|@0"),
            right(alphanumeric, _random_int("0|0|3|7")),
        ),
        "issued": _random_column(*issuer_tokens, salt=2),
        "identifier": _random_column(*identifiers, salt=3),
        "word": _join_random_choices(_SYLLABLES, "3|8|9|10|11|14"),
        "number": left(
            regexp_replace(hex_digest, "[a-f]+", _random_choice("||-|.")),
            _random_int("8|12|20"),
        ),
        "block": repeat(concat(base64, lit("\n")), _random_int("2|6|20")),
    }
    return [column.alias(name) for name, column in columns.items()]


def _random_key_block(pem_labels: str) -> Column:
    pem_label = _random_choice(pem_labels)
    headers = _random_choice("||Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\n")
    footer = _random_column(
        format_string("-----END %s-----", pem_label), lit("A"), salt=4
    )
    block = format_string(
        "-----BEGIN %s-----\n%s%s%s", pem_label, headers, "block", footer
    )
    return replace(block, lit("\n"), _random_choice("\n|\n|\\n"))


def _random_choice(choices: str, salt: int = 0) -> Column:
    return expr(_random_choice_sql(choices, str(salt)))


def _random_int(choices: str) -> Column:
    return _random_choice(choices).cast("int")


def _random_column(*options: Column, salt: int = 0) -> Column:
    return array(*options)[expr(f"int(pmod(xxhash64(id, {salt}), {len(options)}))")]


def _join_random_choices(choices: str, counts: str, separator: str = "") -> Column:
    count_sql = f"int({_random_choice_sql(counts, '0')})"
    items_sql = f"transform(sequence(1, {count_sql}), salt -> {_random_choice_sql(choices, f'salt, {count_sql}')})"
    return array_join(expr(items_sql), separator)


def _random_choice_sql(choices: str, salt: str) -> str:
    """Build a SQL expression that selects one of `choices` by hashing the row id and `salt`."""
    index_sql = f"pmod(xxhash64(id, {choices!r}, {salt}), {choices.count('|') + 1})"
    return f"split_part({choices!r}, '|', 1 + int({index_sql}))"
