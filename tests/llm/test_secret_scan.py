import re
from base64 import b64encode
from hashlib import sha256, sha384

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, avg, col, regexp_replace, struct, transform

from matinee.errors import InputError
from matinee.llm import queries
from matinee.llm.corpus import read_table
from matinee.llm.secret_examples import (
    generate_injected_findings,
    generate_synthetic_findings,
)
from matinee.llm.secret_features import features
from matinee.llm.secret_scan import (
    SecretForest,
    fit_classifier,
    fit_secret_forest,
    scan_secrets,
)
from matinee.sources.scratch import materialize
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

# All credentials in this file are fake test values.
FAKE_HEX_TOKEN = sha256(b"made up").hexdigest()[:40]
FAKE_MIXED_CASE_TOKEN = "".join(
    c.upper() if i % 3 else chr(ord(c) + 9 * c.isalpha())
    for i, c in enumerate(FAKE_HEX_TOKEN)
)
FAKE_KEY_BODY = "\n".join(
    b64encode(sha384(bytes([line])).digest()).decode() for line in range(6)
)
BEGIN, END = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
SECRETS = [
    (
        "",
        f"{BEGIN}\nProc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,9F3C\n\n{FAKE_KEY_BODY}\n{END}",
        "\nbye",
    ),
    (
        '{"private_key": "',
        f"{BEGIN}\n{FAKE_KEY_BODY}\n{END}".replace("\n", "\\n"),
        '\\n", "a": 1}',
    ),
    ("cut off:\n", f"{BEGIN}\n{FAKE_KEY_BODY}\nQk4=", "\nand the story goes on"),
    ('url = "https://shop.example:8443/items?api_key=', FAKE_HEX_TOKEN, '&page=2"'),
    ("see https://shop.example/items?api_key=", FAKE_HEX_TOKEN, ""),
    ('password = "', "Zr8(kq2Lmx7Qw9p", '"'),
    ('password = "', "Zr8kq2Lm(x7;Qw9pTT", '"'),
    ("password = '", "vexqorplumbazik", "'"),
    ("Server=db;Password=", "Zr8k(q2Lm", ";Port=1"),
    ('é😀 token = "', FAKE_HEX_TOKEN, '" and so on'),
    ("export SERVICE_SECRET_ACCESS_KEY=", FAKE_MIXED_CASE_TOKEN, "\nnext line"),
    ("pushed with ", "ghp" + "_" + FAKE_MIXED_CASE_TOKEN[:36], " today"),
    ("mysql://root:", "q7Vx2Lp9w", "@db/shop"),
    ('{"password": "', "Zr8!kq2Lm", '"}'),
    (
        "",
        f"-----BEGIN {'PRIVATE'} KEY-----\n{FAKE_MIXED_CASE_TOKEN}\n{FAKE_MIXED_CASE_TOKEN[::-1]}\n-----END PRIVATE KEY-----",
        "",
    ),
]
NON_SECRETS = [
    f"fixed in commit {FAKE_HEX_TOKEN} yesterday",
    f'sha256 = "{FAKE_HEX_TOKEN}"',
    'api_key = "YOUR_API_KEY_HERE"',
    "password: ********",
    "token = config.access_token",
    "die Donaudampfschifffahrtsgesellschaft und chpfheitschverheiten",
    "class AbstractConnectionFactoryProvider at https://example.org/a/b",
    "card 4037590409210456 at 12:30:45",
]

# Realistic lines from code, logs and prose. Secrets are delimited by ‹ and ›.
ANNOTATED_EXAMPLES = """
spring.datasource.password=‹Hq7!vLx20pe›
  POSTGRES_PASSWORD: "‹m4ple Syrup & toast›"
curl -H "Authorization: Bearer ‹{MIXED}›" https://api.example/v2
redis://default:‹Xk29fjQp1z›@cache.example:6379/0
const stripeSecret = '‹{MIXED}›';
$config['db_pwd'] = '‹Tr0ub4dor&3›';
smtp_password: ‹wz8Rk2mQv7›
aws_secret_access_key = ‹{MIXED}›
X-Api-Key: ‹{HEX}›
login(user="ann", password="‹kittenzebra›")
git clone https://x-access-token:‹{MIXED}›@git.example/a.git
:passphrase => "‹blue,Otter;91›",
POST /hook?v=1&access_token=‹{MIXED}› HTTP/1.1
SESSION_SECRET="‹{HEX}›"
password = input("Password: ")
token = response.json()["token"]
Password: required, and at least twelve characters long.
api_key: ${{API_KEY}}
secret = os.getenv("APP_SECRET")
"password_hint": "The name of your first pet"
Merge: {HEX}
image: nginx@sha256:{HEX}
ETag: "{HEX}"
sort_key = "created_at"
The key: patience and practice.
Content-Type: application/x-www-form-urlencoded
docs at https://example.org/reference/authentication-and-tokens?lang=english
self.auth_token = auth_token
"""


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(
        generate_injected_findings(
            documents(spark, {n: prose(40, n) for n in range(99)})
        )
    )


@pytest.fixture(scope="module")
def forest(model):
    return SecretForest.of(model)


def test_sql_forest_scores_match_fitted_tree_votes(spark, model, forest):
    features_df = generate_synthetic_findings(spark, 400).select(
        transform(array(struct("*")), features)
    )
    df = materialize(features_df.toDF("arrays"))
    df = df.withColumn("features", array_to_vector(col("arrays")[0]))
    for i, tree in enumerate(model.trees):
        predictions_df = tree.transform(df).drop("rawPrediction", "probability")
        df = predictions_df.withColumnRenamed("prediction", f"vote{i}")
    for score, *votes in collect_sorted_tuples(
        df, forest.scores("arrays")[0], *df.columns[2:]
    ):
        assert score == sum(votes) / len(votes)


def test_precision_and_recall_on_independent_examples(spark, forest):
    lines = (
        ANNOTATED_EXAMPLES.format(HEX=FAKE_HEX_TOKEN, MIXED=FAKE_MIXED_CASE_TOKEN)
        .strip()
        .splitlines()
    )
    docs_df = documents(spark, enumerate(re.sub("[‹›]", "", line) for line in lines))
    true_positives = []
    false_negatives = []
    false_positives = []
    for doc_id, text in collect_sorted_tuples(
        scan_secrets(docs_df, forest), "doc_id", "redacted_text"
    ):
        if secret := re.search("‹(.{4}).*(.{4})›", lines[doc_id]):
            (
                false_negatives
                if any(part in text for part in secret.groups())
                else true_positives
            ).append(text)
        elif text != lines[doc_id]:
            false_positives.append(text)
    assert 9 * len(false_negatives) <= len(true_positives), false_negatives
    assert 9 * len(false_positives) <= len(true_positives), false_positives


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    texts = [*map("".join, SECRETS), *NON_SECRETS]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), forest)
    rows = sorted(records(scanned_df), key=lambda row: row["doc_id"])
    redacted_texts = [f"{prefix}[REDACTED]{suffix}" for prefix, _, suffix in SECRETS]
    assert [row["redacted_text"] for row in rows] == redacted_texts + NON_SECRETS
    for row, (prefix, value, _) in zip(rows, SECRETS):
        spans = [(f["start"], f["length"]) for f in row["findings"] if f["is_secret"]]
        assert spans == [(len(prefix), len(value))]
    assert all(row["findings"] for row in rows[len(SECRETS) : -1])


def test_forest_accuracy_on_held_out_findings(spark, forest):
    holdout_df = generate_synthetic_findings(spark, 8000).subtract(
        generate_synthetic_findings(spark)
    )
    features_df = holdout_df.withColumn(
        "features", transform(array(struct("*")), features)
    )
    is_correct = (forest.scores("features")[0] >= 0.5) == col("is_secret")
    assert features_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.98


def test_forest_learns_benign_paths_from_labeled_findings(spark):
    schema = "value string, before string, after string, path string, is_secret boolean"
    labeled_rows = [
        (FAKE_HEX_TOKEN, "token=", None, "app.py", True),
        (FAKE_HEX_TOKEN, "token=", None, "tests/a.py", False),
    ]
    findings_df = spark.createDataFrame(labeled_rows * 20 + [(None,) * 5], schema)
    rows = [(f"token={FAKE_HEX_TOKEN}", path) for path in ("b.py", "tests/b.py")]
    files_df = spark.createDataFrame(rows, ["text", "at"])
    scanned_df = scan_secrets(files_df, fit_secret_forest(findings_df), "at")
    assert collect_sorted_tuples(scanned_df, "at", "n_secrets") == [
        ("b.py", 1),
        ("tests/b.py", 0),
    ]
    with pytest.raises(InputError, match="both"):
        fit_secret_forest(findings_df.filter("is_secret"))


def test_query_redacts_only_assigned_tokens(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    redacted_text = regexp_replace(
        "text", '(?i)(?<=token = ")[0-9a-f]{40}', "[REDACTED]"
    )
    expected_df = read_table(spark, data_dir, "documents").select(
        "doc_id", redacted_text
    )
    actual_df = queries.secret_findings(spark, data_dir)
    assert collect_sorted_tuples(
        actual_df, "doc_id", "redacted_text"
    ) == collect_sorted_tuples(expected_df)


def test_scan_preserves_edge_case_rows(spark, forest):
    line = f'token = "{FAKE_HEX_TOKEN}"\n'
    texts = [
        None,
        "",
        "a" * 500_000,
        ":" * 50_000,
        prose(200_000, 1) + line,
        line * 3000,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (1, ""), (None, line)])
    )
    rows = records(scan_secrets(docs_df, forest, "source"))
    counts = {row["doc_id"]: row["n_secrets"] for row in rows}
    assert counts == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 3000, None: 1} and len(rows) == 8
    assert preserves_conflicting_columns(rows)
    for row in rows:
        assert row["redacted_text"] == (row["text"] or "").replace(
            FAKE_HEX_TOKEN, "[REDACTED]"
        )
        starts = [
            finding["start"] for finding in row["findings"] if finding["is_secret"]
        ]
        assert all(row["text"].startswith(FAKE_HEX_TOKEN, start) for start in starts)
    assert records(scan_secrets(documents(spark, {}), forest)) == []
