"""Credentials in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long unbroken run of token characters, or any value, also a
short one with other characters, that is assigned to a credential name, follows
an authorization scheme or is the password of a URL.  Most are harmless: long
words, names of settings, digests, numbers, placeholders.  A random forest,
trained on labelled findings, tells them apart by the candidate's length, the
transitions between its characters, how much of it dictionary words cover, the
path of the document and the text next to the candidate.

Everything runs as DataFrame expressions and Spark's own classifier.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CREDENTIAL_NAMES = (
    "token", "api_key", "secret", "password", "passwd", "pwd", "passphrase", "auth_token", "access_key", "account_key", "client_secret",
    "private_key", "credential", "authorization",
)
NAMED = "(?:" + "|".join(n.replace("_", "[_ -]?") for n in CREDENTIAL_NAMES) + ")"
# What stands directly before a credential: a name and an operator, an authorization scheme, or the user of a URL.
OPERATOR = r"""[:=>]{1,2}\s{0,2}\\?["'`]?"""
ASSIGNED = rf"""{NAMED}[A-Za-z0-9_]{{0,16}}\\?["'`]?\]?\s{{0,2}}{OPERATOR}"""
SCHEME = r"\b(?:bearer|basic)\s"
URL_USER = r"://[^\s:/@]{0,64}:"
# Fewest characters of a candidate, and of one in such a place.
SHORTEST = 16
SHORTEST_VALUE = 6
QUOTED = rf"""(?<=["'`])[^\s"'`\\]{{{SHORTEST_VALUE},}}+"""
BARE = rf"""[^\s"'`\\,;&<>()\[\]{{}}]{{{SHORTEST_VALUE - 1},}}[^\s"'`\\,;&<>()\[\]{{}}.]"""
# The operator alone is looked for first, as it settles most places in prose.
CANDIDATE = "|".join([
    rf"(?<=:)(?<={URL_USER})[^\s/@]{{{SHORTEST_VALUE},}}+(?=@)",
    rf"(?<={OPERATOR})(?<=(?i:{ASSIGNED}))(?!(?i:bearer|basic)\s)(?:{QUOTED}|{BARE})",
    rf"(?<=\s)(?<=(?i:{SCHEME}))[A-Za-z0-9+/_.~-]{{{SHORTEST},}}+={{0,2}}",
    # An equals sign belongs to the run only as padding at its end.
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST},}}+(?:={{1,2}}(?![^\s,;&)]))?",
])
# Characters of context kept on either side.
CONTEXT = 48
MASK = "[SECRET]"
DICTIONARY_WORDS = 400
TRAINING_ROWS = 6000
# Beginnings that issuers give to their tokens.
ISSUED = ("sk_live_", "ghp_", "glpat-", "xoxb-", "AKIA", "AIza")
HARMLESS_NAMES = ("commit", "sha256", "checksum", "digest", "build id", "md5", "etag", "revision", "trace id", "uuid")
PLACEHOLDERS = ("your_api_key_goes_here", "xxxxxxxxxxxxxxxxxxxxxxxx", "replace-this-with-a-token", "EXAMPLE_EXAMPLE_EXAMPLE", "0000000000000000000000", "insert_secret_value_here")
# What code and settings have in a credential's place.
REFERENCES = ("required", "undefined", "string", "optional", "100000", "os.environ", "process.env.API_KEY", "settings.SECRET_KEY", "get_secret_value", "${AWS_SECRET_ACCESS_KEY}")
FEATURES = [
    "length", "class_changes", "vowel_changes", "distinct_share", "digit_share", "upper_share", "covered",
    "test_path", "config_path", "named", "assigned", "harmless", "issued", "is_name",
]


def dictionary(documents: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three to nine letters over all texts."""
    words = documents.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+")).alias("word"))
    counted = words.where("length(word) between 3 and 9").groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(size).collect()]


def _row_key() -> Column:
    """Ties findings to their row, also where ids are missing or repeated."""
    return F.xxhash64("doc_id", F.col("source").cast("string"), F.col("text").cast("string"))


def _pieces(text: Column) -> tuple[Column, Column]:
    """The candidates of a text, and the texts around them (one more)."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE)


def candidates(documents: DataFrame, *kept: str) -> DataFrame:
    """One row per candidate: ``doc_id``, ``row_key``, ``ordinal`` in its text, ``path``, ``before``, ``candidate``, ``after``.

    ``before`` and ``after`` are the text on either side, other candidates
    included.  ``kept`` names further columns of ``documents`` to pass on.
    """
    text = F.col("text").cast("string")
    found, around = _pieces(text)
    rows = documents.where(text.rlike(CANDIDATE)).select(
        "doc_id", _row_key().alias("row_key"), F.col("source").cast("string").alias("path"), found.alias("found"), around.alias("around"), *kept
    )
    # So many neighbours fill the context even if nothing stands between them.
    reach = -(-CONTEXT // SHORTEST_VALUE)

    def context(candidate: Column, i: Column) -> Column:
        near = lambda side, step: [
            F.coalesce(side(F.get(column, i + at), F.lit(CONTEXT)), F.lit(""))
            for k in range(reach + 1)
            for column, at in ((("around", -k), ("found", -k - 1)) if step < 0 else (("around", k + 1), ("found", k + 1)))
        ]
        return F.struct(
            F.right(F.concat(*near(F.right, -1)[::-1]), F.lit(CONTEXT)).alias("before"),
            candidate.alias("candidate"),
            F.left(F.concat(*near(F.left, 1)), F.lit(CONTEXT)).alias("after"),
        )

    placed = rows.select("doc_id", "row_key", "path", *kept, F.posexplode(F.transform("found", context)).alias("ordinal", "place"))
    return placed.select("doc_id", "row_key", "ordinal", "path", "place.*", *kept)


def with_features(findings: DataFrame, words: list[str]) -> DataFrame:
    """Add the classifier's inputs to rows of ``path``, ``before``, ``candidate``, ``after``."""
    c, n = F.col("candidate"), F.length("candidate").cast("double")
    share = lambda pattern: (n - F.length(F.regexp_replace(c, pattern, ""))) / n
    runs = lambda column: F.length(F.regexp_replace(column, r"(.)\1+", "$1")) / n
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    sounds = F.regexp_replace(F.regexp_replace(F.lower(c), "[aeiou]", "A"), "[b-df-hj-np-tv-z]", "B")
    longest_first = sorted(set(words), key=lambda w: (-len(w), w))
    known = "|".join(map(re.escape, longest_first)) or r"\b\B"
    near, path = F.lower(F.concat_ws(" ", "before", "after")), F.lower(F.coalesce("path", F.lit("")))
    inputs = {
        "length": F.least(n, F.lit(256.0)),
        "class_changes": runs(kinds),
        "vowel_changes": runs(sounds),
        "distinct_share": F.size(F.array_distinct(F.split(c, ""))) / n,
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(c), known, "")) / n,
        "test_path": path.rlike("test|example|sample|mock|fixture"),
        "config_path": path.rlike(r"\.(env|ya?ml|ini|conf|properties|json|tf)$"),
        "named": near.rlike(NAMED),
        "assigned": F.lower("before").rlike(f"(?:{ASSIGNED}(?:{SCHEME})?|{SCHEME}|{URL_USER})$"),
        "harmless": F.lower("before").rlike(rf"({'|'.join(HARMLESS_NAMES)})\W{{0,4}}$"),
        "issued": c.rlike(f"^({'|'.join(ISSUED)})"),
        "is_name": F.col("after").rlike(r"""^["'`]?\]?\s{0,2}[:=]"""),
    }
    return findings.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in inputs.items()})


def labelled_findings(spark: SparkSession, words: list[str], rows: int = TRAINING_ROWS) -> DataFrame:
    """Made-up findings for training: the columns of :func:`candidates` and ``label``.

    They are the candidates of made-up texts.  Half of the texts hold a secret:
    a random token or a password assigned to a credential name, in a URL or after
    an authorization scheme, or a token with its issuer's beginning.  The others
    hold what scanners report wrongly: compound words, digests and numbers,
    placeholders, words and references to settings beside a credential name, and
    tokens in test files.  Another secret or a digest may stand on the line before.
    """
    words = words or ["lorem", "ipsum", "dolor"]
    draw = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    pick = lambda salt, values: F.element_at(F.array(*map(F.lit, values)), draw(salt, len(values)) + 1)
    noise = lambda salt: F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 512)

    def tokens(salt: str) -> Column:
        hexed = F.substr(noise(f"{salt} hex"), F.lit(1), pick(f"{salt} hex length", [32, 40, 40, 64]))
        mixed = F.substr(F.regexp_replace(F.base64(F.unhex(noise(f"{salt} mixed"))), "[+/=]", "x"), F.lit(1), pick(f"{salt} mixed length", [20, 24, 32, 40, 64]))
        token = F.when(draw(f"{salt} alphabet", 2) == 0, hexed).otherwise(mixed)
        return F.when(draw(f"{salt} case", 4) == 0, F.upper(token)).otherwise(token)

    token, other = tokens("token"), tokens("other")
    signs = F.translate(F.base64(F.unhex(noise("password"))), "+/=abcXYZ", "!@#$%*!?^")
    password = F.when(draw("password kind", 2) == 0, F.substr(signs, F.lit(1), draw("password length", 10) + 8)).otherwise(
        F.concat(F.initcap(pick("password word", words)), (draw("password number", 9000) + 1000).cast("string"), pick("password sign", ["", "!", "#", "$"]))
    )
    compound = F.concat(*[pick(f"word {i}", words) for i in range(6)])
    compound = F.substr(compound, F.lit(1), F.greatest(F.lit(SHORTEST), draw("compound length", 14) + SHORTEST))
    number = F.substr(F.translate(noise("number"), "abcdef", "123456"), F.lit(1), pick("number length", [16, 16, 20]))
    prose = F.concat_ws(" ", *[pick(f"near {i}", words) for i in range(4)], F.lit(""))
    names = [*CREDENTIAL_NAMES, "aws_secret_access_key", "storage_account_key", "database_password"]
    operators = [" = \"", "=", "=", ": ", ": \"", "\": \"", " = '", " => '"]
    named = F.concat(pick("name", names), pick("operator", operators))
    harmless = F.concat(pick("harmless", HARMLESS_NAMES), pick("colon", [" ", ": ", " = ", "="]))
    placed = pick("place", ["postgres://admin:", "https://user:", "Authorization: Bearer ", "bearer "])
    path = pick("path", ["src/app.py", "config/settings.yaml", ".env", "web", "notes.md", "mail"])
    tests = pick("tests", ["tests/test_login.py", "examples/readme.md", "fixtures/users.json"])
    # Each step refers to the columns of the last, so that Spark computes every part once.
    drawn = spark.range(rows).select(
        "id", draw("kind", 16).alias("kind"), draw("line before", 4).alias("line"), token.alias("token"), other.alias("other"), named.alias("named"), prose.alias("prose")
    )
    kind, line, token, other, prose = map(F.col, ("kind", "line", "token", "other", "prose"))
    value = (
        F.when((kind < 4) | kind.isin(6, 8, 9, 15), token).when(kind < 6, password).when(kind == 7, F.concat(pick("prefix", ISSUED), token))
        .when(kind == 10, compound).when(kind == 11, number).when(kind == 12, pick("placeholder", PLACEHOLDERS))
        .when(kind == 13, pick("reference", REFERENCES)).otherwise(F.concat(pick("plain 1", words), pick("plain 2", words)))
    )
    before = F.when((kind < 6) | (kind >= 12), F.col("named")).when(kind == 6, placed).when(kind == 8, harmless).otherwise("")
    first = F.when(line == 0, F.concat(pick("other name", names), F.lit("="), other, F.lit("\n"))).when(
        line == 1, F.concat(pick("other harmless", HARMLESS_NAMES), F.lit(": "), other, F.lit("\n"))
    ).otherwise(prose)
    drawn = drawn.withColumns({"value": value, "before": before, "first": first})
    value, before = F.col("value"), F.col("before")
    close = (
        F.when(before.contains("://"), "@host").when(before.endswith('"'), '"').when(before.endswith("'"), "'")
        .when(before.endswith("="), pick("close", ["", "\n", "&page=2"])).otherwise("")
    )
    shout = (draw("shout", 6) == 0) & (kind != 6)
    texts = drawn.select(
        F.col("id").alias("doc_id"),
        F.when(kind == 15, tests).otherwise(path).alias("source"),
        F.concat("first", F.when(shout, F.upper(before)).otherwise(before), value, close, F.lit(" "), prose).alias("text"),
        F.when(kind == 15, F.array().cast("array<string>")).otherwise(
            F.array(F.when(kind < 8, value).otherwise(""), F.when(line == 0, other).otherwise(""))
        ).alias("secrets"),
    )
    return candidates(texts, "secrets").withColumn("label", F.array_contains("secrets", F.col("candidate")).cast("double")).drop("secrets")


def train(findings: DataFrame, words: list[str], trees: int = 20, depth: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (``label`` 1 for secrets)."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings, words))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="sqrt")
    return forest.fit(rows.select("features", "label"))


def scan(documents: DataFrame, least: float = 0.5, findings: DataFrame | None = None) -> DataFrame:
    """Secrets in ``text``, with a probability of at least ``least``.

    Returns ``doc_id``, ``row_key`` (hash of the row, for :func:`redact`),
    ``ordinal`` (number of the candidate in its text), ``secret``, ``before`` and ``probability``.  ``source`` serves as the path.
    Null and empty texts have no secrets; every repeated row is reported.
    ``findings`` are labelled examples, by default :func:`labelled_findings`.
    """
    words = dictionary(documents)
    if findings is None:
        findings = labelled_findings(documents.sparkSession, words)
    model = train(findings, words)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(candidates(documents), words))
    judged = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= least).select(
        "doc_id", "row_key", "ordinal", F.col("candidate").alias("secret"), "before", "probability"
    )


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """``documents`` with every found secret replaced by a mask; other rows and columns stay as they are.

    ``secrets`` has ``row_key`` and ``ordinal`` as :func:`scan` returns them for
    the same documents.  ``n_chars``, where present, follows the new text.
    """
    hits = secrets.groupBy("row_key").agg(F.collect_set("ordinal").alias("hits"))
    # Packed into one column, the documents' own columns cannot clash with those added here.
    rows = documents.select(F.struct("*").alias("row"), _row_key().alias("row_key")).join(hits, "row_key", "left")
    found, around = _pieces(F.col("row")["text"])
    marked = F.col("hits").isNotNull()
    rows = rows.withColumn("found", F.when(marked, found)).withColumn("around", F.when(marked, around))
    pieces = F.transform(
        "around",
        lambda piece, i: F.concat(
            piece, F.coalesce(F.when(F.array_contains("hits", i), F.lit(MASK)).otherwise(F.get("found", i)), F.lit(""))
        ),
    )
    rows = rows.withColumn("masked", F.when(marked, F.concat_ws("", pieces)))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return rows.select(
        *[
            (F.when(marked, changed[c]).otherwise(F.col("row")[c]) if c in changed else F.col("row")[c]).alias(c)
            for c in documents.columns
        ]
    )
