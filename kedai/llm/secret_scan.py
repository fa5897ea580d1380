"""Finding credentials in text, with a random forest that removes false positives."""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.text import whole_text
from kedai.session import materialize

# Names of secrets that are written before their value.
NAMES = (r"token|secret|password|passwd|passphrase|pass|pwd|api.?key|access.?key|secret.?key|private.?key|auth"
         r"|authorization|credentials?")
KEY_MARKER = "-----%s [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
# What parts the lines of a key, also inside a quoted string.
LINE_END = r"(?:\s|\\[rn])"
# Any value after = or : starts here; tested first, as it fails fast.
ASSIGNED = r"""(?<=[=:]\s?["']?)"""
# A candidate is a private key block, headers and base64 lines of one that lacks its end, a password in a URL, any value
# assigned to a secret's name, a long run of token characters, or a quoted value after = or :.
CANDIDATE = "|".join([
    KEY_MARKER % "BEGIN" + "(?:[^-]++|-(?!----))*+" + KEY_MARKER % "END",
    KEY_MARKER % "BEGIN" + rf"(?:{LINE_END}++[A-Za-z-]++: [^\n\\]*+)*+(?:{LINE_END}++[A-Za-z0-9+/=]{{16,}}+(?![^\s\\\"'<]))++"
    + rf"(?:{LINE_END}[A-Za-z0-9+/]{{1,15}}+={{1,2}}+)?+",
    r"""(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/"'<>]{3,}(?=@)""",
    ASSIGNED + rf"""(?<=(?i:{NAMES})["']?\s?[=:]\s?["']?)(?!(?i:bearer|basic)\s)[^\s"']{{6,}}(?<![,;.)\]}}])""",
    r"(?<![\p{L}\w+/~.-])(?![\w.-]{1,40}=[^=\s])[\w+/~.=-]{16,}+",
    r"""(?<=[=:] ?["'])[^"'\s]{8,}+""",
])
# Names that announce a secret, and names that announce a harmless value of the same looks.
SECRET_NAME = rf"(?i)(?<![a-z])(?:{NAMES}|private|bearer)(?![a-z])"
PLAIN_NAME = (r"(?i)(?<![a-z])(?:sha\d*|md5|hash|checksum|digest|commit|revision|uuid|guid|id|version|example|sample"
              r"|dummy|etag)(?![a-z])")
PRACTICE_PATH = r"(?i)test|example|sample|fixture|mock|docs?/"
# Words after a value that call it made up.
PRACTICE_WORDS = r"(?i)example|sample|placeholder|dummy|fake|not real|made.up|replace|for tests?\b"
# Code that reads a secret from elsewhere: names joined by dots, calls and subscripts.
EXPRESSION = r"^[$A-Za-z_][\w$]*+(?:(?:\.|->|::|\?\.)[$A-Za-z_][\w$]*+)*+(?:[(\[].*)?$"
# Characters before and after a candidate that may name it.
CONTEXT_CHARS = 40
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0"
FEATURES = ["length", "digits", "capitals", "signs", "switches", "transitions", "coverage", "names_secret",
            "names_plain", "assigned", "quoted", "address", "practice_path", "practice_words", "expression", "key_block",
            "login"]
MASK = "<secret>"


class SecretModel(NamedTuple):
    """A fitted forest with the word statistics its features need."""

    forest: PipelineModel
    words: DataFrame  # word
    transitions: list[float]  # log-probability of each symbol after each other one
    threshold: float


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, start, value, before, after, path``: every candidate of every whole text.

    ``start`` counts code points from 0, ``before`` and ``after`` are what surrounds the
    candidate and ``path`` is the ``source`` column if there is one.
    """
    text = whole_text()
    path = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    between = F.transform(F.split(text, CANDIDATE, -1),
                          lambda s: F.struct(F.char_length(s).alias("n"), F.right(s, F.lit(CONTEXT_CHARS)).alias("tail"),
                                             F.left(s, F.lit(CONTEXT_CHARS)).alias("head")))
    found = (docs.select("doc_id", path.alias("path"), F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("_values"),
                         between.alias("_between")).where(F.size("_values") > 0)
             .select("doc_id", "path", "_between", F.posexplode("_values").alias("_at", "value"))
             .select("doc_id", "path", "_at", "value", F.get("_between", F.col("_at")).alias("_b"),
                     F.get("_between", F.col("_at") + 1)["head"].alias("after")))
    so_far = Window.partitionBy("doc_id").orderBy("_at")
    start = F.sum(F.col("_b.n") + F.char_length("value")).over(so_far) - F.char_length("value")
    return found.select("doc_id", start.alias("start"), "value", F.col("_b.tail").alias("before"), "after", "path")


def corpus_words(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``word, docs``: runs of four or more letters a-z that at least ``min_docs`` documents hold."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(whole_text()), F.lit("[a-z]{4,}+"), 0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
            .where(F.col("docs") >= min_docs))


def letter_transitions(words: DataFrame) -> list[float]:
    """Log-probabilities of one letter after another in ``words``, row by row; other characters are one symbol."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    counts = {r["pair"]: r["count"] for r in words.select(F.explode(pairs).alias("pair")).groupBy("pair").count()
              .collect()}  # at most 26 squared rows
    rows = [[counts.get(a + b, 0) + 1 for b in SYMBOLS] for a in SYMBOLS]
    return [math.log(n / sum(row)) for row in rows for n in row]


def _transition_score(value: Column, transitions: list[float]) -> Column:
    """Mean log-probability of the value's neighbouring characters."""
    symbols = F.split(F.regexp_replace(F.lower(value), "[^a-z]", "0"), "")
    table = F.array(*[F.lit(x) for x in transitions])
    at = F.transform(symbols, lambda s: F.instr(F.lit(SYMBOLS), s) - 1)
    pairs = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.get(table, a * len(SYMBOLS) + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))) / F.size(at)


def with_features(found: DataFrame, words: DataFrame, transitions: list[float]) -> DataFrame:
    """``found`` (``value, before, after, path``) with the forest's inputs; its rows need a unique ``finding``."""
    value, before = F.col("value"), F.col("before")
    runs = found.select("finding", F.explode(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{4,}+"), 0)).alias("word"))
    covered = (runs.join(words.select("word"), "word").groupBy("finding")
               .agg(F.sum(F.length("word")).alias("_covered")))
    length = F.char_length(value)
    share = lambda kind: F.regexp_count(value, F.lit(kind)) / length
    flag = lambda condition: condition.cast("double")
    features = {
        "length": F.log1p(length),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "signs": share("[^0-9A-Za-z]"),
        "switches": share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]"),
        "transitions": _transition_score(value, transitions),
        "coverage": F.coalesce(F.col("_covered"), F.lit(0)) / length,
        "names_secret": flag(before.rlike(SECRET_NAME)), "names_plain": flag(before.rlike(PLAIN_NAME)),
        "assigned": flag(before.rlike(r"""[=:]\s*["']?$""")), "quoted": flag(before.rlike("""["']$""")),
        "address": flag(before.rlike("(?:@|://|www\\.)$")),
        "practice_path": flag(F.col("path").rlike(PRACTICE_PATH)),
        "practice_words": flag(F.col("after").rlike(PRACTICE_WORDS)),
        "expression": flag(value.rlike(EXPRESSION) & value.rlike("[.(\\[>:]")), "key_block": flag(value.startswith("-----BEGIN")),
        "login": flag(before.rlike("(?:://|^)[^\\s/:@]*:$")),
    }
    return (found.join(covered, "finding", "left")
            .select(*found.columns, *[column.cast("double").alias(name) for name, column in features.items()]))


def starter_findings(spark: SparkSession, words: DataFrame, each: int = 400) -> DataFrame:
    """Made-up labelled findings to start from until reviewed ones exist: ``value, before, after, path, label``.

    ``each`` rows of every kind: random credentials in the usual notations, and harmless
    look-alikes, namely checksums, numbers, identifiers, placeholders, code that reads a
    secret, and names built from the most common of ``words``.  Short passwords in test
    files, and those that the next words call an example, are harmless too.
    """
    n = F.col("id")
    noise = F.sha2(n.cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(noise)), "[+/=]", "7")
    choose = lambda texts, salt: F.get(F.split(F.lit("\n".join(texts)), "\n"),
                                       F.pmod(F.xxhash64(n, F.lit(salt)), F.lit(len(texts))).cast("int"))
    pick = lambda *texts: choose(texts, 0)
    common = [r["word"] for r in words.orderBy(F.col("docs").desc(), "word").limit(500).collect()] or ["word"]
    word = lambda salt: choose(common, salt)
    naming = pick('token = "', "api_key: ", 'password = "', "SECRET=", "Authorization: Bearer ", '"auth": "',
                  "the secret ")
    plain = pick("commit ", "sha256: ", 'checksum = "', "md5 ", '"id": "', "revision = ", "etag: ")
    prose = pick("", "and then ", "see the ", ", with ", "of it: ", '"')
    assigned = pick("password: ", "pwd: ", "PASSWORD=", "secret: ", "token=", "passwd = ", '"password": "')
    login = pick("postgres://app:", "mysql://root:", "https://user:", "redis://:", "amqp://service:")
    short = F.left(mixed, F.pmod(n, F.lit(7)).cast("int") + 8)
    size = F.get(F.array(*map(F.lit, (24, 32, 40, 64))), F.pmod(n, F.lit(4)).cast("int"))
    kinds = [
        (naming, F.left(noise, size), 1), (naming, F.left(mixed, size), 1),
        (naming, F.left(F.upper(mixed), F.lit(20)), 1),
        (pick('password = "', 'pwd: "'),
         F.concat(F.left(mixed, F.lit(7)), pick("!", "#", "%", "&"), F.substring(mixed, 9, 6)), 1),
        (prose, F.concat(pick("ghp_", "sk_live_", "xoxb-", "AKIA"), F.substring(mixed, 1, 32)), 1),
        (prose, F.concat(F.lit("-----BEGIN "), pick("", "RSA ", "EC ", "OPENSSH "), F.lit("PRIVATE KEY-----\n"),
                         F.left(mixed, size), pick("", "\n-----END PRIVATE KEY-----")), 1),
        (assigned, short, 1), (login, short, 1),
        (assigned, F.concat(F.left(mixed, F.lit(3)), pick("$", "!", "#", "%"), F.substring(mixed, 5, 3),
                            pick("&", "!", "*", "?", "^"), F.substring(mixed, 9, 5)), 1),
        (assigned, pick("required", "string", "changeme", "optional", "<password>", "${PASSWORD}", "********", "undefined"), 0),
        (assigned, F.concat(word(1), word(2)), 0), (assigned, word(1), 0),
        (login, pick("password", "<password>", "${PASSWORD}", "xxxxxx", "********"), 0),
        (plain, F.left(noise, size), 0), (prose, F.conv(F.left(noise, F.lit(15)), 16, 10), 0),
        (plain, F.concat_ws("-", *[F.substring(noise, a, b) for a, b in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]),
         0),
        (naming, pick("your_token_here_please", "xxxxxxxxxxxxxxxxxxxx", "changeme_changeme", "placeholder-value",
                      "<insert-key-here>"), 0),
        (prose, F.concat(word(1), word(2), word(3), word(4)), 0),
        (prose, F.upper(F.concat(word(1), word(5), word(3), word(4))), 0),
        (pick('name = "', "file: ", "see ", "import "), F.concat_ws("/", word(1), word(2), word(3), word(4)), 0),
        (naming, F.concat_ws("_", word(1), word(2), word(3), word(4)), 0),
        (pick("write to me@", "name.surname@", "https://", "see www."),
         F.concat_ws(".", F.concat(word(1), F.pmod(n, F.lit(10))), word(2), pick("com", "org", "example.net")), 0),
        (prose, F.concat_ws(".", F.concat(word(1), F.pmod(n, F.lit(10))), word(2), pick("com", "org", "example.net")), 0),
    ]
    code = pick("process.env.SECRET", "os.environ[", "config.get(", "self.password", "settings.API_KEY", "getpass.getpass()",
                "secrets.token_hex(16)", "request.form[", "options.password", "$this->password", "env::var(", "user.token")
    kinds += [(assigned, code, 0), (assigned, F.concat(word(1), pick(".", "->", "::"), word(2), pick("", "()", "(", "[0]")), 0),
              (assigned, F.concat(word(1), F.lit("."), pick("get", "read", "my"), F.initcap(word(2)), pick("", "(", "()", "(1")), 0)]
    file = lambda *folders: F.concat(pick(*folders), word(3), pick(".py", ".yaml", ".env", ".js"))
    ordinary = F.when(n % 3 == 0, "").otherwise(file("src/", "config/", "deploy/", "app/"))
    practice = file("tests/", "examples/", "fixtures/", "docs/")
    ending = F.concat(pick("", '"', "\n", ", "), word(4), F.lit(" "), word(5))
    made_up = F.concat(pick(" ", '" ', " # "), choose(["is an example", "(placeholder)", "is not real", "for tests", "dummy"], 6))
    # Values, what stands before and after them, their file, and whether they are secret.
    rows = [(before, value, ending, ordinary, label) for before, value, label in kinds]
    rows += [(assigned, short, ending, practice, 0), (assigned, short, made_up, ordinary, 0), (login, short, ending, practice, 0)]
    made = [spark.range(each, numPartitions=1).select(
        value.alias("value"), before.alias("before"), after.alias("after"), path.alias("path"), F.lit(label).alias("label"))
        for before, value, after, path, label in rows]
    return reduce(DataFrame.union, made)


def train(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> SecretModel:
    """A forest fitted to labelled findings (``value, before, after, path, label``), by default the starter ones.

    Word statistics come from all of ``docs``.  Labels are 1 for a secret and 0 for a
    false positive; the findings are few enough to review, so they train in few tasks.
    """
    words = materialize(corpus_words(docs), "words")
    transitions = letter_transitions(words)
    findings = findings if findings is not None else starter_findings(docs.sparkSession, words)
    known = with_features(findings.coalesce(1).withColumn("finding", F.monotonically_increasing_id()), words, transitions)
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=8, seed=7)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        materialize(known.coalesce(4), "findings"))
    return SecretModel(fitted, words, transitions, threshold)


def scan(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """``doc_id, start, value, score, secret``: every candidate and what the forest makes of it.

    ``score`` is the share of the forest's vote for a secret.  ``start`` counts code
    points.  Documents without candidates, null and empty texts included, give no rows.
    ``doc_id`` is unique.
    """
    model = model or train(docs)
    found = materialize(candidates(docs), "candidates").withColumn("finding", F.struct("doc_id", "start"))
    scored = model.forest.transform(with_features(found, model.words, model.transitions))
    score = F.get(vector_to_array("probability"), 1)
    return scored.select("doc_id", "start", "value", score.alias("score"), (score >= model.threshold).alias("secret"))


def redact(docs: DataFrame, found: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``found`` replaced by ``mask``; other rows and columns stay as they are.

    Only the characters from a secret's ``start`` over its length change, not the same
    characters elsewhere.  Secrets of one text don't overlap; repeated findings count once.
    """
    place = F.struct(F.col("start").cast("int").alias("start"), (F.col("start") + F.char_length("value")).cast("int").alias("end"))
    secrets = (found.where("secret").groupBy(F.col("doc_id").alias("_doc"))
               .agg(F.array_sort(F.collect_set(place)).alias("_secrets")))
    text, places = F.col("text"), F.col("_secrets")
    # What stands before each secret, and after the last one.
    ends = F.concat(F.array(F.lit(0)), places["end"])
    starts = F.concat(places["start"], F.array(F.char_length(text)))
    kept = F.zip_with(ends, starts, lambda end, start: F.substring(text, end + 1, start - end))
    joined = docs.join(secrets, docs["doc_id"] == secrets["_doc"], "left")
    return joined.withColumn("text", F.when(places.isNull(), text).otherwise(F.array_join(kept, mask))).select(*docs.columns)
