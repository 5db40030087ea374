"""Secrets in texts: a wide search for candidates, and a random forest that removes false findings.

A candidate is what a key word such as "password" is given with "=" or ":", or anywhere a private key block or a
long run of letters, digits and key signs with at least one digit. Every occurrence counts by itself. The forest
judges its length, how characters of different kinds follow each other, how much of it dictionary words cover,
where the text comes from and which words stand before it. It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

CONTEXT = 40
#: Labelled findings that the forest learns from at most, those with the lowest checksums.
MOST_FINDINGS = 50_000
#: Lines of each kind that are planted to learn from.
PLANTED = 1000
TREES, DEPTH, SEED = 40, 8, 11
KEY_WORDS = r"(?i)(?:token|secret|passw(?:or)?d|passphrase|api.?key|access.?key|private.?key|credential|auth(?:orization|entication)?(?![a-z])|bearer)"
#: What stands between a key word and its value: the rest of the name, the sign, and the scheme of an authorization header.
ASSIGNMENT = r"[\w.-]{0,40}+[\"']?+\s{0,4}+(?::=|=>|={1,3}|:)[ \t]{0,4}+(?:(?i:bearer|basic) {1,4}+)?+[\"']?+"
#: A quoted value ends at its quote; another one ends at a space, bracket or comma, without the sentence's last sign.
VALUE = r"""(?<=")[^"\n]{4,}+(?=")|(?<=')[^'\n]{4,}+(?=')|(?<![\"'])[^\s\"'`,;<>(){}\[\]]{4,}(?<![.:!?])"""
#: A run that "=" and more text follow is the name of a value.
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+=*+(?![A-Za-z0-9+/_-])"
KEY_BLOCK = r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----[^-]++(?:-[^-]++){0,4}+-----END (?:[A-Z]+ ){0,3}PRIVATE KEY-----"
#: Forms that only keys have: key blocks, and access keys of clouds and code hosts.
KNOWN_FORM = r"^(?:-----BEGIN|(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{36}$)"
#: The text from the end of the last candidate to the end of the next one and its quote.
PIECE = rf"\G(?s:.*?)(?:{KEY_WORDS.replace('(?i)(?:', '(?i:')}{ASSIGNMENT}({VALUE})|({KEY_BLOCK}|{LONG_RUN}))[\"']?+"
#: Short common words and word parts of the corpus languages.
DICTIONARY = ("the and ing tion ent for that with this from ver ter der die und ein ich sch ung que los las del con por est les des une "
              "pas ment ion data test user name file key code page time date text example sample").split()
FEATURES = ["length", "digit_share", "upper_share", "letter_digit", "digit_letter", "case_change", "distinct_share", "sign_share",
            "dictionary_share", "path_is_example", "key_word_before", "assigned", "quoted", "word_before_length", "known_form"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per occurrence of a candidate: id, path, candidate, position, the text before it (back to the last candidate at most) and the quote after it."""
    part = lambda group: F.regexp_extract_all(F.col(text_col), F.lit(PIECE), F.lit(group))
    found = docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.monotonically_increasing_id().alias("row"),
                        F.arrays_zip(part(0).alias("piece"), part(1).alias("value"), part(2).alias("run")).alias("found"))
    pieces = (found.filter("size(found) > 0").select("id", "path", "row", F.posexplode("found").alias("number", "at"))
              .select("id", "path", "row", "number", "at.piece", F.concat("at.value", "at.run").alias("candidate")))
    size, length = F.char_length("piece"), F.char_length("candidate")
    quote = F.when(F.substring("piece", -length, length) == F.col("candidate"), 0).otherwise(1)
    begin = size - quote - length
    pieces = pieces.select("id", "path", "row", "number", "candidate", size.alias("size"), begin.alias("begin"), F.substring("piece", size - quote + 1, quote).alias("after"),
                           F.substring("piece", F.greatest(begin - CONTEXT + 1, F.lit(1)), F.least(begin, F.lit(CONTEXT))).alias("before"))
    ended = F.sum(F.col("size").cast("long")).over(Window.partitionBy("row").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return pieces.select("id", "path", "candidate", (ended - F.col("size") + F.col("begin") + 1).cast("int").alias("position"), "before", "after")


def describe(candidates: DataFrame) -> DataFrame:
    """Add the features of each candidate."""
    text, length = F.col("candidate"), F.char_length("candidate")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    features = {
        "length": length, "digit_share": count("[0-9]"), "upper_share": count("[A-Z]"), "letter_digit": count("[A-Za-z](?=[0-9])"),
        "digit_letter": count("[0-9](?=[A-Za-z])"), "case_change": count("[a-z](?=[A-Z])"), "sign_share": count("[+/_=-]"),
        "distinct_share": F.size(F.array_distinct(F.split(text, ""))) / length,
        "dictionary_share": 1 - F.char_length(F.regexp_replace(F.lower(text), "|".join(DICTIONARY), "")) / length,
        "path_is_example": F.coalesce(F.col("path"), F.lit("")).rlike("(?i)test|example|sample|fixture|docs?/"),
        "key_word_before": F.col("before").rlike(KEY_WORDS), "assigned": F.col("before").rlike("(?i)[=:]>?\\s*(bearer +|basic +)?[\"']?$"),
        "quoted": F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']"),
        "known_form": text.rlike(KNOWN_FORM), "word_before_length": F.char_length(F.regexp_extract("before", r"(\w*)\W*$", 1)),
    }
    return candidates.withColumns({name: value.cast("double") for name, value in features.items()})


def label_by_form(described: DataFrame) -> DataFrame:
    """Findings whose form leaves no doubt: `label` 1 for a random or quoted value that is assigned to a key, 0 for plain
    numbers, placeholders and words; a word after a key word is prose unless it is quoted. All others are left out."""
    random = (F.col("letter_digit") + F.col("digit_letter") > 0.2) & (F.col("distinct_share") > 0.15)
    plain = (F.col("digit_share") == 1) | (F.col("dictionary_share") > 0.4) | F.lower("candidate").rlike(r"example|xxxx|0000|12345|(.)\1{5}")
    plain = plain | (F.col("quoted") == 0) & F.col("candidate").rlike("^[A-Z]?[a-z]+$")
    label = F.when(plain, 0.0).when((random | (F.col("quoted") == 1)) & (F.col("key_word_before") == 1) & (F.col("assigned") == 1), 1.0)
    return described.withColumn("label", label).filter("label is not null")


def planted_findings(spark: SparkSession) -> DataFrame:
    """Described findings with a `label` in lines made for the purpose: keys and passwords, and prose and checksums that look like them."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    word = F.substring(F.translate(digest, "0123456789abcdef", "etaoinshrdlucmfg"), F.lit(1), (4 + F.col("id") % 11).cast("int"))
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")
    lines = [("The secret: ", word, " and more", 0), ("auth: ", word, "", 0), ("Password: ", F.initcap(word), ".", 0), ("commit ", F.left(digest, F.lit(40)), " of", 0),
             ("", F.concat(F.left(digest, F.lit(20)), F.lit("a1")), " is", 0), ("The part ", F.concat(F.left(F.upper(digest), F.lit(18)), F.lit("A1")), " is", 0),
             ("file ", F.concat(F.left(mixed, F.lit(22)), F.lit("a1")), "", 0),
             ('password = "', F.left(mixed, F.lit(10)), '"', 1), ("secret = '", F.concat(word, word), "'", 1), ("API_KEY=", F.left(mixed, F.lit(24)), "", 1),
             ("token = ", F.left(digest, F.lit(40)), " then", 1), ("The key AKIA", F.left(F.upper(digest), F.lit(16)), " is", 1)]
    line = F.explode(F.array(*(F.struct(F.concat(F.lit(a), value, F.lit(b)).alias("text"), F.lit(label).alias("label")) for a, value, b, label in lines)))
    docs = spark.range(PLANTED).select(line.alias("line")).select("line.*", F.lit("").alias("source"))
    return describe(find_candidates(docs, "label")).withColumnRenamed("id", "label")


def fit_forest(findings: DataFrame) -> PipelineModel | None:
    """Learn from described findings with a `label`; none if there are not findings of both labels."""
    findings = (findings.filter("label in (0, 1)").select("label", *FEATURES, F.xxhash64("candidate", "before").alias("rank"))
                .orderBy("rank").limit(MOST_FINDINGS).drop("rank").checkpoint())
    if findings.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, probabilityCol="chances")
    return PipelineModel([rows, forest.fit(rows.transform(findings))])


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source") -> DataFrame:
    """Judge every candidate of every whole text.

    `findings` are labelled findings, described as by `describe`; without them planted lines and the
    candidates whose form leaves no doubt teach the forest. Returns the id, `position` (from 1), `length`,
    `secret_sha256`, `score` and `is_secret`, one row per occurrence of a candidate.

    Null and empty texts have no candidates; a null path counts as an ordinary one. Repeated rows are
    answered one by one. Where no labels of both kinds exist, a key word before the candidate decides and
    the score is 1 or 0. Other columns are not read. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = describe(find_candidates(docs, id_col, text_col, path_col)).checkpoint()
    if findings is None:
        findings = label_by_form(described).unionByName(planted_findings(docs.sparkSession), allowMissingColumns=True)
    forest = fit_forest(findings)
    if forest is None:
        scored = described.withColumn("score", F.col("key_word_before"))
    else:
        scored = forest.transform(described).withColumn("score", vector_to_array("chances")[1])
    return scored.select(F.col("id").alias(id_col), "position", F.col("length").cast("int").alias("length"),
                         F.sha2("candidate", 256).alias("secret_sha256"), "score", (F.col("score") >= 0.5).alias("is_secret"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Possible secrets in `documents`, each with the forest's judgement."""
    return scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
