"""Personal data in texts: exact formats plus learned secrets, with DataFrame
functions only.

E-mail addresses, IPv4 addresses, payment cards and phone numbers have exact
formats and are always reported. Credentials have none, so high-recall
generators propose spans from overlapping views: every long token that mixes
in digits, and every assigned value. Boosted trees judge each proposal by its
format and by the words before it, and the threshold that keeps the wanted
precision on held-out examples selects the spans. The examples are composed by
Spark from the shapes of credentials and of harmless codes, so no real secret
is needed. The fitted trees become one column expression: texts are read once
and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load

# The exact formats, in report order. Possessive quantifiers and the tests
# before a match keep the search linear in long runs; what is found is the same
# as with the plain formats:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)      parts at most 255
#   card   [0-9]([\x20-]?[0-9])+                     16 to 19 digits that pass Luhn's test
#   phone  \+[0-9][\x20().0-9-]+[0-9]                8 to 15 digits
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for the format to occur at all.
NEEDED = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

# Proposals for credentials.
TOKEN = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
VALUE = r"(?:(?<=[=:])|(?<=[=:]\x20)|(?<=[=:][\x22'])|(?<=[=:]\x20[\x22']))(?=[^\s\x22'<>0-9]*+[0-9])[^\s\x22'<>]{8,}+"
CONTEXT = 24
NAMED = r"(?i)passw|pwd|secret|token|key|auth|credential"

TRAINING_ROWS = 6_000
PRECISION = 0.99

Trees = tuple[Column, float]


def running_spans(gaps: Column, matches: Column) -> Column:
    """Spans from the texts between and of successive matches: an array of
    ``start`` and ``end`` (code points, end exclusive), ``match`` and
    ``before``, the last characters before the match.

    Positions are summed up over chunks first and inside each chunk then, so
    even a text that consists of matches takes little more than linear time.
    """
    chunk = 256
    piece = "struct<start:int,end:int,match:string,before:string>"
    pairs = F.zip_with(
        gaps, matches, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("match"), F.right(g, F.lit(CONTEXT)).alias("before"))
    )

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda n, p: n + p["gap"] + F.length(p["match"]))

    def place(part: Column, first: Column) -> Column:
        def add(state: Column, p: Column) -> Column:
            start = state["at"] + p["gap"]
            end = start + F.length(p["match"])
            span = F.struct(start.alias("start"), end.alias("end"), p["match"].alias("match"), p["before"].alias("before"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span.cast(piece))).alias("spans"))

        empty = F.struct(first.alias("at"), F.array().cast(f"array<{piece}>").alias("spans"))
        return F.aggregate(part, empty, add, lambda state: state["spans"])

    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / chunk).cast("int")), lambda c: F.slice(pairs, c * chunk + 1, F.lit(chunk))
    )
    firsts = F.aggregate(
        chunks, F.array(F.lit(0)), lambda sums, part: F.concat(sums, F.array(F.element_at(sums, -1) + total(part)))
    )
    placed = F.flatten(F.transform(chunks, lambda part, i: place(part, F.get(firsts, i))))
    return F.when(F.size(pairs) > 0, placed).otherwise(F.array().cast(f"array<{piece}>"))


def with_matches(documents: DataFrame, text: str, patterns: dict[str, str], needed: dict[str, str]) -> DataFrame:
    """``documents`` with a column of spans for each pattern: its
    leftmost non-overlapping matches in the whole text."""
    found = {}
    for name, pattern in patterns.items():
        searched = F.lit(rf"(?s)\G(.*?)({pattern})")
        for part, group in (("gaps", 1), ("matches", 2)):
            all_of_it = F.regexp_extract_all(F.col(text), searched, F.lit(group))
            possible = F.col(text).rlike(needed[name])
            found[f"{name}_{part}"] = F.when(possible, all_of_it).otherwise(F.array().cast("array<string>"))
    spans = {name: running_spans(F.col(f"{name}_gaps"), F.col(f"{name}_matches")) for name in patterns}
    return documents.withColumns(found).withColumns(spans).drop(*found)


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the exact format ``kind`` passes its further test."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) <= 2) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def features(match: Column, before: Column) -> list[Column]:
    """Format and context of a proposed credential, as numbers."""
    size = F.length(match)

    def share(pattern: str) -> Column:
        return (size - F.length(F.regexp_replace(match, pattern, ""))) / size

    return [
        size.cast("double"),
        share("[0-9]"),
        share("[A-Z]"),
        share("[a-z]"),
        share("[^A-Za-z0-9]"),
        share("[0-9a-f]"),
        F.size(F.array_distinct(F.split(match, ""))) / size,
        # Changes between letters and digits: high in random codes, low in words and numbers.
        (F.length(F.regexp_replace(match, r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])", "\u0001")) - size) / size,
        before.rlike(NAMED).cast("double"),
        before.rlike(r"[=:]\s?[\x22']?$").cast("double"),
    ]


def credential_examples(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """Made-up spans with the words before them: ``match``, ``before``,
    ``label`` (1: a credential) and ``held_out``.

    Random characters come from hashes of the row number, so every run gets
    the same examples.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "7")
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    numbers = F.translate(digest, "abcdef", "123456")
    size = F.lit(14) + F.pmod(F.xxhash64("id", F.lit(1)), F.lit(26)).cast("int")
    other = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4)).cast("int")

    def one_of(*texts: str) -> Column:
        return F.element_at(F.array(*map(F.lit, texts)), other + 1)

    named = one_of(" the password=", ' token = "', " api_key: ", " secret='")
    plain = one_of(" and then ", "\n", " see (", " of the ")
    shapes = [
        (1, F.substring(digest, F.lit(1), size), named),
        (1, F.substring(mixed, F.lit(1), size), named),
        (1, F.concat(F.upper(F.substring(letters, 1, 4)), F.upper(F.substring(mixed, 1, 16))), plain),
        (1, F.substring(mixed, F.lit(1), F.greatest(size, F.lit(24))), plain),
        (0, F.substring(digest, F.lit(1), F.greatest(size, F.lit(32))), one_of(" commit ", " sha256 ", " checksum ", " build ")),
        (0, F.concat(F.substring(letters, F.lit(1), size), F.substring(numbers, 1, 2)), plain),
        (0, F.substring(numbers, F.lit(1), size), one_of(" order ", " no. ", " id=", " total: ")),
        (0, F.concat_ws("-", F.substring(letters, 1, 6), F.substring(numbers, 1, 4), F.substring(letters, 9, 5)), one_of(" page/", " of ", " url=", " ")),
    ]
    shape = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(len(shapes))).cast("int")
    chosen = F.element_at(F.array(*(F.struct(F.lit(y).alias("label"), m.alias("match"), b.alias("before")) for y, m, b in shapes)), shape + 1)
    return spark.range(0, rows, 1, 2).select(chosen.alias("e"), (F.col("id") % 5 == 0).alias("held_out")).select("e.*", "held_out")


def tree_score(model: GBTClassificationModel, values: Column) -> Column:
    """The boosted trees' probability as a column expression over an array of features."""

    def expression(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        return F.when(values[split.featureIndex()] <= split.threshold(), expression(node.leftChild())).otherwise(expression(node.rightChild()))

    votes = [F.lit(weight) * expression(tree._java_obj.rootNode()) for tree, weight in zip(model.trees, model.treeWeights)]
    return 1 / (1 + F.exp(-2 * reduce(Column.__add__, votes)))


def train_credential_model(spark: SparkSession, rows: int = TRAINING_ROWS, precision: float = PRECISION) -> tuple[GBTClassificationModel, float]:
    """The fitted trees, and the lowest score from which at least ``precision``
    of the held-out examples are credentials."""
    names = [f"f{i}" for i in range(len(features(F.lit(""), F.lit(""))))]
    examples = credential_examples(spark, rows).select(
        "label", "held_out", *[f.alias(n) for n, f in zip(names, features(F.col("match"), F.col("before")))]
    )
    table = VectorAssembler(inputCols=names, outputCol="features").transform(examples).cache()
    model = GBTClassifier(labelCol="label", maxIter=8, maxDepth=4, stepSize=0.4, seed=7).fit(table.where(~F.col("held_out")))
    score = F.floor(tree_score(model, F.array(*names)) * 100).alias("score")
    bins = table.where("held_out").groupBy(score).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")).collect()
    table.unpersist()
    threshold, n, hits = 1.0, 0, 0
    for row in sorted(bins, key=lambda row: -row["score"]):  # at most 101 bins
        n, hits = n + row["n"], hits + row["hits"]
        if hits >= precision * n:
            threshold = row["score"] / 100
    return model, threshold


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``spans``: an array of ``kind``, ``start`` and ``end``
    in code points, end exclusive, by kind (email, ip, card, phone, secret)
    and start.

    Spans of different kinds may overlap, but a learned secret never overlaps
    another span. A NULL or empty text has none. A column of ``documents`` that
    is called ``spans`` is replaced.
    """
    model, threshold = train_credential_model(documents.sparkSession)
    views = {"token": TOKEN, "value": VALUE}
    needed = {"token": r"[A-Za-z0-9_/+-]{12}", "value": "[=:]"}
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = with_matches(rows, "text", PATTERNS | views, NEEDED | needed)

    def located(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda s: is_valid(kind, s["match"]))

    judged = F.transform(
        F.concat(*views),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array(*features(s["match"], s["before"])).alias("values")),
    )
    scored = F.transform(
        "judged", lambda s: F.struct((-tree_score(model, s["values"])).alias("rank"), s["start"].alias("start"), s["end"].alias("end"))
    )

    def apart(s: Column, t: Column) -> Column:
        return (s["end"] <= t["start"]) | (t["end"] <= s["start"])

    steps = {
        "exact": F.concat(*(located(kind, valid(kind)) for kind in PATTERNS)),
        "judged": judged,
        "scored": scored,
        "likely": F.filter(F.array_distinct("scored"), lambda s: -s["rank"] >= threshold),
        "free": F.filter("likely", lambda s: F.forall("exact", lambda t: apart(s, t))),
        # Of proposals that overlap, the likeliest stays.
        "best": F.filter("free", lambda s: F.forall("free", lambda t: apart(s, t) | (s <= t))),
    }
    for name, step in steps.items():
        found = found.withColumn(name, step)
    secrets = located("secret", F.array_sort("best", lambda a, b: a["start"] - b["start"]))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c != "spans"]
    return found.select(*kept, F.concat("exact", secrets).alias("spans"))


def redact(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in
    brackets, such as ``[EMAIL]``; overlapping spans become one. Texts without
    any stay as they are, NULL included."""

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], kept, mark)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(ordered, start, replace, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(text_col).alias("text"))
    found = find_personal_data(rows, "text").withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
    return found.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: a count per exact format, a digest of
    the exact spans, and all spans as ``kind:start:end``, joined by commas."""
    found = find_personal_data(load(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select(
        "doc_id", *map(of, PATTERNS), F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), of("secret")
    )
