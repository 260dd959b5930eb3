"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow patterns
strict enough to stand alone.  Keys and tokens do not: a long string of letters
and digits may be a secret or a part number.  For these,

1. *labelers* vote on every candidate: a regular expression for known key
   shapes, a gazetteer of words such as "password" before it, the context of an
   assignment, and how letters and digits alternate;
2. expectation-maximisation estimates how reliable each labeler is from how
   often they agree, without any labelled data, and so how likely each pattern
   of votes means a secret;
3. these likelihoods train a naive Bayes classifier on features of the string
   itself and its surroundings, which takes the final decision, also where the
   labelers are silent.

All passes are DataFrame operations.  What the driver handles is one row per
pattern of votes, sixteen at most.

Offsets are in code points, the end exclusive.  Defined results: null and empty
texts have no spans; without candidates nothing is trained; repeated rows each
get their own result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldplan.llm.tables import read_table, store

LOCAL = r"A-Za-z0-9._%+-"
#: Matches start where a run of their characters starts or the previous match
#: ended, and never give characters back, so long runs cost no more than others.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*[0-9])(?=[0-9_+/=-]*[A-Za-z])[A-Za-z0-9_+/=-]{16,}+",
}
#: A character that a text must hold before its pattern is tried.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+", "secret": None}
BASE_KINDS = ("email", "ip", "card", "phone")
BEFORE = 32
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

LABELERS = {
    "shape": lambda: F.col("found").rlike(
        r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9A-F]{32,64}|(?:AKIA|ghp_|gho_|sk-|xox[bap]-|AIza)[A-Za-z0-9_-]+)$"
    ),
    "gazetteer": lambda: F.lower("before").rlike(r"\b(?:tokens?|(?:api|access|private|secret)?[ _-]?keys?|secret|pass(?:word|wd)?|pwd|auth|bearer|credentials?)\b"),
    "context": lambda: F.col("before").rlike(r"[:=]\s*[\"']?$"),
    "alternation": lambda: F.regexp_count("found", F.lit(r"[0-9][A-Za-z]|[A-Za-z][0-9]")) * 4 >= F.length("found"),
}
FEATURES = {
    "length": lambda: F.least(F.length("found"), F.lit(64)).cast("int").bitwiseAND(~7).cast("string"),
    "digits": lambda: F.floor(F.regexp_count("found", F.lit("[0-9]")) * 5 / F.length("found")).cast("string"),
    "alphabet": lambda: F.concat(*(F.col("found").rlike(c).cast("int").cast("string") for c in ("[g-z]", "[A-Z]", "[_+/=-]"))),
    "left": lambda: F.translate(F.right("before", F.lit(1)), "abcdefghijklmnopqrstuvwxyz", "a" * 26),
}
ROUNDS = 100


def occurrences(kind: str) -> Column:
    """Matches of a kind's pattern, each with the length and the end of the text since the previous match."""
    pattern = F.lit(PATTERNS[kind])
    text = F.col("text")
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), lambda gap: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(BEFORE)).alias("before")))
    found = F.arrays_zip(gaps.alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    rows = F.transform(found, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), x["gaps"]["gap"].alias("gap"), x["gaps"]["before"].alias("before"), x["found"].alias("found"),
    ))
    needed = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else F.lit(True)
    return F.when(needed & text.rlike(PATTERNS[kind]), F.slice(rows, 1, F.size(rows) - 1))


def luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.ascii(d) - 48 + F.when(i % 2 == 1, F.ascii(d) - 48 - F.when(F.ascii(d) > 52, 9).otherwise(0)).otherwise(0))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def find_matches(documents: DataFrame) -> DataFrame:
    """Every match with its offsets, and a row without a kind for documents that have none.

    ``row`` tells repeated documents apart; it is stored before anything depends on it.
    """
    holds_any = F.col("text").rlike("[0-9@]")
    every = F.flatten(F.array(*(F.coalesce(occurrences(kind), F.array().cast(MATCHES)) for kind in PATTERNS)))
    raw = store(
        documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
        .select("doc_id", "row", F.explode_outer(F.when(holds_any, every)).alias("match"))
        .select("doc_id", "row", "match.*"),
        "personal-data-matches",
    )
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    placed = raw.withColumn("end", end).withColumn("start", F.col("end") - F.length("found"))
    digits = F.regexp_replace("found", "[^0-9]", "")
    valid = (
        F.when(F.col("kind") == "ip", F.col("found").rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(13, 19) & luhn(F.substring(digits, 1, 19)))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    return placed.withColumn("kind", F.when(valid, F.col("kind"))).drop("gap", "place")


MATCHES = "array<struct<kind:string,place:int,gap:int,before:string,found:string>>"


@dataclass(frozen=True)
class Reliability:
    """How often a labeler votes for what is a secret, and for what is not."""

    hits: float
    false_alarms: float


def weigh_votes(counts: dict[tuple[bool, ...], int]) -> tuple[dict[tuple[bool, ...], float], list[Reliability]]:
    """Expectation-maximisation over vote patterns: how likely each means a secret, and each labeler's reliability.

    It starts from the share of votes in favour, which also settles which of the two classes is the secret one.
    """
    likely = {votes: 0.05 + 0.9 * sum(votes) / len(votes) for votes in counts}
    total, reliability = sum(counts.values()), []
    for _ in range(ROUNDS):
        secret = sum(n * likely[v] for v, n in counts.items())
        other = total - secret
        share = (secret + 1) / (total + 2)
        reliability = [
            Reliability(
                (sum(n * likely[v] for v, n in counts.items() if v[i]) + 1) / (secret + 2),
                (sum(n * (1 - likely[v]) for v, n in counts.items() if v[i]) + 1) / (other + 2),
            )
            for i in range(len(LABELERS))
        ]
        for votes in counts:
            yes, no = share, 1 - share
            for vote, r in zip(votes, reliability):
                yes *= r.hits if vote else 1 - r.hits
                no *= r.false_alarms if vote else 1 - r.false_alarms
            likely[votes] = yes / (yes + no)
    return likely, reliability


def find_secrets(candidates: DataFrame) -> DataFrame:
    """The candidates (``row, start, end, before, found``) that the trained classifier takes for secrets."""
    spark = candidates.sparkSession
    voted = candidates.select("*", *(F.coalesce(vote(), F.lit(False)).alias(f"by_{name}") for name, vote in LABELERS.items()))
    votes = [f"by_{name}" for name in LABELERS]
    counts = {tuple(r[v] for v in votes): r["count"] for r in voted.groupBy(*votes).count().collect()}
    if not counts:
        return candidates.select("row", "start", "end")
    likely, _ = weigh_votes(counts)
    weights = spark.createDataFrame([(*v, p) for v, p in likely.items()], ", ".join(f"{v} boolean" for v in votes) + ", likely double")
    features = F.array(*(F.concat(F.lit(f"{name}="), F.coalesce(value(), F.lit(""))) for name, value in FEATURES.items()))
    described = voted.join(F.broadcast(weights), votes).select("row", "start", "end", "likely", F.explode(features).alias("feature"))
    secret, other = (sum(n * (p if yes else 1 - p) for n, p in ((counts[v], likely[v]) for v in counts)) for yes in (True, False))
    evidence = described.groupBy("feature").agg(
        (F.log((F.sum("likely") + 1) / (secret + 2)) - F.log((F.sum(1 - F.col("likely")) + 1) / (other + 2))).alias("evidence")
    )
    return (
        described.join(evidence, "feature").groupBy("row", "start", "end")
        .agg((F.sum("evidence") + F.log(F.lit((secret + 1) / (other + 1)))).alias("score"))
        .filter("score > 0").select("row", "start", "end")
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the spans of the fixed kinds and the spans of secrets, each sorted by kind and start."""
    matches = store(find_matches(documents), "personal-data")
    base = matches.select("doc_id", "row", F.when(F.col("kind").isin(*BASE_KINDS), F.col("kind")).alias("kind"), "start", "end")
    secrets = find_secrets(matches.filter("kind = 'secret'").select("row", "start", "end", "before", "found"))
    every = base.union(secrets.select(F.lit(None).cast("long"), "row", F.lit("secret"), "start", "end"))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    span = F.when(F.col("kind").isNotNull(), F.struct(order.alias("order"), "start", "end", "kind"))
    return every.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).select("doc_id", "spans")


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select(
        "doc_id", *map(of, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), of("secret")
    )
